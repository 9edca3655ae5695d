"""Readers for the raw tables and files, and the stage-table store."""
