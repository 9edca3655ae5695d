"""Incremental jobs on Structured Streaming.

Each job reads a landing folder as a file stream. Every micro-batch writes
its cleaned rows to the job's log under ``epoch=<batch id>``, replacing that
epoch if it is replayed after a failure, and the checkpoint records which
files are done. The current result reduces the log with the same rules as
the batch job, so rows that arrive months late and corrections that replace
an earlier value are reflected, and a restart neither loses nor double
counts rows.
"""
