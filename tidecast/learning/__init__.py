"""Learners: small sequence networks fitted per asset, and the text classifier."""
