"""Whole jobs: each reads the stored tables and runs one analysis or pipeline end to end."""
