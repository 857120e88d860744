"""Structured Streaming jobs over the review feed.

Each job reads feed files as a stream, parses and validates the lines with the
same built-in expressions as the batch reader, and keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off with no line lost
or applied twice.
"""
