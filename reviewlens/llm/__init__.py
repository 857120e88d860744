"""Operators that prepare text for training language models.

Each module holds one operator, a function from DataFrames to DataFrames;
``queries`` applies them to the stored tables.
"""
