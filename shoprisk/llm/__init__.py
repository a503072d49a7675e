"""Operators that prepare text for training language models.

Each module holds one operator over Spark DataFrames and the query that applies it to the
stored tables.  Nothing else in the library imports this package.
"""
