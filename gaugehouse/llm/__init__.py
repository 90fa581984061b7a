"""Operators that prepare text, conversations and embeddings for training language models.

Each operator takes and returns DataFrames; `queries` applies them to the tables in a directory. Nothing else in the
library depends on this package.
"""
