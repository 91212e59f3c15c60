"""Operators that turn raw text and vectors into training data for language models.

Each module holds one operator and the query that applies it to the ``documents`` or ``embeddings``
table.  Nothing outside this package imports it.
"""
