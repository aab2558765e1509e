"""Operators that prepare text, pages and embeddings for training language models.

Each module holds one operator with a general interface over DataFrames; ``queries`` applies them to
the tables of a folder. Nothing else in the library imports this subpackage.
"""
