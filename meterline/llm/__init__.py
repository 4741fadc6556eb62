"""Preparing text corpora and embeddings for training language models.

Every module holds one operator: a general function over DataFrames, and a
``*_job`` function that applies it to the tables under a folder.  Nothing
else in the library imports this package.
"""
