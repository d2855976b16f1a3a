"""Preparing text corpora for training language models.

Each module holds one operation over a table of documents, pages or vectors,
and a function that applies it to the stored tables.
"""
