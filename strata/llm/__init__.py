"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents and the query that
applies it to the ``documents`` table of a folder.  Nothing else in the library
depends on this package.
"""
