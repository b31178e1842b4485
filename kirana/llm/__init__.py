"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (an id column and a
text column; any further columns are ignored).  ``queries`` applies the
operators to the ``documents`` table of a folder and returns compact reports.
"""
