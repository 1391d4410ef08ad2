"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with a string ``text`` column, plus a long ``doc_id`` where
documents reference each other. Mixing also reads ``source``; quality rules and language model training
read ``lang``. Other columns are never read, and an input column with the same name as an output column
is overwritten. Nothing else in the library imports this package.
"""
