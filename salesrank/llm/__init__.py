"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents and the job that applies it to
``documents.parquet`` of a data folder. Nothing else in the library depends on this
subpackage.
"""
