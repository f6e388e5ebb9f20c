"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and the ready-made report built on it.  Heavy
per-byte work runs as numpy over Arrow batches inside tasks; Spark moves and groups the data.
"""
