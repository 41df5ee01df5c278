"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text`; other columns are free. Operators
that return one row per document put the whole input row into the struct `document`, beside
their own columns, so no name in the input can clash with a result.
"""
