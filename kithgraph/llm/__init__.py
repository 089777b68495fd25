"""Operators that prepare a text corpus for training a language model.

Documents are rows with ``doc_id`` and ``text`` columns. Operators that add columns preserve all input columns, except
that an input column with the same name as an output column is overwritten.
"""
