"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer `doc_id` and a `text` column. Words are
delimited by ASCII whitespace. When an operator preserves its input columns, an output column
overwrites any input column of the same name; all other columns pass through unchanged.

Nothing else in the library depends on this package.
"""
