"""Operators that prepare text for training language models.

Operators take DataFrames of documents (``doc_id``, ``text``) or chat turns and read only their
documented columns, so other columns may have any name. ``queries`` applies each operator to a
directory of tables. Nothing else in the library depends on this package.
"""
