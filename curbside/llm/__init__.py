"""Text corpus preprocessing for language model training.

Operators take DataFrames with fixed column names (``doc_id`` and ``text`` for documents) and
ignore all other columns, regardless of name. IDs are not unique keys: they may be null or
duplicated, and every input row is treated as a separate document. ``queries`` runs each operator
on a snapshot directory. Nothing else in the library depends on this package.
"""
