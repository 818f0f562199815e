"""Operators that prepare text for training language models. Nothing else in Stocktide imports them.

Document operators require ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as an empty string.
- Every input row is a document, including duplicate rows and rows with a null ``doc_id``.
- Reports return only their own columns. Filters preserve the input columns, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
