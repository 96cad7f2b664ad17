"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator takes a DataFrame of documents with an integer ``doc_id``
and a string ``text``. All operators follow these conventions:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- IDs may be non-unique or null. Every row is a document, so a repeated row is a duplicate.
- Reporting operators return only their own columns. Operators that filter or transform documents
  preserve the input columns, regardless of their names.
- Empty input produces an empty result.
"""
