"""Operators that turn a raw text corpus into training data for language models.

They expect documents with ``doc_id`` and ``text`` columns. Other columns never affect results, regardless of name.
Nothing else in the library depends on this package.
"""
