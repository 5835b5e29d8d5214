"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``; some operators also read ``lang`` and
``source``. Reporting functions return only their documented columns. Functions that filter or
rewrite documents preserve all input columns, regardless of their names.
"""
