"""Operators that prepare text corpora for training language models.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``
and any other columns); ``jobs`` applies them to stored tables.
"""
