"""Preparing text corpora for language-model training.

Each module holds one operation over a table of documents (``doc_id``, ``text``
and, where it matters, ``source``); ``jobs`` applies them to a stored corpus.
"""
