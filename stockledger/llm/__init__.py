"""Operators for preparing text corpora: scoring, deduplication, decontamination,
pseudonyms, tokenization and record files.

Each module holds one operator as functions from DataFrame to DataFrame; ``jobs``
applies them to the ``documents``, ``labels`` and ``benchmark`` tables of a folder.
"""
