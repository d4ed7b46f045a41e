"""Operators for preparing text corpora: filtering, deduplication, classification, archives and mixing.

Every module offers an operator with a general interface and a thin job of ``(spark, folder)``
that applies it to the ``documents`` or ``pages`` table of a folder.
"""
