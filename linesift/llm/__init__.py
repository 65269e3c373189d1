"""Prepare text corpora for language-model training: filter, deduplicate, tokenize and pack.

Unless noted otherwise, operators expect documents with an integer ``doc_id`` and a ``text`` column.
"""
