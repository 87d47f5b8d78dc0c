"""Prepare language model training data from a text corpus.

The operators filter, deduplicate, pseudonymize, mix, tokenize and archive DataFrames of documents
with ``doc_id`` and ``text`` columns. Nothing else in the library imports this package, so its
extra dependencies are optional.
"""
