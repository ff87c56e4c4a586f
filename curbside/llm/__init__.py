"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Other columns
pass through, unless overwritten by an output column with the same name.
"""
