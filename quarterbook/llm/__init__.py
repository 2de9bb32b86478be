"""Preparation of text corpora for language-model training: cleaning, deduplication, scoring,
tokenizing and sharding of a ``documents`` table (doc_id, text, lang, source, n_chars)."""
