"""Preparation of text corpora for language-model training: filters,
near-duplicate removal, personal data, mixing, tokens, archives and vector
search."""
