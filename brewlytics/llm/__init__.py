"""Preparation of text and embedding corpora for language-model training.

Each module holds one operation over a `documents`, `pages` or `embeddings`
table.  Nothing else in the library depends on this subpackage.
"""
