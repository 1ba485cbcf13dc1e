"""Preparation of text corpora for language-model training, and vector search."""
