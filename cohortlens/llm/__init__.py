"""Preparing text corpora for language-model training: tokens, duplicates, filters, mixing."""
