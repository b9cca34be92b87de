"""Preparing text corpora for language-model training: filters, deduplication, classifiers and mixing."""
