"""Preparing text corpora for language-model training: filters, deduplication, extraction, search and packing.

Python functions of this package travel to the executors by value, so that they need no installation there.
"""
