"""Preparing text corpora for language-model training: cleaning, deduplication,
scoring, sampling, packing, archives and exact vector search.

Nothing else in the library imports this subpackage.
"""
