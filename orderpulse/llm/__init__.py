"""Preparation of text corpora for language-model training: filters,
deduplication at several granularities, tokenization, archives and packing.
Nothing else in the library imports this package."""
