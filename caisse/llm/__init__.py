"""Filters and models that prepare text corpora for language-model training."""
