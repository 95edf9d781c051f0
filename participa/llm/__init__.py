"""Preparation of text corpora for language-model training: cleaning, selection, formatting and packing."""
