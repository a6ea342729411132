"""Operators for preparing a text corpus: cleaning, de-duplication, screening, tokens and packing."""
