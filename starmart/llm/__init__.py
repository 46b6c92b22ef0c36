"""Preparing text for language-model training: deduplication, filtering, extraction and mixing.

Nothing outside this package imports it.
"""
