"""Preparing text corpora for language models: deduplication, quality, tokens, mixing, sharding.

Operators take and return DataFrames; nothing else in the library depends on them.
"""
