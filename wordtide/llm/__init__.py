"""Corpus preparation for language-model training: extraction, filtering, deduplication, encoding and layout.

The operators take DataFrames and input column names. Operators that add columns overwrite any input
column of the same name and preserve all other columns, regardless of their names.
"""
