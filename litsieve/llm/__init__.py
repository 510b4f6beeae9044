"""Text preprocessing for language model training: filtering, deduplication, mixing, tokenization.

Operators take DataFrames and input column names, and ignore all other columns.
Nothing else in litsieve depends on this package.
"""
