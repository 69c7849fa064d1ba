"""Text preprocessing for language model training: filtering, deduplication, mixing, scoring and encoding.

The operators take DataFrames; `jobs` binds them to the tables in a data directory. Nothing else in the
library depends on this package.
"""
