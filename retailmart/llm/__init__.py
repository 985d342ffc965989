"""Text preprocessing for language model training: filtering, deduplication, scoring, mixing and tokenization.

Nothing else in the library depends on this package.
"""
