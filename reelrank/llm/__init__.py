"""Text preprocessing for LLM training: archives, extraction, filtering, deduplication, mixing and packing.

Nothing else in the library imports this package.
"""
