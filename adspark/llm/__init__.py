"""Preparation of language-model training data: detection, deduplication, mixing, encoding."""
