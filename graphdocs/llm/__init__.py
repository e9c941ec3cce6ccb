"""Preparation of language-model training data: filtering, deduplication, tokenizing, search and archiving."""
