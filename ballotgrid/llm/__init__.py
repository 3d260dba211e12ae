"""Preparation of training text: scanning, de-duplication, language, sharding, search and tokenization."""
