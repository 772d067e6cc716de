"""Corpus preparation for language-model training: de-duplication, filters, mixing, encoding."""
