"""Operators for preparing language-model training data: tokenising, deduplication, search,
secret and personal-data detection, language identification and source mixing."""
