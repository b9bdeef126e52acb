"""Composed jobs: the model graph, ingestion runs and the named query functions."""
