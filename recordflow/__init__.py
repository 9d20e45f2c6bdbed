"""Ingest, clean, deduplicate, search and analyse public records with PySpark."""

__version__ = "0.1.0"
