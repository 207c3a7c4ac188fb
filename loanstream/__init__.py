"""Ingest, archive, audit and analyse loan records with Spark."""

__version__ = "0.1.0"
