"""Ingest, relay, audit and analyse bank transactions with PySpark."""

__version__ = "0.1.0"
