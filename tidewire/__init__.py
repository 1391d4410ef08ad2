"""Ingest, route, protect and analyse publish/subscribe message feeds with PySpark."""

__version__ = "0.1.0"
