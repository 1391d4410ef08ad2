"""Skew-resistant joins, ordered scans and graph traversals."""
