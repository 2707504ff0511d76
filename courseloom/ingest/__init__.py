"""Ingestion of raw feeds and submissions into catalog rows."""
