"""Ingestion of CSV exports and topic messages into the fact table."""
