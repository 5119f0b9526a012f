"""Structured Streaming ingest of deliveries into bronze, silver and side tables."""
