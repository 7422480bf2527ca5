"""Lakehouse jobs for a home brokerage: ingestion, geospatial enrichment, governance, metrics and document search."""
