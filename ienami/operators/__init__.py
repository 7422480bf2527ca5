"""Domain-agnostic DataFrame operators: joins, upserts, data quality, metrics and search."""
