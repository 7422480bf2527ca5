"""Readers and writers: raw tables, CSV feeds, fetched files and the warehouse."""
