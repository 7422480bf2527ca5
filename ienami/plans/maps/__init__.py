"""Geospatial jobs for map layers and property locations."""
