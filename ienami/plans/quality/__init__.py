"""Jobs that measure and enforce data quality."""
