"""Jobs that ingest files and feeds into the bronze and silver layers."""
