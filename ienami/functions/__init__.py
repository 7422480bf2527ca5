"""Column expressions for text, type conversion, masking, distances, grids and polygon measurements."""
