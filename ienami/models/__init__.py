"""Silver and gold table definitions, each a function that takes DataFrames and returns a DataFrame."""
