"""Migration transformations. Each takes DataFrames and rules and returns a DataFrame."""
