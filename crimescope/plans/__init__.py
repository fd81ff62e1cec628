"""The reports, each a function from loaded DataFrames to a DataFrame."""
