"""Reports on donors, solicitations and scores. Each takes DataFrames and returns a DataFrame."""
