"""DataFrame operators: each takes DataFrames and returns a DataFrame, so they
chain with ``DataFrame.transform``."""
