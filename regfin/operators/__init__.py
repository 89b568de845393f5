"""DataFrame operators. Each takes and returns DataFrames over whole tables."""
