"""Reports on the published metrics. Input DataFrames use the schemas of the lake tables."""
