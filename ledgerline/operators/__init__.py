"""Lazy DataFrame operators: reconciliation, version logs, duplicate loads,
cleaning, positions and profiles, enrichment, JSON flattening, type 2
history and validation. Each takes DataFrames and column names and returns
a DataFrame; none runs a job."""
