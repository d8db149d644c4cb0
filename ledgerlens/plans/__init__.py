"""The jobs: each function takes a Ledger (or DataFrames) and returns a DataFrame."""
