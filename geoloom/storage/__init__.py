"""Storage layer: Parquet tables, published exports and scratch space."""
