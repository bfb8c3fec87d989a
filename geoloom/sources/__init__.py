"""Readers for raw landing data: Parquet tables, JSON downloads and transit archives."""
