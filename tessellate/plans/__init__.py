"""Whole jobs: each reads a folder of Parquet tables and runs one workload end to end."""
