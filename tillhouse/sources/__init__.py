"""Data sources: Parquet exports, CSV batches and the staging database."""
