"""Parquet tables maintained through incremental loads."""
