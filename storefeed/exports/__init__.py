"""Typed, chunked Parquet exports with manifests, and validation of exported files."""
