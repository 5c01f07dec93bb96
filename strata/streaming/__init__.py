"""Incremental ingestion of arriving extract files."""
