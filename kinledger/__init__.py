"""Spark jobs that turn raw family-visit casework tables into scoped snapshots, reporting datasets and extracts."""

__version__ = "0.1.0"
