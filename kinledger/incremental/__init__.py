"""Incremental tables that apply batches of changes by rewriting only the affected partitions."""
