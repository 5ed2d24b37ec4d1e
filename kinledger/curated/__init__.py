"""Snapshots of the source tables, filtered to the data the reporting agency's contracts allow it to access."""
