"""Read source tables and write snapshots, delimited files and intermediate results."""
