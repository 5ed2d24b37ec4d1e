"""Near-duplicate detection with bottom-k MinHash sketches, verified on full shingle sets. `dedup` is the entry point."""
