"""Data quality audits for source issues that would distort the reporting datasets."""
