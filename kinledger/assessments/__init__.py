"""Flattened tables and extracts built from the nested documents in the family assessment store."""
