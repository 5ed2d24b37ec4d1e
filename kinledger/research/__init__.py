"""Pseudonymized research releases: linkable by token, with no source IDs, names, free text or exact dates."""
