"""Minimum-cost repair of conversation structure. `conversations` is the entry point."""
