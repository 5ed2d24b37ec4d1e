"""Entity resolution: matching misspelled names to people, and linking families through shared people."""
