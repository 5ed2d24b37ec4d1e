"""Column expressions that parse free text and JSON from the casework system. None of them raises on invalid input."""
