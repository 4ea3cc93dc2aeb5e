"""Column expressions for the text rules of a batch."""
