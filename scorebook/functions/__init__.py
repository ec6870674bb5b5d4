"""Column expressions for text, markup, URLs, numbers and cricket domain logic."""
