"""Column expressions: text, CSV lines, URLs, JSON salvage and hash draws."""
