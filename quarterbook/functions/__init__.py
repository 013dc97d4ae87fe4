"""Column expressions for parsing, normalizing and validating values in the filings."""
