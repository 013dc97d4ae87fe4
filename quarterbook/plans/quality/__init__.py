"""Data quality jobs for the filings, cleaning rules and stored tables."""
