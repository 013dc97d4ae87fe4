"""Statistical models over the filings, fitted and applied as Spark jobs."""
