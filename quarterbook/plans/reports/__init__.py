"""Reporting jobs that query the warehouse tables."""
