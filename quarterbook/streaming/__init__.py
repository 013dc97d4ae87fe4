"""Streaming jobs that incrementally update stored tables as input arrives.

A job processes all available input and then returns its table. If ``every`` sets a trigger
interval, such as ``"10 minutes"``, it keeps running instead. Checkpoints are kept in the output
directory, so restarting with the same ``output_dir`` causes no data loss or double counting.

Filings can arrive months late and must still be included, so no job sets a watermark.
"""
