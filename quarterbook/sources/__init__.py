"""Sources and sinks: Parquet tables, landing folders, ZIP archives, delimited text and JSON."""
