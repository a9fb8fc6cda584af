"""Sources and sinks: raw bulk-file parsing and Parquet table writers."""
