"""Sources and sinks: raw tables, CSV files, JSON feeds and the Parquet warehouse."""
