"""Sources and sinks: Parquet feeds, raw CSV landing lines and CSV exports."""
