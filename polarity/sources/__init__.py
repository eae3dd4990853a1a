"""Sources and sinks: Parquet tables, CSV exports, JSON reports."""
