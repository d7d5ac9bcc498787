"""Sources and sinks: Parquet tables, CSV exports, JSON-lines landing files and the event topic."""
