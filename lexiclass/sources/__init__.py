"""Sources and sinks: text-line files, Parquet tables and saved models."""
