"""Sources and sinks: Parquet tables, raw text files with line numbers, CSV
line parsing, saved cluster models and tab-separated text output."""
