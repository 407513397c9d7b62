"""Sources and sinks: databases, file directories, CSV files and the Parquet warehouse."""
