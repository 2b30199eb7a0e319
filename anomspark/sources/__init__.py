"""Sources and sinks: raw log parsing, CSV and Parquet files, cached copies and JDBC."""
