"""Sources and sinks for message topics and for Parquet tables on any Hadoop file system."""
