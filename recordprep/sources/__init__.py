"""Readers and writers: register tables, received CSV files, stage stores and
the Parquet and JSON-lines sinks."""
