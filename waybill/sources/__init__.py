"""Data sources and sinks: Parquet tables, Kafka, landing files and SQL databases."""
