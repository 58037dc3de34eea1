"""Output sinks: Parquet tables, the event topic, a database and a key-value store."""
