"""Sinks: broker topics, the console, and Parquet tables with idempotent batch writes."""
