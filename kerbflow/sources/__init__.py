"""Sources: broker topics, directories of stored records, Parquet tables and the zone file."""
