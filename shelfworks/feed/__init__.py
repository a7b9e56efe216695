"""Feed ingestion into the stored tables: raw line parsing, atomic inserts, and merges."""
