"""Data quality jobs that check the schema constraints, which Parquet tables do not enforce."""
