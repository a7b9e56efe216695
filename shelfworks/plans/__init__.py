"""Multi-job pipelines: load, publish, and the end-to-end close from raw tables to reports."""
