"""I/O for shop tables, snapshots, scratch storage, CSV files and the catalog."""
