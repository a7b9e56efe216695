"""The bookstore chain's five reports, their underlying metrics, and simpler listings."""
