"""Reusable operators that give exact results and balanced partitions on skewed data."""
