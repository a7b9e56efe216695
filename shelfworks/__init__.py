"""Spark jobs for a bookshop chain: loading, integrity checks, reports and stock transfers."""

from shelfworks.sources.shop import Shop
from shelfworks.sources.snapshots import SnapshotFolder

__all__ = ["Shop", "SnapshotFolder"]
