"""Aggregate and null-handling expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, count, expr, lit, struct, xxhash64


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def coalesce_to_zero(*names: str) -> list[Column]:
    """Replace nulls, such as those from an outer join, with 0, keeping the column names."""
    return [expr(f"coalesce({name}, 0) AS {name}") for name in names]


def set_fingerprint(column: str) -> Column:
    """Return a count and a 128-bit digest that identify a group's set of distinct values.

    The aggregate is order-independent, so sets of any size can be compared without collecting them.
    """
    return struct(
        count(column).alias("size"),
        bit_xor(xxhash64(lit(1), column)).alias("high"),
        bit_xor(xxhash64(lit(2), column)).alias("low"),
    )
