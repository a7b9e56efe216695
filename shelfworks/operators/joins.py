"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import IntegralType

_SEEK_RANGES = 16


def skew_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` (many rows per key) to ``dimension``, splitting skewed keys across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly
    from a shuffle and no later step relies on the join's partitioning. Grouping by the join key
    just before or after the join silently disables this. Adding a derived join key leaves the
    result unchanged but forces dedicated shuffles for the join. The derived key is almost always
    false, so its overhead in a compressed shuffle is negligible.

    No broadcast hint is set, so Spark broadcasts a side only if it is under the size threshold.

    Each join key must have the same type on both sides, or an integral type of any width on both.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    derived_key = f"hash({', '.join(_hash_key_sql(facts, dimension, key) for key in join_keys)}) = 0 AS _route"
    return (
        facts.selectExpr("*", derived_key)
        .join(dimension.selectExpr("*", derived_key), [*join_keys, "_route"], how)
        .drop("_route")
    )


def _hash_key_sql(left: DataFrame, right: DataFrame, key: str) -> str:
    """Return SQL for a key that hashes equally on both sides (int and bigint hash differently)."""
    types = [df.schema[key].dataType for df in (left, right)]
    type_names = [data_type.simpleString() for data_type in types]
    if type_names[0] == type_names[1]:
        return key
    if all(isinstance(data_type, IntegralType) for data_type in types):
        return f"bigint({key})"
    raise TypeError(
        f"cannot look up {key}: it is {type_names[0]} in one table, {type_names[1]} in the other"
    )


def flag_matches(
    facts: DataFrame, keys: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column marking rows whose key is in ``keys``, which must be distinct."""
    joined = skew_join(facts, keys.withColumn(flag_col, lit(True)), on, "left")
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` on all columns of ``keys``.

    ``df`` is the probe side, so it is scanned without a shuffle as long as ``keys`` is small.
    """
    return skew_join(df, keys.distinct(), keys.columns, "left_semi")


def seek(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply ``filter_by_keys`` to a table whose files are sorted by the last column of ``keys``.

    A few ranges covering all the keys are collected first and pushed down to the scan, so Parquet
    skips the pages outside them. Fewer keys give narrower ranges.
    """
    sort_col = keys.columns[-1]
    ranges = keys.groupBy(pmod(F.hash(sort_col), lit(_SEEK_RANGES)))
    ranges = ranges.agg(F.min(sort_col), F.max(sort_col)).collect()
    predicates = (col(sort_col).between(low, high) for _, low, high in ranges)
    return filter_by_keys(df.filter(reduce(or_, predicates, lit(False))), keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
