"""Ranking, running aggregates and sampling without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    struct,
)

from shelfworks.functions.rows import explode_rows_sql
from shelfworks.operators.joins import skew_join
from shelfworks.sources.scratch import materialize

Order = Sequence[Column | str]
Measure = tuple[Callable[[Column | str], Column], Column | str]

# Merge the offset from preceding ranges with the running aggregate of the current range.
_MERGE_FUNCTIONS = {
    F.sum: lambda offset, current: coalesce(offset + current, offset, current),
    F.min: least,
    F.max: greatest,
}

_BLOCK = 64
_SAMPLE_BUCKET_BITS = 12


def top_k(df: DataFrame, by: str | Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with the row number in ``place``.

    Spark applies the limit within each input partition before the shuffle, so a skewed group
    shuffles at most ``k`` rows per partition.
    """
    window = Window.partitionBy(by).orderBy(*order)
    return df.withColumn("place", row_number().over(window)).filter(f"place <= {k}")


def with_running_aggregates(
    df: DataFrame, order: Order, by: Sequence[str] = (), **measures: Measure
) -> DataFrame:
    """Add running aggregates over each group's rows up to and including the current one.

    A measure is ``name=(F.sum | F.min | F.max, value)``. A plain window would sort a whole group,
    or the whole table, in one task. Instead, rows are range-partitioned evenly, and each range is
    aggregated independently and merged with the totals of the preceding ranges. The ranges are
    materialised because their sampled boundaries could change on recomputation.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order).selectExpr(
            "*", "spark_partition_id() AS _range", "0 AS _all"
        )
    )
    # A struct key makes the join null-safe and treats the table as one group when `by` is empty.
    partitioned = partitioned.withColumn("_group", struct("_all", *by))
    # Safe to broadcast: only a range's first group has an offset, so at most one row per partition.
    offsets = broadcast(_compute_range_offsets(partitioned, measures))

    running_window = Window.partitionBy("_range", "_group").orderBy(*order)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_cols = [
        _MERGE_FUNCTIONS[aggregate](
            col(f"_earlier_{name}"), aggregate(value).over(running_window)
        ).alias(name)
        for name, (aggregate, value) in measures.items()
    ]
    return partitioned.join(offsets, ["_range", "_group"], "left").select(
        *df.columns, *running_cols
    )


def _compute_range_offsets(
    partitioned: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate each measure over the preceding ranges, for groups that span multiple ranges."""
    preceding_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = [
        aggregate(value).alias(name) for name, (aggregate, value) in measures.items()
    ]
    offsets = [
        aggregate(name).over(preceding_window).alias(f"_earlier_{name}")
        for name, (aggregate, _) in measures.items()
    ]
    return (
        partitioned.groupBy("_range", "_group")
        .agg(*totals)
        .select(
            "_range",
            "_group",
            count("*").over(preceding_window).alias("_ranges"),
            *offsets,
        )
        .filter("_ranges > 0")
    )


def with_row_number(
    df: DataFrame, order: Order, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, scaling to groups of any size."""
    return with_running_aggregates(df, order, by, **{name: (F.sum, lit(1))})


def find_lowest_unused_ranks(
    groups: DataFrame,
    used_ranks: DataFrame,
    group_cols: str | Sequence[str],
    k: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Find each group's ``k`` lowest ranks, starting at 1, that are not in ``used_ranks``.

    This finds the top unseen items per group without a cross join of groups and items. Used ranks
    are packed into 64-bit bitmap blocks. Only block 0, blocks with a used rank and the blocks
    directly after those can hold the lowest unused ranks, so all other blocks are skipped.

    Returns ``group_cols``, ``rank`` and ``place``. If ``num_partitions`` is set, the blocks are
    repartitioned by the first of ``group_cols`` before being exploded into one row per rank.
    """
    if not 1 <= k <= _BLOCK:
        raise ValueError(f"k must be between 1 and {_BLOCK}")
    block = f"(rank - 1) div {_BLOCK}"
    bit = f"int((rank - 1) % {_BLOCK})"
    current_and_next_block = explode_rows_sql(
        {"block": block, "bits": f"shiftleft(1L, {bit})"},
        {"block": f"{block} + 1", "bits": "0L"},
    )
    keys = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    bitmasks = used_ranks.selectExpr(*keys, current_and_next_block)
    non_full_blocks = (
        bitmasks.unionByName(groups.selectExpr(*keys, "0L AS block", "0L AS bits"))
        .groupBy(*keys, "block")
        .agg(bit_or("bits").alias("bits"))
        .filter(f"bit_count(bits) < {_BLOCK}")
    )
    if num_partitions is not None:
        non_full_blocks = non_full_blocks.repartition(num_partitions, keys[0])
    preceding_window = (
        Window.partitionBy(keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_unused = coalesce(
        F.sum(_BLOCK - bit_count("bits")).over(preceding_window), lit(0)
    )
    # A block's first k unset bits are within its lowest k + bit_count(bits) positions.
    lowest_bits = (
        f"explode(sequence(0, least({k} + bit_count(bits), {_BLOCK}) - 1)) AS bit"
    )
    place = (
        "int(free_earlier + bit + 1 - bit_count(bits & ~shiftleft(-1L, bit))) AS place"
    )
    return (
        top_k(non_full_blocks, keys, ["block"], k)
        .withColumn("free_earlier", preceding_unused)
        .filter(f"free_earlier < {k}")
        .selectExpr(*keys, "block", "bits", "free_earlier", lowest_bits)
        .filter("bit_get(bits, bit) = 0")
        .selectExpr(*keys, f"block * {_BLOCK} + bit + 1 AS rank", place)
        .filter(f"place <= {k}")
    )


def stratified_sample(
    df: DataFrame, by: str, sample_hash: Column, tie_break: Order, one_in: int
) -> DataFrame:
    """Sample the ceil(n / ``one_in``) rows with the lowest ``sample_hash`` from each group of n.

    ``sample_hash`` must be a uniform 64-bit hash. Rows are bucketed by its top bits, and the bucket
    counts determine which buckets fill each group's quota, so only those buckets are sorted.

    Adds the group size n as ``group_rows``.
    """
    bucketed = df.withColumns(
        {
            "_draw": sample_hash,
            "_bucket": shiftright(sample_hash, 64 - _SAMPLE_BUCKET_BITS),
        }
    )
    group_window = Window.partitionBy(by)
    bucket_quotas = (
        bucketed.groupBy(by, "_bucket")
        .count()
        .withColumns(
            {
                "group_rows": F.sum("count").over(group_window),
                "_earlier": F.sum("count").over(group_window.orderBy("_bucket"))
                - col("count"),
            }
        )
        .selectExpr(
            by,
            "_bucket",
            "group_rows",
            f"(group_rows + {one_in - 1}) div {one_in} - _earlier AS _room",
        )
        .filter("_room > 0")
    )
    bucket_window = Window.partitionBy(by, "_bucket").orderBy("_draw", *tie_break)
    return (
        skew_join(bucketed, bucket_quotas, [by, "_bucket"])
        .withColumn("_place", row_number().over(bucket_window))
        .filter("_place <= _room")
        .select(*df.columns, "group_rows")
    )
