"""Mix sources to target weights using Pfair scheduling (Baruah et al., 1996).

The mixture is a sequence of slots, each holding one block of documents. Block j (zero-based) of a
source with weight w is released at slot floor(j / w) and has deadline ceil((j + 1) / w). Each slot
is assigned to the released block with the earliest deadline. This keeps every source less than one
block away from its target share after any number of slots.

Weights are integers, so the schedule is periodic with a period equal to their sum. At most one
period is computed, and each document's slot is derived from its rank within its source. Only
built-in SQL functions are used. The weights and schedule are joined as tables, so any number of
sources is supported; if those tables are small enough to broadcast, documents are shuffled once.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from math import gcd, lcm

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, expr, row_number, shiftright

from shelfworks.llm.columns import PassthroughColumns
from shelfworks.operators.ranking import with_row_number, with_running_aggregates
from shelfworks.sources.scratch import materialize

# Maximum common denominator for weights given as a mapping. DataFrame weights have no limit.
MAX_PERIOD = 10_000

# Weight per source. The key None covers all unlisted sources, including null.
Weights = Mapping[str | None, float]

# Epochs are generated in batches of this size (the ``lap`` column), which are spread across tasks.
_EPOCHS_PER_BATCH = 32

# Minimum integer weight of the smallest source, which caps the relative rounding error at 1/64.
_MIN_PARTITIONS = 32

# A single task assigns slots to at most 2 ** _TASK_BITS blocks.
_TASK_BITS = 16

# A *stream* is one named source, or all unlisted sources under the empty key, which sorts first.
_STREAM_KEY_SQL = "coalesce(concat('=', string(source)), '') AS stream"

_OUTPUT_COLUMNS = ("target_weight", "epoch", "release", "deadline", "slot", "position")


def compute_temperature_weights(
    docs_df: DataFrame, exponent: float = 0.7, parts: int = 1000
) -> DataFrame:
    """Return an integer ``weight`` per ``source``, proportional to ``row_count ** exponent``.

    An exponent below 1 downweights dominant sources. Null sources are grouped together. The weights
    sum to approximately ``parts``, or more if needed to keep the relative rounding error of the
    smallest weight within 1/64.
    """
    if not 0 <= exponent <= 1:
        raise ValueError("the exponent lies between 0 and 1")
    counts_df = materialize(
        docs_df.groupBy(col("source").cast("string").alias("source")).count()
    )
    raw_weight = F.pow("count", exponent)
    total, min_weight = counts_df.agg(
        F.sum(raw_weight.cast("decimal(28,6)")), F.min(raw_weight)
    ).first()
    scale = max(parts / float(total), _MIN_PARTITIONS / min_weight) if total else 1
    return counts_df.select(
        "source", bround(raw_weight * scale).cast("bigint").alias("weight")
    )


def mix_sources(
    docs_df: DataFrame,
    weights: Weights | DataFrame,
    block_size: int = 4,
    length: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Interleave documents so that each ``source`` keeps its target share throughout the mixture.

    ``weights`` is a mapping or a DataFrame with an integer ``weight`` per ``source``. A null source
    in the DataFrame is equivalent to the key None in a mapping.

    Each source's documents are shuffled using ``seed`` and taken ``block_size`` at a time. An
    exhausted source starts a new epoch. The mixture ends once every document has appeared at least
    once, or after ``length`` documents if specified.

    Returns one row per position in the mixture, unsorted: the input columns, ``target_weight``,
    ``epoch`` (the number of earlier occurrences of the document), its block's ``release``,
    ``deadline`` and ``slot``, and a contiguous zero-based ``position``.

    Sources with a zero or missing weight are excluded. The weight of an empty source is
    redistributed among the others. Deadline ties are broken by source name, and rows with the same
    ID are ordered by text hash. Duplicate rows and rows with a null ``doc_id`` are treated as
    ordinary documents. Texts pass through unchanged even if null, empty or long, and empty input
    yields empty output. Input columns that share a name with an output column are overwritten.
    """
    if block_size < 1:
        raise ValueError("a block holds at least one document")
    spark = docs_df.sparkSession
    quotas_df = _compute_quotas(spark, weights)
    passthrough = PassthroughColumns(docs_df, _OUTPUT_COLUMNS)

    # Bucket by hash range so that every source, however large, is spread across all tasks.
    bucket_bits = (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length()

    def with_shuffle_keys(
        df: DataFrame, text_hash_sql: str = "xxhash64(text)"
    ) -> DataFrame:
        shuffle_key_sql = f"xxhash64({seed}, coalesce(doc_id, {text_hash_sql}))"
        return df.selectExpr(
            passthrough.packed,
            _STREAM_KEY_SQL,
            f"array({shuffle_key_sql}, {text_hash_sql}) AS draw",
            f"shiftright({shuffle_key_sql}, {64 - bucket_bits}) AS bucket",
        )

    # Rows with an ID are bucketed by ID alone, so counting them avoids reading the text column.
    bucketed_df = with_shuffle_keys(
        docs_df.filter("doc_id IS NOT NULL"), text_hash_sql="0L"
    ).union(with_shuffle_keys(docs_df.filter("doc_id IS NULL")))
    bucket_counts_df = materialize(
        _join_stream_stats(bucketed_df, quotas_df).groupBy("stream", "bucket").count()
    )
    sizes_df = bucket_counts_df.groupBy("stream").agg(F.sum("count").alias("size"))
    stats_df = materialize(quotas_df.join(sizes_df, "stream"))
    streams_df = stats_df.filter("quota > 0")
    period = streams_df.agg(F.sum("quota")).first()[0] or 1

    if length is None:
        last_deadline_sql = _ceil_mul_div_sql(
            f"(size - 1) div {block_size} + 1", period, "quota"
        )
        num_slots = streams_df.agg(F.max(expr(last_deadline_sql))).first()[0] or 0
    else:
        num_slots = -(-length // block_size)
    schedule_df = materialize(
        _build_schedule(streams_df, period, max(min(num_slots, period), 1))
    )

    def with_positions(df: DataFrame) -> DataFrame:
        """Add schedule times and ``position`` from ``turn``, the zero-based index in the stream."""
        period_start_sql = f"turn div {block_size} div quota * {period}"
        time_cols = {
            name: expr(f"{period_start_sql} + {name}")
            for name in ("release", "deadline", "slot")
        }
        return (
            df.selectExpr("*", f"try_mod(turn div {block_size}, quota) AS nth")
            .join(schedule_df, ["stream", "nth"])
            .withColumns(time_cols)
            .selectExpr("*", f"slot * {block_size} + turn % {block_size} AS position")
        )

    if length is None:
        last_positions_df = with_positions(
            streams_df.selectExpr("*", "size - 1 AS turn")
        )
        length = last_positions_df.agg(F.max("position") + 1).first()[0] or 0
    total_blocks_sql = _ceil_mul_div_sql("quota", -(-length // block_size), period)
    total_rows_sql = f"{total_blocks_sql} * {block_size}"
    batch_rows_sql = f"(size * {_EPOCHS_PER_BATCH})"

    def explode_epoch_batches(df: DataFrame) -> DataFrame:
        batches_sql = (
            f"explode(sequence(0, ({total_rows_sql} - 1) div {batch_rows_sql})) AS lap"
        )
        return df.filter("quota > 0").selectExpr("*", batches_sql)

    keyed_df = _join_stream_stats(with_shuffle_keys(docs_df), stats_df)
    occurrences_df = (
        _rank_within_stream(
            explode_epoch_batches(keyed_df),
            explode_epoch_batches(
                _compute_bucket_offsets(bucket_counts_df).join(streams_df, "stream")
            ),
        )
        .selectExpr(
            "*",
            f"lap * {batch_rows_sql} + rank AS first_turn",
            f"least((lap + 1) * {batch_rows_sql}, {total_rows_sql}) - 1 AS last_turn",
        )
        .filter("first_turn <= last_turn")
        .selectExpr("*", "explode(sequence(first_turn, last_turn, size)) AS turn")
        .selectExpr("*", f"quota / {period} AS target_weight", "turn div size AS epoch")
    )
    return passthrough.with_results(
        with_positions(occurrences_df).filter(f"position < {length}")
    )


def _ceil_mul_div_sql(value: str, multiplier: str | int, divisor: str | int) -> str:
    """Build SQL for ``ceil(value * multiplier / divisor)``. The product may exceed 64 bits."""
    return (
        f"((CAST({value} AS decimal(19)) * {multiplier} + {divisor} - 1) div {divisor})"
    )


def _compute_quotas(spark: SparkSession, weights: Weights | DataFrame) -> DataFrame:
    """Return the ``quota`` (number of blocks per period) for each ``stream``."""
    if isinstance(weights, Mapping):
        integer_weights = list(_to_integer_weights(weights).items())
        weights = spark.createDataFrame(integer_weights, "source string, weight bigint")
    quota_sql = """if(weight >= 0 AND weight = bigint(weight), bigint(weight),
        raise_error('the weights in a table are whole numbers from 0 up')) AS quota"""
    grouped_quotas = weights.selectExpr(_STREAM_KEY_SQL, quota_sql).groupBy("stream")
    return materialize(grouped_quotas.agg(F.sum("quota").alias("quota")))


def _join_stream_stats(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Join stream statistics onto each row. Unlisted streams fall back to the default stream."""
    default_row = stats_df.filter("stream = ''").first()
    defaults = default_row.asDict() if default_row else {"stream": "", "quota": 0}
    df = df.withColumnRenamed("stream", "own")
    return df.join(stats_df, expr("own = stream"), "left").drop("own").fillna(defaults)


def _to_integer_weights(weights: Mapping) -> dict:
    """Scale the weights to the smallest integers with the same proportions."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights cannot be negative")
    rational_weights = {
        name: Fraction(weight).limit_denominator() for name, weight in weights.items()
    }
    scale = lcm(*(weight.denominator for weight in rational_weights.values()))
    divisor = gcd(*(int(weight * scale) for weight in rational_weights.values())) or 1
    integer_weights = {
        name: int(weight * scale) // divisor
        for name, weight in rational_weights.items()
    }
    if sum(integer_weights.values()) > MAX_PERIOD:
        raise ValueError(
            f"round the weights to multiples of 1/{MAX_PERIOD} of their sum"
        )
    return integer_weights


def _compute_bucket_offsets(bucket_counts_df: DataFrame) -> DataFrame:
    """Return each bucket's offset (``earlier``): the stream's row count in preceding buckets."""
    running_total = F.sum("count").over(Window.partitionBy("stream").orderBy("bucket"))
    return bucket_counts_df.select(
        "stream", "bucket", (running_total - col("count")).alias("earlier")
    )


def _rank_within_stream(keyed_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Add each row's ``rank`` in its stream: the bucket offset plus its index in the bucket."""
    keys = ["stream", "bucket", "lap"]
    # Broadcasting keyed_df would put all of a stream's epoch batches in a single offsets_df task.
    return (
        keyed_df.withColumn(
            "place", row_number().over(Window.partitionBy(keys).orderBy("draw"))
        )
        .join(offsets_df.select(*keys, "earlier").hint("shuffle_hash"), keys)
        .selectExpr(
            "carried", "stream", "size", "quota", "lap", "earlier + place - 1 AS rank"
        )
    )


def _build_schedule(streams_df: DataFrame, period: int, num_slots: int) -> DataFrame:
    """Compute the ``release``, ``deadline`` and ``slot`` of the ``nth`` block of each stream.

    Includes the blocks released in the first ``num_slots`` slots and is valid only for those slots.
    """
    block_index_sql = f"explode(sequence(0, {_ceil_mul_div_sql('quota', num_slots, period)} - 1)) AS nth"
    blocks_df = streams_df.selectExpr("*", block_index_sql).selectExpr(
        "stream",
        "nth",
        f"CAST(nth AS decimal(19)) * {period} div quota AS release",
        f"{_ceil_mul_div_sql('nth + 1', period, 'quota')} AS deadline",
    )
    blocks_df = with_row_number(blocks_df, ["deadline", "stream"], "rank")
    blocks_df = materialize(blocks_df.withColumn("rank", col("rank") - 1))
    return blocks_df.join(_assign_slots_by_rank(blocks_df), "rank").drop("rank")


def _assign_slots_by_rank(blocks_df: DataFrame) -> DataFrame:
    """Assign each ``slot`` the lowest ``rank`` that has been released but not yet scheduled.

    A block is never delayed by a higher rank. The lower half of the ranks therefore fills every
    slot except those where the running surplus of slots over its releases reaches a new maximum,
    which go to the upper half. Bisecting each half recursively determines every slot's rank bit by
    bit from running totals, avoiding a sequential scan of the whole schedule.
    """
    num_blocks = blocks_df.count()
    slots_df = blocks_df.sparkSession.range(num_blocks).selectExpr("id", "true", "0L")
    events_df = blocks_df.selectExpr(
        "release AS time", "false AS is_slot", "rank"
    ).union(slots_df)
    order_cols = ["time", "is_slot", "rank"]
    rank_bits = max(num_blocks - 1, 0).bit_length()

    def surplus_delta(bit: int) -> Column:
        return expr(f"if(is_slot, 1, getbit(rank, {bit}) - 1)")

    def with_rank_bit(df: DataFrame, bit: int) -> DataFrame:
        rank = expr(f"rank + if(spare > most, {1 << bit}, 0)")
        return df.withColumn("rank", rank).drop("spare", "most")

    for bit in reversed(range(_TASK_BITS, rank_bits)):
        events_df = events_df.withColumn("part", shiftright("rank", bit + 1))
        events_df = with_running_aggregates(
            events_df, order_cols, ["part"], spare=(F.sum, surplus_delta(bit))
        )
        events_df = with_running_aggregates(
            events_df,
            order_cols,
            ["part"],
            most=(F.max, col("spare") - surplus_delta(bit)),
        )
        events_df = with_rank_bit(events_df, bit)

    # Rank ranges are now bounded in size, so the remaining bits are resolved within each partition.
    events_df = events_df.withColumn(
        "task", shiftright("rank", _TASK_BITS)
    ).repartition("task")
    running_window = Window.partitionBy("task", "part").orderBy(*order_cols)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    for bit in reversed(range(min(rank_bits, _TASK_BITS))):
        events_df = events_df.withColumn("part", shiftright("rank", bit + 1))
        events_df = events_df.withColumn(
            "spare", F.sum(surplus_delta(bit)).over(running_window)
        )
        events_df = events_df.withColumn(
            "most", F.max(col("spare") - surplus_delta(bit)).over(running_window)
        )
        events_df = with_rank_bit(events_df, bit)
    return events_df.filter("is_slot").selectExpr("time AS slot", "rank")
