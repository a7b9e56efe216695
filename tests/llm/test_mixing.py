from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

from shelfworks.llm import mixing
from shelfworks.llm.mixing import mix_sources, compute_temperature_weights
from tests.builders import make_df
from tests.comparison import assert_rows_equal, get_executed_plan, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

DOCS_SCHEMA = "doc_id bigint, source string, text string"


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_df(
        spark, DOCS_SCHEMA, [(n, source, "text") for n, source in enumerate(sources)]
    )


def earliest_deadline_first(shares, num_slots):
    counts = dict.fromkeys(shares, 0)
    for slot in range(num_slots):
        released = (
            name for name in shares if floor(counts[name] / shares[name]) <= slot
        )
        next_source = min(
            released, key=lambda name: (ceil((counts[name] + 1) / shares[name]), name)
        )
        counts[next_source] += 1
        yield next_source


@pytest.mark.parametrize(
    "weights, block_size",
    [
        ({"a": 0.5, "b": 0.3, "c": 0.2}, 3),
        ({"a": 20, **dict.fromkeys("bcdefg", 1), "h": 3}, 1),
    ],
)
def test_each_source_stays_within_one_block_of_target_share(spark, weights, block_size):
    docs_df = make_corpus(spark, {name: 300 if name == "a" else 11 for name in weights})
    mixed = mix_sources(docs_df, weights, block_size)
    assert not any(
        marker in get_executed_plan(mixed)
        for marker in ("Python", "MapIn", "SinglePartition")
    )
    mixed = mixed.orderBy("position").collect()
    assert [row.position for row in mixed] == list(range(len(mixed)))
    assert all(row.release <= row.slot < row.deadline for row in mixed)

    total = sum(weights.values())
    shares = {
        name: Fraction(weights[name] / total).limit_denominator() for name in weights
    }
    schedule = list(earliest_deadline_first(shares, mixed[-1].slot + 1))
    assert [row.source for row in mixed] == [
        schedule[row.position // block_size] for row in mixed
    ]
    counts = Counter()
    for num_slots, source in enumerate(schedule, 1):
        counts[source] += 1
        assert all(
            abs(counts[name] - share * num_slots) < 1 for name, share in shares.items()
        )

    assert sorted(row.doc_id for row in mixed if row.epoch == 0) == list(
        range(docs_df.count())
    )
    assert (
        len({(row.doc_id, row.epoch) for row in mixed}) == len(mixed)
        and mixed[-1].epoch == 0
    )


def test_order_depends_on_seed_not_partitioning(spark, settings):
    docs_df = make_corpus(spark, {"a": 90, "b": 30})
    weights = {"a": 1, "b": 1}
    baseline = rows(mix_sources(docs_df, weights).orderBy("position"))
    settings({"spark.sql.shuffle.partitions": "37"})
    assert_rows_equal(
        mix_sources(docs_df.repartition(5), weights, length=50), baseline[:50]
    )
    assert rows(mix_sources(docs_df, weights, seed=1).orderBy("position")) != baseline


def test_handles_unlisted_missing_and_zero_weight_sources(spark):
    docs_df = make_corpus(spark, {"it's": 6, "unwanted": 9, "other": 2, None: 1})
    weights = {"it's": 2, "absent": 5, "unwanted": 0}
    shares_df = (
        mix_sources(docs_df, weights | {None: 1}, 1)
        .groupBy("source", "target_weight")
        .count()
    )
    assert_rows_equal(
        shares_df, [("it's", 2 / 3, 6), ("other", 1 / 3, 2), (None, 1 / 3, 1)]
    )
    assert_rows_equal(
        mix_sources(docs_df, weights).groupBy("source").count(), [("it's", 6)]
    )
    with pytest.raises(ValueError, match="round the weights"):
        mix_sources(docs_df, {"a": 100_003, "b": 1})


def test_temperature_weights_do_not_round_small_sources_to_zero(spark):
    docs_df = make_corpus(spark, {"big": 100, "mid": 36, "x": 1, "y": 1, None: 4})
    weights = dict(rows(compute_temperature_weights(docs_df, exponent=0.5, parts=10)))
    assert weights == {"big": 320, "mid": 192, "x": 32, "y": 32, None: 64}


def test_many_small_sources_keep_target_share_under_skew(spark):
    sizes = {"hot": 1200, **{f"small {n}": 1 + n % 3 for n in range(1200)}}
    docs_df = make_corpus(spark, sizes)
    mixed = (
        mix_sources(docs_df, compute_temperature_weights(docs_df), block_size=1)
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in mixed] == list(range(len(mixed)))
    assert sorted(row.doc_id for row in mixed if row.epoch == 0) == list(range(3600))

    total = sum(size**0.7 for size in sizes.values())
    counts = Counter()
    for row in mixed:
        assert row.target_weight == pytest.approx(
            sizes[row.source] ** 0.7 / total, rel=0.002
        )
        assert row.release <= row.slot < row.deadline
        assert row.target_weight * row.slot - counts[row.source] < 1
        counts[row.source] += 1
        assert counts[row.source] - row.target_weight * (row.slot + 1) < 1
    assert all(
        abs(counts[row.source] - row.target_weight * len(mixed)) < 1 for row in mixed
    )


def test_distributed_schedule_matches_earliest_deadline_first(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(mixing, "_TASK_BITS", 7)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    weights = {f"s{n:02}": 10**15 + int(1.4**n) * 10**14 + n for n in range(25)}
    weights_df = make_df(spark, "source string, weight bigint", list(weights.items()))
    mixed_df = mix_sources(
        make_corpus(spark, dict.fromkeys(weights, 3)), weights_df, 1, length=450
    )
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    assert_rows_equal(
        mixed_df.select("slot", "source"),
        enumerate(earliest_deadline_first(shares, 450)),
    )


def test_preserves_edge_case_rows_and_handles_empty_input(spark):
    edge_cases = [
        (doc_id, None, text)
        for doc_id in (1, 1, None)
        for text in (*EDGE_CASE_TEXTS, "y" * 10**6)
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, edge_cases))
    mixed_df = mix_sources(docs_df, compute_temperature_weights(docs_df))
    assert_rows_equal(
        mixed_df.select("doc_id", "source", "text", "rank"),
        [(*row, "mine") for row in edge_cases],
    )
    assert dict(mixed_df.dtypes)["slot"] == "bigint"
    empty_df = make_corpus(spark, {})
    assert mix_sources(empty_df, compute_temperature_weights(empty_df)).collect() == []


@pytest.mark.parametrize("strays, exponent", [(1, 0.9), (100_000, 0.7)])
def test_single_document_sources_get_proportional_temperature_weights(
    spark, strays, exponent
):
    source_expr = "CASE WHEN id < 400000 THEN 'big' WHEN id < 500000 THEN 'small' ELSE string(id) END"
    docs_df = spark.range(500_000 + strays).selectExpr(f"{source_expr} AS source")
    weights = dict(rows(compute_temperature_weights(docs_df, exponent)))
    sizes = {"big": 400_000, "small": 100_000} | {
        str(500_000 + n): 1 for n in range(strays)
    }
    assert weights.keys() == sizes.keys()
    scale_factors = [weights[name] / size**exponent for name, size in sizes.items()]
    assert max(scale_factors) < 1.001 * min(scale_factors)


def test_oversampled_source_is_spread_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    source_expr = "if(id = 0, 'tiny', 'large') AS source"
    docs_df = spark.range(4001).selectExpr("id AS doc_id", "'' AS text", source_expr)
    mixed_df = mix_sources(docs_df, {"tiny": 1, "large": 1}, length=8000)
    actual = rows(
        mixed_df.selectExpr("position", "doc_id", "epoch", "spark_partition_id()")
    )
    assert sorted(position for position, *_ in actual) == list(range(8000))
    oversampled = [
        (epoch, partition_id)
        for _, doc_id, epoch, partition_id in sorted(actual)
        if doc_id == 0
    ]
    assert [epoch for epoch, _ in oversampled] == list(range(4000))
    assert max(Counter(partition_id for _, partition_id in oversampled).values()) < 1000


def test_positions_for_duplicate_ids_are_independent_of_input_order(spark):
    input_rows = [(doc_id, "a", f"text {n}") for doc_id in (1, None) for n in range(8)]
    forward, backward = (
        rows(
            mix_sources(make_df(spark, DOCS_SCHEMA, ordered_rows), {"a": 1}).orderBy(
                "position"
            )
        )
        for ordered_rows in (input_rows, input_rows[::-1])
    )
    assert forward == backward and len(forward) == len(input_rows)
