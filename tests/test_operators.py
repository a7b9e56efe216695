"""Test the DataFrame operators against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import (
    combinations_with_replacement,
    count,
    islice,
    pairwise,
    permutations,
)
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from shelfworks.operators import partners as partners_module
from shelfworks.operators.components import group_linked_nodes
from shelfworks.operators.joins import skew_join
from shelfworks.operators.overlap import count_overlaps
from shelfworks.operators.partners import CooccurrenceIndex
from shelfworks.operators.ranking import (
    find_lowest_unused_ranks,
    stratified_sample,
    with_running_aggregates,
    top_k,
)
from shelfworks.sources.scratch import materialize
from tests.builders import make_df
from tests.comparison import assert_rows_equal, get_executed_plan, rows


@pytest.fixture
def many_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_skewed_partition_unlike_plain_join(spark, settings, how):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    fact_df = spark.range(90_000, numPartitions=8)
    fact_df = fact_df.selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "xxhash64(id) AS value"
    )
    dim_df = spark.range(1800).groupBy(expr("id % 900").alias("key")).count()
    skew_join_df, plain_join_df = (
        joined_df.groupBy("key").agg(*map(F.max, joined_df.columns[1:]))
        for joined_df in (
            skew_join(fact_df, dim_df, "key", how),
            fact_df.join(dim_df, "key", how),
        )
    )
    assert_rows_equal(skew_join_df, rows(plain_join_df))
    assert "skew=true" in get_executed_plan(skew_join_df)
    assert "skew=true" not in get_executed_plan(plain_join_df)


def test_skew_join_does_not_match_null_keys(spark):
    keys_df = make_df(spark, "key int", [(1,), (None,)])
    assert_rows_equal(skew_join(keys_df, keys_df, "key"), [(1,)])


def test_skew_join_allows_mixed_integer_widths_and_rejects_other_type_mismatches(spark):
    int_df = make_df(spark, "key int", [(1,), (2,)])
    assert_rows_equal(
        skew_join(int_df, make_df(spark, "key bigint", [(2,), (3,)]), "key"), [(2,)]
    )
    with pytest.raises(TypeError, match="int in one table, string in the other"):
        skew_join(int_df, make_df(spark, "key string", [("2",)]), "key")


def test_top_k_limits_each_partition_before_shuffle(spark):
    top_df = top_k(
        spark.range(1000).withColumn("team", col("id") % 2), "team", [desc("id")], 2
    )
    assert_rows_equal(top_df, [(998, 0, 1), (996, 0, 2), (999, 1, 1), (997, 1, 2)])
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_running_aggregates_span_range_partitions(spark, many_partitions):
    rng = Random(1)
    teams = ["hot", "hot", "hot", "a", "z", None]
    data = [(rng.choice(teams), i, rng.choice([None, i % 7 - 3])) for i in range(600)]
    expected, seen = [], defaultdict(list)
    for team, i, value in reversed(data):
        prefix = seen[team] = seen[team] + ([] if value is None else [value])
        aggregates = (sum(prefix), min(prefix), max(prefix)) if prefix else (None,) * 3
        expected.append((team, i, value, *aggregates))

    measures = {
        "total": (F.sum, "value"),
        "low": (F.min, "value"),
        "high": (F.max, "value"),
    }
    df = make_df(spark, "team string, at int, value int", data)
    assert_rows_equal(
        with_running_aggregates(df, [desc("at")], ["team"], **measures), expected
    )


def test_lowest_unused_ranks_skip_full_blocks_and_cross_block_boundaries(spark):
    used_ranks = {
        1: set(),
        2: set(range(1, 65)),
        3: set(range(1, 1000)) - {64, 65, 700},
        4: set(range(1, 62)),
        5: {2, 5000},
    }
    pairs = [(owner, rank) for owner, ranks in used_ranks.items() for rank in ranks]
    owners_df = make_df(spark, "owner int", [(owner,) for owner in used_ranks])
    assert_rows_equal(
        find_lowest_unused_ranks(
            owners_df, make_df(spark, "owner int, rank bigint", pairs * 2), "owner", 5
        ),
        [
            (owner, rank, position)
            for owner, ranks in used_ranks.items()
            for position, rank in enumerate(
                islice((r for r in count(1) if r not in ranks), 5), 1
            )
        ],
    )


def test_stratified_sample_selects_lowest_hashes_per_stratum(spark):
    df = spark.range(30_021).selectExpr(
        "id", "if(id < 21, 1, 2) AS team", "xxhash64(id) AS draw"
    )
    expected = []
    for team, size, quota in ((1, 21, 2), (2, 30_000, 1500)):
        lowest = rows(df.filter(col("team") == team).orderBy("draw").limit(quota))
        expected += [(*row, size) for row in lowest]
    assert_rows_equal(stratified_sample(df, "team", col("draw"), ["id"], 20), expected)


@pytest.mark.parametrize("partitions", ["1", "8", "50"])
def test_connected_components_span_chains_and_hubs(
    spark, settings, many_partitions, partitions
):
    settings({"spark.sql.shuffle.partitions": partitions})
    chain = list(range(200))
    Random(2).shuffle(chain)
    links = [
        (node, f"link {i}") for i, pair in enumerate(pairwise(chain)) for node in pair
    ]
    links += [(node, "hub") for node in range(200, 300)]
    links += [(300, "alone"), (301, None), (302, None)]
    links = make_df(spark, "node bigint, via string", links)
    components_df = group_linked_nodes(
        spark.range(304).toDF("node"), links, "node", "via"
    )
    expected = [(node, 0, 200) for node in range(200)]
    expected += [(node, 200, 100) for node in range(200, 300)]
    assert_rows_equal(
        components_df, expected + [(node, node, 1) for node in range(300, 304)]
    )


def generate_random_groups(seed):
    rng = Random(seed)
    sizes = [70, 50, 50, 30, *(rng.randint(1, 6) for _ in range(60))]
    return {group: rng.sample(range(90), size) for group, size in enumerate(sizes)}


@pytest.mark.parametrize("seed", [3, 5, 6])
def test_cooccurrence_matches_brute_force_pair_counts(spark, seed):
    groups = generate_random_groups(seed)
    pair_counts = defaultdict(Counter)
    for items in groups.values():
        for item, other in permutations(items, 2):
            pair_counts[item][other] += 1
    expected = []
    for item, others in pair_counts.items():
        top = sorted(others.items(), key=lambda entry: (-entry[1], entry[0]))[:3]
        expected += [
            (item, *entry, rank) for rank, entry in enumerate(top, 1) if entry[1] >= 2
        ]

    members = [(item, group) for group, items in groups.items() for item in items]
    index = CooccurrenceIndex(make_df(spark, "i int, g int", members), "i", "g")
    assert_rows_equal(
        index.counts(), [(item, len(others)) for item, others in pair_counts.items()]
    )
    assert_rows_equal(index.closest(3), expected)


def test_cooccurrence_avoids_pair_explosion_for_large_groups(spark):
    size = 100_000
    members_df = spark.range(size).selectExpr("id AS i", "explode(array(1, 2)) AS g")
    index = CooccurrenceIndex(members_df, "i", "g")
    assert_rows_equal(index.counts().groupBy("partners").count(), [(size - 1, size)])
    assert_rows_equal(
        index.closest(1).groupBy("other").count(), [(0, size - 1), (1, 1)]
    )


def test_cooccurrence_scales_linearly_with_large_and_many_medium_groups(
    spark, monkeypatch
):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts[-1] += materialized_df.count()
        return materialized_df

    monkeypatch.setattr(partners_module, "materialize", materialize_and_count)
    for num_items in (5000, 10_000):
        rng = Random(num_items)
        groups = [rng.sample(range(num_items), 200) for _ in range(num_items // 100)]
        groups += [range(num_items)] * 2
        members = [
            (item, group) for group, items in enumerate(groups) for item in items
        ]
        row_counts.append(0)
        CooccurrenceIndex(make_df(spark, "i int, g int", members), "i", "g").closest(5)
    assert row_counts[1] < 2.3 * row_counts[0]
    assert row_counts[1] < 110 * len(members)


@pytest.mark.parametrize("owners_per_tile", [25, 1000])
def test_overlap_counts_match_brute_force(
    spark, settings, many_partitions, owners_per_tile
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    groups = generate_random_groups(4)
    pair_counts = Counter(
        pair
        for owners in groups.values()
        for pair in combinations_with_replacement(sorted(owners), 2)
    )
    owner_items = [(owner, item) for item, owners in groups.items() for owner in owners]
    owner_items = make_df(spark, "owner bigint, item int", owner_items * 2)
    assert_rows_equal(
        count_overlaps(owner_items, "owner", "item", 90, owners_per_tile),
        [(*pair, overlap) for pair, overlap in pair_counts.items()],
    )
