from random import Random

import numpy as np
import pytest

from shelfworks.llm import blocks, jaccard_join
from shelfworks.llm.jaccard_join import JaccardJoin
from shelfworks.llm.segment_index import allocate_probes
from tests.comparison import assert_rows_equal, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import links, find_component_ids, shingles


def generate_near_duplicates(seed):
    """Generate near-duplicate clusters by editing earlier texts; some texts share a footer."""
    rng = Random(seed)
    footer = generate_text(rng, 25)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for n_words in (8, 12, 20, 35, 36, 64, 70, 130, 260):
        cluster = [generate_text(rng, n_words)]
        for _ in range(25):
            cluster.append(
                apply_random_edits(
                    rng, rng.choice(cluster), rng.randint(0, 1 + n_words // 20)
                )
            )
        texts += [
            f"{text} {footer}" if rng.random() < 0.3 else text for text in cluster
        ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def expected_groups(docs, width=5, threshold=0.75):
    component_ids = find_component_ids(dict(docs), links(docs, width, threshold))
    return [
        (doc_id, len(shingles(text, width)), component_ids[doc_id])
        for doc_id, text in docs
    ]


@pytest.mark.parametrize("width, threshold", [(5, 0.75), (1, 0.9), (2, 0.4)])
def test_pairs_and_groups_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    docs = generate_near_duplicates(width)
    join = JaccardJoin(
        with_conflicting_columns(documents(spark, docs)), width, threshold
    )
    assert_rows_equal(
        join.groups().drop("class_id"), expected_groups(docs, width, threshold)
    )

    class_by_doc = dict(rows(join.members().select("doc_id", "class_id")))
    cross_class_pairs = {
        (*sorted((class_by_doc[a], class_by_doc[b])), jaccard)
        for (a, b), jaccard in links(docs, width, threshold).items()
        if class_by_doc[a] != class_by_doc[b]
    }
    assert len(cross_class_pairs) > 100
    assert_rows_equal(join.pairs(), cross_class_pairs)


def test_groups_do_not_depend_on_initial_candidate_checks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_FIRST_TRIES", 0)
    docs = generate_near_duplicates(9)
    groups = JaccardJoin(documents(spark, docs)).groups()
    assert_rows_equal(groups.drop("class_id"), expected_groups(docs))


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    long_text = generate_text(Random(1), 80_000)
    expected = [
        (1, "a b c d e f g", 1),
        (2, "A  b\tc d e f g h", 1),
        (2, "A  b\tc d e f g h", 1),
        (3, "k l m n o p", 3),
        (4, "k l m n o p q", 4),
        (5, "two words", 5),
        (6, "TWO words\n", 5),
        (7, long_text, 7),
        (8, long_text[: len(long_text) * 4 // 5], 7),
        (9, None, 9),
        (10, "", 10),
        (None, "two words", None),
    ]
    groups = JaccardJoin(documents(spark, [row[:2] for row in expected])).groups()
    assert_rows_equal(
        groups.select("doc_id", "component_id"), [row[::2] for row in expected]
    )


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    rng = Random(2)
    n_comparisons = spark.sparkContext.accumulator(0)
    original = generate_text(rng, 150)
    docs = [
        (n, apply_random_edits(rng, original, rng.randint(0, 3))) for n in range(3000)
    ]
    verify = jaccard_join._links

    def count_and_verify(threshold, probe, candidates):
        n_comparisons.add(len(candidates))
        return verify(threshold, probe, candidates)

    monkeypatch.setattr(jaccard_join, "_links", count_and_verify)
    groups = JaccardJoin(documents(spark, docs)).groups()
    assert_rows_equal(groups.groupBy("component_id").count(), [(0, len(docs))])
    assert 0 < n_comparisons.value < 5 * len(docs)


def test_allocate_probes_prefers_shortest_posting_lists():
    first_costs = np.array([9, 0, 5, 1, 3, 3])
    second_costs = np.array([0, 2, 0, 7, 0, 9])
    probes = allocate_probes(
        first_costs,
        second_costs,
        n_segments=np.array([4, 2]),
        n_probes=np.array([3, 1]),
    )
    assert probes.tolist() == [0, 2, 0, 1, 1, 0]


def test_empty_input_returns_no_groups(spark):
    assert JaccardJoin(documents(spark, [])).groups().collect() == []
