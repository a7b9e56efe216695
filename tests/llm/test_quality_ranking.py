from random import Random

import numpy as np
import pytest

from shelfworks.llm.quality_ranking import (
    FEATURES,
    QualityRanker,
    fit_ranker,
    preferences_from_labels,
    score_quality,
    find_rejection_quantile,
    extract_text_features,
)
from tests.builders import make_df
from tests.comparison import assert_rows_equal, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"
PAIRS_SCHEMA = "winner_id bigint, loser_id bigint"
LENGTH_RANKER = QualityRanker(tuple(100.0 * (name == "length") for name in FEATURES))


def test_weights_are_recovered_from_noisy_preferences(spark):
    rng = np.random.default_rng(1)
    features = rng.random((300, len(FEATURES)))
    true_weights = rng.normal(0, 2, len(FEATURES))
    a, b = rng.integers(0, 300, (2, 20_000))
    a_wins = rng.random(len(a)) < 1 / (
        1 + np.exp(-(features[a] - features[b]) @ true_weights)
    )
    pairs = [*zip(np.where(a_wins, a, b), np.where(a_wins, b, a)), (None, 1), (999, 1)]
    schema = "doc_id bigint, features array<float>"
    features_df = spark.createDataFrame(enumerate(features.tolist()), schema)
    ranker = fit_ranker(features_df, make_df(spark, PAIRS_SCHEMA, pairs), penalty=0)
    assert ranker.weights == pytest.approx(tuple(true_weights), abs=0.25)


def test_rejects_unlabelled_low_quality_documents(spark):
    rng = Random(2)
    # Deliberately corrupt the synthetic text to create low-quality examples.
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
        lambda text: f"{text.split()[0]} " * 50,
    ]
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(400)]
    texts = [
        text if n % 5 else corruptions[n % 3](text) for n, text in enumerate(texts)
    ]
    true_labels = [(n, int(n % 5 > 0)) for n in range(400)]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*true_labels[:150], *true_labels[:9], (None, 0), (151, None), (999, 1)],
    )
    features_df = extract_text_features(documents(spark, enumerate(texts)))
    ranker = fit_ranker(features_df, preferences_from_labels(labels_df))
    quantile = find_rejection_quantile(features_df, ranker, labels_df)
    assert quantile == 0.2
    assert_rows_equal(
        score_quality(features_df, ranker, quantile).select("doc_id", "predicted"),
        true_labels,
    )


def test_preference_pairs_are_bounded_and_favour_positive_label(spark):
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, int(n >= 30)) for n in range(100)])
    pairs = rows(preferences_from_labels(labels_df, max_per_label=40, opponents=3))
    assert len(set(pairs)) == len(pairs) == 120
    assert all(winner >= 30 > loser for winner, loser in pairs)


def test_quantile_controls_rejection_count_and_keeps_ties(spark):
    lengths = [1, 2, 3, 4, 4, 4, 7, 8, 9, 10]
    features_df = extract_text_features(
        documents(spark, [(n, "w " * n) for n in lengths])
    )
    for quantile, num_rejected in ((0, 0), (0.3, 3), (0.5, 3), (0.6, 6), (1, 10)):
        scores = sorted(
            rows(score_quality(features_df, LENGTH_RANKER, quantile).drop("strength"))
        )
        assert [passed for *_, passed in scores] == [0] * num_rejected + [1] * (
            10 - num_rejected
        )
        assert all((score >= 0.3) == passed for _, score, passed in scores)


def test_scores_edge_case_rows_and_rejects_none_without_labels(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(3), 400_000)]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (0, None), (None, "")])
    )
    features_df = extract_text_features(docs_df)
    empty_labels_df = make_df(spark, LABELS_SCHEMA, [])
    assert all(0 <= value <= 1 for _, values in rows(features_df) for value in values)
    assert (
        len({tuple(values) for n, values in rows(features_df) if n in (0, 1, None)})
        == 1
    )

    ranker = fit_ranker(features_df, preferences_from_labels(empty_labels_df))
    scores_df = score_quality(
        features_df,
        ranker,
        find_rejection_quantile(features_df, ranker, empty_labels_df),
    )
    assert_rows_equal(scores_df.groupBy("predicted").count(), [(1, len(texts) + 2)])
    assert (
        score_quality(
            extract_text_features(documents(spark, [])), ranker, 0.5
        ).collect()
        == []
    )
