from random import Random

import pytest
from pyspark.sql.functions import col, lit

from shelfworks.llm import blocks
from shelfworks.llm.language_model import score_documents
from tests.comparison import assert_rows_equal, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import compute_ngram_scores


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_automaton_scores_match_recursive_formula(spark, monkeypatch, order):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    rng = Random(order)
    phrases = [generate_text(rng, rng.randint(3, 12)) for _ in range(30)]
    texts = [
        apply_random_edits(rng, " ".join(rng.choices(phrases, k=5)), 4)
        for _ in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, *phrases, generate_text(rng, 30_000), *EDGE_CASE_TEXTS]
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    actual = sorted(
        rows(score_documents(docs_df, col("doc_id") % 4 > 0, order).drop("perplexity"))
    )
    expected = compute_ngram_scores(
        texts, [text for n, text in enumerate(texts) if n % 4], order
    )
    assert [row[:2] for row in actual] == [(n, n % 4 == 0) for n in range(len(texts))]
    assert [row[2:] for row in actual] == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = Random(1)
    phrases = [generate_text(rng, 8) for _ in range(20)]
    texts = [" ".join(rng.choices(phrases, k=10)) for _ in range(100)]
    texts.append(" ".join(rng.sample(texts[-1].split(), 80)))
    scores_df = score_documents(documents(spark, enumerate(texts)), col("doc_id") < 99)
    original, shuffled = scores_df.filter("held_out").orderBy("doc_id").collect()
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert original.score > original.base_score > shuffled.score
    assert original.perplexity == pytest.approx(10 ** (-original.score / 81))


def test_duplicate_rows_are_counted_and_null_id_is_held_out(spark):
    docs_df = documents(spark, [(1, "a b"), (1, "a b"), (None, "A c")])
    assert_rows_equal(
        score_documents(docs_df, col("doc_id") > 0)[
            "doc_id", "held_out", "n_known", "train_tokens"
        ],
        [(1, False, 3, 6), (1, False, 3, 6), (None, True, 2, 6)],
    )


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_documents(documents(spark, [(1, "a b")]), lit(False))
    assert_rows_equal(untrained_df, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)])
    assert score_documents(documents(spark, [])).collect() == []
