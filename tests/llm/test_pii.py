"""All addresses, numbers and credentials in these tests are synthetic."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from shelfworks.llm import boosting
from shelfworks.llm.pii import fit_span_model, redact_personal_data
from shelfworks.llm.pii_examples import generate_synthetic_examples
from tests.comparison import assert_rows_equal, get_executed_plan, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.llm.plain import find_base_spans


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_base_spans_match_reference_regexes(spark, model):
    rng = Random(1)
    fragments = [
        *"a@..  -+()\n0é\U0001f600",
        *(
            "b@c.de",
            "255",
            "256",
            "0007",
            "1.2.3.4",
            "4111111111111111",
            "4111 1111",
            "+46 70",
        ),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)]
    texts += EDGE_CASE_TEXTS
    actual = rows(redact_personal_data(documents(spark, enumerate(texts)), model))
    assert sum(len(find_base_spans(text)) for text in texts) > 1500
    for doc_id, redacted, spans in actual:
        text = texts[doc_id]
        base_spans = [
            (span["kind"], span["start"], span["end"]) for span in spans if span["base"]
        ]
        assert sorted(base_spans) == sorted(find_base_spans(text))
        redacted_offsets = {
            i for span in spans for i in range(span["start"], span["end"])
        }
        remaining_text = text and "".join(
            char for i, char in enumerate(text) if i not in redacted_offsets
        )
        assert (redacted and re.sub(r"\[[A-Z_]+\]", "", redacted)) == remaining_text


def test_model_detects_additional_pii_from_format_or_context(spark, model):
    redactions = {
        "\ufeffMail a.b@c.example.\ufeff": "\ufeffMail [EMAIL].\ufeff",
        "ask jo [at] example [dot] org now": "ask [EMAIL] now",
        "ring (555) 010-4477 today": "ring [PHONE] today",
        "her mobile: 5550104477.": "her mobile: [PHONE].",
        'x token = "6d64da3940a773de99f953f036f20cef21cf920c" y': 'x token = "[SECRET]" y',
        "paid by card 4111111111111112 then": "paid by card [CARD] then",
        "with 4111 1111 1111 1111 12/29": "with [CARD] 12/29",
        "so +1 (555) 010-4477 4111111111111111 ok": "so [PHONE] [CARD] ok",
        "to GB82 WEST 1234 5698 7654 32.": "to [IBAN].",
        "SSN 078-05-1120, 2001:db8::8a2e:370:7334": "SSN [NATIONAL_ID], [IP]",
    }
    unchanged = [
        "the number 4111111111111112 is long",
        "order 5550104477 left at 12:30:45 on 2024-06-01",
        "commit 6d64da3940a773de99f953f036f20cef21cf920c",
        "Version 2.0. costs 1 250 000 kr, not 999.1.1.1",
        "we met at example.org in 1999-2004",
    ]
    cases = [*redactions.items(), *zip(unchanged, unchanged)]
    docs_df = documents(spark, enumerate(text for text, _ in cases))
    redacted_df = redact_personal_data(docs_df, model).select("doc_id", "text")
    assert_rows_equal(redacted_df, enumerate(text for _, text in cases))


def test_precision_and_recall_on_held_out_sentences(spark, model):
    held_out_df = generate_synthetic_examples(spark, 15_000).join(
        generate_synthetic_examples(spark), "text", "left_anti"
    )
    redacted_df = redact_personal_data(
        held_out_df.withColumnRenamed("spans", "truth"), model
    )
    confusion_matrix = Counter(
        rows(redacted_df.selectExpr("size(truth) > 0", "size(spans) > 0"))
    )
    assert confusion_matrix[True, True] > 1000 and confusion_matrix[False, False] > 500
    assert confusion_matrix[True, False] < 0.02 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] < 0.04 * confusion_matrix[True, True]


def test_long_and_adversarial_texts_are_fully_scanned(spark, model):
    texts = [
        "7 " * 100_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000 + "c",
        "é a@b.c " * 20_000,
    ]
    redacted_df = redact_personal_data(documents(spark, enumerate(texts)), model)
    expected = [*texts[:2], "[EMAIL]", "é [EMAIL] " * 20_000]
    assert dict(rows(redacted_df.select("doc_id", "text"))) == dict(enumerate(expected))


def test_redacts_every_row_without_python_udfs_or_shuffle(spark, model):
    docs_df = spark.range(2).selectExpr(
        "bigint(NULL) AS doc_id", "concat('a@b.c', id % 1) AS text"
    )
    redacted_df = redact_personal_data(with_conflicting_columns(docs_df), model)
    assert_rows_equal(
        redacted_df.select("doc_id", "text", "own"), [(None, "[EMAIL]", "mine")] * 2
    )
    assert not any(
        marker in get_executed_plan(redacted_df)
        for marker in ("Python", "MapIn", "Exchange")
    )
    assert redact_personal_data(documents(spark, []), model).collect() == []


def test_boosted_trees_learn_feature_interaction_and_match_generated_sql(spark):
    features = np.array(
        [(a, b, c) for a in range(4) for b in range(4) for c in range(2)]
    )
    probs = np.where((features[:, 0] > 0) != (features[:, 1] > 2), 0.9, 0.2)
    examples = boosting.TrainingExamples(features, 100 * probs, 100 * (1 - probs))
    trees = boosting.fit_trees(examples)
    margins = boosting.predict(trees, features)
    assert boosting.logistic(margins) == pytest.approx(probs, abs=0.03)

    features_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "x array<int>"
    )
    sql_margins = [
        row[0]
        for row in features_df.selectExpr(boosting.trees_sql(trees, "x")).collect()
    ]
    assert sql_margins == pytest.approx(margins)

    overconfident_margins = 3 * margins + 1
    slope, intercept = boosting.calibrate(overconfident_margins, examples)
    assert boosting.logistic(
        slope * overconfident_margins + intercept
    ) == pytest.approx(probs, abs=0.03)
    assert 0.2 < boosting.find_min_cost_threshold(probs, examples, miss_cost=1) <= 0.9
    assert boosting.find_min_cost_threshold(probs, examples, miss_cost=10) <= 0.2
