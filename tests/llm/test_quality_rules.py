from collections import Counter
from random import Random

from shelfworks.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.builders import make_df
from tests.comparison import assert_rows_equal, get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    split_words,
)

DOCS_SCHEMA = "doc_id bigint, source string, text string"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference_implementation(spark):
    rng = Random(1)
    unique_words = [f"w{i}" for i in range(40)]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 60_000),
        *(" ".join([*"abcde", *unique_words[:count], *"abcde"]) for count in (39, 40)),
        *("".join(rng.choices("aA#|  \n", k=rng.randint(1, 300))) for _ in range(60)),
        *(" ".join(rng.choices("ab", k=count)) for count in range(4, 30)),
    ]
    result_df = apply_quality_rules(
        make_df(spark, DOCS_SCHEMA, [(n, "h", t) for n, t in enumerate(texts)])
    )
    expected = [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(result_df.select("doc_id", *METRIC_COLUMNS), expected)
    assert not any(
        marker in get_executed_plan(result_df) for marker in ("Python", "MapIn")
    )


def test_removes_boilerplate_line_only_on_hosts_over_frequency_threshold(spark):
    rng = Random(2)
    rows, expected = [], []
    for host, count in (("over", 6), ("at the limit", 5), (None, 6)):
        for i in range(count):
            body = generate_text(rng, 30)
            footer = (
                f" Page {i * 50}  of\tthe SITE" if i % 2 else "page 1 of the site\r"
            )
            text = f"{footer}\n\n{body}\n"
            rows.append((len(rows), host, text))
            expected.append(
                (rows[-1][0], *((f"\n{body}\n", 1, 5) if count > 5 else (text, 0, 0)))
            )
    result_df = apply_quality_rules(make_df(spark, DOCS_SCHEMA, rows)).filter("kept")
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_removed_lines", "n_removed_words"),
        expected,
    )


def test_line_frequency_threshold_scales_with_host_size_up_to_cap(spark):
    rng = Random(3)
    footers = ["ten"] * 10 + ["eleven"] * 11 + [""] * 79
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [(1, "h", f"{generate_text(rng, 20)}\n{footer}") for footer in footers],
    )
    for cap, expected_count in ((1000, 11), (9, 21)):
        thresholds = QualityThresholds(line_share=0.1, most_line_limit=cap)
        result_df = apply_quality_rules(docs_df, limits=thresholds)
        assert result_df.filter("n_removed_lines = 1").count() == expected_count


def test_rejects_mostly_boilerplate_documents_but_keeps_exact_duplicates(spark):
    rng = Random(4)
    boilerplate = generate_text(rng, 80)
    duplicate_text = generate_text(rng, 40)
    reason_by_word_count = {
        0: "depleted",
        9: "depleted",
        19: "depleted",
        20: None,
        50: None,
        90: None,
    }
    rows = [
        (count, "h", f"{generate_text(rng, count)}\n{boilerplate}")
        for count in reason_by_word_count
    ]
    duplicates = [
        (doc_id, "h", duplicate_text) for doc_id in (*range(100, 120), 100, None, None)
    ]
    edge_cases = [
        (200, "h", None),
        (201, "h", "again and " * 9),
        (None, "h", boilerplate),
    ]
    expected = [*reason_by_word_count.items(), *((row[0], None) for row in duplicates)]
    expected += [(200, "too_short"), (201, "repetitive"), (None, "depleted")]
    result_df = apply_quality_rules(
        make_df(spark, DOCS_SCHEMA, rows + duplicates + edge_cases)
    )
    assert_rows_equal(
        result_df.select("doc_id", "reason", "kept"),
        [(*row, row[1] is None) for row in expected],
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    row = apply_quality_rules(
        with_conflicting_columns(make_df(spark, DOCS_SCHEMA, [(1, "h", None)]))
    ).first()
    assert (row.text, row.kept, row.host, row.carried) == (None, False, "mine", "mine")
    assert apply_quality_rules(make_df(spark, DOCS_SCHEMA, [])).collect() == []
