from collections import Counter
from random import Random

import pytest

from shelfworks.llm import blocks, repeated_passages
from shelfworks.llm.repeated_passages import remove_repeated_passages
from tests.comparison import assert_rows_equal, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import remove_repeats


def assert_matches_brute_force(spark, docs, length=50, **options):
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, docs)), length, **options
    )
    actual = Counter()
    for doc_id, size, num_removed, spans, kept_bytes, _ in rows(deduplicated_df):
        assert num_removed == size - len(kept_bytes)
        actual[
            doc_id,
            size,
            tuple((span["start"], span["end"]) for span in spans),
            kept_bytes,
        ] += 1
    assert actual == Counter(remove_repeats(docs, length))


@pytest.mark.parametrize(
    "length, hot_count", [(50, 60_000), (50, 4), (51, 2), (7, 50), (200, 9)]
)
def test_removals_match_brute_force(spark, monkeypatch, length, hot_count):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 9000)
    monkeypatch.setattr(repeated_passages, "_SORTED_TOGETHER", 50)
    rng = Random(length)
    passages = [generate_text(rng, rng.randint(3, 60)) for _ in range(25)]
    texts = [
        apply_random_edits(rng, " ".join(rng.sample(passages, 3)), 3) for _ in range(70)
    ]
    texts += ["".join(rng.choices("\0\0\0\0\0\0\0\0\0\0\0a", k=150)) for _ in range(30)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab" * 200,
        "ba" * 130,
        *passages,
        *passages,
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(
        spark, list(enumerate(texts, -20)), length, hot_count=hot_count
    )


def test_removes_minimum_length_duplicates_without_crossing_document_boundaries(spark):
    text = "".join(map(chr, range(48, 123)))
    docs = [
        (1, text[:30]),
        (2, text[30:]),
        (3, text),
        (4, f"({text[:49]})"),
        (5, f"<{text[:50]}>"),
    ]
    docs += [(6, "é" + text[::-1]), (7, "©" + text[::-1])]
    deduplicated_df = remove_repeated_passages(documents(spark, docs, 1)).select(
        "doc_id", "text"
    )
    assert_rows_equal(deduplicated_df, [*docs[:4], (5, "<>"), docs[5], (7, "\ufffd")])


def test_handles_null_ids_duplicate_ids_and_long_text(spark):
    rng = Random(1)
    a = generate_text(rng, 30)
    b = generate_text(rng, 30)
    long_text = generate_text(rng, 60_000)
    docs = [(2, a), (2, a), (3, a), (None, a), (None, b), (None, b)]
    assert_matches_brute_force(
        spark, [*docs, (5, long_text + a), (4, long_text[-900:])]
    )


@pytest.mark.parametrize("docs", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_handles_empty_input_and_null_or_short_texts(spark, docs):
    assert_matches_brute_force(spark, docs)
