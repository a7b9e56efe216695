from difflib import SequenceMatcher
from functools import cache
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfworks.llm.decontamination import (
    SearchConfig,
    find_contamination,
    flag_contamination,
    longest_common_run,
    weighted_lcs,
)
from tests.builders import make_df
from tests.comparison import assert_rows_equal, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def embed_passage(rng, passage):
    prefix, suffix = (generate_text(rng, rng.randint(0, 150)) for _ in range(2))
    return f"{prefix} {passage} {suffix}"


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 4), max_size=9), st.lists(st.integers(1, 5), max_size=12)
)
def test_weighted_lcs_matches_recursive_reference(item, words):
    @cache
    def reference_lcs(i, j):
        if i == len(item) or j == len(words):
            return 0
        gain = item[i] * (item[i] == words[j])
        return max(
            reference_lcs(i + 1, j),
            reference_lcs(i, j + 1),
            reference_lcs(i + 1, j + 1) + gain,
        )

    assert weighted_lcs(
        np.array(item), np.array(item, float), np.array(words)
    ) == reference_lcs(0, 0)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=12), st.lists(st.integers(1, 3), max_size=20)
)
def test_longest_common_run_matches_difflib(item, words):
    longest = SequenceMatcher(None, item, words, autojunk=False).find_longest_match()
    assert longest_common_run(np.array(item), np.array(words)) == longest.size


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(rank=48, batch_chars=25_000)]
)
def test_detects_copies_and_paraphrases_without_false_positives(spark, search):
    rng = Random(1)
    items = [generate_text(rng, rng.choice([15, 20, 33, 60, 150])) for _ in range(200)]
    perturbations = [
        lambda text: text,
        lambda text: "«" + text.upper().replace(" ", ",\u00a0— ") + "»",
        lambda text: apply_random_edits(rng, text, len(text.split()) // 4),
    ]
    texts = [
        embed_passage(rng, perturbations[n % 3](item)) for n, item in enumerate(items)
    ]
    texts += [generate_text(rng, 300) for _ in range(600)]
    docs = documents(spark, enumerate(texts))
    benchmark = make_df(spark, BENCHMARK_SCHEMA, enumerate(items))
    matches = rows(
        find_contamination(docs, benchmark, search).select("doc_id", "item_id")
    )
    assert all(doc_id == item_id for doc_id, item_id in matches)
    missed = set(range(200)) - {doc_id for doc_id, _ in matches}
    assert all(doc_id % 3 == 2 for doc_id in missed) and len(missed) <= 2


def test_loose_paraphrase_matches_only_when_answer_is_present(spark):
    rng = Random(2)
    question = [f"q{number}" for number in range(32)]
    paraphrase = " ".join(
        word if i % 2 else f"other{i}" for i, word in enumerate(question)
    )
    texts = [
        f"{paraphrase} so: Forty-two!",
        f"{paraphrase} so forty three",
        "forty two",
    ]
    texts += [" ".join(reversed(question))] + [
        generate_text(rng, 200) for _ in range(200)
    ]
    benchmark = make_df(
        spark,
        f"{BENCHMARK_SCHEMA}, answer string",
        [(7, " ".join(question), "forty two")],
    )
    matches = find_contamination(documents(spark, enumerate(texts)), benchmark)
    assert_rows_equal(
        matches.select("doc_id", "item_id", "answer_found"), [(0, 7, True)]
    )


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    rng = Random(3)
    item = generate_text(rng, 30)
    edge_case_rows = list(enumerate(EDGE_CASE_TEXTS))
    contaminated_rows = [
        (50, item),
        (50, item),
        (None, item),
        (51, f"{generate_text(rng, 400_000)} {item}"),
    ]
    benchmark = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(1, item), (1, item), (None, item), (2, None), (3, " ?! ")],
    )
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows + contaminated_rows)
    )
    flags = flag_contamination(docs, with_conflicting_columns(benchmark))
    assert_rows_equal(
        flags.select("doc_id", "contaminated", "n_items"),
        [(n, False, 0) for n, _ in edge_case_rows]
        + [(n, True, 2) for n, _ in contaminated_rows],
    )


def test_handles_empty_corpus_or_benchmark(spark):
    sample_rows = [(1, "a few words")]
    assert (
        flag_contamination(
            documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, sample_rows)
        ).collect()
        == []
    )
    assert not flag_contamination(
        documents(spark, sample_rows), make_df(spark, BENCHMARK_SCHEMA, [])
    ).first()[1]


def test_detects_long_quotes_despite_low_item_coverage(spark):
    rng = Random(4)
    items = [generate_text(rng, 120).split() for _ in range(120)]
    lengths = [24 if number % 2 else 8 for number in range(len(items))]
    quotes = [
        item[rng.randrange(80) :][:length] for item, length in zip(items, lengths)
    ]
    docs = documents(
        spark, enumerate(embed_passage(rng, " ".join(quote)) for quote in quotes)
    )
    benchmark = make_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    matches = rows(find_contamination(docs, benchmark).select("doc_id", "item_id"))
    assert all(
        doc_id == item_id and lengths[doc_id] == 24 for doc_id, item_id in matches
    )
    assert len(matches) >= 0.95 * lengths.count(24)


def test_detects_full_items_and_min_length_quotes_regardless_of_word_frequency(spark):
    rng = Random(6)
    items = [
        generate_text(rng, length).split() for length in (5, 9, 15, 20, *[120] * 60)
    ]
    quotes = [(number % 4, items[number % 4]) for number in range(600)]
    quotes += [
        (n, items[n][start:][:16]) for n in range(4, 64) for start in (0, n + 20, 104)
    ]
    texts = [embed_passage(rng, " ".join(quote)) for _, quote in quotes]
    texts += [" ".join(items[4][:8]), " ".join(items[4][8:16])]
    benchmark = make_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    matches = find_contamination(documents(spark, enumerate(texts)), benchmark)
    assert_rows_equal(
        matches.select("doc_id", "item_id"), enumerate(item_id for item_id, _ in quotes)
    )


def test_short_items_do_not_flag_every_document_containing_them(spark):
    rng = Random(5)
    texts = ["Forty-two.", *(embed_passage(rng, "yes, forty two") for _ in range(20))]
    texts += [generate_text(rng, 200) for _ in range(200)]
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(1, "yes"), (2, "forty two")])
    matches = find_contamination(documents(spark, enumerate(texts)), benchmark)
    assert_rows_equal(matches.select("doc_id", "item_id"), [(0, 2)])
