"""Naive reference implementations of the operators, used as test oracles."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations
from math import inf, log10

from tests.llm.corpora import split_words

Docs = Sequence[tuple[int | None, str | None]]


def find_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(candidate):
        return [int(char) for char in candidate if char.isdigit()]

    def is_card(candidate):
        luhn_terms = (
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(candidate)[::-1])
        )
        return 13 <= len(extract_digits(candidate)) <= 19 and sum(luhn_terms) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def remove_repeats(docs: Docs, min_length: int) -> list[tuple]:
    """Deduplicate substrings; return each row's ID, byte count, removed spans and kept bytes."""
    encoded_docs = [
        (doc_id, inf if doc_id is None else doc_id, (t or "").encode())
        for doc_id, t in docs
    ]
    first_seen, results = {}, []
    for _, sort_key, data in sorted(encoded_docs, key=lambda doc: doc[1]):
        for i in range(len(data) - min_length + 1):
            first_seen.setdefault(data[i : i + min_length], sort_key)
    for doc_id, sort_key, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if first_seen[data[i : i + min_length]] < sort_key:
                removal_mask[i : i + min_length] = b"\1" * min_length
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((doc_id, len(data), spans, kept_bytes))
    return results


def compute_ngram_scores(
    texts: Iterable[str | None], training_texts: Iterable[str | None], order: int
) -> list:
    """Score each text with an n-gram language model.

    Each result holds the token count, in-vocabulary token count, training token count, and the
    add-one unigram and interpolated log10 probabilities.
    """

    def extract_ngrams(text):
        tokens = ["<start> ", *split_words(text), "<end> "]
        return [
            tuple(tokens[max(i - order + 1, 0) : i + 1]) for i in range(1, len(tokens))
        ]

    ngram_counts = Counter()
    context_counts = Counter()
    for text in training_texts:
        for training_ngram in extract_ngrams(text):
            ngram_counts.update(training_ngram[i:] for i in range(len(training_ngram)))
            context_counts.update(
                training_ngram[i:-1] for i in range(len(training_ngram))
            )
    add_one_total = (
        context_counts[()] + sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    )

    def estimate_probability(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 1) / add_one_total
        context_count = context_counts[ngram[:-1]]
        pseudocount = 20 * max(context_count, 1) ** 0.7
        return (ngram_counts[ngram] + pseudocount * estimate_probability(ngram[1:])) / (
            context_count + pseudocount
        )

    return [
        (
            len(ngrams),
            sum(ngram[-1:] in ngram_counts for ngram in ngrams),
            context_counts[()],
            sum(log10(estimate_probability(ngram[-1:])) for ngram in ngrams),
            sum(log10(estimate_probability(ngram)) for ngram in ngrams),
        )
        for ngrams in map(extract_ngrams, texts)
    ]


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words(text)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def links(
    docs: Docs, width: int = 5, threshold: float = 0.75
) -> dict[tuple[int, int], float]:
    shingle_sets = {
        doc_id: set(map(hash, shingles(text, width))) for doc_id, text in docs
    }
    similar_pairs = {}
    min_similarity = Fraction(str(threshold))
    for a, b in combinations(sorted(shingle_sets), 2):
        if overlap := len(shingle_sets[a] & shingle_sets[b]):
            if (
                jaccard := Fraction(
                    overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
                )
            ) >= min_similarity:
                similar_pairs[a, b] = float(jaccard)
    return similar_pairs


def find_component_ids(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in node_ids}

    def find_root(node):
        return node if parent[node] == node else find_root(parent[node])

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
