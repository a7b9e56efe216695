"""Score documents with a corpus n-gram model, represented as a weighted backoff automaton.

The model counts every n-gram of every training document, so it grows with the corpus and stays
distributed. Each block of documents looks up the corpus counts of its own n-grams, one order at a
time, and compiles the part of the automaton that its documents can reach (Allauzen, Mohri and
Roark, 2003): a state for each history seen in training, an arc for each n-gram, and a failure arc
from each history to the next shorter one. The automaton then scores the documents left to right.

Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from shelfworks.llm.arrays import (
    GOLDEN_RATIO_64,
    DistinctHashes,
    group_offsets,
    distinct,
    group_sums,
    mix64,
    concat_ranges,
)
from shelfworks.llm.blocks import (
    Block,
    BlockTable,
    LookupRequests,
    encode_words,
    id_column,
    get_word_ids,
)

_END_TOKEN_HASH = GOLDEN_RATIO_64
_ROOT_STATE = 0
# Tokens per lane. Scoring is vectorized across lanes, which advance in lockstep.
_LANE_LENGTH = 256
# A token's training count, and a flag set on one lookup result per token to avoid double counting.
_TOKEN_COUNT_DTYPE = np.dtype([("count", np.int64), ("first", bool)])


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation, with weights that depend on the history's count.

    P(w | h) = (c(h w) + m * P(w | h')) / (c(h) + m), where h' is h without its first token and
    m = ``prior`` * c(h) ** ``growth``. The mass reserved for unseen continuations grows with the
    history's count, much as vocabulary grows with text length (Heaps' law). Unigrams use add-one
    smoothing.
    """

    prior: float = 20.0
    growth: float = 0.7

    def reserve(self, history_counts: np.ndarray) -> np.ndarray:
        return self.prior * np.maximum(history_counts, 1) ** self.growth


def score_documents(
    docs: DataFrame,
    training: Column | None = None,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Train a model on the rows where ``training`` is true (all by default) and score every row.

    Text is split on whitespace, ASCII letters are lowercased and an end token is appended.
    Returns ``doc_id``, ``held_out`` (not trained on), ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens`` (in all training rows), ``base_score`` and ``score`` (the log10 probability of
    the text under the add-one unigram model and the full model, respectively) and ``perplexity``.

    Null or empty text is scored as just the end token, and long texts are not truncated. Rows where
    ``training`` is null are held out, and null ids are preserved. Rows are not deduplicated for
    training or scoring: each input row yields one output row, and empty input yields empty output.
    If there are no training rows, every score is 0. Other columns are ignored.
    """
    if order < 1:
        raise ValueError("the order of a model is at least 1")
    is_training = lit(True) if training is None else coalesce(training, lit(False))
    blocks = BlockTable.of(
        docs.select("doc_id", "text", is_training.alias("trains")), _encode_block
    )

    unigram_lookup = blocks.ask(
        partial(_count_block_ngrams, 1),
        _count_tokens,
        np.dtype(np.uint32),
        _TOKEN_COUNT_DTYPE,
    )
    train_tokens, vocab_size = unigram_lookup.totals(
        lambda token: token["count"][token["first"]],
        lambda token: token["count"][token["first"]] > 0,
    )
    ngram_lookups = [
        blocks.count(partial(_count_block_ngrams, n), np.float32)
        for n in range(2, order + 1)
    ]

    def score_block(
        block: Block, unigram_counts: np.ndarray, *higher_order_counts: np.ndarray
    ) -> dict:
        stream = _build_token_stream(block)
        doc_lengths = block["n_words"] + 1
        counts = [unigram_counts["count"], *higher_order_counts]
        automaton = _compile_automaton(
            stream, counts, train_tokens + vocab_size + 1, smoothing
        )
        unigram_arcs = automaton.arcs.get_indexer(np.arange(automaton.alphabet))[
            stream.tokens[1:]
        ]
        return {
            "doc_id": id_column(block),
            "held_out": ~block["trains"],
            "n_tokens": doc_lengths,
            "n_known": group_sums(
                unigram_counts["count"][unigram_arcs] > 0, doc_lengths
            ),
            "train_tokens": np.full(len(doc_lengths), train_tokens),
            "base_score": group_sums(
                automaton.weights[unigram_arcs], doc_lengths, np.float64
            ),
            "score": group_sums(
                _score_tokens(automaton, stream.tokens, order)[1:],
                doc_lengths,
                np.float64,
            ),
        }

    schema = (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    )
    scores = blocks.to_rows(score_block, schema, unigram_lookup, *ngram_lookups).drop(
        "block"
    )
    return scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


class _TokenStream(NamedTuple):
    """A block's tokens, prefixed with an end token that serves as the first word's history."""

    tokens: np.ndarray
    hashes: np.ndarray
    history_lengths: np.ndarray
    trains: np.ndarray


class _Automaton(NamedTuple):
    """Backoff automaton. Arcs are keyed by ``state * alphabet + token``, failure arcs by state."""

    alphabet: int
    arcs: pd.Index
    weights: np.ndarray
    targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray


def _encode_block(piece: pa.RecordBatch) -> Block:
    return encode_words(piece) | {"trains": np.asarray(piece["trains"])}


def _build_token_stream(block: Block) -> _TokenStream:
    doc_lengths = block["n_words"] + 1
    tokens = np.insert(
        get_word_ids(block), group_offsets(block["n_words"]), len(block["vocabulary"])
    )
    return _TokenStream(
        tokens,
        np.append(block["vocabulary"], _END_TOKEN_HASH)[tokens],
        np.append(0, concat_ranges(1, doc_lengths)),
        np.append(False, np.repeat(block["trains"], doc_lengths)),
    )


def _extract_ngrams(stream: _TokenStream, n: int) -> tuple[np.ndarray, DistinctHashes]:
    """Return the end position of every n-gram and the distinct n-gram hashes."""
    keys = stream.hashes
    for _ in range(1, n):
        keys = mix64(np.roll(keys, 1) * GOLDEN_RATIO_64 + stream.hashes)
    end_positions = np.flatnonzero(stream.history_lengths >= n - 1)
    return end_positions, distinct(keys[end_positions])


def _count_block_ngrams(n: int, block: Block) -> LookupRequests:
    stream = _build_token_stream(block)
    end_positions, ngrams = _extract_ngrams(stream, n)
    return ngrams.values, np.bincount(ngrams.codes, stream.trains[end_positions])


def _count_tokens(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    tokens = distinct(keys)
    results = np.zeros(len(keys), _TOKEN_COUNT_DTYPE)
    results["count"] = np.bincount(tokens.codes, counts)[tokens.codes]
    results["first"][tokens.first] = True
    return results


def _compile_automaton(
    stream: _TokenStream,
    counts: list[np.ndarray],
    unigram_denominator: int,
    smoothing: Smoothing,
) -> _Automaton:
    """Build a block's arcs and states from its n-grams, numbered from 1, lowest order first."""
    end_token = int(stream.tokens[0])
    count = np.concatenate(([0.0], *counts))
    backoff_mass = smoothing.reserve(count[: len(count) - len(counts[-1])])
    probs = np.ones(len(count))
    arc_keys, suffix, target = (np.full(len(count), _ROOT_STATE) for _ in range(3))

    ngram_ending_at = np.full(len(stream.tokens), _ROOT_STATE)
    start = 1
    for n in range(1, len(counts) + 1):
        end_positions, ngrams = _extract_ngrams(stream, n)
        pos = end_positions[ngrams.first]
        ngram_ids = slice(start, start + len(pos))
        history, suffix[ngram_ids], token = (
            ngram_ending_at[pos - 1],
            ngram_ending_at[pos],
            stream.tokens[pos],
        )
        arc_keys[ngram_ids] = history * (end_token + 1) + token
        if n == 1:
            probs[ngram_ids] = (count[ngram_ids] + 1) / unigram_denominator
        else:
            mass = backoff_mass[history]
            probs[ngram_ids] = (count[ngram_ids] + mass * probs[suffix[ngram_ids]]) / (
                count[history] + mass
            )
        is_state = (
            (n < len(counts))
            & (count[ngram_ids] > 0)
            & ((n == 1) | (token != end_token))
        )
        target[ngram_ids] = np.where(
            is_state,
            np.arange(ngram_ids.start, ngram_ids.stop),
            target[suffix[ngram_ids]],
        )
        ngram_ending_at[end_positions], start = start + ngrams.codes, ngram_ids.stop

    # The root also has arcs for out-of-vocabulary words, so backoff always terminates.
    has_arc = count > 0
    has_arc[1 : 1 + len(counts[0])] = True
    failure_weights = np.log10(
        backoff_mass / (count[: len(backoff_mass)] + backoff_mass)
    )
    arcs = pd.Index(arc_keys[has_arc]), np.log10(probs[has_arc]), target[has_arc]
    return _Automaton(end_token + 1, *arcs, failure_weights, suffix)


def _score_tokens(automaton: _Automaton, tokens: np.ndarray, order: int) -> np.ndarray:
    """Return each token's log10 probability: the weight of its arc plus any failure arcs taken.

    A state depends on at most ``order - 1`` tokens, so each lane starts that many tokens early
    to reach the correct state before scoring its first token.
    """
    warmup = order - 1
    positions = np.arange(-warmup, _LANE_LENGTH)[:, None] + np.arange(
        0, len(tokens), _LANE_LENGTH
    )
    symbols = tokens[positions.clip(0, len(tokens) - 1)]
    states = np.full(symbols.shape[1], _ROOT_STATE)
    scores = np.zeros(symbols.shape)
    for symbol, score in zip(symbols, scores, strict=True):
        pending = np.arange(len(states))
        while len(pending):
            arc = automaton.arcs.get_indexer(
                states[pending] * automaton.alphabet + symbol[pending]
            )
            has_arc = arc >= 0
            matched = pending[has_arc]
            arc = arc[has_arc]
            pending = pending[~has_arc]
            score[matched] += automaton.weights[arc]
            states[matched] = automaton.targets[arc]
            score[pending] += automaton.failure_weights[states[pending]]
            states[pending] = automaton.failure_targets[states[pending]]
    return scores[warmup:].T.ravel()[: len(tokens)]
