"""A Bradley-Terry quality classifier trained on pairwise preferences.

A document's strength is a weighted sum of its text features. The probability that one document is
preferred to another is the logistic function of the difference in their strengths, so the weights
are fitted by logistic regression on feature differences. Preferences determine a ranking but no
intercept, so the decision threshold is set at a quantile of the strengths across the corpus.

Texts are scanned once to extract features. All later steps use the narrow feature table.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, exp, expr, floor, xxhash64

from shelfworks.llm.arrays import group_sums, mix64, group_indices, run_start_mask
from shelfworks.llm.texts import (
    Words,
    tokenize_bytes,
    chunk_batches,
    non_whitespace_mask,
    text_bytes,
)
from shelfworks.operators.joins import skew_join
from shelfworks.operators.ranking import top_k
from shelfworks.sources.scratch import materialize

# Each character class yields one feature, based on its fraction of the text's bytes.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "symbols": "#$%&*+=@^~",
    "separators": "|/\\_<>[]{}",
}
FEATURES = (
    *_CHARACTER_CLASSES,
    "short_words",
    "long_words",
    "stuttered_words",
    "repeated_word_pairs",
    "repeated_lines",
    "length",
    "no_words",
)

_CHUNK_BYTES = 2 << 20
# Bin width of the histogram used to estimate strength quantiles.
_HISTOGRAM_BIN_WIDTH = 0.01
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityRanker:
    """A linear model with one learned weight for each of ``FEATURES``."""

    weights: tuple[float, ...]

    def strength(self) -> Column:
        """Return the strength expression for rows from ``extract_text_features``."""
        return expr(
            " + ".join(f"{w!r}D * features[{i}]" for i, w in enumerate(self.weights))
        )


def extract_text_features(docs_df: DataFrame) -> DataFrame:
    """Return a materialized table of each ``doc_id`` and the ``features`` of its full ``text``.

    All features are in [0, 1]. Null text is treated as empty, and other columns are ignored.
    """

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            values = _compute_features(chunk["text"]).astype(np.float32)
            vectors = pa.FixedSizeListArray.from_arrays(values.ravel(), len(FEATURES))
            features = vectors.cast(pa.list_(pa.float32()))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "features": features})

    texts_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )
    return materialize(
        texts_df.mapInArrow(featurize_batches, "doc_id bigint, features array<float>")
    )


def preferences_from_labels(
    labels_df: DataFrame, max_per_label: int = 10_000, opponents: int = 5
) -> DataFrame:
    """Build preference pairs of ``winner_id`` (``label`` 1) and ``loser_id`` (``label`` 0).

    At most ``max_per_label`` documents per label are sampled by hash. Each majority-class document
    is paired with ``opponents`` minority-class documents. Rows with any other label or a null
    ``doc_id`` are ignored.
    """
    valid_df = labels_df.filter("doc_id IS NOT NULL AND label IN (0, 1)").select(
        "doc_id", "label"
    )
    order_cols = [xxhash64("doc_id"), "doc_id"]
    sampled_df = materialize(
        top_k(valid_df.distinct(), "label", order_cols, max_per_label)
    )
    label_counts = dict(sampled_df.groupBy("label").count().collect())
    minority_label = min((0, 1), key=lambda label: label_counts.get(label, 0))
    opponent_rank_sql = (
        f"(place * {opponents} + turn) % {label_counts.get(minority_label, 1)} + 1"
    )
    return (
        sampled_df.filter(f"label != {minority_label}")
        .selectExpr("*", f"explode(sequence(1, {opponents})) AS turn")
        .selectExpr(
            f"doc_id AS {'loser_id' if minority_label else 'winner_id'}",
            f"{opponent_rank_sql} AS place",
        )
        .join(sampled_df.filter(f"label = {minority_label}"), "place")
        .withColumnRenamed("doc_id", "winner_id" if minority_label else "loser_id")
        .select("winner_id", "loser_id")
    )


def fit_ranker(
    features_df: DataFrame,
    preferences_df: DataFrame,
    max_pairs: int = 100_000,
    penalty: float = 1e-4,
) -> QualityRanker:
    """Fit the weights on pairs of ``winner_id`` and ``loser_id`` using Newton's method.

    At most ``max_pairs`` pairs are sampled by hash. ``penalty`` is the L2 regularization
    coefficient, relative to the mean loss. Pairs with a null or unknown ID are ignored. If no pairs
    remain, all weights are 0.
    """
    pairs_df = preferences_df.select("winner_id", "loser_id")
    for side in ("winner", "loser"):
        pairs_df = skew_join(
            pairs_df, features_df.toDF(f"{side}_id", side), f"{side}_id"
        )
    sampled_df = pairs_df.orderBy(
        xxhash64("winner_id", "loser_id"), "winner", "loser"
    ).limit(max_pairs)
    diffs_table = sampled_df.selectExpr(
        "zip_with(winner, loser, (a, b) -> double(a) - b)"
    ).toArrow()
    feature_diffs = (
        diffs_table[0].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )

    weights = np.zeros(len(FEATURES))
    ridge = penalty * max(len(feature_diffs), 1)
    for _ in range(_NEWTON_STEPS):
        misrank_probs = 0.5 - 0.5 * np.tanh(feature_diffs @ weights / 2)
        gradient = ridge * weights - misrank_probs @ feature_diffs
        hessian = (
            ridge * np.eye(len(FEATURES))
            + (feature_diffs.T * misrank_probs * (1 - misrank_probs)) @ feature_diffs
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return QualityRanker(tuple(weights.round(8).tolist()))


def find_rejection_quantile(
    features_df: DataFrame, ranker: QualityRanker, labels_df: DataFrame
) -> float:
    """Return the fraction of the corpus to reject to minimize misclassifications on ``labels_df``.

    Ties are broken by taking the middle candidate. Returns 0 if no document is labelled 0.
    """
    labelled_df = features_df.join(
        labels_df.select("doc_id", "label").distinct(), "doc_id", "left"
    )
    bins, (counts, negatives, positives) = _compute_strength_histogram(
        labelled_df, ranker, "true", "label = 0", "label = 1"
    )
    if not negatives.any():
        return 0.0
    thresholds = np.arange(bins[0], bins[-1] + 2)
    split_indices = np.searchsorted(bins, thresholds)
    errors = np.append(0, np.cumsum(positives - negatives))[split_indices]
    best_splits = split_indices[errors == errors.min()]
    return float(counts[: best_splits[len(best_splits) // 2]].sum() / counts.sum())


def score_quality(
    features_df: DataFrame,
    ranker: QualityRanker,
    quantile: float,
    score_threshold: float = 0.3,
) -> DataFrame:
    """Score each row from ``extract_text_features``, rejecting the bottom ``quantile`` by strength.

    Returns ``doc_id``, ``strength``, ``score`` and ``predicted``. The score is the logistic
    function of the strength, shifted so that the quantile cutoff maps to ``score_threshold``.
    ``predicted`` is 1 at or above the threshold and 0 below it.

    Identical texts get identical scores, and documents tied at the cutoff all pass. Null, empty and
    long texts, null IDs and duplicate rows are scored normally. Empty input yields empty output.
    """
    if not 0 <= quantile <= 1 or not 0 < score_threshold < 1:
        raise ValueError("the quantile and the pass mark lie between 0 and 1")
    bins, (counts,) = _compute_strength_histogram(features_df, ranker, "true")
    cutoff = 0.0
    if len(bins):
        split_index = np.searchsorted(
            np.cumsum(counts), round(quantile * counts.sum()), side="right"
        )
        padded_bins = np.concatenate(([bins[0] - 2], bins, [bins[-1] + 2]))
        cutoff = (
            float(padded_bins[split_index] + 1 + padded_bins[split_index + 1])
            / 2
            * _HISTOGRAM_BIN_WIDTH
        )
    intercept = log(score_threshold / (1 - score_threshold)) - cutoff
    return (
        features_df.select("doc_id", ranker.strength().alias("strength"))
        .withColumn("score", 1 / (1 + exp(-col("strength") - intercept)))
        .withColumn("predicted", (col("score") >= score_threshold).cast("int"))
    )


def _compute_strength_histogram(
    features_df: DataFrame, ranker: QualityRanker, *conditions: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted non-empty strength bins and the per-bin row counts for each condition.

    Features are in [0, 1], so the weights bound the number of bins regardless of corpus size.
    """
    counts_df = features_df.groupBy(
        floor(ranker.strength() / _HISTOGRAM_BIN_WIDTH)
    ).agg(*(count_if(expr(condition)) for condition in conditions))
    histogram = (
        np.array(sorted(counts_df.collect()), np.int64)
        .reshape(-1, 1 + len(conditions))
        .T
    )
    return histogram[0], histogram[1:]


def _compute_features(texts: pa.Array) -> np.ndarray:
    """Compute ``FEATURES`` for each text, taking square roots to stabilize small fractions."""
    data, sizes = text_bytes(texts, b"\n")
    words = tokenize_bytes(data, sizes, non_whitespace_mask(data))
    lines = tokenize_bytes(data, sizes, data != ord("\n"))

    num_classes = len(_CHARACTER_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(characters.encode())] = class_id
    flat_indices = (
        np.repeat(np.arange(len(sizes)) * num_classes, sizes) + byte_to_class[data]
    )
    characters = np.bincount(flat_indices, minlength=len(sizes) * num_classes).reshape(
        -1, num_classes
    )[:, 1:]

    prev_hashes = np.where(
        run_start_mask(group_indices(words.counts)), 0, np.roll(words.hashes, 1)
    )
    word_masks = words.lengths <= 3, words.lengths > 20, words.hashes == prev_hashes
    bigrams = words._replace(hashes=mix64(mix64(prev_hashes) + words.hashes))
    fractions = np.column_stack(
        (
            characters / sizes[:, None],
            *(
                group_sums(mask, words.counts) / np.maximum(words.counts, 1)
                for mask in word_masks
            ),
            _compute_duplicate_fraction(bigrams),
            _compute_duplicate_fraction(lines),
        )
    )
    log_length = np.log1p(words.counts)
    return np.column_stack(
        (np.sqrt(fractions), log_length / (log_length + 10), words.counts == 0)
    )


def _compute_duplicate_fraction(tokens: Words) -> np.ndarray:
    """Return the fraction of each text's tokens that duplicate an earlier one."""
    shift_bits = np.uint64(32)
    packed_keys = (
        group_indices(tokens.counts).view(np.uint64) << shift_bits
        | tokens.hashes >> shift_bits
    )
    return group_sums(
        ~run_start_mask(np.sort(packed_keys)), tokens.counts
    ) / np.maximum(tokens.counts, 1)
