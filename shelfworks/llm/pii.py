"""Detect and redact personal data (PII) using gradient boosting over candidate spans.

The generators in ``pii_candidates`` produce candidate spans. Boosted trees score each one on its
format and context, and a span is redacted if its calibrated probability meets the threshold for its
kind. The trees are compiled to built-in SQL, so everything runs in a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, xxhash64

from shelfworks.llm import boosting
from shelfworks.llm.columns import PassthroughColumns, let_sql, prefix_scan_sql
from shelfworks.llm.pii_candidates import FEATURES, PII_KINDS, candidates_sql

# One in this many labelled texts is held out from training and used for calibration.
_CALIBRATION_SPLIT_MODULUS = 4


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with a linear calibration of their margin and a threshold per PII kind."""

    trees: Sequence[boosting.SplitNode | float]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def chance_sql(self, features: str) -> str:
        log_odds_sql = f"{self.slope!r}D * {boosting.trees_sql(self.trees, 'x')} + {self.intercept!r}D"
        return let_sql(f"1 / (1 + exp(-({log_odds_sql})))", x=features)

    def threshold_sql(self, kind: str) -> str:
        cases = (
            f"WHEN '{name}' THEN {threshold!r}D"
            for name, threshold in self.thresholds.items()
        )
        return f"CASE {kind} {' '.join(cases)} END"


def fit_span_model(
    labelled_df: DataFrame,
    max_patterns: int = 100_000,
    false_negative_cost: float = 2.0,
) -> SpanModel:
    """Fit a model on ``text`` and its ground-truth ``spans`` (``kind``, ``start`` and ``end``).

    Candidates are aggregated by feature pattern, and at most ``max_patterns`` patterns are sampled
    by hash and collected to the driver. Thresholds are tuned with a false negative costing
    ``false_negative_cost`` times as much as a false positive.
    """
    # A candidate is positive if it has at least 0.9 IoU with a ground-truth span of the same kind.
    is_positive_sql = """coalesce(exists(spans, truth -> truth.kind = own.kind
        AND least(truth.`end`, own.`end`) - greatest(truth.start, own.start)
            >= 0.9 * (greatest(truth.`end`, own.`end`) - least(truth.start, own.start))), false)"""
    held_out = f"pmod(xxhash64(text), {_CALIBRATION_SPLIT_MODULUS}) = 0 AS held_out"
    pattern_counts = (
        labelled_df.selectExpr(
            "spans", held_out, f"explode({candidates_sql('text')}) AS own"
        )
        .selectExpr("held_out", "own.features", f"{is_positive_sql} AS is_right")
        .groupBy("held_out", "features")
        .agg(count_if("is_right"), count_if(~col("is_right")))
        .orderBy(xxhash64("held_out", "features"))
        .limit(max_patterns)
        .collect()
    )
    if not pattern_counts:
        raise ValueError("the labelled texts hold no candidates to learn from")
    held_out, *columns = map(np.array, zip(*pattern_counts, strict=True))
    examples = boosting.TrainingExamples(*columns)
    trees = boosting.fit_trees(examples.only(~held_out))

    calibration_set = examples.only(held_out)
    margins = boosting.predict(trees, calibration_set.features)
    slope, intercept = boosting.calibrate(margins, calibration_set)
    probabilities = boosting.logistic(slope * margins + intercept)
    thresholds = {}
    for kind in PII_KINDS:
        kind_mask = calibration_set.features[:, list(FEATURES).index(kind)] == 1
        thresholds[kind] = boosting.find_min_cost_threshold(
            probabilities[kind_mask],
            calibration_set.only(kind_mask),
            false_negative_cost,
        )
    return SpanModel(trees, slope, intercept, thresholds)


def redact_personal_data(docs_df: DataFrame, model: SpanModel) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]`` and list it in ``spans``.

    Each span has ``kind``, ``start`` and exclusive ``end`` (code point offsets into the original
    text), ``base`` and ``chance``. Base spans are well-formed email addresses, IPv4 addresses, card
    numbers and international phone numbers, and are always redacted. The model adds the rest,
    except those contained in another span. Overlapping spans get the placeholder of the first.

    Null and empty texts are returned unchanged with no spans, and long texts are scanned in full.
    Thresholds are inclusive. Among spans with identical offsets, a base span is kept, or else the
    most probable one. Each input row, including duplicates, yields one output row, and empty input
    yields empty output. Other columns, null or not, pass through unless they share a name with an
    output column.
    """
    passthrough = PassthroughColumns(docs_df, ("text", "spans"))
    # The field order makes each span sort after every span that contains it.
    scored_span_sql = f"""named_struct(
        'start', own.start, 'order', -own.`end`, 'added', NOT own.base,
        'doubt', 1 - {model.chance_sql("own.features")}, 'kind', own.kind)"""
    is_accepted_sql = (
        f"NOT own.added OR 1 - own.doubt >= {model.threshold_sql('own.kind')}"
    )
    output_span_sql = """named_struct('kind', own.kind, 'start', own.start, 'end', -own.order,
        'base', NOT own.added, 'chance', 1 - own.doubt)"""
    drop_nested_sql = let_sql(
        "filter(listed, (own, nth) -> own.base OR own.`end` > coalesce(get(reach, nth - 1), 0))",
        listed="spans",
        reach=prefix_scan_sql("listed.`end`", "greatest({}, {})"),
    )
    spans_df = docs_df.selectExpr(
        passthrough.packed, "text", f"{candidates_sql('text')} AS spans"
    )
    for step_sql in (
        f"transform(spans, own -> {scored_span_sql})",
        f"transform(sort_array(filter(spans, own -> {is_accepted_sql})), own -> {output_span_sql})",
        drop_nested_sql,
    ):
        spans_df = spans_df.withColumn("spans", expr(step_sql))
    return passthrough.with_results(
        spans_df.withColumn("text", expr(_redact_text_sql()))
    )


def _redact_text_sql() -> str:
    """Build SQL that redacts ``spans`` in ``text``, sliced as UTF-32 for constant-time indexing."""

    def substring_sql(start: str, end: str) -> str:
        # Decoding strips one leading byte order mark, so prepend one to preserve any in the text.
        bytes_sql = f"substr(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat(X'0000FEFF', {bytes_sql}), 'UTF-32')"

    prev_end_sql = "coalesce(get(reach, nth - 1), 0)"
    segment_sql = (
        f"concat({substring_sql(prev_end_sql, 'own.start')}, '[', upper(own.kind), ']')"
    )
    segments_sql = f"transform(spans, (own, nth) -> if(own.start < {prev_end_sql}, '', {segment_sql}))"
    tail_sql = substring_sql("element_at(reach, -1)", "int(length(wide) div 4)")
    redacted_sql = let_sql(
        f"concat(array_join({segments_sql}, ''), {tail_sql})",
        wide="encode(text, 'UTF-32')",
        reach=prefix_scan_sql("spans.`end`", "greatest({}, {})"),
    )
    return f"if(size(spans) = 0, text, {redacted_sql})"
