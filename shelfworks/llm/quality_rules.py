"""Quality filtering: strip per-host boilerplate lines and reject mostly-boilerplate documents.

Uses only built-in SQL functions. Counting lines shuffles only their hashes, and the counts are
aggregated map-side, so a line that appears in every document of the largest host does not cause
skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shelfworks.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    PassthroughColumns,
    let_sql,
    quoted,
)
from shelfworks.operators.joins import skew_join
from shelfworks.sources.scratch import materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

_OUTPUT_COLUMNS = (
    "text",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "n_removed_lines",
    "n_removed_words",
    "reason",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document rejection.

    A line is removed if it appears in more than ``line_share`` of its host's documents. That
    document count is clamped between ``least_line_limit`` and ``most_line_limit``.
    """

    line_share: float = 0.01
    least_line_limit: int = 5
    most_line_limit: int = 1000
    min_words: int = 10
    max_repeat_percent: int = 20
    min_kept_percent: int = 20


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics, strip boilerplate lines from ``text`` and flag rejected documents.

    Lines are compared within each host (``host_col``) after lowercasing and normalizing whitespace
    and numbers. Exact duplicates count as one document, so they are left for deduplication rather
    than emptied here.

    Adds metrics computed on the original text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` (words covered by repeated 5-grams). Also adds
    ``base_failed`` (too short or repetitive), ``kept``, ``n_removed_lines``, ``n_removed_words``
    and the rejection ``reason``: ``too_short``, ``repetitive``, or ``depleted`` if too little text
    remains after boilerplate removal.

    Null or empty text has no words, is left unchanged and is rejected as too short. Long texts are
    not truncated. Null hosts are grouped together, and a null ``doc_id`` does not affect the
    result. A count exactly at a threshold passes. Returns one row per input row, including
    duplicates, so empty input gives empty output. Other columns pass through unless their names
    collide with an output column.
    """
    passthrough = PassthroughColumns(docs, _OUTPUT_COLUMNS)
    keyed_docs = docs.select(
        expr(passthrough.packed),
        "text",
        xxhash64(host_col).alias("host"),
        # Unlike doc_id alone, this join key works when the id is null or shared by different texts.
        struct("doc_id", xxhash64(host_col, "text").alias("content")).alias("document"),
    )
    boilerplate = _find_boilerplate_lines(keyed_docs, limits)
    remaining_words_sql = "(n_words - n_removed_words)"
    reason_sql = f"""CASE
        WHEN n_words < {limits.min_words} THEN 'too_short'
        WHEN 100 * n_repeat_words > {limits.max_repeat_percent} * n_words THEN 'repetitive'
        WHEN {remaining_words_sql} < {limits.min_words} OR 100 * {remaining_words_sql} < {limits.min_kept_percent} * n_words
            THEN 'depleted' END"""
    cleaned_text_sql = let_sql(
        r"array_join(transform(places, place -> lines[place]), '\n')",
        lines=r"split(text, '\n')",
        places="array_except(sequence(0, size(lines) - 1), removed)",
    )
    flagged_docs = (
        _add_quality_metrics(keyed_docs)
        .join(boilerplate, "document", "left")
        .withColumns(
            {
                "text": expr(f"if(removed IS NULL, text, {cleaned_text_sql})"),
                "n_removed_lines": expr("bigint(coalesce(array_size(removed), 0))"),
                "n_removed_words": expr("coalesce(n_removed_words, 0)"),
            }
        )
        .selectExpr("*", f"{reason_sql} AS reason")
        .selectExpr(
            "*",
            "reason IS NULL AS kept",
            "coalesce(reason != 'depleted', false) AS base_failed",
        )
    )
    return passthrough.with_results(flagged_docs)


def _find_boilerplate_lines(docs: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the positions and total word count of boilerplate lines per affected document."""
    normalized_sql = (
        f"trim(regexp_replace(lower(line), {quoted(f'{WHITESPACE_PATTERN}+')}, ' '))"
    )
    lines = (
        docs.selectExpr(
            "document", "host", r"posexplode(split(text, '\n')) AS (place, line)"
        )
        .filter(f"line RLIKE {quoted(WORD_PATTERN)}")
        .selectExpr("document", "host", "place", f"{normalized_sql} AS line")
        .selectExpr(
            "document",
            "host",
            "place",
            "xxhash64(regexp_replace(line, '[0-9]+', '0')) AS line",
            "octet_length(line) - octet_length(replace(line, ' ')) + 1 AS words",
        )
    )
    lines = materialize(lines)
    content_hash = col("document.content")
    host_threshold = least(
        greatest(
            count_distinct(content_hash) * limits.line_share,
            lit(limits.least_line_limit),
        ),
        lit(limits.most_line_limit),
    )
    doc_frequencies = lines.groupBy("host", "line").agg(
        count_distinct(content_hash).alias("documents")
    )
    frequent_lines = skew_join(
        doc_frequencies.filter(
            f"documents > {min(limits.least_line_limit, limits.most_line_limit)}"
        ),
        lines.groupBy("host").agg(host_threshold.alias("most")),
        "host",
    ).filter("documents > most")
    return (
        skew_join(
            lines, frequent_lines.select("host", "line"), ["host", "line"], "left_semi"
        )
        .groupBy("document")
        .agg(collect_set(struct("place", "words")).alias("found"))
        .selectExpr(
            "document",
            "found.place AS removed",
            "aggregate(found.words, 0L, (total, words) -> total + words) AS n_removed_words",
        )
    )


def _add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics that can be computed from each document alone."""
    metrics_sql = let_sql(
        f"""named_struct(
            'n_words', bigint(size(words)),
            'word_chars', bigint(length(array_join(words, ''))),
            'n_symbols', bigint(regexp_count(body, {quoted(f"[{SYMBOLS}]")})),
            'n_dup_lines', bigint(size(lines) - size(array_distinct(lines))),
            'n_repeat_words', {_repeated_word_count_sql("words")})""",
        body="coalesce(text, '')",
        words=f"regexp_extract_all(body, {quoted(WORD_PATTERN)}, 0)",
        lines=rf"filter(split(body, '\n'), line -> line RLIKE {quoted(WORD_PATTERN)})",
    )
    return docs.selectExpr("*", f"inline(array({metrics_sql}))")


def _repeated_word_count_sql(words_sql: str) -> str:
    """Build a SQL expression that counts the words covered by repeated n-grams.

    Sorting the n-gram hashes makes duplicates adjacent. Then, in text order, each repeated n-gram
    contributes the words not already covered by the previous one.
    """
    ngram_size = REPEAT_WINDOW
    ngram_sql = ", ".join(f"{words_sql}[at + {offset}]" for offset in range(ngram_size))
    coverage_sql = let_sql(
        "aggregate(new_words, 0L, (total, added) -> total + added)",
        ordered="sort_array(transform(windows, (hashed, at) -> struct(hashed AS h, at AS at)))",
        repeated="""sort_array(filter(ordered,
            (own, n) -> own.h = get(ordered, n - 1).h OR own.h = get(ordered, n + 1).h).at)""",
        new_words=f"transform(repeated, (at, n) -> least({ngram_size}, at - get(repeated, n - 1)))",
    )
    count_sql = let_sql(
        f"if(size(array_distinct(windows)) = size(windows), 0L, {coverage_sql})",
        windows=f"transform(sequence(0, size({words_sql}) - {ngram_size}), at -> xxhash64({ngram_sql}))",
    )
    return f"if(size({words_sql}) <= {ngram_size}, 0L, {count_sql})"
