"""Pipeline stages: each applies an operator and returns the documents for the next stage.

A stage is a function of ``(spark, docs, folder)``. Every stage except ``mix`` preserves its input
columns, regardless of their names, and recomputes ``n_chars`` where the text changed. Nulls outside
``text`` pass through, long texts are not truncated, and empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import length, row_number

from shelfworks.llm.columns import PassthroughColumns
from shelfworks.llm.decontamination import find_contamination
from shelfworks.llm.jaccard_join import JaccardJoin
from shelfworks.llm.jobs import Folder, read_table
from shelfworks.llm.mixing import mix_sources, compute_temperature_weights
from shelfworks.llm.pii import fit_span_model, redact_personal_data
from shelfworks.llm.pii_examples import generate_synthetic_examples
from shelfworks.llm.quality_rules import apply_quality_rules


def keep_sound(spark: SparkSession, docs: DataFrame, folder: Folder) -> DataFrame:
    """Strip boilerplate lines and drop documents that fail the quality rules.

    Null and empty texts are dropped. Duplicate rows are all kept or all dropped, a count exactly at
    a threshold passes, and null sources are treated as one host.
    """
    passthrough = PassthroughColumns(docs, ("text",))
    packed_docs = docs.selectExpr(passthrough.packed, "doc_id", "source", "text")
    return _with_updated_text(
        docs, passthrough, apply_quality_rules(packed_docs).filter("kept")
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, folder: Folder
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near-duplicates.

    Among rows with the same id, the one whose text sorts first is kept. Rows with a null id belong
    to no group and are deduplicated by exact text. Null and empty texts never join a group and are
    kept. A pair exactly at the similarity threshold is grouped.
    """
    groups = JaccardJoin(docs).groups()
    duplicate_keys = groups.filter("doc_id != component_id").selectExpr(
        "doc_id AS key", "true AS has_id"
    )
    passthrough = PassthroughColumns(docs, ("text",))
    key_exprs = (
        "coalesce(doc_id, xxhash64(text)) AS key",
        "doc_id IS NOT NULL AS has_id",
    )
    deduplicated_docs = (
        docs.selectExpr(passthrough.packed, "text", *key_exprs)
        .join(duplicate_keys, duplicate_keys.columns, "left_anti")
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy(duplicate_keys.columns).orderBy("text")
            ),
        )
        .filter("place = 1")
    )
    return passthrough.in_given_order(deduplicated_docs)


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, folder: Folder
) -> DataFrame:
    """Drop all rows of any document contaminated by an item in the folder's benchmark table.

    Rows with a null id count as one document. Null and empty texts are kept, as are duplicates of
    a clean row. An overlap exactly at the threshold counts as contamination, and an empty benchmark
    drops nothing.
    """
    contaminated_ids = find_contamination(
        docs, read_table(spark, folder, "benchmark")
    ).select("doc_id")
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def redact(spark: SparkSession, docs: DataFrame, folder: Folder) -> DataFrame:
    """Replace each PII span with a placeholder for its type.

    All rows are kept, including duplicates, and null and empty texts are unchanged. Overlapping
    spans are merged into one placeholder.
    """
    passthrough = PassthroughColumns(docs, ("text",))
    model = fit_span_model(generate_synthetic_examples(spark))
    redacted_docs = redact_personal_data(
        docs.selectExpr(passthrough.packed, "text"), model
    )
    return _with_updated_text(docs, passthrough, redacted_docs)


def mix(spark: SparkSession, docs: DataFrame, folder: Folder) -> DataFrame:
    """Assign each document its positions in a data mixture with temperature-scaled source weights.

    Duplicate rows, null ids, and null or empty texts get positions like any other row. Null sources
    are treated as one source, deadline ties are broken by source name, and an input column with the
    same name as an output column is overwritten.
    """
    return mix_sources(docs, compute_temperature_weights(docs))


def _with_updated_text(
    docs: DataFrame, passthrough: PassthroughColumns, updated_docs: DataFrame
) -> DataFrame:
    updated_docs = passthrough.in_given_order(updated_docs)
    if "n_chars" not in docs.columns:
        return updated_docs
    return updated_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
