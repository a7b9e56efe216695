"""Jobs that run the operators with production settings on a folder of corpus tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality), each as ``<name>.parquet``.
"""

from __future__ import annotations

from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from shelfworks.llm import quality_ranking
from shelfworks.llm.decontamination import flag_contamination
from shelfworks.llm.jaccard_join import JaccardJoin
from shelfworks.llm.language_model import score_documents
from shelfworks.llm.main_text import extract_main_text
from shelfworks.llm.mixing import mix_sources, compute_temperature_weights
from shelfworks.llm.pii import fit_span_model, redact_personal_data
from shelfworks.llm.pii_candidates import CANDIDATE_GENERATORS, PII_KINDS
from shelfworks.llm.pii_examples import generate_synthetic_examples
from shelfworks.llm.quality_rules import apply_quality_rules
from shelfworks.llm.repeated_passages import remove_repeated_passages
from shelfworks.llm.url_filter import Rule, apply_url_rules

Folder = str | PathLike

URL_RULES = (
    "block net/",
    "allow example.net/en/",
    "block example.com/de/",
    "allow org/fr/",
)


def read_table(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judged_urls(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the allow/block decision and the matching rule for each page's URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(pages, map(Rule.parse, URL_RULES)).drop("url")


def quality_verdicts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's metrics, its boilerplate and whether it passes the quality rules."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return apply_quality_rules(docs).drop("text", "source")


def page_texts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Extract the main text from each page."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def quality_scores(spark: SparkSession, folder: Folder) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels to measure accuracy."""
    held_out = _assign_fold(5) == 0
    labels = read_table(spark, folder, "labels").filter(~held_out)
    labels = labels.selectExpr("doc_id", "quality AS label")
    features = quality_ranking.extract_text_features(
        read_table(spark, folder, "documents")
    )
    ranker = quality_ranking.fit_ranker(
        features, quality_ranking.preferences_from_labels(labels)
    )
    quantile = quality_ranking.find_rejection_quantile(features, ranker, labels)
    scores = quality_ranking.score_quality(features, ranker, quantile)
    held_out = coalesce(held_out, lit(True)).alias("held_out")
    return scores.select("doc_id", held_out, "score", "predicted", "strength")


def contaminated_documents(spark: SparkSession, folder: Folder) -> DataFrame:
    """Flag whether each document leaks a benchmark item, with the supporting evidence."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def personal_data_spans(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the base spans."""

    def serialize_spans_sql(spans_expr: str) -> str:
        kind_order = (
            f"array_position(array({', '.join(map(repr, PII_KINDS))}), own.kind)"
        )
        formatted_span = "concat_ws(':', own.kind, own.start, own.`end`)"
        sort_struct = f"struct({kind_order}, own.start, {formatted_span} AS shown)"
        return f"array_join(sort_array(transform({spans_expr}, own -> {sort_struct})).shown, ',')"

    model = fit_span_model(generate_synthetic_examples(spark))
    redacted_docs = redact_personal_data(read_table(spark, folder, "documents"), model)
    count_exprs = (
        f"bigint(size(filter(spans, own -> own.base AND own.kind = '{kind}'))) AS n_{kind}"
        for kind in (
            generator.kind for generator in CANDIDATE_GENERATORS if generator.base
        )
    )
    digest_expr = f"sha2({serialize_spans_sql('filter(spans, own -> own.base)')}, 256) AS base_sha256"
    return redacted_docs.selectExpr(
        "doc_id", *count_exprs, digest_expr, f"{serialize_spans_sql('spans')} AS spans"
    )


def passage_removals(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a digest of the rest."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_model_scores(spark: SparkSession, folder: Folder) -> DataFrame:
    """Score each document with a trigram model trained on six of the corpus's seven folds."""
    return score_documents(
        read_table(spark, folder, "documents"), training=_assign_fold(7) != 2
    )


def near_duplicate_groups(spark: SparkSession, folder: Folder) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return JaccardJoin(read_table(spark, folder, "documents")).groups()


def training_mixture(spark: SparkSession, folder: Folder) -> DataFrame:
    """Interleave all documents so each source keeps its temperature-weighted share throughout."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, compute_temperature_weights(docs))


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
