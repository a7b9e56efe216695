"""Validate the jobs on sample tables against SQL, brute force, labels and injected passages."""

import re
from hashlib import sha256
from html import unescape
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfworks.llm import jobs
from shelfworks.llm.url_filter import URL_VERDICTS_SQL
from tests.comparison import assert_rows_equal, rows
from tests.llm import plain

JOBS = [
    jobs.judged_urls,
    jobs.quality_verdicts,
    jobs.page_texts,
    jobs.quality_scores,
    jobs.contaminated_documents,
    jobs.personal_data_spans,
    jobs.passage_removals,
    jobs.language_model_scores,
    jobs.near_duplicate_groups,
    jobs.training_mixture,
]


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.001"


def column(folder, table_name, column_name):
    """Return (id, value) pairs for one column of a Parquet table."""
    table = pq.read_table(folder / f"{table_name}.parquet")
    return list(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def assign_fold(doc_id, num_folds):
    return crc32(str(doc_id).encode()) % num_folds


def test_url_verdicts_match_reference_sql(spark, folder):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW pages AS SELECT * FROM '{folder}/pages.parquet'")
    assert_rows_equal(
        jobs.judged_urls(spark, folder), conn.sql(URL_VERDICTS_SQL).fetchall()
    )


def test_quality_rules_keep_nearly_all_documents_labelled_good(spark, data_dir):
    verdicts_df = jobs.quality_verdicts(spark, data_dir / "sf0.01").filter(
        "NOT base_failed"
    )
    labels = dict(column(data_dir / "sf0.01", "labels", "quality"))
    kept_flags = [
        kept
        for doc_id, kept in rows(verdicts_df["doc_id", "kept"])
        if labels.get(doc_id)
    ]
    assert sum(kept_flags) > 0.98 * len(kept_flags) > 300


def test_page_texts_match_article_blocks(spark, folder):
    expected = []
    for page_id, html in column(folder, "pages", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, text, len(text)))
    assert_rows_equal(jobs.page_texts(spark, folder).drop("url"), expected)


def test_quality_scores_are_accurate_without_label_leakage(spark, data_dir, tmp_path):
    folder = data_dir / "sf0.01"
    scores = rows(jobs.quality_scores(spark, folder))
    labels = dict(column(folder, "labels", "quality"))
    assert all(
        held_out == (assign_fold(doc_id, 5) == 0) for doc_id, held_out, *_ in scores
    )
    correct = [
        row[3] == labels[row[0]] for row in scores if row[1] and row[0] in labels
    ]
    assert sum(correct) >= 0.97 * len(correct) > 50

    labels_table = pq.read_table(folder / "labels.parquet")
    flipped = [
        [1 - label if assign_fold(n, 5) == 0 else label for n, label in labels.items()]
    ]
    pq.write_table(
        labels_table.set_column(1, "quality", flipped), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(folder / "documents.parquet")
    assert_rows_equal(jobs.quality_scores(spark, tmp_path), scores)


def test_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir):
    folder = data_dir / "sf0.01"

    def normalize(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [normalize(text) for _, text in column(folder, "benchmark", "text")]
    texts = {
        doc_id: normalize(text) for doc_id, text in column(folder, "documents", "text")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert sum(expected.values()) > 10
    flags_df = jobs.contaminated_documents(spark, folder)
    assert_rows_equal(flags_df["doc_id", "contaminated"], expected.items())


def test_personal_data_counts_and_digests(spark, folder):
    actual = {row[0]: row[1:] for row in rows(jobs.personal_data_spans(spark, folder))}
    for doc_id, text in column(folder, "documents", "text"):
        spans = plain.find_base_spans(text)
        counts = map(
            [span[0] for span in spans].count, ("email", "ip", "card", "phone")
        )
        serialized = [":".join(map(str, span)) for span in spans]
        digest = sha256(",".join(serialized).encode()).hexdigest()
        serialized += [
            f"secret:{match.start()}:{match.end()}"
            for match in re.finditer("[0-9a-f]{40}", text)
        ]
        assert actual[doc_id] == (*counts, digest, ",".join(serialized))


def test_passage_removals_match_brute_force(spark, folder):
    deduplicated = plain.remove_repeats(column(folder, "documents", "text"), 50)
    assert_rows_equal(
        jobs.passage_removals(spark, folder),
        [
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
            for doc_id, size, spans, kept_bytes in deduplicated
        ],
    )


def test_language_model_scores_match_brute_force_and_beat_unigram_baseline(
    spark, folder
):
    ids, texts = zip(*sorted(column(folder, "documents", "text")))
    train_texts = [
        text for doc_id, text in zip(ids, texts) if assign_fold(doc_id, 7) != 2
    ]
    actual = sorted(rows(jobs.language_model_scores(spark, folder)))
    expected = plain.compute_ngram_scores(texts, train_texts, 3)
    assert [row[2:7] for row in actual] == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]
    assert sum(row[6] - row[5] for row in actual if row[1]) > 0


def test_near_duplicate_groups_match_brute_force(spark, folder):
    docs = column(folder, "documents", "text")
    component_ids = plain.find_component_ids(dict(docs), plain.links(docs))
    assert_rows_equal(
        jobs.near_duplicate_groups(spark, folder).drop("class_id"),
        [
            (doc_id, len(plain.shingles(text)), component_ids[doc_id])
            for doc_id, text in docs
        ],
    )


def test_training_mixture_includes_every_document(spark, folder):
    ids = pc.unique(pq.read_table(folder / "documents.parquet")["doc_id"]).to_pylist()
    assert_rows_equal(
        jobs.training_mixture(spark, folder).filter("epoch = 0").select("doc_id"),
        zip(ids),
    )


@pytest.mark.parametrize("job", JOBS)
def test_returns_one_row_per_id_when_other_columns_are_null(
    spark, folder, tmp_path, job
):
    for name in ("documents", "pages", "labels", "benchmark"):
        schema = pq.read_schema(folder / f"{name}.parquet")
        ids_only = pa.Table.from_pylist(
            [{schema.names[0]: row_id} for row_id in range(3)], schema
        )
        pq.write_table(ids_only, tmp_path / f"{name}.parquet")
    assert sorted(row[0] for row in rows(job(spark, tmp_path))) == [0, 1, 2]
