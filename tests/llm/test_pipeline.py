from random import Random

import pytest

import corpus_pipeline
from shelfworks.sources.scratch import materialize
from tests.builders import make_df
from tests.comparison import assert_rows_equal, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
RNG = Random(1)
BENCHMARK_TEXT = generate_text(RNG, 30)


def write_tables(spark, folder, docs_df):
    docs_df.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = make_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_TEXT), (2, None)]
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_removes_only_its_target_cases(spark, tmp_path):
    clean_texts = {n: generate_text(RNG, 30_000 if n == 29 else 120) for n in range(30)}
    texts = {n: f"{text}\nAll rights reserved" for n, text in clean_texts.items()}
    texts |= {100 + n: text for n, text in enumerate(EDGE_CASE_TEXTS)}
    texts |= {200: clean_texts[0], 201: apply_random_edits(RNG, clean_texts[1], 2)}
    texts |= {300: f"{generate_text(RNG, 90)} {BENCHMARK_TEXT} {generate_text(RNG, 9)}"}
    # The email address is synthetic test data.
    texts[2] = f"{clean_texts[2]} someone@mail.example"
    null_id_text = generate_text(RNG, 50)
    input_rows = [
        (n, text, None, "hot" if n % 3 else None, None) for n, text in texts.items()
    ]
    input_rows += [input_rows[4], (None, null_id_text), (None, null_id_text)]
    docs_df = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, input_rows))
    write_tables(spark, tmp_path, docs_df)

    expected_ids_by_stage = [
        [None, None, *sorted([*clean_texts, 4]), 200, 201, 300],
        [None, *clean_texts, 300],
        [None, *clean_texts],
        [None, *clean_texts],
    ]
    input_dtypes = docs_df.dtypes
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs_df = materialize(stage(spark, docs_df, tmp_path))
        assert docs_df.dtypes == input_dtypes
        assert [
            doc_id for doc_id, in rows(docs_df.select("doc_id").orderBy("doc_id"))
        ] == expected_ids

    clean_texts |= {2: f"{clean_texts[2]} [EMAIL]", None: null_id_text}
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, tmp_path)
    assert set(rows(mixed_df.select("doc_id", "text", "n_chars", "kept"))) == {
        (doc_id, text, len(text), "mine") for doc_id, text in clean_texts.items()
    }


def test_empty_corpus_returns_empty_mixture(spark, tmp_path):
    write_tables(spark, tmp_path, make_df(spark, DOCS_SCHEMA, []))
    mixed_df = corpus_pipeline.run(spark, tmp_path)
    assert mixed_df.collect() == [] and "position" in mixed_df.columns


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_preserve_edge_case_texts(spark, tmp_path, name, stage):
    texts = list(enumerate([*EDGE_CASE_TEXTS, None, ""]))
    docs_df = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, [*texts, texts[3]]))
    write_tables(spark, tmp_path, docs_df)
    duplicates = [] if name == "near_duplicates" else [texts[3]]
    assert_rows_equal(
        stage(spark, docs_df, tmp_path).select("doc_id", "text"), texts + duplicates
    )
