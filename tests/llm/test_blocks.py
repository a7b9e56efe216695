from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfworks.llm import blocks
from shelfworks.llm.arrays import distinct, group_sums, argsort_hashes, concat_ranges
from shelfworks.llm.texts import chunk_batches, tokenize_on_whitespace
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, split_words


@settings(deadline=None)
@given(st.lists(st.text("abAB \n\t\x00é\U0001f600", max_size=60), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokens = tokenize_on_whitespace(pa.array(["skipped", *texts]).slice(1))
    expected = [word for text in texts for word in split_words(text)]
    assert tokens.counts.tolist() == [len(split_words(text)) for text in texts]
    assert tokens.lengths.tolist() == [len(word.encode()) for word in expected]
    assert (
        len(set(zip(expected, tokens.hashes)))
        == len(set(expected))
        == len(set(tokens.hashes))
    )


def test_long_word_hashes_depend_on_every_byte():
    words = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(tokenize_on_whitespace(pa.array(words)).hashes)) == 100


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)))
def test_hashes_sort_stably_even_if_they_differ_only_in_low_bits(values):
    hashes = np.array(values, np.uint64)
    assert argsort_hashes(hashes).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )
    result = distinct(hashes)
    assert result.values.tolist() == sorted(set(values))
    assert result.values[result.codes].tolist() == values


def test_array_helpers_handle_empty_groups():
    sizes = np.array([0, 2, 0, 1, 0])
    assert concat_ranges(np.array([9, 4, 9, 7, 9]), sizes).tolist() == [4, 5, 7]
    assert group_sums(np.array([4, 5, 7]), sizes).tolist() == [0, 9, 0, 7, 0]


def test_chunk_batches_preserves_rows_without_splitting_texts():
    texts = ["", "a" * 500, "b", "", "c" * 90, "d" * 90, ""]
    chunks = list(chunk_batches([pa.record_batch({"text": texts})], 100))
    assert len(chunks) > 2
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts


def test_each_block_receives_global_word_counts(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 200)
    texts = [f"every w{number % 7} only{number}" for number in range(300)]
    counts = Counter(word for text in texts for word in text.split())

    def get_distinct_words(block):
        return distinct(block["vocabulary"][blocks.get_word_ids(block)])

    def count_block_words(block):
        return get_distinct_words(block).values, np.bincount(
            get_distinct_words(block).codes
        )

    def sum_counts_per_doc(block, global_counts):
        total = group_sums(
            global_counts[get_distinct_words(block).codes], block["n_words"]
        )
        return {"doc_id": block["doc_id"], "total": total}

    block_table = blocks.BlockTable.of(
        documents(spark, enumerate(texts)), blocks.encode_words
    )
    global_counts = block_table.count(count_block_words, np.uint8)
    result = block_table.to_rows(
        sum_counts_per_doc, "doc_id bigint, total bigint", global_counts
    )
    assert result.select("block").distinct().count() > 20
    expected = (sum(min(counts[word], 255) for word in text.split()) for text in texts)
    assert_rows_equal(result.drop("block"), enumerate(expected))
