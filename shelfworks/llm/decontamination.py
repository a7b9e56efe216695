"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

Documents and items are split into passages with 50% overlap. The corpus is scanned twice and is
never shuffled:

1. Each task counts the passages containing each word, and multiplies its passages' term counts by
   a random sign matrix. The summed products, weighted by IDF and combined with the benchmark's,
   span the principal directions of the TF-IDF matrix. Their SVD gives the latent space: a
   single-pass randomized SVD (Halko, Martinsson and Tropp, 2011) over all passages.
2. Each passage is projected into that space and compared with the benchmark passages by cosine
   similarity. Each candidate is aligned with its item by longest common subsequence, and searched
   for the answer. Verbatim quotes and whole items are also looked up by hash, regardless of
   cosine similarity.

The latent space covers only the benchmark vocabulary. Other words still contribute to a passage's
TF-IDF norm.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from shelfworks.llm.arrays import (
    GOLDEN_RATIO_64,
    group_offsets,
    mix64,
    group_indices,
    concat_ranges,
    hash_to_bucket,
)
from shelfworks.llm.texts import (
    Words,
    between,
    tokenize_bytes,
    chunk_batches,
    text_bytes,
)
from shelfworks.operators.joins import union_all
from shelfworks.sources.scratch import materialize

# Number of hash buckets for words. Term 0 is reserved for padding the last passage of a text.
_NUM_TERM_BUCKETS = 1 << 20
_OVERSAMPLING = 16
_CHUNK_BYTES = 2 << 20
_PASSAGE_BATCH_SIZE = 512
_SUM_BATCH_SIZE = 8192
_MATCH_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "answer_found": pa.bool_(),
        "quoted_words": pa.int64(),
    }
)
# Order matters: matches are ranked by these columns, with the first as the primary sort key.
_EVIDENCE_COLUMNS = ("overlap", "cosine", "answer_found", "quoted_words")


@dataclass(frozen=True)
class SearchConfig:
    """Passage retrieval settings and contamination thresholds.

    ``corpus_weight`` is the weight of the corpus in the SVD relative to the benchmark. A candidate
    needs a cosine similarity of at least ``min_cosine``, scaled down for short benchmark passages.

    A candidate's overlap is the IDF-weighted fraction of the item that it contains in the same
    order. For long items, only a window of three passage lengths around the candidate is compared.
    A match requires ``min_overlap``, or ``min_overlap_with_answer`` if the answer appears nearby.
    Items without an answer use their last ``answer_words`` words instead.

    A passage containing ``min_quote`` consecutive words of an item, or the whole item, matches
    regardless of cosine similarity and overlap. Matches with fewer than ``min_words`` words in
    common are discarded as coincidental, unless those words are the whole document.

    Items are broadcast and searched for in batches of about ``batch_chars`` characters.
    """

    passage_words: int = 32
    rank: int = 128
    corpus_weight: float = 0.25
    min_cosine: float = 0.35
    min_overlap: float = 0.55
    min_overlap_with_answer: float = 0.35
    answer_words: int = 5
    min_quote: int = 16
    min_words: int = 5
    batch_chars: int = 250_000


class _Passages(NamedTuple):
    """Texts as half-passage rows of term ids. Each passage spans rows ``first`` and ``first + 1``."""

    halves: np.ndarray
    first: np.ndarray
    text: np.ndarray
    offset: np.ndarray

    def terms(self) -> np.ndarray:
        """Return the sorted term ids of each passage."""
        return np.sort(
            np.hstack((self.halves[self.first], self.halves[self.first + 1])), axis=1
        )


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each ``doc_id`` and ``item_id`` pair where the document leaks the benchmark item.

    ``benchmark_df`` has ``item_id``, ``text`` and optionally ``answer``. Matching ignores case and
    punctuation. Also returns the evidence columns: ``overlap``, ``cosine``, ``answer_found`` and
    ``quoted_words``, the length of the longest run of words shared by the compared passages.

    Null or empty text on either side matches nothing, and long texts are not truncated. Null ids
    are reported as null. Items with identical text all match; duplicate rows produce a single
    match. If either input is empty, the result is empty. Other columns are ignored.
    """
    if search.passage_words < 2 or search.passage_words % 2:
        raise ValueError("a passage has an even number of words")
    sc = docs_df.sparkSession.sparkContext
    text_sql = "make_valid_utf8(coalesce(text, '')) AS text"
    answer_sql = "string(answer)" if "answer" in benchmark_df.columns else "NULL"
    docs_df = docs_df.selectExpr("bigint(doc_id) AS doc_id", text_sql)
    items_df = benchmark_df.selectExpr(
        "bigint(item_id) AS id", text_sql, f"coalesce({answer_sql}, '') AS answer"
    )
    items_df = items_df.distinct()

    total_chars = (
        items_df.agg(F.sum(F.length("text") + F.length("answer") + 1)).first()[0] or 1
    )
    num_batches = -(-total_chars // search.batch_chars)
    match_dfs = []
    for batch_id in range(num_batches):
        batch_items = items_df.where(
            pmod(xxhash64("id", "text"), lit(num_batches)) == batch_id
        ).toArrow()
        batch_items = batch_items.sort_by(
            [(name, "ascending") for name in items_df.columns]
        ).combine_chunks()
        broadcast_index = sc.broadcast(_build_index(docs_df, batch_items, search))
        matches_df = docs_df.mapInArrow(
            partial(_search_partition, broadcast_index, search),
            from_arrow_type(_MATCH_TYPE),
        )
        match_dfs.append(materialize(matches_df))
        broadcast_index.unpersist()
    best_match = F.max(struct(*_EVIDENCE_COLUMNS)).alias("best")
    matches_df = union_all(match_dfs).groupBy("doc_id", "item_id").agg(best_match)
    return matches_df.select("doc_id", "item_id", "best.*")


def flag_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per document with ``contaminated``, ``n_items`` and its best match, if any."""
    best_match = F.max(struct(*_EVIDENCE_COLUMNS, "item_id")).alias("best")
    matches_by_doc = find_contamination(docs_df, benchmark_df, search).groupBy(
        col("doc_id").alias("matched")
    )
    matches_by_doc = matches_by_doc.agg(count("*").alias("n_items"), best_match)
    return (
        docs_df.select("doc_id")
        .join(matches_by_doc, expr("doc_id <=> matched"), "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            *(f"best.{name}" for name in ("item_id", *_EVIDENCE_COLUMNS)),
        )
    )


def weighted_lcs(
    item_words: np.ndarray, weights: np.ndarray, doc_words: np.ndarray
) -> float:
    """Return the maximum total weight of a common subsequence of the item and document words."""
    scores = np.zeros(len(doc_words) + 1)
    gains = (item_words[:, None] == doc_words) * weights[:, None]
    for gain in gains[gains.any(axis=1)]:
        scores[1:] = np.maximum.accumulate(np.maximum(scores[1:], scores[:-1] + gain))
    return float(scores[-1])


def longest_common_run(item_words: np.ndarray, doc_words: np.ndarray) -> int:
    """Return the length of the longest contiguous run of words shared by the item and document."""
    runs = item_words[:, None] == doc_words
    max_length = 0
    while runs.any():
        runs = runs[:-1, :-1] & runs[1:, 1:]
        max_length = max_length + 1
    return max_length


def _tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of letters and digits."""
    data, sizes = text_bytes(pc.utf8_lower(texts), b" ")
    in_word = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    # In UTF-8, lead byte C2 covers the Latin-1 symbols, and E2 the punctuation and symbol blocks.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return tokenize_bytes(data, sizes, in_word)


def _hash_to_term_id(hashes: np.ndarray) -> np.ndarray:
    return hash_to_bucket(hashes, _NUM_TERM_BUCKETS - 1) + 1


def _split_passages(words: Words, passage_words: int) -> _Passages:
    stride = passage_words // 2
    num_halves = np.where(
        words.counts > 0, np.maximum(-(-words.counts // stride), 2), 0
    )
    starts = group_offsets(num_halves)
    halves = np.zeros(starts[-1] * stride, np.int32)
    halves[concat_ranges(starts[:-1] * stride, words.counts)] = _hash_to_term_id(
        words.hashes
    )
    passage_counts = np.maximum(num_halves - 1, 0)
    first_rows = concat_ranges(starts[:-1], passage_counts)
    word_offsets = concat_ranges(0, passage_counts) * stride
    return _Passages(
        halves.reshape(-1, stride),
        first_rows,
        group_indices(passage_counts),
        word_offsets,
    )


def _count_terms(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert rows of sorted terms to a sparse count matrix in COO form: (passage, term, count)."""
    is_run_start = np.ones(terms.shape, bool)
    is_run_start[:, 1:] = terms[:, 1:] != terms[:, :-1]
    starts = np.flatnonzero(is_run_start)
    return (
        starts // terms.shape[1],
        terms.ravel()[starts],
        np.diff(starts, append=terms.size),
    )


def _build_vocabulary_lookup(vocabulary: np.ndarray) -> np.ndarray:
    """Map term ids to vocabulary indices. Out-of-vocabulary terms map to the padding index, 0."""
    vocab_lookup = np.zeros(_NUM_TERM_BUCKETS, np.int32)
    vocab_lookup[vocabulary] = np.arange(len(vocabulary))
    return vocab_lookup


def _sketch_corpus(
    docs_df: DataFrame, vocabulary: np.ndarray, search: SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each term's IDF and a count sketch of the passage term counts over ``vocabulary``."""
    sketch_size = search.rank + _OVERSAMPLING
    vocab_size = len(vocabulary)
    buffer_size = _NUM_TERM_BUCKETS + sketch_size * vocab_size

    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buffer_size, np.int64)
        vocab_lookup = _build_vocabulary_lookup(vocabulary)
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            terms = _split_passages(
                _tokenize_alphanumeric(chunk["text"]), search.passage_words
            ).terms()
            passage_indices, term_ids, counts = _count_terms(terms)
            # Hash the passage content so the sums are deterministic across partitionings and retries.
            passage_hashes = mix64(terms.sum(axis=1, dtype=np.int64))
            row_offsets = hash_to_bucket(passage_hashes, sketch_size) * vocab_size
            signs = (passage_hashes.view(np.int64) & 2) - 1
            sums[0] += len(terms)
            np.add.at(sums, term_ids[term_ids > 0], 1)
            np.add.at(
                sums[_NUM_TERM_BUCKETS:],
                row_offsets[passage_indices] + vocab_lookup[term_ids],
                signs[passage_indices] * counts,
            )
        for start in range(0, buffer_size, _SUM_BATCH_SIZE):
            if (segment := sums[start : start + _SUM_BATCH_SIZE]).any():
                yield pa.record_batch({"start": [start], "sums": [segment.tobytes()]})

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        segments = (segment.as_py() for batch in batches for segment in batch["sums"])
        total = sum(np.frombuffer(segment, np.int64) for segment in segments)
        yield pa.record_batch({"start": [key[0].as_py()], "sums": [total.tobytes()]})

    schema = "start bigint, sums binary"
    sums = np.zeros(buffer_size)
    merged_df = (
        docs_df.mapInArrow(sketch_partition, schema)
        .groupBy("start")
        .applyInArrow(merge_partial_sums, schema)
    )
    for start, segment in merged_df.collect():
        sums[start : start + _SUM_BATCH_SIZE] = np.frombuffer(segment, np.int64)
    idf = np.log((sums[0] + 2) / (sums[:_NUM_TERM_BUCKETS] + 1)).astype(np.float32)
    idf[0] = 0
    return idf, sums[_NUM_TERM_BUCKETS:].reshape(sketch_size, vocab_size)


def _build_index(docs_df: DataFrame, items: pa.Table, search: SearchConfig) -> dict:
    """Build the search index that tasks use to find a batch of benchmark items."""
    words, answers = (
        _tokenize_alphanumeric(items[name].combine_chunks())
        for name in ("text", "answer")
    )
    passages = _split_passages(words, search.passage_words)
    vocabulary = np.union1d(0, passages.halves)
    idf, corpus_sketch = _sketch_corpus(docs_df, vocabulary, search)

    terms = passages.terms()
    vocab_lookup = _build_vocabulary_lookup(vocabulary)
    norms = _compute_tfidf_norms(terms, idf)
    benchmark_sketch = np.zeros(corpus_sketch.shape[::-1])
    projection = (
        np.random.default_rng(0).standard_normal((len(terms), len(corpus_sketch)))
        / norms[:, None]
    )
    for term_ids in terms.T:
        np.add.at(benchmark_sketch, vocab_lookup[term_ids], projection)
    benchmark_sketch = benchmark_sketch.T * idf[vocabulary]
    corpus_sketch = corpus_sketch * idf[vocabulary]
    corpus_scale = (
        np.sqrt(search.corpus_weight)
        * np.linalg.norm(benchmark_sketch)
        / (np.linalg.norm(corpus_sketch) or 1)
    )
    basis = np.linalg.svd(
        benchmark_sketch + corpus_scale * corpus_sketch, full_matrices=False
    )[2][: search.rank]

    word_vectors = np.ascontiguousarray((basis * idf[vocabulary]).T, np.float32)
    embeddings = _sum_word_vectors(word_vectors, vocab_lookup[terms]) / norms[:, None]
    item_words = np.split(words.hashes, group_offsets(words.counts)[1:-1])
    item_answers = np.split(answers.hashes, group_offsets(answers.counts)[1:-1])
    return {
        "idf": idf,
        "vocabulary": vocabulary,
        "word_vectors": word_vectors,
        # Rescale so a passage has cosine similarity 1 with itself, even if the projection is lossy.
        "queries": embeddings.T / (embeddings**2).sum(axis=1),
        "least_cosines": search.min_cosine
        * np.sqrt((terms > 0).mean(axis=1), dtype=np.float32),
        "quotes": _build_quote_index(words, passages, search),
        "query_items": passages.text,
        "query_offsets": passages.offset,
        "item_ids": items["id"].to_pylist(),
        "item_words": item_words,
        "answers": [
            answer if len(answer) else item[-search.answer_words :]
            for item, answer in zip(item_words, item_answers, strict=True)
        ],
    }


def _compute_tfidf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each passage's TF-IDF vector."""
    passage_indices, term_ids, counts = _count_terms(terms)
    return np.sqrt(np.bincount(passage_indices, (counts * idf[term_ids]) ** 2)).astype(
        np.float32
    )


def _sum_word_vectors(
    word_vectors: np.ndarray, vocab_indices: np.ndarray
) -> np.ndarray:
    sums = np.zeros((len(vocab_indices), word_vectors.shape[1]), np.float32)
    for column in vocab_indices.T:
        sums += word_vectors.take(column, axis=0)
    return sums


def _find_cosine_candidates(
    index: dict, vocab_lookup: np.ndarray, passages: _Passages
) -> Iterator[tuple[float, int, int]]:
    """Yield (cosine, passage, benchmark passage) for each pair that meets the cosine threshold."""
    norms = _compute_tfidf_norms(passages.terms(), index["idf"])
    scaled_queries = index["queries"] / index["least_cosines"]
    for start in range(0, len(norms), _PASSAGE_BATCH_SIZE):
        first_rows = passages.first[start : start + _PASSAGE_BATCH_SIZE]
        half_embeddings = _sum_word_vectors(
            index["word_vectors"],
            vocab_lookup[passages.halves[first_rows[0] : first_rows[-1] + 2]],
        )
        half_scores = half_embeddings @ scaled_queries
        scores = (
            half_scores[first_rows - first_rows[0]]
            + half_scores[first_rows - first_rows[0] + 1]
        )
        for row in np.flatnonzero(
            scores.max(axis=1, initial=0) >= norms[start:][: len(first_rows)]
        ):
            cosines = scores[row] / norms[start + row] * index["least_cosines"]
            for query_idx in np.flatnonzero(cosines >= index["least_cosines"]):
                yield min(float(cosines[query_idx]), 1.0), start + row, query_idx


def _hash_ngrams(
    words: Words, lengths: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each requested length with its n-gram hashes. N-grams may cross text boundaries."""
    hashes = words.hashes
    for length in range(1, max(lengths, default=0) + 1):
        if length > 1:
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + words.hashes[length - 1 :]
        if length in lengths:
            yield length, hashes


def _locate_ngrams(
    words: Words, passages: _Passages, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and starting passage of each n-gram that lies within one text."""
    text_offsets = group_offsets(words.counts)
    starts = starts[
        starts + length <= text_offsets[np.searchsorted(text_offsets, starts, "right")]
    ]
    return (
        starts,
        np.searchsorted(text_offsets[passages.text] + passages.offset, starts, "right")
        - 1,
    )


def _build_quote_index(words: Words, passages: _Passages, search: SearchConfig) -> dict:
    """Index the n-grams that count as verbatim quotes: length -> (sorted hashes, passages)."""
    required_lengths = np.minimum(words.counts, search.min_quote)[passages.text]
    quote_index = {}
    for length, hashes in _hash_ngrams(words, set(required_lengths.tolist())):
        starts, query_indices = _locate_ngrams(
            words, passages, np.arange(len(hashes)), length
        )
        selected = np.flatnonzero(required_lengths[query_indices] == length)
        selected = selected[np.argsort(hashes[starts[selected]])]
        quote_index[length] = hashes[starts[selected]], query_indices[selected]
    return quote_index


def _find_quote_candidates(
    index: dict,
    search: SearchConfig,
    vocab_lookup: np.ndarray,
    words: Words,
    passages: _Passages,
) -> Iterator[tuple[float, int, int]]:
    """Yield (cosine, passage, benchmark passage) for each pair where a verbatim quote starts."""
    for length, hashes in _hash_ngrams(words, index["quotes"]):
        quote_hashes, query_indices = index["quotes"][length]
        prefilter = np.zeros(_NUM_TERM_BUCKETS, bool)
        prefilter[_hash_to_term_id(quote_hashes)] = True
        starts, passage_indices = _locate_ngrams(
            words, passages, np.flatnonzero(prefilter[_hash_to_term_id(hashes)]), length
        )
        first_matches = np.searchsorted(quote_hashes, hashes[starts])
        match_counts = (
            np.searchsorted(quote_hashes, hashes[starts], "right") - first_matches
        )
        match_counts[
            length
            < np.minimum(words.counts[passages.text[passage_indices]], search.min_words)
        ] = 0
        pairs = np.column_stack(
            (
                np.repeat(passage_indices, match_counts),
                query_indices[concat_ranges(first_matches, match_counts)],
            )
        )
        for passage_idx, query_idx in np.unique(pairs, axis=0):
            terms = np.sort(
                passages.halves[passages.first[passage_idx] :][:2].reshape(1, -1)
            )
            embedding = index["word_vectors"][vocab_lookup[terms[0]]].sum(axis=0)
            cosine = (
                embedding
                @ index["queries"][:, query_idx]
                / _compute_tfidf_norms(terms, index["idf"])[0]
            )
            yield min(float(cosine), 1.0), passage_idx, query_idx


def _verify_candidate(
    index: dict,
    search: SearchConfig,
    query_idx: int,
    doc_words: np.ndarray,
    doc_offset: int,
) -> tuple[float, bool, int] | None:
    """Return (overlap, answer found, quoted words) if the candidate's context matches, else None."""
    item_idx = index["query_items"][query_idx]
    passage_words = search.passage_words
    item_offset = index["query_offsets"][query_idx]
    item_window = index["item_words"][item_idx][
        max(item_offset - passage_words, 0) : item_offset + 2 * passage_words
    ]
    answer = index["answers"][item_idx]
    doc_window = doc_words[
        max(doc_offset - len(item_window), 0) : doc_offset
        + passage_words
        + len(item_window)
        + len(answer)
    ]
    weights = index["idf"][_hash_to_term_id(item_window)].astype(float)
    overlap = min(weighted_lcs(item_window, weights, doc_window) / weights.sum(), 1.0)
    quoted_words = longest_common_run(item_window, doc_window)
    answer_found = len(answer) <= len(doc_window) and bool(
        (sliding_window_view(doc_window, len(answer)) == answer).all(axis=1).any()
    )
    min_overlap = search.min_overlap_with_answer if answer_found else search.min_overlap
    if overlap < min_overlap and quoted_words < search.min_quote:
        return None
    if weighted_lcs(item_window, np.ones(len(item_window)), doc_window) < min(
        search.min_words, len(doc_words)
    ):
        return None
    return round(overlap, 4), answer_found, quoted_words


def _search_partition(
    shared: Broadcast, search: SearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = shared.value
    vocab_lookup = _build_vocabulary_lookup(index["vocabulary"])
    for chunk in chunk_batches(batches, _CHUNK_BYTES):
        words = _tokenize_alphanumeric(chunk["text"])
        passages = _split_passages(words, search.passage_words)
        text_offsets = group_offsets(words.counts)
        matches = {}
        cosine_candidates = sorted(
            _find_cosine_candidates(index, vocab_lookup, passages), reverse=True
        )
        quote_candidates = sorted(
            _find_quote_candidates(index, search, vocab_lookup, words, passages),
            reverse=True,
        )
        for cosine, passage_idx, query_idx in chain(
            cosine_candidates, quote_candidates
        ):
            doc_idx = passages.text[passage_idx]
            item_idx = index["query_items"][query_idx]
            if (doc_idx, item_idx) in matches:
                continue
            doc_words = words.hashes[text_offsets[doc_idx] : text_offsets[doc_idx + 1]]
            if evidence := _verify_candidate(
                index, search, query_idx, doc_words, passages.offset[passage_idx]
            ):
                ids = chunk["doc_id"][doc_idx].as_py(), index["item_ids"][item_idx]
                matches[doc_idx, item_idx] = (*ids, round(cosine, 4), *evidence)
        if matches:
            yield pa.RecordBatch.from_struct_array(
                pa.array(matches.values(), _MATCH_TYPE)
            )
