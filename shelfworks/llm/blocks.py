"""Corpus-wide lookups for operators that need a value for every word or phrase.

Shuffling one row per word would move many times the size of the text. Instead, documents are stored
in compressed *blocks* of a few megabytes. Each block pre-aggregates its keys and sends them, as
packed arrays, to the *shards* that own their hash ranges. The shards compute the results, which are
then cogrouped with the requesting block. A shard receives a key at most once per block, which
limits skew from hot keys. The shard count scales with the block count, so the size of each stays
bounded as the corpus grows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfworks.llm.arrays import (
    group_offsets,
    distinct,
    run_start_mask,
    hash_to_bucket,
)
from shelfworks.llm.texts import chunk_batches, tokenize_on_whitespace
from shelfworks.operators.joins import union_all
from shelfworks.sources.scratch import materialize

BLOCK_BYTES = 4 << 20

# Sentinel for null ids within a block, chosen so that nulls sort last.
NULL_ID = np.iinfo(np.int64).max

Block = dict[str, np.ndarray]
# Sorted 64-bit hash keys and a payload (scalar or record) for each.
LookupRequests = tuple[np.ndarray, np.ndarray]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Rows may be large, so the writer must check its buffer sizes after every row.
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, _WRITER_OPTIONS)
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class LookupResults(NamedTuple):
    """Materialized lookup results, one for each request made by the blocks."""

    rows: DataFrame
    dtype: np.dtype

    def totals(self, *metrics: Callable[[np.ndarray], np.ndarray]) -> list[int]:
        """Sum each metric over all lookup results."""
        dtype = self.dtype
        column_names = [f"total{i}" for i in range(len(metrics))]

        def compute_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results = _from_binary_array(batch["answers"], dtype)
                yield pa.record_batch(
                    [[int(metric(results).sum())] for metric in metrics], column_names
                )

        schema = ", ".join(f"{name} bigint" for name in column_names)
        totals = (
            self.rows.mapInArrow(compute_partial_sums, schema).groupBy().sum().first()
        )
        return [total or 0 for total in totals]


class BlockTable:
    """A materialized table of blocks, each a small set of named arrays.

    Per-block callbacks take the block as their first argument, followed by that block's results
    from each of the ``lookups``, in request order.
    """

    def __init__(self, df: DataFrame) -> None:
        self._rows = stored(df)

    @classmethod
    def of(
        cls, docs_df: DataFrame, encode: Callable[[pa.RecordBatch], Block]
    ) -> BlockTable:
        """Build blocks with ``doc_id``, ``has_id`` and the arrays returned by ``encode``.

        Null text is treated as empty.
        """

        def encode_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_batches(batches, BLOCK_BYTES):
                id_arrays = {
                    "doc_id": chunk["doc_id"].fill_null(NULL_ID).to_numpy(),
                    "has_id": np.asarray(chunk["doc_id"].is_valid()),
                }
                yield pa.record_batch(
                    {"arrays": [_serialize_block(id_arrays | encode(chunk))]}
                )

        extra_columns = [
            name for name in docs_df.columns if name not in ("doc_id", "text")
        ]
        normalized_df = docs_df.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text", *extra_columns
        )
        blocks_df = normalized_df.mapInArrow(encode_blocks, "arrays binary")
        return cls(
            blocks_df.selectExpr("monotonically_increasing_id() AS block", "arrays")
        )

    def to_rows(
        self, func: Callable[..., dict], schema: str, *lookups: LookupResults
    ) -> DataFrame:
        """Apply ``func`` to each block and return its columns, preceded by the ``block`` id."""
        dtypes = [lookup.dtype for lookup in lookups]

        def process_block(
            block: pa.Scalar, serialized: pa.Scalar, *results: np.ndarray
        ) -> pa.Table:
            output = pa.table(
                func(_deserialize_block(serialized.as_buffer()), *results)
            )
            return output.add_column(0, "block", pa.repeat(block, len(output)))

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, serialized in zip(
                    batch["block"], batch["arrays"], strict=True
                ):
                    yield from process_block(block, serialized).to_batches()

        def process_cogroup(block_rows: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("shard")
            results = [
                _from_binary_array(responses[f"answers{i}"], dtype)
                for i, dtype in enumerate(dtypes)
            ]
            return process_block(
                block_rows["block"][0], block_rows["arrays"][0], *results
            )

        schema = f"block bigint, {schema}"
        if not lookups:
            return self._rows.mapInArrow(process_partition, schema)
        responses_df = union_all(
            lookup.rows.withColumnRenamed("answers", f"answers{i}")
            for i, lookup in enumerate(lookups)
        )
        cogrouped = self._rows.groupBy("block").cogroup(responses_df.groupBy("block"))
        return cogrouped.applyInArrow(process_cogroup, schema)

    def transform(
        self, func: Callable[..., Block], *lookups: LookupResults
    ) -> BlockTable:
        """Apply ``func`` to each block and return a table of the resulting blocks."""

        def transform_block(*inputs: Block | np.ndarray) -> dict:
            return {"arrays": [_serialize_block(func(*inputs))]}

        return BlockTable(self.to_rows(transform_block, "arrays binary", *lookups))

    def ask(
        self,
        build_requests: Callable[..., LookupRequests],
        resolve: Callable[[np.ndarray, np.ndarray], np.ndarray],
        payload_dtype: np.dtype,
        result_dtype: np.dtype,
        *lookups: LookupResults,
    ) -> LookupResults:
        """Shuffle lookup requests by key, resolve them and materialize the results by block.

        ``resolve`` receives one shard's keys and payloads, unordered, and returns a result for each.
        """
        num_partitions = int(
            self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_shards = max(self._rows.count(), num_partitions)

        def partition_requests(*inputs: Block | np.ndarray) -> dict:
            keys, payloads = build_requests(*inputs)
            shard_ids = hash_to_bucket(keys, num_shards)
            starts = np.flatnonzero(run_start_mask(shard_ids))
            offsets = np.append(starts, len(keys))
            return {
                "shard": shard_ids[starts],
                "questions": np.diff(offsets),
                "keys": _to_binary_array(keys, offsets),
                "details": _to_binary_array(
                    payloads.astype(payload_dtype, copy=False), offsets
                ),
            }

        def resolve_shard(requests: pa.Table) -> pa.Table:
            keys = _from_binary_array(requests["keys"], np.uint64)
            payloads = _from_binary_array(requests["details"], payload_dtype)
            offsets = group_offsets(requests["questions"].to_numpy())
            results = _to_binary_array(
                resolve(keys, payloads).astype(result_dtype, copy=False), offsets
            )
            return requests.select(["block", "shard"]).append_column("answers", results)

        schema = "shard bigint, questions bigint, keys binary, details binary"
        requests_by_shard = self.to_rows(partition_requests, schema, *lookups).groupBy(
            "shard"
        )
        responses_df = requests_by_shard.applyInArrow(
            resolve_shard, "block bigint, shard bigint, answers binary"
        )
        return LookupResults(stored(responses_df), np.dtype(result_dtype))

    def count(
        self,
        build_requests: Callable[..., LookupRequests],
        dtype: type,
        *lookups: LookupResults,
    ) -> LookupResults:
        """Sum each key's per-block counts across the corpus, capped at the maximum of ``dtype``."""
        max_value = (np.iinfo if np.issubdtype(dtype, np.integer) else np.finfo)(
            dtype
        ).max

        def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
            codes = distinct(keys).codes
            return np.minimum(np.bincount(codes, counts), max_value).astype(dtype)[
                codes
            ]

        return self.ask(
            build_requests, sum_by_key, np.dtype(np.uint32), np.dtype(dtype), *lookups
        )


def id_column(block: Block, name: str = "doc_id") -> pa.Array:
    """Return an Arrow array with one id per document, null where the document has no id."""
    return pa.array(block[name], mask=~block["has_id"])


def encode_words(piece: pa.RecordBatch) -> Block:
    """Dictionary-encode lowercased, whitespace-delimited words with a per-block ``vocabulary``."""
    words = tokenize_on_whitespace(piece["text"])
    encoded = pa.array(words.hashes).dictionary_encode()
    # Splitting the indices into four byte planes improves compression.
    byte_planes = encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T.ravel()
    return {
        "vocabulary": encoded.dictionary.to_numpy(),
        "planes": byte_planes,
        "n_words": words.counts,
    }


def get_word_ids(block: Block) -> np.ndarray:
    """Return the words stored by ``encode_words`` as indices into the block's vocabulary."""
    return np.stack(block["planes"].reshape(4, -1), axis=1).view(np.int32).ravel()


def _serialize_block(block: Block) -> bytes:
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in block.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_block(buffer: pa.Buffer) -> Block:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(buffer, options=options).read_next_batch()
    return {name: np.asarray(batch[name].values) for name in batch.column_names}


def _to_binary_array(values: np.ndarray, limits: np.ndarray) -> pa.Array:
    """Split ``values`` at the offsets in ``limits`` into a zero-copy Arrow binary array."""
    offsets = pa.array(limits * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(limits) - 1, [None, offsets, data])


def _from_binary_array(
    parts: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    return np.frombuffer(b"".join(filter(None, parts.to_pylist())), dtype)
