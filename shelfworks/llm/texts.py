"""Vectorized tokenization and hashing over a flat array of UTF-8 bytes, avoiding Python loops."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfworks.llm.arrays import group_offsets, group_sums, mix64, concat_ranges

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """Tokenized texts: the hash and byte length of each word, and the word count per text."""

    hashes: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def chunk_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of about ``target_bytes`` of non-null ``text``."""
    for batch in batches:
        row_offsets = group_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
        split_points = np.linspace(
            0, row_offsets[-1], -(-row_offsets[-1] // target_bytes) + 1
        )
        for start, end in pairwise(
            np.unique(np.searchsorted(row_offsets, split_points))
        ):
            yield batch.slice(start, end - start)


def text_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``terminator`` to each non-null text; return the flat bytes and the size per text."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), terminator, b"")
    sizes = pc.binary_length(terminated).to_numpy().astype(np.int64)
    return np.frombuffer(terminated.buffers()[2], np.uint8, sizes.sum()), sizes


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive character range ``first`` to ``last``."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return data + between(data, "A", "Z").view(np.uint8) * np.uint8(32)


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not whitespace (space, or tab to carriage return)."""
    return (data != ord(" ")) & ~between(data, "\t", "\r")


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over the full length of each byte span."""
    chunks = sliding_uint64(data)
    hashes = mix64(
        (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) ^ mix64(lengths)
    )
    long_idx = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_idx] - 1) // 8
    chunk_offsets = concat_ranges(1, n_tail_chunks) * 8
    chunk_lengths = np.minimum(
        np.repeat(lengths[long_idx], n_tail_chunks) - chunk_offsets, 8
    )
    tail_hashes = mix64(
        (
            chunks[np.repeat(starts[long_idx], n_tail_chunks) + chunk_offsets]
            & _LOW_BYTE_MASKS[chunk_lengths]
        )
        ^ mix64(-chunk_offsets)
    )
    hashes[long_idx] = mix64(
        hashes[long_idx] + group_sums(tail_hashes, n_tail_chunks, np.uint64)
    )
    return hashes


def tokenize_bytes(data: np.ndarray, sizes: np.ndarray, word_mask: np.ndarray) -> Words:
    """Tokenize into runs of bytes set in ``word_mask``. Every text must end in a non-word byte."""
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - starts
    counts = np.diff(np.searchsorted(starts, group_offsets(sizes)))
    return Words(hash_spans(data, starts, lengths), lengths, counts)


def tokenize_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split the texts on whitespace."""
    data, sizes = text_bytes(texts, b" ")
    return tokenize_bytes(ascii_lower(data), sizes, non_whitespace_mask(data))
