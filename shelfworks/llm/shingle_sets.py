"""Convert documents to word shingle sets, pruned for similarity search.

Exact duplicates form an equivalence class with one representative row. A shingle unique to one
class adds to the set size but never to an intersection, so such shingles are counted but not
stored. Shingles are identified by 64-bit hashes, and duplicates by 128-bit digests.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from shelfworks.llm.arrays import (
    GOLDEN_RATIO_64,
    group_offsets,
    group_sums,
    argsort_hashes,
    mix64,
    group_indices,
    concat_ranges,
    run_start_mask,
)
from shelfworks.llm.blocks import (
    Block,
    BlockTable,
    LookupRequests,
    encode_words,
    get_word_ids,
)
from shelfworks.llm.copies import get_duplicate_groups, find_exact_duplicates

_MAX_COUNT = np.iinfo(np.uint32).max


def build_pruned_sets(docs: DataFrame, width: int, threshold: Fraction) -> BlockTable:
    """Build blocks with each row's ``class_id``, set ``size``, ``shared`` count and ``shingles``.

    A row keeps its shared shingles, sorted, only if it is its class's representative and they make
    up at least ``threshold`` of its set. With fewer, it cannot meet the similarity threshold with
    any other set.
    """
    blocks = BlockTable.of(docs.select("doc_id", "text"), encode_words)

    def count_block_shingles(block: Block) -> LookupRequests:
        shingles, _ = _distinct_shingle_row_pairs(*_hash_shingles(block, width))
        starts = np.flatnonzero(run_start_mask(shingles))
        return shingles[starts], np.diff(starts, append=len(shingles))

    duplicates = find_exact_duplicates(
        blocks, lambda block: _compute_set_digests(*_hash_shingles(block, width))
    )
    doc_frequencies = blocks.count(count_block_shingles, np.uint32)
    return blocks.transform(
        partial(_prune_block, width, threshold), duplicates, doc_frequencies
    )


def _hash_shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the count per row. Short texts are padded to one shingle."""
    n_words = block["n_words"]
    padded_lengths = np.where(n_words > 0, np.maximum(n_words, width), 0)
    offsets = group_offsets(padded_lengths)
    word_hashes = np.zeros(offsets[-1] + width, np.uint64)
    word_hashes[concat_ranges(offsets[:-1], n_words)] = block["vocabulary"][
        get_word_ids(block)
    ]
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for step in range(width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += word_hashes[step : step + len(window_hashes)]
    counts = np.maximum(padded_lengths - width + 1, 0)
    return mix64(window_hashes[concat_ranges(offsets[:-1], counts)]), counts


def _distinct_shingle_row_pairs(
    shingles: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle, row) pairs in sorted order."""
    order = argsort_hashes(shingles)
    shingles = shingles[order]
    rows = group_indices(counts)[order]
    is_first = run_start_mask(shingles) | run_start_mask(rows)
    return shingles[is_first], rows[is_first]


def _compute_set_digests(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    digest_halves = (
        group_sums(hashes, counts, np.uint64) for hashes in (shingles, mix64(shingles))
    )
    return np.column_stack(list(digest_halves))


def _prune_block(
    width: int,
    threshold: Fraction,
    block: Block,
    copies: np.ndarray,
    counts: np.ndarray,
) -> Block:
    hashed_shingles = _hash_shingles(block, width)
    n_rows = len(block["doc_id"])
    duplicate_groups = get_duplicate_groups(
        block, _compute_set_digests(*hashed_shingles), copies
    )
    is_matchable = (block["n_words"] > 0) & block["has_id"]
    class_id = np.where(is_matchable, duplicate_groups.lowest_id, block["doc_id"])
    # A shingle unique to a class occurs in class_size rows. Only representative rows keep shingles.
    class_size = np.minimum(duplicate_groups.copies, _MAX_COUNT - 1)
    class_size[~(duplicate_groups.leads & is_matchable)] = _MAX_COUNT

    shingles, rows = _distinct_shingle_row_pairs(*hashed_shingles)
    is_shared = counts[np.cumsum(run_start_mask(shingles)) - 1] > class_size[rows]
    set_size, n_shared = (
        np.bincount(row_idx, minlength=n_rows) for row_idx in (rows, rows[is_shared])
    )
    n_shared[n_shared * threshold.denominator < set_size * threshold.numerator] = 0
    keep_mask = is_shared & (n_shared > 0)[rows]
    return {
        "doc_id": block["doc_id"],
        "has_id": block["has_id"],
        "class_id": class_id,
        "size": set_size,
        "shared": n_shared,
        "shingles": shingles[keep_mask][np.argsort(rows[keep_mask], kind="stable")],
    }
