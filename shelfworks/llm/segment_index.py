"""Partition-based candidate generation for a Jaccard join (Deng, Li, Wen and Feng, 2015).

Sets are grouped into size bands, and each band partitions the shingle hash space into segments. Two
sets that meet the threshold differ in at most H shingles. A set is indexed by its subset in each
segment and by that subset's 1-deletion variants (the subset with one shingle removed). To search,
a set allocates H + 1 *probes* across its segments: the first probe in a segment finds the sets that
match exactly there, and the second finds those that differ by one shingle. By the pigeonhole
principle, any allocation finds all similar sets, so each set picks the one with the shortest
posting lists. This keeps boilerplate and empty segments out of the join.

A posting list is identified by a digest of its members, so two near-duplicates that match in
hundreds of segments share one list rather than hundreds.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfworks.llm.arrays import (
    group_offsets,
    distinct,
    group_sums,
    mix64,
    group_indices,
    concat_ranges,
    run_start_mask,
    hash_to_bucket,
)
from shelfworks.llm.blocks import Block, BlockTable, LookupRequests, id_column, stored

# Per signature: the number of sets that have it as an exact subset, the number that have it as a
# 1-deletion variant, and a digest of those sets' ids.
_POSTING_STATS_DTYPE = np.dtype(
    [("whole", np.float32), ("less_one", np.float32), ("members", np.uint64)]
)


class _Signatures(NamedTuple):
    """Signatures per (set, band) pair. A pair's segments are contiguous, as are their shingles."""

    row: np.ndarray
    n_probes: np.ndarray
    n_segments: np.ndarray
    segment_sizes: np.ndarray
    whole: np.ndarray
    less_one: np.ndarray


def build_segment_index(sets: BlockTable, threshold: Fraction) -> DataFrame:
    """Materialize the pruned sets with their posting list ids.

    ``holds`` contains the lists a set belongs to, and ``probes`` the lists it searches. If two sets
    are similar, each probes a list that contains the other. A set's ``typicality`` increases with
    the number of sets that share its subsets.
    """

    def compute_block_stats(block: Block) -> LookupRequests:
        signatures = _compute_signatures(block, threshold)
        keys, _, codes = distinct(
            np.concatenate((signatures.whole, signatures.less_one))
        )
        postings = np.zeros(len(codes), _POSTING_STATS_DTYPE)
        exact_postings, deletion_postings = np.split(postings, [len(signatures.whole)])
        exact_postings["whole"] = deletion_postings["less_one"] = 1
        exact_postings["members"] = np.repeat(
            mix64(block["doc_id"][signatures.row]), signatures.n_segments
        )
        deletion_postings["members"] = np.repeat(
            mix64(exact_postings["members"]), signatures.segment_sizes
        )
        return keys, _sum_posting_stats(postings, codes, len(keys))

    def merge_stats(keys: np.ndarray, lists: np.ndarray) -> np.ndarray:
        unique_keys, _, codes = distinct(keys)
        return _sum_posting_stats(lists, codes, len(unique_keys))[codes]

    posting_stats = sets.ask(
        compute_block_stats, merge_stats, _POSTING_STATS_DTYPE, _POSTING_STATS_DTYPE
    )
    schema = (
        "doc_id bigint, class_id bigint, size bigint, shared bigint, shingles binary, "
        "typicality double, holds array<bigint>, probes array<bigint>"
    )
    return stored(sets.to_rows(partial(_index_block, threshold), schema, posting_stats))


def _compute_signatures(block: Block, threshold: Fraction) -> _Signatures:
    """Compute the exact and 1-deletion signatures of each set in each of its size bands.

    Bands double in size. Two sets are compared in the band of the one with fewer shared shingles.
    """
    numerator, denominator = threshold.as_integer_ratio()
    nonempty_rows = np.flatnonzero(block["shared"])
    min_band = np.frexp(-(-block["size"][nonempty_rows] * numerator // denominator))[1]
    n_bands = np.frexp(block["shared"][nonempty_rows])[1] - min_band + 1
    row = np.repeat(nonempty_rows, n_bands)
    band = concat_ranges(min_band, n_bands)
    n_shared = block["shared"][row]
    band_max_size = (1 << band) - 1

    def max_differences(overlap: np.ndarray) -> np.ndarray:
        return overlap * (denominator - numerator) // numerator

    # Shingles unique to this set already count as differences.
    n_probes = (
        max_differences(np.minimum(n_shared, band_max_size))
        - (block["size"][row] - n_shared)
        + 1
    )
    n_segments = max_differences(band_max_size) + 1

    shingles = block["shingles"][
        concat_ranges(group_offsets(block["shared"])[row], n_shared)
    ]
    first_segment = np.repeat(group_offsets(n_segments)[:-1], n_shared)
    segment = first_segment + hash_to_bucket(shingles, np.repeat(n_segments, n_shared))
    segment_sizes = np.bincount(segment, minlength=n_segments.sum())
    shingle_hashes = mix64(shingles)
    segment_hashes = mix64(concat_ranges(band << 32, n_segments)) + group_sums(
        shingle_hashes, segment_sizes, np.uint64
    )
    return _Signatures(
        row,
        n_probes,
        n_segments,
        segment_sizes,
        segment_hashes,
        segment_hashes[segment] - shingle_hashes,
    )


def _sum_posting_stats(
    lists: np.ndarray, codes: np.ndarray, n_groups: int
) -> np.ndarray:
    totals = np.zeros(n_groups, _POSTING_STATS_DTYPE)
    for field in _POSTING_STATS_DTYPE.names:
        np.add.at(totals[field], codes, lists[field])
    return totals


def allocate_probes(
    first_cost: np.ndarray,
    second_cost: np.ndarray,
    n_segments: np.ndarray,
    n_probes: np.ndarray,
) -> np.ndarray:
    """Greedily allocate 0, 1 or 2 probes per segment, cheapest first for each (set, band) pair."""
    segment = np.tile(np.arange(len(first_cost)), 2)
    # A segment's second probe can only be selected after its first.
    cost = np.concatenate((first_cost, np.maximum(first_cost, second_cost)))
    cost_order = np.lexsort((cost, group_indices(n_segments)[segment]))
    selected = cost_order[concat_ranges(group_offsets(2 * n_segments)[:-1], n_probes)]
    return np.bincount(segment[selected], minlength=len(first_cost))


def _index_block(threshold: Fraction, block: Block, lists: np.ndarray) -> dict:
    signatures = _compute_signatures(block, threshold)
    n_rows = len(block["doc_id"])
    codes = distinct(np.concatenate((signatures.whole, signatures.less_one))).codes
    exact_stats, deletion_stats = np.split(lists[codes], [len(signatures.whole)])
    # Count the other sets whose subset is equal, has one extra shingle, or lacks a given shingle.
    n_equal = exact_stats["whole"] - 1
    n_supersets = exact_stats["less_one"]
    n_subsets = deletion_stats["whole"]
    n_neighbors = n_supersets + group_sums(
        n_subsets, signatures.segment_sizes, np.float32
    )
    probes = allocate_probes(
        n_equal, n_neighbors, signatures.n_segments, signatures.n_probes
    )

    row = np.repeat(signatures.row, signatures.n_segments)
    segment = group_indices(signatures.segment_sizes)
    support = np.bincount(row, np.log1p(n_equal) * signatures.segment_sizes, n_rows)
    n_bands = np.bincount(signatures.row, minlength=n_rows)
    # The digest identifies the exact posting list, and its bitwise complement the 1-deletion list.
    member_lists = [
        (row, exact_stats["members"], n_equal + n_supersets > 0),
        (row[segment], ~deletion_stats["members"], n_subsets > 0),
    ]
    probe_lists = [
        (row, exact_stats["members"], (probes > 0) & (n_equal > 0)),
        (row, ~exact_stats["members"], (probes > 1) & (n_supersets > 0)),
        (
            row[segment],
            deletion_stats["members"],
            (probes[segment] > 1) & (n_subsets > 0),
        ),
    ]
    shingles = np.split(block["shingles"], group_offsets(block["shared"])[1:-1])
    return {
        "doc_id": id_column(block),
        "class_id": id_column(block, "class_id"),
        "size": block["size"],
        "shared": block["shared"],
        "shingles": [row_shingles.tobytes() for row_shingles in shingles],
        "typicality": support / np.maximum(n_bands * block["size"], 1),
        "holds": _group_posting_lists_by_row(member_lists, n_rows),
        "probes": _group_posting_lists_by_row(probe_lists, n_rows),
    }


def _group_posting_lists_by_row(
    postings: list[tuple[np.ndarray, ...]], n_rows: int
) -> pa.Array:
    """Collect each row's distinct posting list ids from ``(rows, list_ids, mask)`` triples."""
    rows = np.concatenate([rows[mask] for rows, _, mask in postings])
    list_ids = np.concatenate([list_ids[mask] for _, list_ids, mask in postings]).view(
        np.int64
    )
    order = np.lexsort((list_ids, rows))
    order = order[run_start_mask(rows[order]) | run_start_mask(list_ids[order])]
    offsets = group_offsets(np.bincount(rows[order], minlength=n_rows))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), list_ids[order])
