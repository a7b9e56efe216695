"""Exact duplicate detection across blocks using 128-bit digests."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from shelfworks.llm.arrays import run_start_mask
from shelfworks.llm.blocks import LookupResults, Block, BlockTable

# A duplicate group within a block: the second half of its digest, its lowest id and its row count.
_DIGEST_RECORD_DTYPE = np.dtype(
    [("digest", np.uint64), ("doc_id", np.int64), ("copies", np.int64)]
)
# The corpus-wide lowest id and row count, and whether the requesting block has the canonical row.
_DUPLICATE_GROUP_DTYPE = np.dtype(
    [("doc_id", np.int64), ("copies", np.int64), ("leads", bool)]
)


class DuplicateGroups(NamedTuple):
    """For each row: its duplicate group's lowest id and size, and whether the row is canonical."""

    lowest_id: np.ndarray
    copies: np.ndarray
    leads: np.ndarray


def find_exact_duplicates(
    blocks: BlockTable, get_digests: Callable[[Block], np.ndarray]
) -> LookupResults:
    """Run the corpus-wide duplicate lookup used by ``get_duplicate_groups``.

    ``get_digests`` returns the digests of a block's rows as two 64-bit columns.
    """

    def deduplicate_block(block: Block) -> tuple[np.ndarray, np.ndarray]:
        keys, records = _build_digest_records(block, get_digests(block))
        _, canonical_indices, sizes = _group_duplicates(keys, records)
        records["copies"][canonical_indices] = sizes
        return keys[canonical_indices], records[canonical_indices]

    def merge_groups(keys: np.ndarray, records: np.ndarray) -> np.ndarray:
        group_ids, canonical_indices, sizes = _group_duplicates(keys, records)
        results = np.zeros(len(keys), _DUPLICATE_GROUP_DTYPE)
        results["doc_id"], results["copies"] = (
            records["doc_id"][canonical_indices][group_ids],
            sizes[group_ids],
        )
        results["leads"][canonical_indices] = True
        return results

    return blocks.ask(
        deduplicate_block, merge_groups, _DIGEST_RECORD_DTYPE, _DUPLICATE_GROUP_DTYPE
    )


def get_duplicate_groups(
    block: Block, digests: np.ndarray, results: np.ndarray
) -> DuplicateGroups:
    group_ids, canonical_indices, _ = _group_duplicates(
        *_build_digest_records(block, digests)
    )
    is_canonical = np.zeros(len(group_ids), bool)
    is_canonical[canonical_indices] = results["leads"]
    return DuplicateGroups(
        results["doc_id"][group_ids], results["copies"][group_ids], is_canonical
    )


def _build_digest_records(
    block: Block, digests: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    records = np.ones(len(digests), _DIGEST_RECORD_DTYPE)
    records["digest"], records["doc_id"] = digests[:, 1], block["doc_id"]
    return digests[:, 0], records


def _group_duplicates(
    keys: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group records by their full digest.

    Returns each record's group id, the index of each group's lowest-id record, and each group's
    size. Groups are ordered by key.
    """
    order = np.lexsort((records["doc_id"], records["digest"], keys))
    is_group_start = run_start_mask(keys[order]) | run_start_mask(
        records["digest"][order]
    )
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return group_ids, order[is_group_start], np.bincount(group_ids, records["copies"])
