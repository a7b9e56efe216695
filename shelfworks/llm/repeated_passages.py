"""Exact substring deduplication across documents, using suffix arrays and prefix-free parsing.

A rolling hash selects *triggers*, short strings that split the text wherever they occur. A *phrase*
runs from one trigger to the end of the next, and the distinct phrases form the *dictionary*. No
phrase suffix is a prefix of another, so corpus suffixes sort first by the rest of their phrase and
then by the text that follows (Boucher et al., 2019). Only the minimum match length matters here, so
the following text is ranked by its raw bytes and no sequence of phrase ids is built. In this order,
suffixes with a common prefix are adjacent, and a repeated phrase is sorted only once.

Triggers are closed syncmers (Edgar, 2021), so every substring of the minimum length contains one.
Equal substrings therefore have the same first trigger, which serves as the partition key. Repeats
are found exactly, in three steps:

1. Exclude later exact duplicates of a document. They are removed in full and add no new matches.
2. Count the triggers. A trigger that occurs only once in the corpus cannot be part of a repeat.
3. Shuffle the remaining phrases, each with enough context to cover the minimum length, and sort
   them bytewise. The suffixes of a hot trigger are spread across all tasks to avoid skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from shelfworks.llm.arrays import (
    GOLDEN_RATIO_64,
    DistinctHashes,
    group_offsets,
    distinct,
    group_sums,
    argsort_hashes,
    group_indices,
    concat_ranges,
    run_start_mask,
)
from shelfworks.llm.blocks import NULL_ID, Block, BlockTable, LookupRequests, id_column
from shelfworks.llm.copies import get_duplicate_groups, find_exact_duplicates
from shelfworks.llm.texts import sliding_uint64, hash_spans, text_bytes

_MAX_COUNT = np.iinfo(np.uint16).max
# Approximate phrases per sort batch in a shard. Phrases with the same trigger stay in one batch.
_SORTED_TOGETHER = 20_000


@dataclass(frozen=True)
class _Layout:
    """Sizes and dtypes derived from the minimum match length.

    A suffix's *lead* is the number of bytes before its first trigger. A phrase's *context* holds
    the first ``length`` bytes of each of its suffixes, with the trigger at a fixed offset.
    """

    length: int

    @property
    def hashed(self) -> int:
        return min(8, max(1, self.length // 4))

    @property
    def leads(self) -> int:
        return (self.length - self.hashed + 1) // 2

    @property
    def trigger(self) -> int:
        return self.leads + self.hashed

    @property
    def width(self) -> int:
        return self.leads - 1 + self.length

    @property
    def entry_type(self) -> np.dtype:
        """Dtype of a phrase entry: earliest document id, range of suffix leads, and context."""
        lead_fields = [("least_lead", np.int16), ("most_lead", np.int16)]
        return np.dtype(
            [("doc_id", np.int64), *lead_fields, ("context", np.uint8, (self.width,))]
        )

    @property
    def answer_type(self) -> np.dtype:
        """Dtype of a lookup result: one bit per lead, set if an earlier document has a match."""
        return np.dtype([("repeats", np.uint8, (-(-self.leads // 8),))])


class _Phrases(NamedTuple):
    """Phrase occurrences: start offset of the closing trigger, lead range, and document id."""

    trigger_at: np.ndarray
    least_lead: np.ndarray
    most_lead: np.ndarray
    doc_id: np.ndarray

    def only(self, selection: np.ndarray) -> _Phrases:
        return _Phrases(*(column[selection] for column in self))


def remove_repeated_passages(
    docs: DataFrame, min_length: int = 50, hot_count: int = _MAX_COUNT
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs under a lower ``doc_id``.

    Texts are compared as raw UTF-8 without normalization, and matches never cross document
    boundaries. A trigger that occurs at least ``hot_count`` times is spread across tasks, which
    does not affect the result.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the removed ranges, as byte offsets
    ``start`` and exclusive ``end``), ``kept`` (the remaining bytes) and ``text`` (``kept`` decoded,
    with U+FFFD for partially removed characters).

    Null text is treated as empty, and long texts are not truncated. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Returns one row per input row,
    including duplicates, so empty input gives empty output. Other columns are ignored.
    """
    if not 2 <= min_length <= 10_000 or not 2 <= hot_count <= _MAX_COUNT:
        raise ValueError(
            f"min_length runs from 2 to 10000, hot_count from 2 to {_MAX_COUNT}"
        )
    layout = _Layout(min_length)

    def count_block_triggers(block: Block, duplicates: np.ndarray) -> LookupRequests:
        triggers = _hash_triggers(
            layout, block, _extract_phrases(layout, block, duplicates)
        )
        return triggers.values, np.bincount(triggers.codes)

    def build_phrase_requests(
        block: Block, duplicates: np.ndarray, trigger_counts: np.ndarray
    ) -> LookupRequests:
        return _find_shared_phrases(
            layout, hot_count, block, duplicates, trigger_counts
        )[2]

    blocks = BlockTable.of(docs.select("doc_id", "text"), partial(_parse_block, layout))
    lookup_results = [find_exact_duplicates(blocks, _get_digests)]
    lookup_results.append(
        blocks.count(count_block_triggers, np.uint16, *lookup_results)
    )
    sort_shard = partial(_sort_shard, layout)
    lookup_results.append(
        blocks.ask(
            build_phrase_requests,
            sort_shard,
            layout.entry_type,
            layout.answer_type,
            *lookup_results,
        )
    )
    schema = "doc_id bigint, n_bytes bigint, start array<bigint>, end array<bigint>, kept binary"
    return blocks.to_rows(
        partial(_find_removal_spans, layout, hot_count), schema, *lookup_results
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "arrays_zip(start, `end`) AS spans",
        "kept",
        "make_valid_utf8(string(kept)) AS text",
    )


def _parse_block(layout: _Layout, piece: pa.RecordBatch) -> Block:
    """Extract bytes, digests and triggers (windows whose minimum rolling hash is at either end)."""
    data, sizes = text_bytes(piece["text"])
    multiplier = np.uint64((int(GOLDEN_RATIO_64) << 64 - 8 * layout.hashed) % 2**64)
    hashes = (sliding_uint64(data) * multiplier).view(np.uint32)[1::2].copy()
    window_min, window_size = hashes, 1
    while window_size <= layout.leads:
        step = min(window_size, layout.leads + 1 - window_size)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        window_size = window_size + step
    is_trigger = (window_min == hashes[: len(window_min)]) | (
        window_min == hashes[layout.leads :]
    )
    hashers = (
        blake2b(text, digest_size=16)
        for text in np.split(data, group_offsets(sizes)[1:-1])
    )
    digests = np.frombuffer(b"".join(hasher.digest() for hasher in hashers), np.uint64)
    return {
        "data": data,
        "sizes": sizes,
        "cuts": np.packbits(is_trigger),
        "digests": digests,
    }


def _get_digests(block: Block) -> np.ndarray:
    return block["digests"].reshape(-1, 2)


def _duplicate_mask(block: Block, duplicates: np.ndarray) -> np.ndarray:
    return (
        block["doc_id"]
        > get_duplicate_groups(block, _get_digests(block), duplicates).lowest_id
    )


def _extract_phrases(layout: _Layout, block: Block, duplicates: np.ndarray) -> _Phrases:
    """Return the phrases where a minimum-length substring can start and fit within its document."""
    trigger_starts = np.flatnonzero(np.unpackbits(block["cuts"]).view(bool))
    doc_offsets = group_offsets(block["sizes"])
    row = group_indices(np.diff(np.searchsorted(trigger_starts, doc_offsets)))
    max_lead = np.minimum(
        np.diff(trigger_starts, prepend=-1) - 1, trigger_starts - doc_offsets[row]
    )
    min_lead = np.maximum(trigger_starts + layout.length - doc_offsets[row + 1], 0)
    is_candidate = (min_lead <= max_lead) & ~_duplicate_mask(block, duplicates)[row]
    return _Phrases(trigger_starts, min_lead, max_lead, block["doc_id"][row]).only(
        is_candidate
    )


def _hash_triggers(layout: _Layout, block: Block, phrases: _Phrases) -> DistinctHashes:
    lengths = np.full(len(phrases.trigger_at), layout.trigger)
    return distinct(hash_spans(block["data"], phrases.trigger_at, lengths))


def _find_shared_phrases(
    layout: _Layout,
    hot_count: int,
    block: Block,
    duplicates: np.ndarray,
    trigger_counts: np.ndarray,
) -> tuple[_Phrases, np.ndarray, LookupRequests]:
    """Return the phrases with a repeated trigger, their entry indices, and the keyed entries."""
    phrases = _extract_phrases(layout, block, duplicates)
    frequency = trigger_counts[_hash_triggers(layout, block, phrases).codes]
    phrases = phrases.only(frequency > 1)
    is_hot = frequency[frequency > 1] >= hot_count
    unique_idx, codes = _deduplicate_entries(
        _build_entries(layout, block["data"], phrases)
    )
    unique_phrases = phrases.only(unique_idx)._replace(
        doc_id=_min_id_per_group(phrases.doc_id, codes, len(unique_idx))
    )

    # Split each hot phrase into one entry per suffix, keyed by the full substring, not the trigger.
    splits, split_counts = _split_suffixes(unique_phrases, is_hot[unique_idx])
    is_hot_split = np.repeat(is_hot[unique_idx], split_counts)
    starts = splits.trigger_at - is_hot_split * splits.most_lead
    keys = hash_spans(
        block["data"], starts, np.where(is_hot_split, layout.length, layout.trigger)
    )
    entries = _build_entries(layout, block["data"], splits)
    unique_idx, split_codes = _deduplicate_entries(entries)
    entries["doc_id"][unique_idx] = _min_id_per_group(
        splits.doc_id, split_codes, len(unique_idx)
    )

    order = argsort_hashes(keys[unique_idx])
    split_idx = concat_ranges(group_offsets(split_counts)[codes], split_counts[codes])
    entry_idx = np.argsort(order)[split_codes][split_idx]
    request_idx = unique_idx[order]
    return (
        _split_suffixes(phrases, is_hot)[0],
        entry_idx,
        (keys[request_idx], entries[request_idx]),
    )


def _split_suffixes(phrases: _Phrases, mask: np.ndarray) -> tuple[_Phrases, np.ndarray]:
    """Explode the phrases in ``mask`` by suffix; return all rows and the row count per phrase."""
    counts = np.where(mask, phrases.most_lead - phrases.least_lead + 1, 1)
    splits = phrases.only(group_indices(counts))._replace(
        least_lead=concat_ranges(phrases.least_lead, counts)
    )
    np.copyto(splits.most_lead, splits.least_lead, where=np.repeat(mask, counts))
    return splits, counts


def _build_entries(layout: _Layout, data: np.ndarray, phrases: _Phrases) -> np.ndarray:
    entries = np.zeros(len(phrases.doc_id), layout.entry_type)
    for field in ("doc_id", "least_lead", "most_lead"):
        entries[field] = getattr(phrases, field)
    padded = np.pad(data, (layout.leads - 1, layout.length))
    offset = np.arange(1 - layout.leads, layout.length, dtype=np.int16)
    context_mask = offset >= -entries["most_lead"][:, None]
    context_mask &= offset < layout.length - entries["least_lead"][:, None]
    entries["context"] = (
        sliding_window_view(padded, layout.width)[phrases.trigger_at] * context_mask
    )
    return entries


def _sort_unique_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the distinct byte rows in lexicographic order, and each row's rank."""
    strings = np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
    return np.unique(strings, return_index=True, return_inverse=True)[1:]


def _deduplicate_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``_sort_unique_rows`` to the entries, ignoring ``doc_id``."""
    rows = entries.view(np.uint8).reshape(-1, entries.itemsize)
    return _sort_unique_rows(rows[:, entries["doc_id"].itemsize :])


def _min_id_per_group(ids: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    min_ids = np.full(n_groups, NULL_ID)
    np.minimum.at(min_ids, groups, ids)
    return min_ids


def _sort_shard(layout: _Layout, keys: np.ndarray, entries: np.ndarray) -> np.ndarray:
    results = np.zeros(len(keys), layout.answer_type)
    order = argsort_hashes(keys)
    keys = keys[order]
    batch_offsets = np.unique(
        np.append(np.searchsorted(keys, keys[::_SORTED_TOGETHER]), len(keys))
    )
    for start, end in pairwise(batch_offsets):
        batch = entries[order[start:end]]
        unique_idx, codes = _deduplicate_entries(batch)
        unique_entries = batch[unique_idx]
        unique_entries["doc_id"] = _min_id_per_group(
            batch["doc_id"], codes, len(unique_idx)
        )
        is_repeat = (
            _find_earliest_documents(layout, unique_entries)[codes]
            < batch["doc_id"][:, None]
        )
        results["repeats"][order[start:end]] = np.packbits(is_repeat, axis=1)
    return results


def _find_earliest_documents(layout: _Layout, entries: np.ndarray) -> np.ndarray:
    """For each entry and lead, return the lowest ``doc_id`` with that minimum-length substring."""
    context = entries["context"]
    trigger_offset = layout.leads - 1
    suffix_counts = entries["most_lead"] - entries["least_lead"] + 1
    entry_idx = group_indices(suffix_counts)
    lead = concat_ranges(entries["least_lead"], suffix_counts)

    # Build the dictionary's suffix array, stored as a rank for each suffix of each distinct phrase.
    phrase_bytes = context[:, : trigger_offset + layout.trigger]
    unique_idx, phrase_ids = _sort_unique_rows(phrase_bytes)
    dictionary = np.pad(phrase_bytes[unique_idx], ((0, 0), (0, trigger_offset)))
    suffix_mask = np.zeros((len(unique_idx), layout.leads), bool)
    suffix_mask[phrase_ids[entry_idx], trigger_offset - lead] = True
    ranks = np.zeros(suffix_mask.shape, np.int64)
    ranks[suffix_mask] = _sort_unique_rows(
        sliding_window_view(dictionary, phrase_bytes.shape[1], axis=1)[suffix_mask]
    )[1]
    dictionary_rank = ranks[phrase_ids[entry_idx], trigger_offset - lead]

    # Rank the text from each closing trigger onward by its raw bytes, up to the minimum length.
    right_context = context[:, trigger_offset:]
    parse_rank = _sort_unique_rows(right_context)[1]

    order = np.argsort(dictionary_rank * len(entries) + parse_rank[entry_idx])
    entry_idx, lead = entry_idx[order], lead[order]
    is_run_start = run_start_mask(dictionary_rank[order])
    tie_idx = np.flatnonzero(~is_run_start)
    mismatches = (
        right_context[entry_idx[tie_idx]] != right_context[entry_idx[tie_idx - 1]]
    )
    common_prefix_length = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), layout.length
    )
    is_run_start[tie_idx] = lead[tie_idx] + common_prefix_length < layout.length

    run_ids = np.cumsum(is_run_start) - 1
    min_doc_ids = np.full((len(entries), layout.leads), NULL_ID)
    min_doc_ids[entry_idx, lead] = _min_id_per_group(
        entries["doc_id"][entry_idx], run_ids, len(run_ids)
    )[run_ids]
    return min_doc_ids


def _find_removal_spans(
    layout: _Layout, hot_count: int, block: Block, *known: np.ndarray
) -> dict:
    duplicates, trigger_counts, match_results = known
    phrases, entry_idx, (_, entries) = _find_shared_phrases(
        layout, hot_count, block, duplicates, trigger_counts
    )
    data = block["data"]
    doc_offsets = group_offsets(block["sizes"])
    is_repeat = np.unpackbits(match_results["repeats"], axis=1).view(bool)
    is_local_repeat = phrases.doc_id > entries["doc_id"][entry_idx]
    coverage_deltas = np.zeros(len(data) + 1, np.int16)
    for lead in range(layout.leads):
        phrase_idx = np.flatnonzero(
            (phrases.least_lead <= lead) & (lead <= phrases.most_lead)
        )
        starts = (
            phrases.trigger_at[
                phrase_idx[
                    is_local_repeat[phrase_idx] | is_repeat[entry_idx[phrase_idx], lead]
                ]
            ]
            - lead
        )
        coverage_deltas[starts] += 1
        coverage_deltas[starts + layout.length] -= 1
    is_removed = np.cumsum(coverage_deltas, dtype=np.int16) > 0
    for row in np.flatnonzero(
        _duplicate_mask(block, duplicates) & (block["sizes"] >= layout.length)
    ):
        is_removed[doc_offsets[row] : doc_offsets[row + 1]] = True

    # Split removed spans at document boundaries.
    continues_span = is_removed & np.roll(is_removed, 1)
    continues_span[doc_offsets] = False
    starts = np.flatnonzero(is_removed & ~continues_span)
    ends = np.flatnonzero(np.roll(is_removed, 1) & ~continues_span)
    span_counts = np.diff(np.searchsorted(starts, doc_offsets))
    doc_starts = np.repeat(doc_offsets[:-1], span_counts)
    span_offsets = group_offsets(span_counts).astype(np.int32)
    kept_bytes = data[~is_removed[:-1]].tobytes()
    kept_offsets = group_offsets(
        block["sizes"] - group_sums(ends - starts, span_counts)
    )
    return {
        "doc_id": id_column(block),
        "n_bytes": block["sizes"],
        "start": pa.ListArray.from_arrays(span_offsets, starts - doc_starts),
        "end": pa.ListArray.from_arrays(span_offsets, ends - doc_starts),
        "kept": [kept_bytes[start:end] for start, end in pairwise(kept_offsets)],
    }
