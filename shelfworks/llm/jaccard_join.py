"""Exact Jaccard self-join on word shingles, and near-duplicate clustering of the matched pairs.

``shingle_sets`` converts documents to pruned shingle sets and ``segment_index`` generates
candidates, which this module verifies against those sets. Each block's task holds its own shard of
every posting list. A probe set (visitor) is sent once to each block that has indexed sets (hosts)
in the posting lists it probes, so candidate pairs are never shuffled.

Connected components are found without enumerating the pairs inside them. The first pass compares
each set with the most typical members (hubs) of the posting lists it probes, which connects even a
very large component in linear work. The second pass verifies every candidate pair that still spans
two components, so the result is exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfworks.llm.arrays import group_sums
from shelfworks.llm.blocks import stored
from shelfworks.llm.segment_index import build_segment_index
from shelfworks.llm.shingle_sets import build_pruned_sets
from shelfworks.operators.components import find_connected_components
from shelfworks.operators.joins import skew_join, union_all

# Maximum hubs compared with each set in the first pass. Affects performance, never the result.
_FIRST_TRIES = 3
# Block ids hold the input partition in their high bits, so this spans about 1,000 partitions.
_BLOCK_RANGE_BITS = 43
_PARITY_BITS = 1024
_SIMILAR_PAIR_TYPE = pa.struct(
    {"doc_id": pa.int64(), "other_id": pa.int64(), "jaccard": pa.float64()}
)


class JaccardJoin:
    """Match documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on whitespace and ASCII letters are lowercased. A text with fewer than ``width``
    words is treated as a single shingle.

    Null or empty text yields an empty set and matches nothing. The same applies to a row with a
    null id, whose class and component are null. Long texts are not truncated. Repeated rows count
    as duplicates, and different texts with the same id share their matches. ``members`` and
    ``groups`` return one row per input row, so empty input yields empty output. Other columns are
    ignored.
    """

    def __init__(
        self, docs: DataFrame, width: int = 5, threshold: float = 0.75
    ) -> None:
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        if width < 1 or not 0 < self._threshold <= 1:
            raise ValueError(
                "a shingle has a word at least, and a threshold lies in (0, 1]"
            )
        self._rows = build_segment_index(
            build_pruned_sets(docs, width, self._threshold), self._threshold
        )
        self._sets = self._rows.where("shared > 0")

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id`` (the lowest id among duplicates)."""
        return self._rows.selectExpr("doc_id", "size AS n_shingles", "class_id")

    def pairs(self) -> DataFrame:
        """Return all matching class pairs: ``class_id``, a higher ``other_id`` and ``jaccard``."""
        edges = self._links_upward(self._sets.withColumn("rank", array("doc_id")))
        return edges.selectExpr("other_id AS class_id", "doc_id AS other_id", "jaccard")

    def groups(self) -> DataFrame:
        """Return ``members`` with ``component_id``, the lowest id in each connected component."""
        components = stored(
            find_connected_components(self._links_to_hubs().drop("jaccard"))
        )
        components = components.withColumnRenamed("node", "class_id")
        # The smaller component probes the larger one, so the largest never has to probe.
        rank = expr("array(coalesce(group_size, 1), coalesce(group_id, doc_id))")
        ranked_sets = self._sets.join(components, "class_id", "left").withColumn(
            "rank", rank
        )
        new_edges = stored(self._links_upward(ranked_sets).drop("jaccard"))
        if not new_edges.isEmpty():
            known_edges = components.select("class_id", "group_id")
            components = find_connected_components(
                known_edges.union(new_edges)
            ).withColumnRenamed("node", "class_id")
        return skew_join(self.members(), components, "class_id", "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(group_id, class_id) AS component_id",
            "class_id",
        )

    def _links_to_hubs(self) -> DataFrame:
        """Match each set against the most typical members of the posting lists it probes."""
        hubs = (
            self._sets.selectExpr(
                "explode(holds) AS list", "struct(typicality, doc_id) AS hub"
            )
            .groupBy("list")
            .agg(F.max("hub").alias("hub"))
        )
        probes = self._sets.selectExpr("doc_id", "block", "explode(probes) AS list")
        top_hubs = F.slice(sort_array(collect_set("hub"), asc=False), 1, _FIRST_TRIES)
        selected_hubs = stored(
            skew_join(probes, hubs, "list")
            .where("doc_id != hub.doc_id")
            .groupBy("doc_id", "block")
            .agg(top_hubs["doc_id"].alias("lists"))
        )
        # Index each set under the ids of its selected hubs, then send each hub to those blocks.
        routes = selected_hubs.selectExpr(
            "explode(lists) AS doc_id", "block"
        ).distinct()
        visitors = self._sets.selectExpr(
            "*", "array(doc_id) AS lists", "array(0L) AS rank"
        )
        hosts = self._sets.selectExpr("*", "array(1L, doc_id) AS rank")
        return self._verified(
            hosts.join(selected_hubs, ["doc_id", "block"]), visitors, routes
        )

    def _links_upward(self, ranked_sets: DataFrame) -> DataFrame:
        """Return one edge from each set to every higher ``rank`` in which it has a match."""
        numerator, denominator = self._threshold.as_integer_ratio()
        max_match_size = (
            f"({numerator + denominator} * shared) div {numerator} - size AS reach"
        )
        bounded_sets = ranked_sets.selectExpr("*", max_match_size)
        bounds = map(
            expr, ("max(rank) AS rank", "min(size) AS size", "max(reach) AS reach")
        )
        # Aggregate each posting list to one row per block range, regardless of how many sets and
        # components it contains.
        posting_bounds = (
            bounded_sets.withColumn("list", explode("holds"))
            .groupBy("list", "block")
            .agg(*bounds)
            .groupBy(
                "list", shiftright("block", _BLOCK_RANGE_BITS).alias("block_range")
            )
            .agg(
                collect_list(struct("block", "rank", "size", "reach")).alias("parts"),
                F.max("rank").alias("top_rank"),
            )
        )
        probes = bounded_sets.selectExpr(
            "doc_id", "rank", "size", "reach", "explode(probes) AS list"
        )
        candidate_filter = (
            "part.rank > rank AND part.size <= reach AND part.reach >= size"
        )
        blocks = collect_set(expr(f"filter(parts, part -> {candidate_filter}).block"))
        routes = (
            skew_join(probes, posting_bounds, "list")
            .where("rank < top_rank")
            .groupBy("doc_id", "block_range")
            .agg(array_distinct(flatten(blocks)).alias("blocks"))
            .selectExpr("doc_id", "explode(blocks) AS block")
        )
        hosts, visitors = (
            ranked_sets.withColumnRenamed(column, "lists")
            for column in ("holds", "probes")
        )
        return self._verified(hosts, visitors, stored(routes))

    def _verified(
        self, hosts: DataFrame, visitors: DataFrame, routes: DataFrame
    ) -> DataFrame:
        """Route probe sets to blocks and match them to higher-ranked sets in their posting lists."""
        columns = ["block", "doc_id", "size", "shingles", "rank", "lists"]
        visitors = skew_join(routes, visitors.drop("block"), "doc_id")
        return (
            union_all(
                [
                    hosts.select(*columns),
                    visitors.selectExpr(*columns, "true AS visits"),
                ]
            )
            .repartition("block")
            .sortWithinPartitions("block", "visits")
            .mapInArrow(
                partial(_verify_candidates, self._threshold),
                from_arrow_type(_SIMILAR_PAIR_TYPE),
            )
        )


class _ShingleSet(NamedTuple):
    """In-memory shingle set used for verification. Each shingle flips one bit of ``parities``."""

    doc_id: int
    size: int
    rank: tuple[int, ...]
    shingles: np.ndarray
    parities: int
    slack: float

    @classmethod
    def of(cls, row: dict, threshold: Fraction) -> _ShingleSet:
        shingles = np.frombuffer(row["shingles"], np.uint64)
        bits = (
            np.bincount(shingles.view(np.int64) % _PARITY_BITS, minlength=_PARITY_BITS)
            % 2
        )
        parities = int.from_bytes(np.packbits(bits), "big")
        # For a matching pair, the summed slack bounds the symmetric difference of the pruned sets.
        slack = len(shingles) - 2 * row["size"] / (1 + 1 / float(threshold))
        return cls(
            row["doc_id"], row["size"], tuple(row["rank"]), shingles, parities, slack
        )

    def may_link_up_to(self, host: _ShingleSet) -> bool:
        hamming_distance = (self.parities ^ host.parities).bit_count()
        return hamming_distance < self.slack + host.slack + 1 and self.rank < host.rank


def _verify_candidates(
    threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index one block at a time in memory, stream its probe sets and yield the matching pairs."""
    current_block, hosts, postings = None, [], defaultdict(list)
    for batch in batches:
        matches = []
        for row in (row.as_py() for row in batch.to_struct_array()):
            shingle_set = _ShingleSet.of(row, threshold)
            if row["block"] != current_block:
                current_block, hosts, postings = row["block"], [], defaultdict(list)
            if row["visits"]:
                host_indices = set().union(
                    *(postings.get(list_id, ()) for list_id in row["lists"])
                )
                candidates = [
                    hosts[i]
                    for i in host_indices
                    if shingle_set.may_link_up_to(hosts[i])
                ]
                matches += _links(threshold, shingle_set, candidates)
            else:
                for list_id in row["lists"]:
                    postings[list_id].append(len(hosts))
                hosts.append(shingle_set)
        if matches:
            yield pa.RecordBatch.from_struct_array(
                pa.array(matches, _SIMILAR_PAIR_TYPE)
            )


def _links(
    threshold: Fraction, visitor: _ShingleSet, hosts: list[_ShingleSet]
) -> Iterable[tuple]:
    """Return the matches for ``visitor`` among ``hosts``, keeping at most one per rank."""
    if not hosts:
        return ()
    probe_shingles = visitor.shingles
    host_shingles = np.concatenate([host.shingles for host in hosts])
    is_common = (
        probe_shingles.take(np.searchsorted(probe_shingles, host_shingles), mode="clip")
        == host_shingles
    )
    intersection_sizes = group_sums(
        is_common, np.array([len(host.shingles) for host in hosts])
    )
    union_sizes = (
        np.array([host.size for host in hosts]) + visitor.size - intersection_sizes
    )
    match_indices = np.flatnonzero(
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    by_rank = {hosts[i].rank: i for i in match_indices}
    return [
        (hosts[i].doc_id, visitor.doc_id, intersection_sizes[i] / union_sizes[i])
        for i in by_rank.values()
    ]
