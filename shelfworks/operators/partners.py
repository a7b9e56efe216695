"""Exact item co-occurrence queries that avoid a full self-join on very large groups.

Groups are ordered by size. Within a group, items that belong to the same larger groups form an
*equivalence class*, and only the lowest items of each class are candidate partners. The result is
still exact: in the smallest group two items share, their classes determine all their shared groups.
The largest group has one class and the next at most two, so the largest groups produce only a few
rows per member.

The cost of a group is still its size times its number of classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, xxhash64

from shelfworks.operators.joins import skew_join, union_all
from shelfworks.operators.ranking import with_running_aggregates, top_k
from shelfworks.sources.scratch import materialize

# Within a group, a class is identified by two running sums of group hashes up to that group.
_EQUIVALENCE_CLASS_KEY = ["grp", "digest_1", "digest_2"]


class CooccurrenceIndex:
    """Index of items that share a group, built from distinct (item, group) ``memberships``."""

    def __init__(self, memberships: DataFrame, item: str, group: str) -> None:
        members = memberships.selectExpr(f"{item} AS item", f"{group} AS grp")
        group_sizes = (
            members.groupBy("grp").agg(count("*").alias("size")).filter("size > 1")
        )
        digests = {
            name: (F.sum, xxhash64(lit(name), "grp").cast("decimal(20,0)"))
            for name in _EQUIVALENCE_CLASS_KEY[1:]
        }
        largest_first = [desc("size"), "grp"]
        classified = with_running_aggregates(
            skew_join(members, group_sizes, "grp"), largest_first, ["item"], **digests
        )
        self._members = materialize(classified.drop("size"))

    def counts(self) -> DataFrame:
        """Return each ``item`` with its count of distinct ``partners``, omitting items with none.

        Each class is represented by its lowest item and counted in the largest shared group.
        """
        return (
            self._pairs(offers_per_class=1)
            .filter("shared_unoffered = 0")
            .groupBy("item")
            .agg((F.sum("class_size") - 1).alias("partners"))
        )

    def closest(self, k: int) -> DataFrame:
        """Return each item's top ``k`` partners by number of shared groups (minimum two).

        The columns are ``item``, ``other``, ``shared`` and ``place``; ties go to the lowest
        ``other``. Each class supplies k + 1 candidates, since one may be the item itself.
        """
        pairs = self._pairs(offers_per_class=k + 1).filter(
            "item != other AND shared >= 2"
        )
        top_pairs = top_k(pairs, "item", [desc("shared"), "other"], k)
        return top_pairs.select("item", "other", "shared", "place")

    def _offers(self, per_class: int) -> DataFrame:
        class_sizes = self._members.groupBy(*_EQUIVALENCE_CLASS_KEY).agg(
            count("*").alias("class_size")
        )
        candidates = skew_join(
            top_k(self._members, _EQUIVALENCE_CLASS_KEY, ["item"], per_class),
            class_sizes,
            _EQUIVALENCE_CLASS_KEY,
        )
        return materialize(candidates.selectExpr("grp", "item AS other", "class_size"))

    def _pairs(self, offers_per_class: int) -> DataFrame:
        """Count each candidate pair's shared groups, and those where ``other`` is not a candidate."""
        members = self._members.select("item", "grp")
        candidates = self._offers(offers_per_class)
        candidate_pairs = materialize(
            skew_join(members, candidates, "grp")
            .groupBy("item", "other")
            .agg(count("*").alias("offered"), F.max("class_size").alias("class_size"))
        )
        non_candidates = members.toDF("other", "grp").join(
            candidates, ["other", "grp"], "left_anti"
        )
        groups_to_check = skew_join(
            candidate_pairs.select("item", "other"), non_candidates, "other"
        )
        extra_shared_groups = groups_to_check.join(
            members, ["item", "grp"], "left_semi"
        )
        return (
            union_all([candidate_pairs, extra_shared_groups])
            .groupBy("item", "other")
            .agg(
                (F.sum("offered") + count("grp")).alias("shared"),
                count("grp").alias("shared_unoffered"),
                F.max("class_size").alias("class_size"),
            )
        )
