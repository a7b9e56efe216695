"""Decides which insert statements succeed when they compete for keys or depend on each other.

The input is a table of *mentions* ``(statement_id, key, is_claim)``. A claim is a key that the
statement would insert; the other mentions are parents that it needs and that are not stored. A
statement succeeds if no earlier successful one claimed any of its keys, and earlier successful
ones claimed every parent that it needs.

That rule is sequential, but most verdicts do not wait for any other. Those are settled first, with
groupings and joins, which also disposes of the keys that crowds of statements mention. The rest
falls apart into groups of statements that share keys. The groups are settled side by side, each in
statement order, so a chain of dependent statements costs no more jobs for being long.

A crowd is left over if its key's first claimant is refused or has to wait. Then the statements up
to the middle of the crowd are settled first, and the joins meet the rest with what those inserted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    expr,
    percentile_approx,
)

from shelfworks.operators.components import find_connected_components
from shelfworks.operators.joins import (
    flag_matches,
    filter_by_keys,
    skew_join,
    union_all,
)
from shelfworks.sources.scratch import materialize

# A key with more undecided mentions than this is not left to one task.
_CONTENTION_THRESHOLD = 10_000


def find_rejected_statements(mentions: DataFrame) -> DataFrame:
    """The ``statement_id`` and ``reason`` of every statement that is refused.

    The reason is ``duplicate_key`` if an earlier statement took one of its keys, else ``orphan``.
    """
    refused, still_open = _resolve_unblocked(mentions)
    counts = still_open.filter("first IS NOT NULL").groupBy("key").count()
    crowded = counts.filter(col("count") > _CONTENTION_THRESHOLD).select("key")
    if crowded.isEmpty():
        return refused.unionByName(_resolve_in_groups(still_open))

    still_open = materialize(still_open.select("statement_id", "key", "is_claim"))
    middle = (
        filter_by_keys(still_open, crowded)
        .agg(percentile_approx("statement_id", 0.5))
        .first()
    )
    is_earlier = col("statement_id") <= middle[0]
    earlier = still_open.filter(is_earlier)
    later = still_open.filter(~is_earlier)
    refused_earlier = materialize(find_rejected_statements(earlier))
    # Without their needs, the successful statements win outright in the next step.
    inserted = skew_join(
        earlier.filter("is_claim"), refused_earlier, "statement_id", "left_anti"
    )
    return union_all(
        [
            refused,
            refused_earlier,
            find_rejected_statements(inserted.unionByName(later)),
        ]
    )


def _resolve_unblocked(mentions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The refusals that are certain already, and the mentions of the undecided statements.

    An open mention has ``first``, the first statement to claim its key, unless it is a need that
    nothing can meet.
    """
    firsts = (
        mentions.filter("is_claim")
        .groupBy("key")
        .agg(F.min("statement_id").alias("first"))
    )
    marked = skew_join(mentions, firsts, "key", "left").withColumn(
        "first", expr("if(is_claim OR first < statement_id, first, NULL)")
    )
    winners = (
        marked.groupBy("statement_id")
        .agg(bool_and(expr("first <=> statement_id")).alias("wins"))
        .filter("wins")
        .selectExpr("statement_id AS first")
    )
    others = flag_matches(marked, winners, "first", "taken")
    others = materialize(others.filter("NOT (taken AND first = statement_id)"))

    # An orphan's reason is certain only if it is first in line for all of its keys.
    reason = """CASE WHEN bool_or(is_claim AND taken) THEN 'duplicate_key'
        WHEN bool_or(first IS NULL) AND bool_and(NOT is_claim OR first = statement_id)
        THEN 'orphan' END AS reason"""
    refused = (
        others.groupBy("statement_id").agg(expr(reason)).filter("reason IS NOT NULL")
    )
    return refused, skew_join(
        others.filter("NOT taken"), refused, "statement_id", "left_anti"
    )


def _resolve_in_groups(mentions: DataFrame) -> DataFrame:
    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, inserted = None, set()
        for batch in batches:
            reasons = []
            columns = (
                batch[name].to_pylist() for name in ("group_id", "claims", "needs")
            )
            for group_id, claims, needs in zip(*columns, strict=True):
                if group_id != group:
                    group, inserted = group_id, set()
                if not inserted.isdisjoint(claims):
                    reasons.append("duplicate_key")
                elif not inserted.issuperset(needs):
                    reasons.append("orphan")
                else:
                    reasons.append(None)
                    inserted.update(claims)
            reason = pa.array(reasons, pa.string())
            yield batch.select(["statement_id"]).append_column(
                "reason", reason
            ).drop_null()

    groups = find_connected_components(mentions.select("statement_id", "first"))
    return (
        mentions.groupBy("statement_id")
        .agg(
            collect_list(expr("if(is_claim, key, NULL)")).alias("claims"),
            collect_list(expr("if(is_claim, NULL, key)")).alias("needs"),
        )
        .join(
            groups.selectExpr("node AS statement_id", "group_id"),
            "statement_id",
            "left",
        )
        .withColumn("group_id", coalesce("group_id", "statement_id"))
        .repartition("group_id")
        .sortWithinPartitions("group_id", "statement_id")
        .mapInArrow(settle, "statement_id bigint, reason string")
    )
