"""Aggregates over set unions without replicating a large set for each of its owners."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from shelfworks.operators.joins import skew_join, union_all
from shelfworks.operators.ranking import top_k
from shelfworks.sources.scratch import materialize


def sum_over_distinct_members(
    owners: DataFrame,
    members: DataFrame,
    owner_col: str,
    set_col: str,
    member_cols: Sequence[str],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Sum ``amount_cols`` per owner over the distinct members of all the owner's sets.

    ``owners`` holds distinct (``owner_col``, ``set_col``) pairs; ``members`` holds each set's
    distinct members with their amounts. Each owner's largest set uses a pre-aggregated total. Only
    its other sets are expanded, to add the members that are missing from the largest.

    The result also counts each owner's non-empty ``sets``; owners with none are omitted.
    """
    sums = [F.sum(amount).alias(amount) for amount in amount_cols]
    set_totals = members.groupBy(set_col).agg(count("*").alias("size"), *sums)
    owner_sets = materialize(skew_join(owners, set_totals, set_col))
    largest = top_k(owner_sets, owner_col, [desc("size"), set_col], 1)

    sets_with_largest = skew_join(
        owner_sets.select(owner_col, set_col),
        largest.selectExpr(owner_col, f"{set_col} AS largest"),
        owner_col,
    )
    other_members = (
        skew_join(members, sets_with_largest.filter(f"{set_col} != largest"), set_col)
        .selectExpr(owner_col, f"largest AS {set_col}", *member_cols, *amount_cols)
        .distinct()
    )
    extra_members = skew_join(
        other_members,
        members.select(set_col, *member_cols),
        [set_col, *member_cols],
        "left_anti",
    )
    return (
        union_all(
            [largest, extra_members, owner_sets.selectExpr(owner_col, "1 AS sets")]
        )
        .groupBy(owner_col)
        .agg(count("sets").alias("sets"), *sums)
    )
