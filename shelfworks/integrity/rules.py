"""Builds predicates and joins from a table's schema to find constraint violations."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, inline, lit

from shelfworks.functions.text import trimmed_length_sql
from shelfworks.operators.joins import flag_matches
from shelfworks.schema import ISBN_LENGTH, MAX_RATING, MIN_RATING, TERM_KINDS, Table
from shelfworks.session import estimate_num_partitions
from shelfworks.sources.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """A validation rule for a single column.

    ``broken`` is a SQL predicate that is true for a violating row; null counts as passing.
    ``found`` is a SQL expression for the observed value, and ``limit`` is the maximum allowed.
    """

    name: str
    column: str
    broken: str
    found: str = "NULL"
    limit: int | None = None


_VALUE_RULES = {
    "books": [
        Rule(
            "isbn_length",
            "isbn13",
            broken=f"{trimmed_length_sql('isbn13')} != {ISBN_LENGTH}",
            found=trimmed_length_sql("isbn13"),
        )
    ],
    "reviews": [
        Rule(
            "rating_range",
            "rating",
            broken=f"(rating < {MIN_RATING} OR rating > {MAX_RATING})",
            found="rating",
        )
    ],
}


def get_row_rules(table: Table) -> list[Rule]:
    """Return the rules that can be evaluated on each row independently."""
    rules = []
    for field in table.fields:
        if field.required:
            rules.append(Rule("not_null", field.name, f"{field.name} IS NULL"))
        if field.width is not None:
            length = trimmed_length_sql(field.name)
            exceeds_width = f"{length} > {field.width}"
            rules.append(
                Rule(
                    "width", field.name, exceeds_width, found=length, limit=field.width
                )
            )
    return rules + _VALUE_RULES.get(table.name, [])


def get_insert_rules(table: Table) -> list[Rule]:
    """Extend ``get_row_rules`` with a check that the database has a table for a term's kind."""
    term_kind_rule = Rule("term_kind", "kind", f"kind NOT IN {TERM_KINDS}")
    return get_row_rules(table) + (
        [term_kind_rule] if table.name == "catalog_terms" else []
    )


def repartition_by_key(df: DataFrame, table: Table) -> DataFrame:
    """Repartition by the first column of ``spread_key`` to co-locate rows with the same key.

    Inventory and junction tables are so narrow that partitions are sized by row count, not bytes.
    """
    if len(table.key) == 1:
        return df.repartition(*table.key)
    return df.repartition(
        estimate_num_partitions(df.sparkSession, df.count()), table.spread_key[0]
    )


def lookup_foreign_keys(
    df: DataFrame,
    table: Table,
    get_parent_keys: Callable[[str], DataFrame],
    source_df: DataFrame | None = None,
) -> tuple[DataFrame, list[Rule]]:
    """Look up every foreign key; return the rows with match flags and the rules that check them.

    ``get_parent_keys`` returns the distinct keys of the named parent table.

    If ``df`` came from ``repartition_by_key``, pass the original table as ``source_df`` to avoid
    shuffling it again. Parent keys for the partition column are then shuffled to match ``df``. The
    other columns are joined only against their values that have no parent, which Spark broadcasts
    as long as there are few of them, regardless of the parent table's size.
    """
    flag_cols = {field: f"_has_{field.parent}" for field in table.foreign_keys}
    partition_col = None if source_df is None else table.spread_key[0]
    for field in sorted(flag_cols, key=lambda field: field.name != partition_col):
        fk_col, flag_col = field.name, flag_cols[field]
        parent_keys = get_parent_keys(field.parent).toDF(fk_col)
        if source_df is None:
            df = flag_matches(df, parent_keys, fk_col, flag_col)
        elif fk_col == partition_col:
            df = df.join(
                parent_keys.withColumn(flag_col, lit(True)).hint("merge"),
                fk_col,
                "left",
            )
            df = df.withColumn(flag_col, col(flag_col).isNotNull())
        else:
            orphan_keys = materialize(
                source_df.select(fk_col)
                .distinct()
                .join(parent_keys, fk_col, "left_anti")
            )
            df = flag_matches(df, orphan_keys, fk_col, flag_col).withColumn(
                flag_col, ~col(flag_col)
            )
    return df, [
        Rule(
            "foreign_key", field.name, f"({field.name} IS NOT NULL AND NOT {flag_col})"
        )
        for field, flag_col in flag_cols.items()
    ]


def any_violation_sql(rules: Iterable[Rule]) -> str:
    return f"({' OR '.join(rule.broken for rule in rules) or 'false'})"


def violated_rules(rules: Iterable[Rule]) -> Column:
    """Return a row's violations as an array of ``rule, column_name, found, limit`` structs."""
    entries = (
        f"CASE WHEN {rule.broken} THEN struct('{rule.name}' AS rule, "
        f"'{rule.column}' AS column_name, int({rule.found}) AS found, "
        f"int({'NULL' if rule.limit is None else rule.limit}) AS limit) END"
        for rule in rules
    )
    return expr(f"array_compact(array({', '.join(entries)}))")


def row_key(table: Table) -> Column:
    """Return a row's primary key as a string, with composite key parts separated by ``|``."""
    return concat_ws("|", *table.key).alias("row_key")


def violations(df: DataFrame, table: Table, rules: list[Rule]) -> DataFrame:
    """Return one row per violation. Valid rows are filtered out before any array is built."""
    return df.filter(any_violation_sql(rules)).select(
        lit(table.name).alias("table_name"),
        row_key(table),
        inline(violated_rules(rules)),
    )
