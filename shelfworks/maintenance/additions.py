"""Inserts into valid tables that preserve all integrity constraints.

Both jobs write the updated tables as one new snapshot, with genres and publishers split, and leave
the existing tables unchanged. ``sources.database.as_shop`` reads such a snapshot back.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, isnull, lit

from shelfworks.functions.aggregates import coalesce_to_zero
from shelfworks.integrity.rules import (
    get_insert_rules,
    any_violation_sql,
    row_key,
    repartition_by_key,
    lookup_foreign_keys,
)
from shelfworks.operators.joins import flag_matches, skew_join, union_all
from shelfworks.schema import (
    AUTHORS,
    BOOK_AUTHORS,
    BOOK_TERMS,
    BOOKS,
    CATALOG_TERMS,
    TABLES,
    Table,
    iter_dependency_levels,
)
from shelfworks.session import run_concurrently
from shelfworks.sources import files
from shelfworks.sources.database import with_terms_split
from shelfworks.sources.scratch import materialize
from shelfworks.sources.shop import Shop
from shelfworks.sources.snapshots import Output, Snapshot, SnapshotFolder

_LINK_TABLE_BY_PARENT = {AUTHORS: BOOK_AUTHORS, CATALOG_TERMS: BOOK_TERMS}


def append_rows(database: Shop, offered: Shop, output: Output = None) -> DataFrame:
    """Validate and insert each incoming row independently, parent tables before child tables.

    Returns each row's ``table_name``, ``row_key`` and ``status``: the first that applies of
    ``invalid``, ``duplicate_key`` (the key already exists) and ``orphan`` (a parent neither exists
    nor is inserted), otherwise ``inserted``. Alongside the updated tables, the incoming rows are
    written with their status to ``inserted/<table>`` or ``refused/<table>``.
    """
    results = {}

    def get_inserted_rows(name: str) -> DataFrame:
        return results[name]["inserted"].drop("status")

    def get_parent_keys(name: str) -> DataFrame:
        return database.keys(name).union(
            get_inserted_rows(name).select(*TABLES[name].key)
        )

    def validate_and_write(table: Table, snapshot: Snapshot) -> dict[str, DataFrame]:
        incoming = offered.delivered(table.name).select(*table.columns)
        df = _flag_existing_keys(incoming, database.delivered(table.name), table)
        df, foreign_keys = lookup_foreign_keys(df, table, get_parent_keys, incoming)
        status_sql = f"""CASE WHEN {any_violation_sql(get_insert_rules(table))} THEN 'invalid'
            WHEN held THEN 'duplicate_key' WHEN {any_violation_sql(foreign_keys)} THEN 'orphan'
            ELSE 'inserted' END AS status"""
        return _write_inserted_and_rejected(
            df.selectExpr(*table.columns, status_sql), table, snapshot
        )

    with SnapshotFolder(database.spark, output).create() as snapshot:
        for names in iter_dependency_levels():
            jobs = (
                partial(validate_and_write, TABLES[name], snapshot) for name in names
            )
            results.update(
                zip(names, run_concurrently(database.spark, jobs), strict=True)
            )
        _write_snapshot(
            database, {name: get_inserted_rows(name) for name in results}, snapshot
        )
    return union_all(
        df.select(lit(name).alias("table_name"), row_key(TABLES[name]), "status")
        for name, partitions in results.items()
        for df in partitions.values()
    )


def _flag_existing_keys(
    incoming: DataFrame, existing: DataFrame, table: Table
) -> DataFrame:
    """Deduplicate the incoming rows and flag existing keys as ``held``, in a single shuffle."""
    existing_keys = existing.selectExpr(*table.key, "true AS stored")
    return (
        repartition_by_key(
            union_all([incoming.withColumn("stored", lit(False)), existing_keys]), table
        )
        .distinct()
        .withColumn("held", F.max("stored").over(Window.partitionBy(*table.spread_key)))
        .filter("NOT stored")
    )


def _write_inserted_and_rejected(
    df: DataFrame, table: Table, snapshot: Snapshot
) -> dict[str, DataFrame]:
    """Write the ``inserted`` and ``refused`` rows in one pass, then read back and return both."""
    labelled = df.selectExpr(
        "*", "if(status = 'inserted', 'inserted', 'refused') AS part"
    )
    snapshot.write_parts(f"judged/{table.name}", labelled, "part", table.spread_key)
    partitions = {}
    for part in ("inserted", "refused"):
        name = f"{part}/{table.name}"
        folder = snapshot.location(f"judged/{table.name}/part={part}")
        if files.exists(snapshot.spark, folder):
            files.move(snapshot.spark, folder, snapshot.location(name))
        else:
            snapshot.write(name, df.limit(0))
        partitions[part] = snapshot.read(name, df.schema)
    return partitions


def add_books(catalogue: Shop, offered: Shop, output: Output = None) -> DataFrame:
    """Insert each incoming book atomically, with its links and any new authors and terms.

    Returns each book's ``isbn13`` and ``status``: the first that applies of ``invalid_book``,
    ``duplicate_key`` (already in the catalogue), ``invalid_parent`` (a linked author or term
    violates a rule) and ``orphan`` (one is in neither the catalogue nor the incoming data),
    otherwise ``inserted``. The other columns count the rows inserted: ``author_links``,
    ``genre_links``, ``publisher_links``, ``new_authors`` and ``new_terms``. A new author or term
    is attributed to its inserted book with the lowest ISBN.
    """
    books = flag_matches(
        offered.table("books"), catalogue.keys("books"), "isbn13", "held"
    )
    links = union_all(
        _join_links_to_parent(catalogue, offered, parent)
        for parent in _LINK_TABLE_BY_PARENT
    )
    links = materialize(links.withColumnRenamed("isbn", "isbn13"))
    violations = links.groupBy("isbn13").agg(
        bool_or("invalid").alias("invalid"), bool_or(isnull("is_new")).alias("orphan")
    )
    status_sql = f"""CASE WHEN {any_violation_sql(get_insert_rules(BOOKS))} THEN 'invalid_book'
        WHEN held THEN 'duplicate_key' WHEN invalid THEN 'invalid_parent' WHEN orphan THEN 'orphan'
        ELSE 'inserted' END AS status"""
    books = materialize(
        books.join(violations, "isbn13", "left").selectExpr(*BOOKS.columns, status_sql)
    )

    inserts = {"books": books.filter("status = 'inserted'").drop("status")}
    links = materialize(skew_join(links, inserts["books"], "isbn13", "left_semi"))
    new_parents = (
        links.filter("is_new")
        .groupBy("parent", "id")
        .agg(F.min("isbn13").alias("isbn13"))
    )
    for parent, link_table in _LINK_TABLE_BY_PARENT.items():
        parent_filter = f"parent = '{parent.name}'"
        inserts[parent.name] = offered.table(parent.name).join(
            new_parents.filter(parent_filter), "id", "left_semi"
        )
        inserts[link_table.name] = (
            links.filter(parent_filter).select("isbn13", "id").toDF(*link_table.columns)
        )
    with SnapshotFolder(catalogue.spark, output).create() as snapshot:
        _write_snapshot(catalogue, inserts, snapshot)

    count_filters = {
        f"{kind}_links": f"kind = '{kind}'" for kind in ("author", "genre", "publisher")
    }
    count_filters |= {
        "new_authors": "parent = 'authors'",
        "new_terms": "parent = 'catalog_terms'",
    }
    counts = (
        union_all([links.select("isbn13", "kind"), new_parents])
        .groupBy("isbn13")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_filters.items()
            )
        )
    )
    return books.join(counts, "isbn13", "left").select(
        "isbn13", "status", *coalesce_to_zero(*count_filters)
    )


def _join_links_to_parent(catalogue: Shop, offered: Shop, parent: Table) -> DataFrame:
    """Join the incoming books' links to one parent table, adding each parent's kind and flags.

    An existing parent takes precedence over an incoming row with the same id.
    """
    kind_sql = "kind" if parent is CATALOG_TERMS else "'author' AS kind"
    invalid_sql = f"{any_violation_sql(get_insert_rules(parent))} AS invalid"
    existing = catalogue.table(parent.name).selectExpr(
        "id", kind_sql, "false AS is_new"
    )
    new = offered.table(parent.name).join(existing, "id", "left_anti")
    parents = union_all(
        [existing, new.selectExpr("id", kind_sql, invalid_sql, "true AS is_new")]
    )
    links = offered.table(_LINK_TABLE_BY_PARENT[parent].name).toDF("isbn", "id")
    links = skew_join(links, offered.books(), "isbn", "left_semi")
    return skew_join(links, parents, "id", "left").withColumn(
        "parent", lit(parent.name)
    )


def _write_snapshot(
    existing: Shop, inserts: Mapping[str, DataFrame], snapshot: Snapshot
) -> None:
    updated_tables = {
        name: existing.table(name).unionByName(df) for name, df in inserts.items()
    }
    snapshot.write_all(with_terms_split(updated_tables))
