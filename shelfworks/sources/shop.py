"""Data access layer for the bookstore chain's tables.

Tables have at-least-once delivery, so they may contain duplicates; rows with the same key are
identical. Accessors deduplicate after projecting the requested columns to keep the shuffle small.
They also alias primary keys to their foreign key names, so tables can be joined by column name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfworks.operators.joins import seek
from shelfworks.schema import TABLES, Field, Table

# Manually maintained reference tables, delivered exactly once.
SINGLE_DELIVERY_TABLES = frozenset({"stores", "catalog_terms"})


class Shop:
    """Provides access to the stored tables and feeds of one bookstore chain.

    ``load`` returns a table by name; ``unique_tables`` lists the tables known to be duplicate-free.
    """

    def __init__(
        self,
        spark: SparkSession,
        load: Callable[[str], DataFrame],
        unique_tables: Iterable[str] = SINGLE_DELIVERY_TABLES,
    ) -> None:
        self.spark = spark
        self._load = cache(load)
        self._unique = frozenset(unique_tables)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str | PathLike) -> Shop:
        """Create a shop that reads each ``<folder>/<table>.parquet`` with its declared schema."""

        def load(name: str) -> DataFrame:
            return spark.read.schema(TABLES[name].ddl).parquet(
                f"{folder}/{name}.parquet"
            )

        return cls(spark, load)

    @classmethod
    def from_frames(cls, spark: SparkSession, **dfs: DataFrame) -> Shop:
        """Create a shop from DataFrames. Omitted tables are empty."""
        _validate_table_names(dfs)

        def load(name: str) -> DataFrame:
            df = dfs[name] if name in dfs else spark.range(1).limit(0).select()
            return conform_to_schema(df, TABLES[name])

        return cls(spark, load)

    def replace(self, **dfs: DataFrame) -> Shop:
        """Return a copy with tables replaced by already deduplicated data, such as a snapshot.

        Columns are cast to their declared types, but ``bigint`` totals are not narrowed to ``int``.
        """
        _validate_table_names(dfs)

        def load(name: str) -> DataFrame:
            if name not in dfs:
                return self._load(name)
            input_types = dict(dfs[name].dtypes)
            casts = {
                field.name: col(field.name).cast(field.type)
                for field in TABLES[name].fields
                if input_types.get(field.name, field.type) != field.type
                and (input_types[field.name], field.type) != ("bigint", "int")
            }
            return dfs[name].withColumns(casts)

        return Shop(self.spark, load, self._unique | set(dfs))

    def limited_to(self, **keys: DataFrame) -> Shop:
        """Return a copy with tables filtered to the given keys, for processing a small batch."""
        _validate_table_names(keys)

        def load(name: str) -> DataFrame:
            df = self._load(name)
            return seek(df, keys[name].toDF(*TABLES[name].key)) if name in keys else df

        return Shop(self.spark, load, self._unique)

    def partitioned(self, **keys: str) -> Shop:
        """Return a copy with the given tables repartitioned by one of their key columns.

        Deduplication then shares a shuffle with a join or aggregation on that column.
        To avoid skew, use this only for columns with few rows per value.
        """
        _validate_table_names(keys)

        def load(name: str) -> DataFrame:
            if name in keys and not self.is_unique(name):
                return self._load(name).repartition(keys[name])
            return self._load(name)

        return Shop(self.spark, load, self._unique)

    def is_unique(self, name: str) -> bool:
        """Return whether a table is known to be duplicate-free."""
        return name in self._unique

    def delivered(self, name: str) -> DataFrame:
        """Return the raw table, including duplicates."""
        return self._load(name)

    def table(self, name: str) -> DataFrame:
        """Return the deduplicated table with all of its columns."""
        return self._rows(name, *TABLES[name].columns)

    def keys(self, name: str) -> DataFrame:
        """Return a table's distinct primary keys."""
        return self._rows(name, *TABLES[name].key)

    def stores(self, *columns: str) -> DataFrame:
        return self._rows("stores", "id AS store_id", *columns)

    def terms(self, *columns: str) -> DataFrame:
        return self._rows("catalog_terms", "id AS term_id", *columns)

    def authors(self, *columns: str) -> DataFrame:
        return self._rows("authors", "id AS author_id", *columns)

    def books(self, *columns: str) -> DataFrame:
        return self._rows("books", "isbn13 AS isbn", *columns)

    def customers(self, *columns: str) -> DataFrame:
        return self._rows("customers", "id AS customer_id", *columns)

    def reviews(self, *columns: str) -> DataFrame:
        return self._rows("reviews", "id AS review_id", *columns)

    def requests(self, *columns: str) -> DataFrame:
        return self._rows("move_requests", "seq", *columns)

    def stock(self) -> DataFrame:
        return self.table("stores_inventory")

    def _rows(self, name: str, *columns: str) -> DataFrame:
        df = self._load(name).selectExpr(*columns)
        return df if name in self._unique else df.distinct()


Source = str | PathLike | Shop


def open_shop(spark: SparkSession, source: Source) -> Shop:
    """Resolve a job's ``source``, a folder of tables or an existing ``Shop``, to a ``Shop``."""
    return source if isinstance(source, Shop) else Shop.from_folder(spark, source)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast a DataFrame to a table's schema. Missing columns get defaults; nulls are preserved."""
    input_columns = set(df.columns)
    if unknown := input_columns - set(table.columns):
        raise ValueError(f"{table.name} has no column {', '.join(sorted(unknown))}")

    def get_value_sql(field: Field) -> str:
        if field.name in input_columns:
            return field.name
        return "NULL" if field.default is None else str(field.default)

    return df.selectExpr(
        [
            f"CAST({get_value_sql(field)} AS {field.type}) AS {field.name}"
            for field in table.fields
        ]
    )


def _validate_table_names(names: Iterable[str]) -> None:
    if unknown := set(names) - set(TABLES):
        raise ValueError(f"unknown table {', '.join(sorted(unknown))}")
