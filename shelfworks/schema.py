"""Table schemas for the bookstore chain: columns, types, keys and constraints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from graphlib import TopologicalSorter

ISBN_LENGTH = 13
MIN_RATING = 0
MAX_RATING = 5
TERM_KINDS = ("genre", "publisher")

# Composite primary key for stock: one row per store and book.
STOCK_KEY = ("store_id", "isbn")


@dataclass(frozen=True)
class Field:
    """A column. ``width`` limits string length; ``parent`` is a foreign key's referenced table."""

    name: str
    type: str
    required: bool = False
    width: int | None = None
    parent: str | None = None
    default: int | None = None


@dataclass(frozen=True)
class Table:
    """A table schema and primary key. ``spread_by`` is a key column with few rows per value."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    spread_by: str | None = None

    @classmethod
    def of(cls, name: str, key: Iterable[str], ddl: str) -> Table:
        """Build a table without column constraints from DDL such as ``id bigint, name string``."""
        return cls(
            name,
            tuple(key),
            tuple(Field(*column.split()) for column in ddl.split(", ")),
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def spread_key(self) -> list[str]:
        """The key columns, starting with the partition column: ``spread_by`` or ``key[0]``."""
        return sorted(self.key, key=lambda name: name != self.spread_by)

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]


_BOOK_FOREIGN_KEY = Field(
    "isbn", "string", required=True, width=ISBN_LENGTH, parent="books"
)

STORES = Table(
    "stores",
    key=("id",),
    fields=(
        Field("id", "bigint", required=True),
        Field("name", "string", required=True, width=100),
        Field("address", "string", required=True),
        Field("postal_code", "string", width=6),
        Field("city", "string", width=100),
    ),
)

CATALOG_TERMS = Table(
    "catalog_terms",
    key=("id",),
    fields=(
        Field("id", "bigint", required=True),
        Field("kind", "string", required=True),
        Field("name", "string", required=True, width=50),
        Field("description", "string"),
    ),
)

AUTHORS = Table(
    "authors",
    key=("id",),
    fields=(
        Field("id", "bigint", required=True),
        Field("first_name", "string", required=True, width=100),
        Field("last_name", "string", required=True, width=100),
        Field("date_of_birth", "date", required=True),
        Field("date_of_death", "date"),
    ),
)

BOOKS = Table(
    "books",
    key=("isbn13",),
    fields=(
        Field("isbn13", "string", required=True, width=ISBN_LENGTH),
        Field("title", "string", required=True),
        Field("language", "string", width=100),
        Field("price", "double", required=True),
        Field("release_date", "date", required=True),
        Field("pages", "int", required=True),
        Field("edition", "int"),
        Field("format", "string", width=50),
        Field("dimensions", "string", width=100),
        Field("weight", "double"),
    ),
)

CUSTOMERS = Table(
    "customers",
    key=("id",),
    fields=(
        Field("id", "bigint", required=True),
        Field("first_name", "string", required=True, width=100),
        Field("last_name", "string", required=True, width=100),
        Field("email", "string", width=100),
        Field("address", "string", required=True),
        Field("phone", "string", width=20),
    ),
)

REVIEWS = Table(
    "reviews",
    key=("id",),
    fields=(
        Field("id", "bigint", required=True),
        Field("customer_id", "bigint", parent="customers"),
        Field("text", "string"),
        Field("rating", "int", required=True),
        Field("date_submitted", "timestamp_ntz"),
    ),
)

STORES_INVENTORY = Table(
    "stores_inventory",
    key=STOCK_KEY,
    fields=(
        Field("store_id", "bigint", required=True, parent="stores"),
        _BOOK_FOREIGN_KEY,
        Field("quantity", "int", default=0),
    ),
    spread_by="isbn",
)

BOOK_AUTHORS = Table(
    "book_authors",
    key=("isbn", "author_id"),
    fields=(
        _BOOK_FOREIGN_KEY,
        Field("author_id", "bigint", required=True, parent="authors"),
    ),
)

BOOK_TERMS = Table(
    "book_terms",
    key=("isbn", "term_id"),
    fields=(
        _BOOK_FOREIGN_KEY,
        Field("term_id", "bigint", required=True, parent="catalog_terms"),
    ),
)

BOOK_REVIEWS = Table(
    "book_reviews",
    key=("isbn", "review_id"),
    fields=(
        _BOOK_FOREIGN_KEY,
        Field("review_id", "bigint", required=True, parent="reviews"),
    ),
    spread_by="review_id",
)

MOVE_REQUESTS = Table(
    "move_requests",
    key=("seq",),
    fields=(
        Field("seq", "bigint", required=True),
        Field("from_store_id", "bigint"),
        Field("to_store_id", "bigint"),
        Field("isbn", "string"),
        Field("quantity", "int", default=1),
        Field("requested_at", "timestamp_ntz"),
    ),
)

INSERT_FEED = Table(
    "insert_feed",
    key=("line_id",),
    fields=(
        Field("line_id", "bigint", required=True),
        Field("statement_id", "bigint", required=True),
        Field("target_table", "string"),
        Field("column_names", "array<string>"),
        Field("row_values", "array<string>"),
        Field("received_at", "timestamp_ntz"),
    ),
)

# Listed in dependency order: parent tables before child tables.
STORED_TABLES = (
    STORES,
    CATALOG_TERMS,
    AUTHORS,
    BOOKS,
    CUSTOMERS,
    REVIEWS,
    STORES_INVENTORY,
    BOOK_AUTHORS,
    BOOK_TERMS,
    BOOK_REVIEWS,
)

# Valid target tables for insert feed records.
FEED_TARGETS = (BOOKS, CUSTOMERS, REVIEWS, STORES_INVENTORY)

TABLES = {table.name: table for table in (*STORED_TABLES, MOVE_REQUESTS, INSERT_FEED)}


def iter_dependency_levels() -> Iterator[tuple[str, ...]]:
    """Yield groups of stored table names, each depending only on tables in earlier groups."""
    sorter = TopologicalSorter(
        {
            table.name: [field.parent for field in table.foreign_keys]
            for table in STORED_TABLES
        }
    )
    sorter.prepare()
    while names := sorter.get_ready():
        yield names
        sorter.done(*names)
