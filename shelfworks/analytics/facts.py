"""Base joins and filters shared by the analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfworks.functions.books import is_valid_rating
from shelfworks.operators.joins import skew_join
from shelfworks.sources.shop import Shop


def filter_known_stores(shop: Shop, df: DataFrame) -> DataFrame:
    return skew_join(df, shop.stores(), "store_id", "left_semi")


def filter_known_books(shop: Shop, df: DataFrame) -> DataFrame:
    return skew_join(df, shop.books(), "isbn", "left_semi")


def holdings(shop: Shop, *book_columns: str) -> DataFrame:
    """Return stock rows with a positive quantity that reference a known book and store."""
    in_stock = filter_known_stores(shop, shop.stock().filter("quantity > 0"))
    return skew_join(in_stock, shop.books(*book_columns), "isbn")


def get_linked_ratings(shop: Shop, *review_columns: str) -> DataFrame:
    """Return ``isbn``, ``review_id`` and ``rating`` for book-review links with a valid rating."""
    rated_reviews = shop.reviews("rating", *review_columns).filter(is_valid_rating())
    return skew_join(shop.table("book_reviews"), rated_reviews, "review_id")


def genre_links(shop: Shop) -> DataFrame:
    """Return ``isbn`` and ``genre_id`` for each book-genre link."""
    genres = shop.terms("kind").filter("kind = 'genre'").select("term_id")
    links = skew_join(shop.table("book_terms"), genres, "term_id", "left_semi")
    return links.selectExpr("isbn", "term_id AS genre_id")


def get_known_author_links(shop: Shop) -> DataFrame:
    """Return ``author_id`` and ``isbn`` for book-author links that reference a known author."""
    return skew_join(
        shop.table("book_authors"), shop.authors(), "author_id", "left_semi"
    )
