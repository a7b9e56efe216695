"""Test listings and analytics jobs against manually calculated results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import permutations

import pytest

from shelfworks.analytics import (
    assortment,
    authors,
    catalogue,
    networks,
    reviews,
    stock,
)
from shelfworks.integrity.checks import check_date_order
from shelfworks.reports import figures, listings
from tests.builders import B1, B2, B3, B4
from tests.comparison import assert_rows_equal, rows
from tests.golden import GOLDEN_TABLES

SUBMITTED_AT = datetime(2024, 5, 3, 9, 7)

TINY_SHOP_EXPECTED_ROWS = {
    listings.signed_reviews: [(4, 1, "Eva Lund", 5), (5, 1, "Eva Lund", 0)],
    listings.author_life_status: [
        (1, "living"),
        (2, "dead"),
        (3, "living"),
        (4, "living"),
    ],
    listings.bibliography: [
        (1, "Ada Berg", B1, "Alfa"),
        (1, "Ada Berg", B2, "Beta"),
        (2, "Bo Ek", B1, "Alfa"),
        (2, "Bo Ek", B4, "Gamma"),
        (3, "Cia Ås", B4, "Gamma"),
        (4, "Ada Berg", B3, "Beta"),
    ],
    listings.works_per_author: [(1, 2, 2), (2, 2, 2), (3, 1, 1), (4, 1, 1)],
    listings.books_with_terms: [
        (B1, "Alfa", "Saga, Drama", "Norr"),
        (B2, "Beta", None, None),
        (B3, "Beta", None, None),
        (B4, "Gamma", "Drama", None),
    ],
    listings.mean_rating_per_book: [
        (B1, 4, 4.25),
        (B2, 1, 0),
        (B3, 1, 5),
        (B4, 0, None),
    ],
    listings.store_shelves: [
        (1, "Nord", B1, "Alfa", 1000),
        (1, "Nord", B2, "Beta", 5),
        (1, "Nord", B3, "Beta", 5),
        (2, "Syd", B1, "Alfa", 0),
        (2, "Syd", B2, "Beta", None),
        (3, "Syd", None, None, None),
    ],
    listings.units_per_store_and_format: [
        (1, "Pocket", 1000),
        (1, None, 10),
        (2, "Pocket", 0),
        (2, None, None),
    ],
    listings.counted_titles_per_store: [(1, 3, 3), (2, 2, 1), (3, 0, 0)],
    figures.stock_per_book: [(B1, 1000, 100_500), (B2, 5, 25), (B3, 5, 25)],
    authors.author_catalog_figures: [
        (1, 43, 2, 2, 100_525, 50_275),
        (2, 59, 2, 1, 100_500, 50_250),
        (3, 34, 1, 0, 0, 0),
        (4, 43, 1, 1, 25, 25),
    ],
    authors.merged_authors: [(1, 1, 2, 2, 0), (4, 1, 2, 1, 0)],
    authors.author_ratings: [
        (1, 2, 5, 1, 3.4),
        (2, 1, 4, 1, 4.25),
        (3, 0, 0, 0, None),
        (4, 1, 1, 1, 5),
    ],
    catalogue.book_availability: [
        (B1, 1, 0, 1000, 1, 1000),
        (B2, 1, 0, 5, 1, 5),
        (B3, 1, 0, 5, 1, 5),
        (B4, 0, 0, 0, None, None),
    ],
    catalogue.unstocked_books: [(B4, "Gamma", "never_listed", 0, 0)],
    catalogue.genre_publisher_summary: [
        (1, "genre", "Saga", 1, 1000, 100_500, 4, 4.25),
        (2, "genre", "Drama", 2, 1000, 100_500, 4, 4.25),
        (3, "publisher", "Norr", 1, 1000, 100_500, 4, 4.25),
    ],
    stock.reconcile_store_reports: [
        (1, 3, 1, 1010, 5, 25),
        (2, 2, 0, 0, 0, 0),
        (3, 0, 0, 0, 0, 0),
    ],
    stock.stock_value_rollup: [
        ("store", None, 1, 3, 1010, 100_550),
        ("store", None, 2, 2, 0, 0),
        ("store", None, 3, 0, 0, 0),
        ("city", None, None, 3, 1010, 100_550),
        ("chain", None, None, 3, 1010, 100_550),
    ],
    stock.store_top_titles: [
        (1, 1, B1, "Alfa", 100_500, 100_500 / 100_550),
        (1, 2, B2, "Beta", 25, 25 / 100_550),
        (1, 3, B3, "Beta", 25, 25 / 100_550),
    ],
    assortment.store_assortment_gaps: [
        (store, rank, isbn, 1)
        for store in (2, 3)
        for rank, isbn in enumerate((B1, B2, B3), 1)
    ],
    reviews.top_rated_per_genre: [
        (genre, 1, B1, "Alfa", 4, 47 / 14) for genre in (1, 2)
    ],
    reviews.monthly_genre_ratings: [
        (genre, date(2024, 5, 1), 1, 5, 5) for genre in (1, 2)
    ],
    reviews.customer_review_profile: [(1, 2, 3, 2.5, SUBMITTED_AT, SUBMITTED_AT, 1)],
    networks.coauthor_groups: [(1, 1, 3, 1), (2, 1, 3, 2), (3, 1, 3, 1), (4, 4, 1, 0)],
}


@pytest.mark.parametrize("job", TINY_SHOP_EXPECTED_ROWS)
def test_job_returns_expected_rows_for_golden_tables(spark, shop_of, job):
    assert_rows_equal(
        job(spark, shop_of(**GOLDEN_TABLES)), TINY_SHOP_EXPECTED_ROWS[job]
    )


def test_book_starting_at_80_or_95_percent_boundary_gets_lower_abc_class(
    spark, shop_of
):
    copies = {"a": 70, "b": 10, "c": 10, "d": 5, "e": 5, "f": -3}
    shop = shop_of(
        books=[(isbn,) for isbn in copies],
        stores_inventory=[(9, *row) for row in copies.items()],
    )
    assert_rows_equal(
        stock.stock_abc_classes(spark, shop).drop("stock_value"),
        zip(
            "abcde",
            range(1, 6),
            map(Decimal, (70, 80, 90, 95, 100)),
            "AABBC",
            strict=True,
        ),
    )


def test_store_overlap_counts_only_in_stock_books_at_known_stores(spark, shop_of):
    records = [
        (1, B1, 1),
        (1, B2, 1),
        (1, B3, 1),
        (2, B1, 1),
        (2, B2, 0),
        (2, B4, 1),
        (9, B1, 1),
    ]
    shop = shop_of(stores=[(1,), (2,), (3,)], stores_inventory=records * 2)
    assert_rows_equal(assortment.store_overlap(spark, shop), [(1, 2, 1, 0.25)])


def test_median_is_interpolated_for_even_rating_count(spark, shop_of):
    ratings = [
        (n, n % 2 or None, None, rating)
        for n, rating in enumerate([0, 1, 4, 5, 6, None])
    ]
    shop = shop_of(
        books=[(B1,)], reviews=ratings, book_reviews=[(B1, n) for n in range(9)]
    )
    expected = [(B1, 4, [1, 1, 0, 0, 1, 1], 2.5, 2.5, 2)]
    assert rows(reviews.book_rating_distribution(spark, shop)) == expected


def test_editions_are_grouped_by_normalized_title_and_author_set(spark, shop_of):
    shop = shop_of(
        books=[
            (B1, "Blå  huset"),
            (B2, " BLÅ HUSET"),
            (B3, "Blå huset"),
            (B4, "Bla huset"),
        ],
        book_authors=[(B1, 1), (B2, 1), (B3, 1), (B3, 2), (B4, 1)],
        reviews=[(1, None, None, 5), (2, None, None, 2)],
        book_reviews=[(B1, 1), (B2, 1), (B2, 2)],
    )
    assert_rows_equal(
        catalogue.editions_per_work(spark, shop), [(B1, 2, date(2000, 1, 1), 2, 3.5)]
    )


def test_books_also_liked_requires_two_shared_customers(spark, shop_of):
    liked = [
        (1, 1, None, 5),
        (2, 1, None, 4),
        (3, 2, None, 4),
        (4, 3, None, 3),
        (5, None, None, 5),
    ]
    links = [
        (isbn, n) for n in range(1, 6) for isbn in (B1, B2, B3) if (isbn, n) != (B3, 3)
    ]
    shop = shop_of(books=[(B1,), (B2,), (B3,)], reviews=liked, book_reviews=links)
    assert_rows_equal(
        reviews.books_also_liked(spark, shop), [(B1, 1, B2, 2), (B2, 1, B1, 2)]
    )


def test_coauthor_rank_matches_pairwise_weighted_pagerank(spark, shop_of):
    books = {B1: [1, 2, 3, 4], B2: [1, 2], B3: [4, 5, 99], B4: [6]}
    weights = Counter(
        pair for ids in books.values() for pair in permutations(set(ids) - {99}, 2)
    )
    totals = Counter(author for author, _ in weights.elements())
    scores = dict.fromkeys(totals, 1 / 5)
    for _ in range(3):
        contribs = [
            (b, scores[a] * weight / totals[a]) for (a, b), weight in weights.items()
        ]
        scores = {
            a: 0.15 / 5 + 0.85 * sum(value for b, value in contribs if b == a)
            for a in totals
        }
    shop = shop_of(
        authors=[(author,) for author in range(1, 7)],
        book_authors=[(isbn, author) for isbn, ids in books.items() for author in ids]
        * 2,
    )
    assert dict(
        rows(networks.coauthor_rank(spark, shop, iterations=3))
    ) == pytest.approx(scores)


def test_date_order_check_allows_same_day(spark, shop_of):
    day, prev = date(2000, 1, 1), date(1999, 12, 31)
    shop = shop_of(
        authors=[(1, "a", "b", day, day), (2, "a", "b", date(2000, 1, 2), day)],
        books=[{"isbn13": B1, "release_date": day}],
        book_authors=[(B1, 1), (B1, 2)],
        reviews=[
            (1, 1, "", 1, datetime(2000, 1, 1)),
            (2, 1, "", 1, datetime(1999, 12, 31, 23)),
        ],
        book_reviews=[(B1, 1), (B1, 2)],
    )
    assert_rows_equal(
        check_date_order(spark, shop).select("table_name", "row_key", "found"),
        [
            ("authors", "2", day),
            ("book_authors", f"{B1}|2", day),
            ("book_reviews", f"{B1}|2", prev),
        ],
    )
