"""Test that sketches and samples stay within their documented error bounds."""

from math import ceil, sqrt

import pytest

from shelfworks import Shop
from shelfworks.analytics import estimates
from shelfworks.definitions import load_sql_definition
from tests.comparison import assert_rows_equal, connect_duckdb, rows


@pytest.fixture(params=["delivered", "awkward"])
def folder(request, data_dir, awkward_dir):
    return data_dir / "sf0.1" if request.param == "delivered" else awkward_dir


def test_approx_distinct_reviewers_are_within_five_percent(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT DISTINCT genre_id, year(date_submitted) AS review_year,
               count(DISTINCT customer_id) OVER (PARTITION BY genre_id, review_year),
               count(DISTINCT customer_id) OVER (PARTITION BY genre_id ORDER BY review_year)
        FROM reviews
        JOIN book_reviews ON id = review_id
        JOIN ({load_sql_definition("genre_links")}) USING (isbn)
        WHERE customer_id IS NOT NULL AND date_submitted IS NOT NULL""")
    actual = sorted(rows(estimates.approx_reviewers_per_genre(spark, folder)))
    for row, expected in zip(actual, sorted(exact.fetchall()), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_approx_percentiles_are_input_values_within_rank_error(spark, folder):
    exact = connect_duckdb(folder).sql(
        f"""
        SELECT store_id, list(line_value ORDER BY line_value)
        FROM ({load_sql_definition("holdings")}) WHERE line_value IS NOT NULL GROUP BY store_id"""
    )
    values = dict(exact.fetchall())
    actual = rows(estimates.approx_stock_value_quantiles(spark, folder))
    assert {row[:2] for row in actual} == {
        (store, len(vals)) for store, vals in values.items()
    }
    for store, size, *percentiles in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            ranks = [
                rank for rank, value in enumerate(values[store], 1) if value == estimate
            ]
            assert (
                min(abs(rank - quantile * size) for rank in ranks) <= 0.005 * size + 1
            )


def test_heavy_hitters_include_all_frequent_books_and_exclude_rare_ones(spark, folder):
    exact = connect_duckdb(folder).sql(
        """
        SELECT date_trunc('month', requested_at)::DATE AS month, isbn, count(DISTINCT seq) AS own,
               sum(own) OVER (PARTITION BY month)
        FROM move_requests WHERE isbn IS NOT NULL AND month IS NOT NULL GROUP BY month, isbn"""
    )
    actual = {
        row[:2]: row[2]
        for row in rows(estimates.approx_most_requested_books(spark, folder))
    }
    for month, isbn, request_count, monthly_total in exact.fetchall():
        if (month, isbn) in actual:
            assert request_count >= 0.005 * monthly_total
            assert (
                abs(actual.pop((month, isbn)) - request_count) <= 0.005 * monthly_total
            )
        else:
            assert request_count < 0.01 * monthly_total
    assert not actual


def test_heavy_hitter_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    requests_df = spark.range(300_000).selectExpr(
        "id AS seq",
        "if(id % 100 = 0, 'hot', if(id % 250 = 1, 'warm', string(id))) AS isbn",
        "TIMESTAMP_NTZ '2024-05-05 10:00:00' AS requested_at",
    )
    shop = Shop.from_frames(spark, move_requests=requests_df)
    ((_, isbn, estimate),) = rows(estimates.approx_most_requested_books(spark, shop))
    assert (isbn, estimate) == ("hot", pytest.approx(3000, abs=300))


def test_stocktake_samples_five_percent_uniformly_and_deterministically(spark, folder):
    query = "SELECT DISTINCT * FROM stores_inventory WHERE store_id IN (SELECT id FROM stores)"
    stock = connect_duckdb(folder).sql(query)
    sizes = dict(stock.aggregate("store_id, count(*)").fetchall())
    quotas = {store: ceil(size / 20) for store, size in sizes.items()}
    sample_df = estimates.stocktake_sample(spark, folder)
    sampled, stock = rows(sample_df), stock.fetchall()
    per_store = [(store, size, quotas[store]) for store, size in sizes.items()]
    assert_rows_equal(
        sample_df.distinct().groupBy("store_id", "store_rows").count(), per_store
    )
    assert {row[:3] for row in sampled} <= set(stock)

    median_isbn = sorted(isbn for _, isbn, _ in stock)[len(stock) // 2]
    expected = sum(
        quotas[store] / sizes[store] for store, isbn, _ in stock if isbn < median_isbn
    )
    assert (
        abs(sum(row[1] < median_isbn for row in sampled) - expected)
        <= 5 * sqrt(expected) + 3
    )

    shop = Shop.from_folder(spark, folder)
    repartitioned_shop = shop.replace(stores_inventory=shop.stock().repartition(3))
    assert_rows_equal(estimates.stocktake_sample(spark, repartitioned_shop), sampled)
