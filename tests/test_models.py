"""Test that models beat baselines on held-out data, avoid data leakage and handle edge cases."""

from collections import Counter, defaultdict
from datetime import date, datetime
from math import isfinite
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from shelfworks import Shop
from shelfworks.definitions import load_sql_definition
from shelfworks.models.anomalies import flag_unusual_requests
from shelfworks.models.forecast import forecast_store_requests
from shelfworks.models.genres import suggest_genres
from shelfworks.models.prices import estimate_book_prices
from shelfworks.models.ratings import predict_ratings, rating_from_text
from shelfworks.models.recommendations import recommend_books
from shelfworks.models.segments import fill_empty_segments, cluster_stores
from tests.builders import B1, B2, make_df
from tests.comparison import assert_rows_equal, connect_duckdb, rows
from tests.shuffles import TINY_BROADCAST_CONF, collect_shuffle_metrics

OLD = datetime(2023, 1, 1)
NEW = datetime(2024, 2, 1)
GENRE_LINKS_SQL = f"({load_sql_definition('genre_links')})"
BOOK_REVIEWS_SQL = "(SELECT *, year(date_submitted) AS yr FROM reviews JOIN book_reviews ON id = review_id)"


@pytest.fixture
def ask(spark, data_dir):
    """Run a job on the provided tables; return a scalar query function over them and ``result``."""

    def run_job(job, scale="sf0.01"):
        connection = connect_duckdb(data_dir / scale)
        connection.register("result", job(spark, data_dir / scale).toArrow())
        return lambda sql: connection.sql(sql).fetchall()[0][0]

    return run_job


@pytest.fixture
def awkward(spark, awkward_dir):
    return Shop.from_folder(spark, awkward_dir)


def replace_column(shop, table, column, expression):
    return shop.replace(
        **{table: shop.table(table).withColumn(column, expr(expression))}
    )


@pytest.mark.parametrize(
    ("job", "ratio"), [(predict_ratings, 0.95), (rating_from_text, 0.9)]
)
def test_predicted_ratings_beat_mean_baseline(ask, job, ratio):
    query = ask(job)
    from_clause = "FROM result WHERE rating BETWEEN 0 AND 5"
    rmse = query(f"SELECT sqrt(avg((rating - predicted) ** 2)) {from_clause}")
    assert rmse <= ratio * query(f"SELECT stddev_pop(rating) {from_clause}")


@pytest.mark.parametrize("job", [predict_ratings, rating_from_text])
def test_predicted_ratings_are_in_range_and_ignore_held_out_labels(spark, awkward, job):
    masked_shop = replace_column(
        awkward, "reviews", "rating", "if(year(date_submitted) < 2024, rating, 0)"
    )
    original, masked = (
        {row[:-1]: row[-1] for row in rows(job(spark, shop).drop("rating"))}
        for shop in (awkward, masked_shop)
    )
    assert original == pytest.approx({key: masked[key] for key in original})
    assert all(0 <= predicted <= 5 for predicted in original.values())


@pytest.mark.parametrize("job", [predict_ratings, rating_from_text])
def test_predicts_midpoint_rating_without_training_data(spark, shop_of, job):
    shop = shop_of(reviews=[(1, 1, "bra", 5, NEW)], book_reviews=[(B1, 1)])
    assert_rows_equal(job(spark, shop).select("predicted"), [(2.5,)])


def test_text_model_does_not_truncate_long_text_and_skips_blank_text(spark, shop_of):
    training = [(n, 1, *(("usel", 1) if n % 2 else ("bra", 4)), OLD) for n in range(40)]
    texts = {50: "okänt " * 20_000 + "Bra!", 51: "?", 52: "  ", 53: None}
    shop = shop_of(
        reviews=training + [(n, 1, text, None, OLD) for n, text in texts.items()]
    )
    predicted = dict(rows(rating_from_text(spark, shop).drop("rating")))
    assert predicted == {50: pytest.approx(4, abs=0.2), 51: pytest.approx(2.5)}


def test_recommendations_beat_random_baseline_fivefold(ask):
    query = ask(recommend_books)
    holdout_sql = (
        f"(SELECT DISTINCT customer_id, isbn FROM {BOOK_REVIEWS_SQL} WHERE yr >= 2024)"
    )
    hits = query(
        f"SELECT count(*) FROM result JOIN {holdout_sql} USING (customer_id, isbn)"
    )
    pair_count = query(
        f"SELECT count(*) FROM result JOIN {holdout_sql} USING (customer_id)"
    )
    book_count = query(
        "SELECT count(DISTINCT isbn) FROM stores_inventory WHERE quantity > 0"
    )
    assert hits >= 5 * pair_count / book_count


def test_recommends_up_to_ten_unread_in_stock_books(spark, shop_of):
    isbns = [f"book {n:03d}" for n in range(100)]
    history = {1: isbns[:97], 2: isbns[:70], 3: isbns[:3], 4: ["unknown"], 5: isbns}
    shop = shop_of(
        customers=[(customer,) for customer in range(1, 7)],
        books=[(isbn,) for isbn in [*isbns, "sold out"]],
        stores_inventory=[(1, isbn, 1) for isbn in [*isbns, "unknown"]]
        + [(1, "sold out", 0)],
        reviews=[(n, n, None, None, OLD) for n in (*history, 99)]
        + [(6, 6, None, 5, NEW)],
        book_reviews=[
            (isbn, n) for n in (*history, 6, 99) for isbn in history.get(n, isbns)
        ],
    )
    actual = defaultdict(list)
    for customer, *entry in sorted(rows(recommend_books(spark, shop))):
        actual[customer].append(entry)
    assert {customer: len(recs) for customer, recs in actual.items()} == {
        1: 3,
        2: 10,
        3: 10,
        4: 10,
    }
    for customer, entries in actual.items():
        ranks, books, scores = map(list, zip(*entries, strict=True))
        assert ranks == list(range(1, len(set(books)) + 1))
        assert set(books) <= set(isbns) - set(history[customer])
        assert scores == sorted(scores, reverse=True)


def test_recommendations_follow_genre_affinity_and_match_exact_top_k(spark, shop_of):
    rng = Random(1)
    genre = {f"book {n:02d}": n % 4 for n in range(60)}
    history = {
        customer: rng.sample([isbn for isbn in genre if genre[isbn] == customer % 3], 4)
        for customer in range(30)
    }
    shop = shop_of(
        customers=zip(history),
        books=zip(genre),
        catalog_terms=[(term, "genre") for term in (1, 2, 3)],
        book_terms=genre.items(),
        stores_inventory=[(1, isbn, 1) for isbn in genre],
        reviews=[(n, n, None, None, OLD) for n in history],
        book_reviews=[(isbn, n) for n, isbns in history.items() for isbn in isbns],
    )
    book_reads = Counter(isbn for isbns in history.values() for isbn in isbns)
    genre_reads = Counter(genre[isbn] for isbn in book_reads.elements())

    def score(customer, isbn):
        affinity = (
            4 * (genre[isbn] == customer % 3) + 2 * (genre_reads[genre[isbn]] + 1) / 121
        ) / 6
        return affinity * (book_reads[isbn] + 1) / (genre_reads[genre[isbn]] + 1)

    actual = sorted(rows(recommend_books(spark, shop, places=15)))
    for customer, isbns in history.items():
        recs = [row for row in actual if row[0] == customer]
        expected = sorted(
            (score(customer, isbn) for isbn in set(genre) - set(isbns)), reverse=True
        )
        assert [row[3] for row in recs] == pytest.approx(expected[:15])
        # Ranking by popularity alone would put all three genres at the top of every list.
        assert {genre[row[2]] for row in recs[:8]} == {customer % 3}


def test_recommendation_candidates_are_not_shuffled(spark, shop_of, settings):
    settings(TINY_BROADCAST_CONF)
    genre = {f"book {n:02d}": n % 4 for n in range(60)}
    history = {n: list(genre)[n % 50 : n % 50 + 4] for n in range(200)}
    shop = shop_of(
        customers=zip(history),
        books=zip(genre),
        catalog_terms=[(term, "genre") for term in range(4)],
        book_terms=genre.items(),
        stores_inventory=[(1, isbn, 1) for isbn in genre],
        reviews=[(n, n, None, None, OLD) for n in history],
        book_reviews=[(isbn, n) for n, isbns in history.items() for isbn in isbns],
    )
    shuffles = collect_shuffle_metrics(lambda: recommend_books(spark, shop))
    # Each customer has ten candidates from each of five popularity rankings.
    assert max(shuffle.rows for shuffle in shuffles) < 15 * len(history)


def test_estimated_prices_beat_median_baseline(ask):
    query = ask(estimate_book_prices)
    median = query(
        "SELECT median(price) FROM books WHERE price > 0 AND year(release_date) < 2022"
    )
    mae = query("SELECT avg(abs(price - estimated_price)) FROM result WHERE price > 0")
    assert mae <= 0.7 * query(
        f"SELECT avg(abs(price - {median})) FROM result WHERE price > 0"
    )


def test_estimated_prices_are_positive_and_ignore_held_out_labels(spark, awkward):
    masked_shop = replace_column(
        awkward, "books", "price", "if(year(release_date) < 2022, price, 7)"
    )
    original, masked = (
        dict(rows(estimate_book_prices(spark, shop).drop("price")))
        for shop in (awkward, masked_shop)
    )
    assert original == pytest.approx(masked)
    assert all(isfinite(price) and price > 0 for price in original.values())


def test_suggested_genres_beat_majority_class_baseline_twofold(ask):
    query = ask(suggest_genres)
    from_clause = f"FROM result JOIN {GENRE_LINKS_SQL} own ON isbn = isbn13"
    majority_genre = query(f"SELECT mode(genre_id) FROM {GENRE_LINKS_SQL}")
    hits = query(f"SELECT count(*) {from_clause} WHERE own.genre_id = result.genre_id")
    assert hits >= 2 * query(
        f"SELECT count(*) {from_clause} WHERE own.genre_id = {majority_genre}"
    )


def test_suggests_only_genres_seen_in_training(spark, shop_of):
    shop = shop_of(
        catalog_terms=[(1, "genre"), (2, "genre")],
        books=[
            (B1, "Alfa"),
            {"isbn13": B2, "release_date": date(2023, 1, 1)},
            ("bare", None),
        ],
        book_terms=[(B1, 2), (B2, 1)],
    )
    assert_rows_equal(suggest_genres(spark, shop), [(B2, True, 2), ("bare", False, 2)])


def test_price_and_genre_predictions_are_null_without_training_data(spark, shop_of):
    shop = shop_of(books=[{"isbn13": B1, "release_date": None}])
    assert_rows_equal(estimate_book_prices(spark, shop), [(B1, 1.0, None)])
    assert_rows_equal(suggest_genres(spark, shop), [(B1, False, None)])


def test_stores_are_assigned_to_nearest_centroid(spark, data_dir):
    links = connect_duckdb(data_dir / "sf0.01").sql(f"""
        SELECT store_id, genre_id, count(DISTINCT isbn) AS links
        FROM stores_inventory JOIN stores ON id = store_id JOIN {GENRE_LINKS_SQL} USING (isbn)
        WHERE quantity > 0 GROUP BY ALL""")
    counts = (
        links.df().pivot(index="store_id", columns="genre_id", values="links").fillna(0)
    )
    actual = (
        cluster_stores(spark, data_dir / "sf0.01").toPandas().sort_values("store_id")
    )
    assert list(actual.store_id) == list(counts.index)
    assert list(actual.genre_links) == list(counts.sum(axis=1))
    assert set(actual.segment) == set(range(6))

    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    centroids = np.array(
        [profiles[actual.segment == segment].mean(axis=0) for segment in range(6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(actual.distance) == pytest.approx(
        distances[range(len(actual)), actual.segment]
    )
    assert np.mean(distances.argmin(axis=1) == actual.segment) >= 0.95


def test_empty_segments_are_filled_without_splitting_identical_profiles(spark):
    df = make_df(
        spark, "store_id int, x double", enumerate([0.1, 0.1, 0.1, 0.3, 1.0, 1.0])
    )
    df = df.selectExpr("store_id", "array(x, 1 - x) AS profile", "0 AS segment")
    segments_df = (
        fill_empty_segments(df, 6).groupBy("segment").agg(F.min("store_id"), count("*"))
    )
    assert_rows_equal(segments_df.drop("segment"), [(0, 3), (3, 1), (4, 2)])


def test_forecast_beats_constant_baseline_per_store_and_in_total(ask):
    query = ask(forecast_store_requests, "sf0.1")
    daily_rate = query(
        """
        SELECT count(DISTINCT seq) / (DATE '2024-05-01' - min(requested_at)::DATE)
        FROM move_requests JOIN stores ON id = to_store_id WHERE requested_at < '2024-05-01'"""
    )
    store_count = query("SELECT count(*) FROM stores")
    daily_sql = "(SELECT sum(actual) actual, sum(forecast) forecast FROM result GROUP BY request_date)"
    ratio_sql = (
        "SELECT sqrt(avg((actual - forecast) ** 2) / avg((actual - {}) ** 2)) FROM {}"
    )
    assert query("SELECT count(*) FROM result") == 31 * store_count
    assert query(ratio_sql.format(daily_rate / store_count, "result")) <= 0.9
    assert query(ratio_sql.format(daily_rate, daily_sql)) <= 0.75


def test_forecast_month_is_counted_in_actuals_but_excluded_from_training(
    spark, shop_of
):
    requests = [(1, 2, 1, None, None, datetime(2024, 5, 31, 23, 59))] * 2
    result_df = forecast_store_requests(
        spark, shop_of(stores=[(1,)], move_requests=requests)
    )
    assert_rows_equal(
        result_df, [(1, date(2024, 5, day), day // 31, 0.0) for day in range(1, 32)]
    )


def test_anomalous_requests_are_flagged_against_per_store_baseline(spark, shop_of):
    day = datetime(2024, 5, 2, 10)
    night = datetime(2024, 5, 2, 3)
    baseline = [(n, 1, 2, B1, 1 + n % 3, day) for n in range(100, 5000)]
    baseline += [(n, 2, 1, B1, 400 + n % 200, night) for n in range(5000, 5100)]
    anomalies = {
        (1, 1, 2, B1, 500, day): ("typing_error", "outsized_quantity, outsized_value"),
        (2, 1, 2, B1, 2, night): ("possible_theft", "outside_working_hours"),
        (3, 1, 2, B2, 2, day): ("possible_theft", "outsized_value"),
        (4, 1, 77, B1, 0, day): (
            "typing_error",
            "non_positive_quantity, unknown_store",
        ),
        (6, 1, 2, B1, None, day): ("typing_error", "missing_quantity"),
    }
    shop = shop_of(
        stores=[(1,), (2,)],
        books=[{"isbn13": B1, "price": 50.0}, {"isbn13": B2, "price": 9000.0}],
        stores_inventory=[(2, B1, 10_000), (1, B2, 5)],
        move_requests=[*baseline, *anomalies, (5, 1, 2, B1, 1, None)],
    )
    flagged_df = flag_unusual_requests(spark, shop).select(
        "seq", "suspicion", "reasons"
    )
    assert_rows_equal(
        flagged_df, [(request[0], *labels) for request, labels in anomalies.items()]
    )
