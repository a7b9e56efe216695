from datetime import date, datetime
from math import sqrt

from pyspark.sql.functions import expr, lit

from shelfworks import Shop, SnapshotFolder
from shelfworks.maintenance import catalogue, stock
from tests.builders import B1, B2, B3, B4
from tests.comparison import assert_rows_equal, rows
from tests.golden import GOLDEN_TABLES


def test_seeded_stock_is_uniform_and_depends_only_on_seed_and_inventory_key(
    spark, data_dir
):
    shop = Shop.from_folder(spark, data_dir / "sf0.01")
    seeded_df = stock.seed_stock(spark, shop)
    buckets = dict(rows(seeded_df.groupBy(expr("quantity div 100")).count()))
    row_count = sum(buckets.values())
    assert set(buckets) == set(range(10))
    assert all(
        abs(size - row_count / 10) <= 1.5 * sqrt(row_count) for size in buckets.values()
    )

    one_store = shop.replace(
        stores_inventory=shop.stock().filter("store_id = 1").repartition(3)
    )
    assert_rows_equal(
        stock.seed_stock(spark, one_store), rows(seeded_df.filter("store_id = 1"))
    )
    assert (
        seeded_df.intersect(stock.seed_stock(spark, shop, seed=7)).count()
        < row_count / 200
    )


def test_deletes_only_old_unreferenced_books(spark, shop_of, tmp_path):
    old, new = date(2014, 12, 31), date(2015, 1, 1)
    release_dates = {B1: old, B2: old, B3: new, B4: None}
    books = [
        {"isbn13": isbn, "release_date": day} for isbn, day in release_dates.items()
    ]
    shop = shop_of(books=books, book_terms=[(B2, 99), (B2, 99)])
    result_df = catalogue.delete_books_restricted(spark, shop, tmp_path)
    assert_rows_equal(result_df, [(B1, 0, 0, 0, 0, True), (B2, 0, 0, 1, 0, False)])
    remaining_df = SnapshotFolder(spark, tmp_path).latest().read("books")
    assert_rows_equal(remaining_df.select("isbn13"), [(B2,), (B3,), (B4,)])


def test_deletes_are_restricted_for_any_parent_table(shop_of):
    shop = shop_of(**GOLDEN_TABLES)
    stores_df = catalogue.validate_deletes(shop, "stores", shop.keys("stores"))
    assert_rows_equal(stores_df, [(1, 3, False), (2, 2, False), (3, 0, True)])
    assert_rows_equal(
        catalogue.validate_deletes(shop, "customers", shop.keys("customers")),
        [(1, 2, False)],
    )


def test_stamp_reviews_uses_single_timestamp_and_is_idempotent(
    spark, shop_of, tmp_path
):
    shop = shop_of(**GOLDEN_TABLES)
    first_df = catalogue.stamp_reviews(spark, shop, tmp_path, as_of=None)
    ((timestamp, num_updated),) = rows(
        first_df.filter("stamped").groupBy("date_submitted").count()
    )
    assert timestamp > datetime(2024, 6, 1)
    assert num_updated == 4

    written_df = SnapshotFolder(spark, tmp_path).latest().read("reviews")
    rerun_df = catalogue.stamp_reviews(spark, shop.replace(reviews=written_df))
    assert_rows_equal(rerun_df, rows(first_df.withColumn("stamped", lit(False))))
