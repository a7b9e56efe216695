from collections import Counter

from shelfworks import SnapshotFolder, session
from shelfworks.integrity.checks import check_composite_key, validate_database
from tests.builders import B1, B4
from tests.comparison import assert_rows_equal, rows
from tests.golden import GOLDEN_TABLES


def extend_golden_tables(**extra_rows):
    return {
        name: base_rows + extra_rows.get(name, [])
        for name, base_rows in GOLDEN_TABLES.items()
    }


def test_boundary_values_pass_validation(spark, shop_of):
    tables = extend_golden_tables(
        authors=[(5, "", "å" * 100 + "  ")],
        books=[("ABCDEFGHIJKLM",), (B1 + " ",)],
        stores=[(4, "Nord", " ", "123 45")],
        stores_inventory=[(3, B4, -1)],
    )
    assert_rows_equal(validate_database(spark, shop_of(**tables)), [])


def test_every_violation_is_written_with_its_row_key(spark, shop_of, tmp_path):
    tables = extend_golden_tables(
        authors=[GOLDEN_TABLES["authors"][0], (5, None, None)],
        books=[("978000000000 ",), ("97800000000001",)],
        stores=[(4, "Nord", "Gatan 1", "1234567")],
        reviews=[(6, 99, None, 6), (7, None, None, -1), (8, None, None, None)],
        stores_inventory=[(1, B1, 1000), (9, "lost", 1)],
        book_authors=[(B1, 9)],
        book_terms=[(B1, 9)],
        book_reviews=[(B1, 9)],
    )
    counts_df = validate_database(spark, shop_of(**tables), tmp_path)
    violations_df = SnapshotFolder(spark, tmp_path).latest().read("violations")
    assert_rows_equal(
        violations_df.select("table_name", "row_key", "rule", "column_name"),
        [
            ("authors", "1", "primary_key", "id"),
            ("authors", "5", "not_null", "first_name"),
            ("authors", "5", "not_null", "last_name"),
            ("books", "978000000000 ", "isbn_length", "isbn13"),
            ("books", "97800000000001", "isbn_length", "isbn13"),
            ("books", "97800000000001", "width", "isbn13"),
            ("stores", "4", "width", "postal_code"),
            ("reviews", "6", "rating_range", "rating"),
            ("reviews", "6", "foreign_key", "customer_id"),
            ("reviews", "7", "rating_range", "rating"),
            ("reviews", "8", "not_null", "rating"),
            ("stores_inventory", f"1|{B1}", "primary_key", "store_id|isbn"),
            ("stores_inventory", "9|lost", "foreign_key", "store_id"),
            ("stores_inventory", "9|lost", "foreign_key", "isbn"),
            ("book_authors", f"{B1}|9", "foreign_key", "author_id"),
            ("book_terms", f"{B1}|9", "foreign_key", "term_id"),
            ("book_reviews", f"{B1}|9", "foreign_key", "review_id"),
        ],
    )
    expected_row_counts = [("authors", "not_null", 1), ("authors", "primary_key", 1)]
    assert_rows_equal(counts_df.filter("table_name = 'authors'"), expected_row_counts)


def test_composite_key_check_scales_partition_count_with_input_size(
    spark, shop_of, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100, raising=False)
    shop = shop_of(stores_inventory=[(store, B1) for store in range(2000)] * 2)
    actual = rows(
        check_composite_key(spark, shop).selectExpr("*", "spark_partition_id()")
    )
    expected = [("stores_inventory", f"{store}|{B1}", 2) for store in range(2000)]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 100
