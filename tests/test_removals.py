from datetime import datetime

import pytest

from shelfworks import SnapshotFolder
from shelfworks.maintenance import removals
from tests.builders import B1, B2, make_df
from tests.comparison import assert_rows_equal, rows


@pytest.fixture
def written(spark, tmp_path):
    """Return a function that reads the named tables from the latest snapshot."""
    return lambda *names: {
        name: SnapshotFolder(spark, tmp_path).latest().read(name) for name in names
    }


def test_restricted_delete_keeps_only_rows_still_referenced(
    spark, shop_of, tmp_path, written
):
    shop = shop_of(
        authors=[(1,), (2,), (2,)],
        book_authors=[("unknown", 1), ("unknown", 1), (B1, 1)],
        stores=[(1,)],
        stores_inventory=[(1, B1, None)],
        catalog_terms=[(1,)],
        customers=[(1,), (2,)],
        reviews=[(1, 1), (2, 2), (3, None)],
        book_reviews=[(B1, 1), (B1, 3)],
    )
    blocked = {
        "authors": {1: 2},
        "stores": {1: 1},
        "reviews": {1: 1, 3: 1},
        "customers": {1: 1},
    }
    rejected = [
        (name, *row, False)
        for name, ref_counts in blocked.items()
        for row in ref_counts.items()
    ]
    deleted = [("authors", 2), ("catalog_terms", 1), ("reviews", 2), ("customers", 2)]
    outcomes = removals.delete_parents_restricted(spark, shop, tmp_path)
    assert_rows_equal(outcomes, rejected + [(*row, 0, True) for row in deleted])
    for name, remaining in written(*removals.PARENT_TABLES).items():
        expected = [
            row for row in rows(shop.table(name)) if row[0] in blocked.get(name, ())
        ]
        assert_rows_equal(remaining, expected)


def test_delete_parents_targets_only_given_ids(spark, shop_of, tmp_path, written):
    shop = shop_of(stores=[(1,), (2,)], authors=[(2,)])
    ids = make_df(spark, "n int", [(2,), (9,)])
    assert_rows_equal(
        removals.delete_parents(shop, {"stores": ids}, tmp_path),
        [("stores", 2, 0, True)],
    )
    assert [table.first().id for table in written("stores", "authors").values()] == [
        1,
        2,
    ]


def test_close_stores_preserves_total_stock_and_is_idempotent(
    spark, shop_of, tmp_path, written
):
    cities = {1: "Umeå", 2: "Umeå", 3: "Umeå", 4: None, 5: None}
    shop = shop_of(
        stores=[{"id": store_id, "city": city} for store_id, city in cities.items()],
        stores_inventory=[
            (1, B1, None),
            (2, B1, 5),
            (3, B1, -1),
            (3, B2, None),
            (5, B1, 2),
        ]
        * 2,
    )
    expected_stock = [(1, B1, 4, 4, True), (1, B2, None, 0, True), (5, B1, 2, 0, False)]
    assert_rows_equal(removals.close_stores(spark, shop, tmp_path), expected_stock)
    output_tables = written("stores", "stores_inventory", "handovers")
    assert_rows_equal(
        output_tables.pop("handovers"),
        [(2, 1, B1, 5), (3, 1, B1, -1), (3, 1, B2, None)],
    )
    assert_rows_equal(output_tables["stores"].select("id"), [(1,), (4,), (5,)])

    rerun = removals.merge_stores(
        shop.replace(**output_tables), make_df(spark, "a int, b int", [(2, 1)])
    )
    assert_rows_equal(rerun.drop("recount"), [(*row[:3], 0) for row in expected_stock])


@pytest.mark.parametrize(
    "pairs", [[(1, 9)], [(1, None)], [(1, 2), (2, 3)], [(1, 2), (1, 3)]]
)
def test_merge_stores_requires_exactly_one_open_successor(
    spark, shop_of, tmp_path, pairs
):
    shop = shop_of(stores=[(1,), (2,), (3,)])
    with pytest.raises(ValueError, match="store 1 needs one successor"):
        removals.merge_stores(shop, make_df(spark, "a int, b int", pairs), tmp_path)
    assert not SnapshotFolder(spark, tmp_path).complete()


def test_erase_customers_anonymises_their_reviews(spark, shop_of, tmp_path, written):
    cutoff = datetime(2022, 6, 1)
    before_cutoff = datetime(2022, 5, 31, 23, 59, 59)
    unchanged = [
        (1, 1, "a", 9, cutoff),
        (2, 1, "b", 1, before_cutoff),
        (3, 77, "c", 1, before_cutoff),
    ]
    affected = [(4, 2, "d", None, before_cutoff), (5, 3, None, 1, None)]
    shop = shop_of(
        customers=[(1,), (2,), (2,), (3,), (4,)], reviews=(unchanged + affected) * 2
    )
    assert_rows_equal(
        removals.erase_customers(spark, shop, tmp_path),
        [(*row, False) for row in unchanged]
        + [(review_id, None, *rest, True) for review_id, _, *rest in affected],
    )
    output_tables = written("customers", "reviews")
    assert_rows_equal(output_tables["customers"].select("id"), [(1,)])
    assert (
        removals.erase_customers(spark, shop.replace(**output_tables))
        .filter("anonymised")
        .isEmpty()
    )
