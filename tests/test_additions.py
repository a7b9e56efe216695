import pytest

from shelfworks import SnapshotFolder
from shelfworks.maintenance.additions import append_rows
from tests.builders import B1, B2, B3
from tests.comparison import assert_rows_equal

B5, B6 = "9780000000005", "9780000000006"
EXISTING_ROWS = {
    "stores": [(1,)],
    "books": [(B1, "Held")],
    "authors": [(1,)],
    "catalog_terms": [(1, "genre")],
    "book_authors": [(B1, 1)],
}


@pytest.fixture
def newest(spark, tmp_path):
    return lambda: SnapshotFolder(spark, tmp_path).latest()


def test_append_requires_existing_or_inserted_parent_rows(shop_of, tmp_path, newest):
    incoming = shop_of(
        books=[(B1, "Again"), (B2,), (B3, None)],
        customers=[(1,), (2, None)],
        reviews=[(1, 1), (2, 2), (3, None)],
        book_reviews=[(B1, 1), (B2, 2), (B3, 3)],
        stores_inventory=[(1, B2, 4), (1, B2, 4), (2, B1, 4)],
        book_authors=[(B1, 1)],
    )
    statuses = {
        "books": {B1: "duplicate_key", B2: "inserted", B3: "invalid"},
        "customers": {"1": "inserted", "2": "invalid"},
        "reviews": {"1": "inserted", "2": "orphan", "3": "inserted"},
        "book_reviews": {
            f"{B1}|1": "inserted",
            f"{B2}|2": "orphan",
            f"{B3}|3": "orphan",
        },
        "stores_inventory": {f"1|{B2}": "inserted", f"2|{B1}": "orphan"},
        "book_authors": {f"{B1}|1": "duplicate_key"},
    }
    assert_rows_equal(
        append_rows(shop_of(**EXISTING_ROWS), incoming, tmp_path),
        [(table, *row) for table, by_key in statuses.items() for row in by_key.items()],
    )
    assert_rows_equal(
        newest().read("books").select("isbn13", "title"), [(B1, "Held"), (B2, "x")]
    )
    assert_rows_equal(newest().read("book_reviews"), [(B1, 1)])
    assert_rows_equal(newest().read("stores_inventory"), [(1, B2, 4)])
    assert_rows_equal(newest().read("refused/stores_inventory"), [(2, B1, 4, "orphan")])
