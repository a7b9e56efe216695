"""A small synthetic golden dataset with hand-computed report and transfer results."""

from datetime import date, datetime

from tests.builders import B1, B2, B3, B4

GOLDEN_TABLES = {
    "authors": [
        (1, "Ada", "Berg", date(1980, 12, 31), None),
        (2, "Bo", "Ek", date(1560, 11, 30), date(1620, 1, 15)),
        (3, "Cia", "Ås", date(1990, 1, 1), None),
        (4, "Ada", "Berg", date(1980, 12, 31), None),
    ],
    "books": [
        (
            B1,
            "Alfa",
            None,
            100.5,
            date(2020, 1, 1),
            1,
            None,
            "Pocket",
            "1 x 2 x 3 mm",
            54.5,
        ),
        (B2, "Beta", None, 5.0, date(2021, 2, 3), 1),
        (B3, "Beta", None, 5.0, date(2021, 2, 3), 1),
        (
            B4,
            "Gamma",
            None,
            1234.5,
            date(1999, 12, 31),
            1,
            None,
            "Inbunden",
            None,
            1200.0,
        ),
    ],
    "stores": [(1, "Nord"), (2, "Syd"), (3, "Syd")],
    "stores_inventory": [
        (1, B1, 1000),
        (1, B2, 5),
        (1, B3, 5),
        (2, B1, 0),
        (2, B2, None),
    ],
    "book_authors": [(B1, 1), (B1, 2), (B2, 1), (B3, 4), (B4, 2), (B4, 3)],
    "catalog_terms": [
        (1, "genre", "Saga"),
        (2, "genre", "Drama"),
        (3, "publisher", "Norr"),
    ],
    "book_terms": [(B1, 2), (B1, 1), (B4, 2), (B1, 3)],
    "customers": [(1, "Eva", "Lund")],
    "reviews": [
        (1, None, None, 4),
        (2, None, None, 4),
        (3, None, None, 4),
        (4, 1, "Bra", 5, datetime(2024, 5, 3, 9, 7)),
        (5, 1, None, 0),
    ],
    "book_reviews": [(B1, 1), (B1, 2), (B1, 3), (B1, 4), (B2, 5), (B3, 4)],
}

REQUEST_STATUSES = {
    (1, 1, 3, B1, 1): "moved",
    (2, 3, 2, B1, 1): "moved",
    (3, 3, 2, B1, 1): "insufficient_stock",
    (4, 1, 2, B1, 9): "moved",
    (5, 1, 3, B3, 5): "moved",
    (6, 1, 3, B2, 6): "insufficient_stock",
    (7, 2, 1, B2, 1): "insufficient_stock",
    (8, 1, 3, B2, -2): "invalid_quantity",
    (9, 1, 1, B2, 5): "same_store",
    (10, 1, 99, B2, 1): "unknown_store",
    (11, 1, 2, B2, 1): "null_destination",
}
GOLDEN_TABLES["move_requests"] = list(REQUEST_STATUSES)

CLOSING_STOCK = [(1, B1, 990), (1, B2, 5), (2, B1, 10), (2, B2, None), (3, B3, 5)]
