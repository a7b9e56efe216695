"""Generates a small shop dataset full of edge cases and data quality issues.

All names, contact details and texts are synthetic, and many are deliberately malformed.
Values have low cardinality, so ties, duplicate keys and boundary cases are common.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from shelfworks.schema import FEED_TARGETS
from shelfworks.sources.shop import SINGLE_DELIVERY_TABLES

ISBNS = [f"97800000000{number:02d}" for number in range(30)] + [
    "978000000000",
    "978000000000 ",
    "9780000000002 ",
    " 978000000000",
    "978-0000000002",
    "ABCDEFGHIJKLM",
    "97800000000😀1",
    "97800000000～1",
    "9780000000002\n",
    "",
]
EDGE_CASE_NAMES = [
    "Ada",
    "Ada",
    "Bo",
    "Bo",
    "ada",
    "Åsa",
    "",
    None,
    "n" * 101,
    "n" * 100 + "  ",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "NULL",
    "bra bok",
    'Dålig, "usel"\r\nbok\\',
    "😀",
    "bra",
]
# Clocks in Stockholm skipped from 02:00 to 03:00 that night.
BEFORE_DST_GAP = datetime(2024, 3, 31, 1, 30)

_FEED_VALUES = {
    "isbn13": ISBNS[:3]
    + ISBNS[30:33]
    + [f"979000000000{number}" for number in range(10)],
    "id": ["1", "2", "007", *map(str, range(500, 530))],
    "customer_id": ["1", "2", "3", "500", "501", "502", "999", None],
    "store_id": ["1", "2", "03", "99"],
    "rating": ["0", "1", "3", "4", "5", "-0", "6"],
    "int": ["1", "-7", "2147483647", "12"],
    "double": ["84.50", "12", "-0.5", "999999999999.125"],
    "date": ["2020-02-29", "0001-01-01", "1582-10-10"],
    "timestamp_ntz": ["2024-03-31 02:30:00", "9999-12-31 23:59:59"],
    "string": ["text", " ", "", "annan"],
}
_FEED_VALUES["isbn"] = _FEED_VALUES["isbn13"]
_MALFORMED_VALUES = [
    *(
        None,
        None,
        "",
        " 1",
        "1\n",
        "+1",
        "1e3",
        "84,50",
        "3.5",
        ".5",
        "١",
        "4000000000",
        "9" * 30,
    ),
    *(
        "2023-02-30",
        "0000-01-01",
        "2024-1-01",
        "2024-01-01 24:00:00",
        "2024-01-01T10:00:00",
    ),
    "t" * 101,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    pick = rng.choice
    isbns = [*ISBNS, "9789999999999"]

    def make_timestamp() -> datetime | None:
        offset = timedelta(
            days=pick([0, 0, 0, 1, 7, -31, -100, -400]),
            minutes=pick([0, 30, 60, 75, 120]),
            microseconds=pick([0, 0, 0, 1]),
        )
        return None if rng.random() < 0.08 else BEFORE_DST_GAP + offset

    def sample_distinct_pairs(left, right, count: int) -> list[tuple]:
        return sorted({(pick(left), pick(right)) for _ in range(count)})

    def make_book(isbn: str) -> tuple:
        return (
            isbn,
            pick(["Alfa", "Alfa", " ALFA ", "Två  ord", "två ord", "Beta", " ", None]),
            pick(["sv", "sv", "en", None]),
            pick([5.0, 5.0, 100.5, 1234.5, 0.0, 0.125, 1.005, -2.5, None]),
            pick(
                [
                    date(1999, 12, 31),
                    date(2015, 1, 1),
                    date(2023, 5, 1),
                    date(2001, 1, 1),
                    None,
                ]
            ),
            pick([100, 100, 300, 300, 0, -1, None]),
            pick([1, 2, None]),
            pick(["Pocket", "Pocket", "Inbunden", None, None, "f" * 51]),
            pick(
                ["1 x 2 x 3 mm", "2.5X10×4 CM", "1x2 mm", "1.x2x3mm", "1x2x3mm\n", None]
            ),
            pick([54.5, 1200.0, 0.0, -1.0, None]),
        )

    def make_request(seq: int) -> tuple:
        stores = [1, 1, 1, 2, 2, 2, 3, 3, 4, 5, 6, 9, 99, None]
        isbn = pick([ISBNS[0]] * 8 + ISBNS[:6] + ISBNS[29:33] + ["9789999999999", None])
        quantity = pick([1, 1, 1, 1, 2, 2, 3, 5, 11, 0, -2, 2**31 - 1, None])
        return (
            seq * 7 - 50,
            pick(stores),
            pick(stores),
            isbn,
            quantity,
            make_timestamp(),
        )

    def make_feed_line(line_id: int) -> tuple:
        table = pick(FEED_TARGETS)
        fields, names = list(table.fields), None
        if rng.random() < 0.6:
            fields = [field for field in fields if rng.random() < 0.9]
            rng.shuffle(fields)
            names = [field.name for field in fields] + pick(
                [[]] * 40 + [[None], ["id"], ["Title"]]
            )
        values = [
            (
                pick(_MALFORMED_VALUES)
                if rng.random() < 0.04
                else pick(_FEED_VALUES.get(field.name) or _FEED_VALUES[field.type])
            )
            for field in fields
        ]
        target = pick([table.name] * 60 + [None, "BOOKS", "stores"])
        values = pick([values] * 60 + [None, values[1:]])
        return line_id, rng.randrange(500), target, names, values, make_timestamp()

    books = [make_book(isbn) for isbn in ISBNS]
    books[1:4] = [(isbn, *books[0][1:]) for isbn in ISBNS[1:4]]
    birth_dates = [date(1980, 12, 31), date(1980, 6, 1), date(1560, 2, 29), None]
    emails = [f"{name}@example.org" for name in "abcdefghijkl"]
    emails += [" A@Example.org ", "saknas", None]
    phones = [f"+999 000 0{n:02d}" for n in range(25)] + [
        "999-000-001",
        "123456",
        "1" * 21,
        None,
    ]
    cities = ["Umeå", "UMEÅ", "Umeå ", "Lund", None]
    quantities = [0, 1, 2, 3, 3, 5, 11, 12, 14, -1, -2, 2**31 - 1, None]
    tables = {
        "stores": [
            (
                n,
                pick(["Nord", "Syd", "Syd"]) if n != 4 else None,
                "Gatan 1",
                "123 45",
                pick(cities),
            )
            for n in range(1, 11)
        ],
        "catalog_terms": [
            (n, kind, pick(["Saga", "Drama", "Norr, AB", "Saga", None, "t" * 51]), None)
            for n, kind in enumerate(["genre"] * 5 + ["publisher"] * 3 + ["Genre"], 1)
        ],
        "authors": [
            (
                n,
                pick(EDGE_CASE_NAMES),
                pick(EDGE_CASE_NAMES[:3]),
                pick(birth_dates),
                pick([None, None, date(1620, 2, 28)]),
            )
            for n in range(1, 61)
        ],
        "books": books,
        "customers": [
            (n, pick(EDGE_CASE_NAMES), "Lund", pick(emails), "Gatan 2", pick(phones))
            for n in range(1, 21)
        ],
        "reviews": [
            (
                n,
                pick([1] * 8 + [*range(2, 19), 999, None, None]),
                pick(EDGE_CASE_TEXTS),
                pick([0, 1, 3, 4, 4, 5, 5, 5, -1, 6, None]),
                make_timestamp(),
            )
            for n in range(1, 201)
        ],
        "stores_inventory": [
            (*stock_key, pick(quantities))
            for stock_key in sample_distinct_pairs(
                [*range(1, 9), 99], isbns[:8] + isbns[14:], 250
            )
        ],
        "book_authors": sample_distinct_pairs(
            isbns[4:10] + isbns[14:], range(1, 64), 50
        )
        + [(isbn, author) for isbn in ISBNS[:4] for author in (1, 2)],
        "book_terms": sample_distinct_pairs(isbns[4:10] + isbns[14:], range(1, 11), 80),
        "book_reviews": sample_distinct_pairs(
            isbns[:10] + isbns[14:] + [ISBNS[0]] * 12, range(1, 206), 300
        ),
        "move_requests": [make_request(seq) for seq in range(500)],
        "insert_feed": [make_feed_line(line_id) for line_id in range(600)],
    }
    for name, rows in tables.items():
        if name not in SINGLE_DELIVERY_TABLES:
            rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
    return tables
