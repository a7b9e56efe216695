from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr, lit

from shelfworks.functions import books, display, money, text, times
from shelfworks.functions.parsing import parse_sql
from tests.builders import make_df
from tests.comparison import rows

# DST skips 02:30 on this date in Stockholm, the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 31, 2, 30)


@pytest.fixture
def check(spark):
    def check_cases(column_fn, data_type, cases):
        cases = {None: None, **cases}
        input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
        assert dict(rows(input_df.select("value", column_fn("value")))) == cases

    return check_cases


def make_parser(data_type):
    return lambda column: expr(parse_sql(column, data_type))


def make_formatter(format_sql):
    return lambda column: expr(format_sql(column))


def test_numeric_overflow_returns_null_instead_of_raising(check):
    check(make_formatter(display.weight), "double", {1e40: None})
    check(make_formatter(display.money), "double", {-1e300: None})
    check(
        lambda price: money.line_value("2000000000", price),
        "double",
        {1e35: None, 0.5: 10**9},
    )


def test_money_format_groups_thousands_pads_and_rounds_half_up(check):
    cases = {
        5.0: "05.00:-",
        1234567.5: "1,234,567.50:-",
        0.125: "00.13:-",
        -0.125: "-00.13:-",
    }
    check(
        make_formatter(display.money),
        "double",
        {**cases, 1.005: "01.01:-", -0.001: "00.00:-"},
    )


def test_formats_units_weights_and_ratings(check):
    check(
        make_formatter(display.units),
        "int",
        {0: "00 st", 1010: "1,010 st", -5: "-05 st"},
    )
    check(
        make_formatter(display.weight),
        "double",
        {54.5: "55g", 1200.0: "1200g", 0.4: "0g"},
    )
    check(
        make_formatter(display.rating), "double", {4.25: "4.3", 0.0: "0.0", None: "-"}
    )


def test_timestamp_formatting_and_truncation_ignore_session_time_zone(check):
    year_end = datetime(2023, 12, 31, 23, 59, 59)
    cases = {
        DST_GAP_TIMESTAMP: "02:30 - 31 mars 2024",
        year_end: "23:59 - 31 december 2023",
    }
    check(make_formatter(display.time), "timestamp_ntz", cases)
    check(
        times.hour_start, "timestamp_ntz", {DST_GAP_TIMESTAMP: datetime(2024, 3, 31, 2)}
    )


def test_calendar_year_diff_differs_from_completed_years(check):
    end = lit(date(2021, 2, 28))
    year_end = date(2020, 12, 31)
    leap_day = date(2020, 2, 29)
    birthday = date(2020, 2, 28)
    check(
        lambda start: times.calendar_year_diff(start, end),
        "date",
        {year_end: 1, leap_day: 1},
    )
    check(
        lambda start: times.completed_years(start, end),
        "date",
        {leap_day: 0, birthday: 1},
    )


def test_length_counts_code_points_and_ignores_only_trailing_spaces(check):
    lengths = {"ab  ": 2, "  ab": 4, "ab\t": 3, "😀": 1, "é": 2, "  ": 0}
    check(lambda column: expr(text.trimmed_length_sql(column)), "string", lengths)


def test_contact_keys_normalize_formatting_and_ignore_placeholders(check):
    # The email addresses and phone numbers are fictitious.
    check(
        text.email_key, "string", {" Ö@Example.org ": "ö@example.org", "saknas": None}
    )
    check(text.phone_key, "string", {"+999 (0) 12-3": "9990123", "12 34 56": None})


def test_volume_requires_three_dimensions_and_a_unit(check):
    valid = {"100 x 200 x 50 mm": 1.0, "2.5×10X4CM": 0.1}
    invalid = ["1 x 2 mm", "1x2x3", "1x2x3 m", "1,5x2x3cm", "1x2x3mm\n", "ca 1x2x3mm"]
    check(books.litres, "string", valid | dict.fromkeys(invalid))


def test_isbn_check_digit(check):
    check(
        books.has_valid_check_digit,
        "string",
        {"9780000000002": True, "9780000000020": False},
    )


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            "int",
            {"-07": -7, "2147483647": 2**31 - 1},
            ["", " 1", "1\n", "+1", "3.5", "2147483648"],
        ),
        ("bigint", {"4000000000": 4 * 10**9}, ["9223372036854775808", "١"]),
        (
            "double",
            {"84.50": 84.5, "-3": -3.0},
            ["84,50", ".5", "1.", "1e3", "NaN", "1" * 13],
        ),
        (
            "date",
            {"1582-10-10": date(1582, 10, 10)},
            ["2023-02-30", "0000-01-01", "2024-1-01"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-31 02:30:00": DST_GAP_TIMESTAMP},
            [
                "2024-01-01",
                "2024-01-01 24:00:00",
                "2024-01-01T10:00:00",
                "2023-02-29 10:00:00",
            ],
        ),
    ],
)
def test_parsing_is_strict(check, data_type, accepted, refused):
    check(make_parser(data_type), "string", accepted | dict.fromkeys(refused))
