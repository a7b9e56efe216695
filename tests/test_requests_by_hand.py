"""Edge-case tests for the stock and request jobs, using hand-computed expected rows."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from shelfworks.maintenance import stock
from shelfworks.transfers import audit, planning, requests
from tests.builders import B1, B2
from tests.comparison import assert_rows_equal

# Daylight saving time starts the following night in Stockholm, the test session's time zone.
START = datetime(2024, 3, 30, 12)
TICK = timedelta(microseconds=1)
STORE_ROWS = [(1,), (2,), (3,), (4,)]


def after(hours):
    return START + timedelta(hours=hours)


@pytest.fixture
def unordered(shop_of):
    """Build a shop where B1 stock is null in store 2, zero in store 3 and missing in store 4."""
    return shop_of(
        stores=STORE_ROWS,
        books=[(B1,)],
        stores_inventory=[
            (1, B1, 5),
            (2, B1, None),
            (3, B1, 0),
            (1, B2, 0),
            (2, B2, -1),
        ]
        * 2,
        move_requests=[
            *[(1, 1, 2, B1, 5)] * 2,
            (2, 1, 4, B1, 6),
            (3, None, 3, B1, 2),
            (4, 2, 1, B2, -1),
            (5, 2, 99, B1, 1),
            (6, 1, None, B2, 0),
            (7, 1, 3, B1, None),
        ],
    )


def test_update_applies_debits_and_credits_independently_and_preserves_nulls(
    spark, unordered
):
    assert_rows_equal(
        stock.update_quantity(spark, unordered),
        [
            (1, B1, -6, -11),
            (2, B1, None, 4),
            (3, B1, 2, 2),
            (1, B2, 0, 0),
            (2, B2, -1, 0),
        ],
    )


def test_sold_out_rows_without_positive_request_are_deleted(spark, unordered):
    remaining = [(1, B1, 5), (2, B1, None), (3, B1, 0), (2, B2, -1)]
    assert_rows_equal(stock.delete_sold_out_stock(spark, unordered), remaining)


def test_upsert_distinguishes_null_quantity_from_missing_row(spark, unordered):
    unchanged = [(1, B1, 5, "kept"), (1, B2, 0, "kept"), (2, B2, -1, "kept")]
    upserted = [(2, B1, None, "updated"), (3, B1, 2, "updated"), (4, B1, 6, "inserted")]
    assert_rows_equal(
        stock.upsert_stock_from_requests(spark, unordered), unchanged + upserted
    )


def test_precheck_validates_each_request_against_opening_stock(spark, unordered):
    assert_rows_equal(
        requests.precheck_requests(spark, unordered),
        [
            (1, 5, True, True, True),
            (2, 5, False, False, False),
            (3, None, False, False, True),
            (4, -1, True, True, True),
            (5, None, False, False, False),
            (6, 0, True, True, False),
            (7, 5, False, False, True),
        ],
    )


def test_requests_resolve_to_source_stock_and_destination_actions(spark, unordered):
    source_stock = [(1, B1, 5), (2, B1, None), (1, B2, 0), (2, B2, -1)]
    assert_rows_equal(requests.get_source_stock(spark, unordered), source_stock)
    actions = [(seq, "insert" if seq in (2, 5, 6) else "update") for seq in range(1, 8)]
    assert_rows_equal(requests.classify_destination_actions(spark, unordered), actions)


def test_request_delayed_exactly_one_day_is_not_late(spark, shop_of):
    timestamps = [None, after(24), START, START - TICK, None, after(-1.99), after(99)]
    shop = shop_of(
        move_requests=[(seq, 1, 2, B1, 1, ts) for seq, ts in enumerate(timestamps)] * 2
    )
    assert_rows_equal(
        requests.find_late_requests(spark, shop),
        [(3, 1, START - TICK, after(24), 24), (5, 1, after(-1.99), after(24), 25)],
    )


def test_reversal_must_be_strictly_later_and_within_one_week_inclusive(spark, shop_of):
    shop = shop_of(
        move_requests=[
            (1, 1, 2, B1, 5, START),
            (2, 1, 2, B1, 1, START - TICK),
            (4, 2, 1, B1, 9, after(168)),
            (3, 2, 1, B1, 2, after(168)),
            (5, 2, 1, B1, 0, after(1)),
            (6, 1, 2, B1, 1, after(2)),
            (7, 1, 2, B2, 1, START),
            (8, 2, 1, B2, 1, START),
        ]
    )
    expected = [(1, B1, 1, 2, 3, 2), (6, B1, 1, 2, 3, 1)]
    assert_rows_equal(requests.find_reversed_requests(spark, shop), expected)


@pytest.fixture
def ordered(shop_of):
    """Build a shop where store 1 sends three copies, gets one back and resends it. Store 4 is idle."""
    return shop_of(
        stores=STORE_ROWS,
        books=[{"isbn13": B1, "price": 10.005}],
        stores_inventory=[(1, B1, 3), (3, B1, 0), (4, B1, None)],
        move_requests=[
            (1, 1, 2, B1, 3, None),
            *[(2, 1, 3, B1, 1, datetime(2024, 2, 1))] * 2,
            (3, 1, None, B1, None, None),
            (4, 2, 1, B1, 1, datetime(2024, 3, 1)),
            (5, 1, 3, B1, 1, datetime(2024, 1, 31, 23, 59)),
            (6, 1, 1, B1, 1, None),
        ],
    )


def test_ledger_has_debit_and_credit_for_each_transfer(spark, ordered):
    assert_rows_equal(
        audit.build_stock_ledger(spark, ordered),
        [
            (1, 1, B1, -3, 0, "delete"),
            (1, 2, B1, 3, 3, "insert"),
            (4, 2, B1, -1, 2, "update"),
            (4, 1, B1, 1, 1, "insert"),
            (5, 1, B1, -1, 0, "delete"),
            (5, 3, B1, 1, 1, "update"),
        ],
    )


def test_month_end_stock_orders_by_request_time_with_nulls_first(spark, ordered):
    january = {1: (0, 1, -1), 2: (0, 0, 3), 3: (1, 0, 1), 4: (0, 0, 0)}
    march = {1: (1, 0, 0), 2: (0, 1, 2), 3: (0, 0, 1), 4: (0, 0, 0)}
    assert_rows_equal(
        audit.compute_month_end_stock(spark, ordered),
        [
            (store_id, date(2024, month, 1), *metrics)
            for month, metrics_by_store in ((1, january), (3, march))
            for store_id, metrics in metrics_by_store.items()
        ],
    )


def test_stockout_spells_count_requests_between_stockout_and_restock(spark, ordered):
    assert_rows_equal(
        audit.stockout_spells(spark, ordered), [(1, 1, B1, 4, 2), (5, 1, B1, None, 1)]
    )


def test_route_totals_use_rounded_price(spark, ordered):
    unit_price = Decimal("10.01")
    three_copy_value = Decimal("30.03")
    expected = [
        (1, 2, 1, 1, 3, three_copy_value),
        (1, 3, 2, 1, 1, unit_price),
        (2, 1, 1, 1, 1, unit_price),
        (1, 1, 1, 0, 0, 0),
    ]
    assert_rows_equal(audit.aggregate_transfers_by_route(spark, ordered), expected)


def test_net_transfers_exclude_round_trips(spark, ordered):
    assert_rows_equal(
        planning.compute_net_transfers(spark, ordered), [(B1, 1, 2, 2), (B1, 1, 3, 1)]
    )


def test_unvalidated_moves_cause_lost_copies_and_negative_stock(spark, shop_of):
    shop = shop_of(
        stores=STORE_ROWS,
        stores_inventory=[(1, B1, 10), (2, B1, None), (1, B2, 1)],
        move_requests=[
            (1, 1, 2, B1, 3),
            (2, 1, 99, B1, 2),
            (3, 1, 3, B1, -4),
            (4, 1, 1, B1, 9),
            (5, 1, 3, B1, 10),
            (6, 1, 3, B2, 2),
        ],
    )
    assert_rows_equal(
        audit.simulate_unvalidated_move_losses(spark, shop), [(B1, 4, 5, 5, 1)]
    )
