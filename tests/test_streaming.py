"""Streaming tests for late data, duplicates across batches, crash recovery and replays."""

from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from shelfworks import SnapshotFolder
from shelfworks.reports.figures import aggregate_stock_by_store
from shelfworks.schema import BOOK_REVIEWS, MOVE_REQUESTS, REVIEWS
from shelfworks.sources import files
from shelfworks.streaming import demand, results, reviews, stock
from shelfworks.streaming.inbox import read_inbox
from tests.builders import B1, B2, write_inbox_file, make_df
from tests.comparison import assert_rows_equal, rows, count_scanned_rows
from tests.one_by_one import STORE_IDS, generate_random_case, replay_requests
from tests.shuffles import NO_BROADCAST_CONF, collect_shuffle_metrics

NOON = datetime(2024, 5, 1, 12)


@pytest.fixture
def run(spark, tmp_path, settings):
    """Write input rows, run a stream from its checkpoint to completion, and return its results."""
    settings({"spark.sql.shuffle.partitions": "2"})

    def write_and_run(start_query, **feeds):
        for name, input_rows in feeds.items():
            write_inbox_file(tmp_path / "inbox", name, input_rows)
        streams = [read_inbox(spark, tmp_path / "inbox", name) for name in feeds]
        start_query(*streams, tmp_path / "out").awaitTermination()
        return results.StreamResults.in_folder(spark, tmp_path / "out")

    return write_and_run


@pytest.fixture
def crash(run, monkeypatch):
    """Like ``run``, but fail the query just before or just after its batch output is committed."""
    mark_complete = files.make_empty_file

    def run_and_crash(start_query, visible, **feeds):
        def fail_on_commit(spark, path):
            if visible:
                mark_complete(spark, path)
            raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(files, "make_empty_file", fail_on_commit)
            run(start_query, **feeds)

    return run_and_crash


def at(minutes):
    return NOON + timedelta(minutes=minutes)


def make_request(seq, minutes, quantity=1):
    return seq, 1, 2, B1, quantity, at(minutes)


def test_transfers_handle_crashes_duplicates_and_compaction(
    spark, shop_of, run, crash, monkeypatch
):
    monkeypatch.setattr(results, "BATCHES_PER_MERGE", 2)
    opening_stock, requests = generate_random_case(seed=8)
    requests.sort(key=lambda row: row[0])
    shop = shop_of(
        stores=[(store_id,) for store_id in STORE_IDS],
        books=[{"isbn13": f"book {n}", "price": n / 4 or None} for n in range(9)],
        stores_inventory=opening_stock,
    )
    start_query = partial(stock.start_transfers, shop)

    crash(start_query, visible=False, move_requests=requests[:100])
    intermediate = run(start_query, move_requests=requests[50:200])
    assert_rows_equal(
        intermediate.current(stock.STOCK),
        replay_requests(opening_stock, requests[:200])[2],
    )
    crash(start_query, visible=True, move_requests=requests[200:300])
    final = run(start_query, move_requests=requests)

    statuses, _, closing_stock = replay_requests(opening_stock, requests)
    assert_rows_equal(final.current(stock.STOCK), closing_stock)
    assert_rows_equal(
        final.appended(stock.OUTCOMES).select("seq", "status"), statuses.items()
    )
    recomputed = aggregate_stock_by_store(
        spark, shop.replace(stores_inventory=final.current(stock.STOCK))
    )
    summary = final.current(stock.SUMMARY).drop("counted_rows", "valued_rows")
    assert_rows_equal(summary, rows(recomputed.drop("name")))


def test_backfill_applies_requests_in_order_after_partial_inbox_write(
    spark, shop_of, tmp_path
):
    opening_stock, requests = generate_random_case(seed=9)
    stores = [(store_id,) for store_id in STORE_IDS]
    shop = shop_of(
        stores=stores, stores_inventory=opening_stock, move_requests=requests
    )
    write_inbox_file(tmp_path / "inbox", "move_requests", requests[:100])
    assert_rows_equal(
        stock.move_books_stream(spark, shop, tmp_path),
        replay_requests(opening_stock, requests)[2],
    )


def test_late_request_applies_on_arrival_and_alert_fires_again_after_restock(
    shop_of, run
):
    shop = shop_of(stores=[(1,), (2,)], books=[(B1,)], stores_inventory=[(1, B1, 3)])
    start_query = partial(stock.start_transfers, shop)
    initial = run(start_query, move_requests=[(5, 1, 2, B1, 3)])
    assert_rows_equal(
        initial.current(stock.SUMMARY).filter("store_id = 1"),
        [(1, 0, None, None, 0, 0)],
    )
    final = run(start_query, move_requests=[(4, 2, 1, B1, 3), (6, 1, 2, B1, 1)])
    alerts = [(5, 1, B1, 3, 0), (4, 2, B1, 3, 0), (6, 1, B1, 3, 2)]
    assert_rows_equal(final.appended(stock.ALERTS), alerts)


def test_summary_shuffles_opening_stock_once(shop_of, run, settings):
    settings(NO_BROADCAST_CONF)
    opening_stock = [(store_id, B1, 3) for store_id in range(1000)]
    shop = shop_of(stores=[(1,), (2,)], books=[(B1,)], stores_inventory=opening_stock)

    def run_and_check_summary():
        final = run(
            partial(stock.start_transfers, shop), move_requests=[make_request(1, 0)]
        )
        assert_rows_equal(
            final.current(stock.SUMMARY), [(1, 1, 2, 2, 1, 1), (2, 1, 4, 4, 1, 1)]
        )

    # The other two shuffles apply the requests and merge their entries into the stock.
    shuffles = [
        shuffle
        for shuffle in collect_shuffle_metrics(run_and_check_summary)
        if "isbn" in shuffle.columns
    ]
    assert sum(shuffle.rows >= len(opening_stock) for shuffle in shuffles) == 3


def test_hourly_totals_include_late_requests_and_ignore_duplicates(run, crash):
    first_batch = [make_request(1, 0, 2), make_request(2, 60_000)]
    crash(demand.start_hourly_requests, visible=True, move_requests=first_batch)
    final = run(
        demand.start_hourly_requests,
        move_requests=[first_batch[0], make_request(3, 59, -4)],
    )
    assert_rows_equal(
        final.current(demand.HOURS), [(1, NOON, 2, 2), (1, at(60_000), 1, 1)]
    )


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output = tmp_path / "out"
    write_inbox_file(inbox, "move_requests", [make_request(1, 0)])
    requests = read_inbox(spark, inbox, "move_requests")
    query = demand.start_hourly_requests(requests, output, every="1 second")
    try:
        query.processAllAvailable()
        write_inbox_file(inbox, "move_requests", [make_request(2, 1)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        results.StreamResults.in_folder(spark, output).current(demand.HOURS),
        [(1, NOON, 2, 2)],
    )


def test_late_requests_extend_and_merge_sessions(run):
    start_query = demand.start_picking_sessions
    initial = run(
        start_query,
        move_requests=[make_request(1, 0), make_request(2, 60), make_request(3, 91)],
    )
    assert initial.current(demand.SESSIONS).count() == 3
    late_requests = [
        make_request(1, 0),
        make_request(4, 30),
        make_request(5, -30),
        make_request(6, 91),
    ]
    final = run(start_query, move_requests=late_requests)
    sessions = [(1, at(-30), at(60), 4, 4), (1, at(91), at(91), 2, 2)]
    assert_rows_equal(
        final.current(demand.SESSIONS).drop("first_day", "last_day"), sessions
    )


def test_review_ids_are_unique_across_batches_and_rejected_ids_are_reusable(
    shop_of, run
):
    def make_feed_line(line_id, *values):
        return line_id, 1, "reviews", ["id", "customer_id", "rating"], list(values)

    start_query = partial(
        reviews.start_review_inserts, shop_of(customers=[(1,)], reviews=[(9,)])
    )
    first_batch = [
        make_feed_line(1, "1", "1", "5"),
        make_feed_line(2, "2", "77", "5"),
        make_feed_line(3, "9", None, "5"),
    ]
    run(start_query, insert_feed=first_batch)
    final = run(
        start_query,
        insert_feed=[
            first_batch[0],
            make_feed_line(4, "1", "77", "0"),
            make_feed_line(5, "2", None, "0"),
        ],
    )
    assert_rows_equal(
        final.appended(REVIEWS), [(1, 1, None, 5, None), (2, None, None, 0, None)]
    )
    assert_rows_equal(
        final.appended(reviews.QUARANTINE).select("line_id", "status"),
        [(2, "orphan"), (3, "duplicate_key"), (4, "duplicate_key")],
    )


def test_ratings_upsert_only_changed_books(spark, shop_of, run, tmp_path):
    shop = shop_of(
        books=[(B1,), (B2,)], book_reviews=[(B1, 1), (B2, 1), (B1, 2), (B1, 2)]
    )
    start_query = partial(reviews.start_book_ratings, shop)
    run(start_query, reviews=[(1, None, None, 5, NOON)])
    final = run(start_query, reviews=[(1, None, None, 5, NOON), (2, None, None, 2)])
    assert_rows_equal(
        final.current(reviews.RATINGS), [(B1, 2, 3.5, NOON, 7), (B2, 1, 5.0, NOON, 5)]
    )
    last_batch = (
        SnapshotFolder(spark, tmp_path / "out").latest().read("book_ratings_versions")
    )
    assert_rows_equal(last_batch.select("isbn"), [(B1,)])


def test_links_and_reviews_join_regardless_of_arrival_order(shop_of, run):
    shop = shop_of(books=[(B1, "Alfa")], customers=[(1, "Eva", None)])
    start_query = partial(reviews.start_review_links, shop)
    initial = run(
        start_query, reviews=[(1, 1, None, 4)], book_reviews=[(B1, 2), (B1, 3)]
    )
    assert_rows_equal(initial.appended(reviews.PUBLISHED_REVIEWS), [])
    for _ in ("delivery", "repeat"):
        final = run(
            start_query,
            reviews=[(1, 1, None, 4), (2, 1, None, 9)],
            book_reviews=[(B1, 1), (B1, 2)],
        )
    published = [(B1, 1, "Alfa", 4, None, "Eva "), (B1, 2, "Alfa", 9, None, "Eva ")]
    assert_rows_equal(final.appended(reviews.PUBLISHED_REVIEWS), published)
    assert_rows_equal(final.current(reviews.PENDING_LINKS), [(B1, 3)])


@pytest.fixture
def store(spark, tmp_path):
    """Write one micro-batch without running a streaming query, and return the results."""

    def write_batch(write_fn):
        previous_results = results.StreamResults.in_folder(spark, tmp_path)
        with SnapshotFolder(spark, tmp_path).create() as snapshot:
            write_fn(results.MicroBatch(previous_results, snapshot))
        return results.StreamResults.in_folder(spark, tmp_path)

    return write_batch


def test_single_row_lookup_scans_small_fraction_of_stored_rows(spark, store):
    num_rows = 400_000
    timestamp_expr = f"TIMESTAMP_NTZ '{NOON}' + make_dt_interval(0, int(n))"
    column_exprs = {
        "isbn": "format_string('%06d', n)",
        "review_id": "n",
        "first_at": timestamp_expr,
    }
    column_exprs |= dict.fromkeys(["last_at", "first_day", "last_day"], timestamp_expr)
    column_exprs |= {"from_store_id": "1", "store_id": "1"}
    permuted_ids = spark.range(num_rows, numPartitions=2).selectExpr(
        f"id * 7919 % {num_rows} AS n"
    )

    def generate_rows(table):
        columns = [column_exprs.get(name, "NULL") for name in table.columns]
        return permuted_ids.selectExpr(columns).toDF(*table.columns)

    def write_tables(batch):
        for table in (stock.STOCK, reviews.RATINGS, demand.SESSIONS):
            batch.upsert(table, generate_rows(table))
        batch.append(reviews._ARRIVALS, generate_rows(reviews._ARRIVALS))

    stored = store(write_tables)
    isbn_keys = make_df(spark, "isbn string", [("123456",)])
    review_keys = spark.range(7, 8).toDF("review_id")
    late_requests = make_df(spark, MOVE_REQUESTS.ddl, [make_request(1, 600_020)])
    time_slots = demand._aggregate_by_time_slot(late_requests, demand.SESSION_GAP)
    for matched_df in (
        stored.current(stock.STOCK, isbn_keys),
        stored.current(reviews.RATINGS, isbn_keys),
        stored.appended(reviews._ARRIVALS, review_keys),
        demand._find_adjacent_sessions(stored, time_slots, demand.SESSION_GAP),
    ):
        assert 0 < count_scanned_rows(matched_df) <= num_rows / 8
        assert matched_df.count() == 1


def test_compaction_limits_folder_count_without_data_loss(spark, store, monkeypatch):
    monkeypatch.setattr(results, "BATCHES_PER_MERGE", 2)
    link_schema = "isbn string, review_id bigint, deleted boolean"

    def write_changes(review_id, batch):
        changes = make_df(
            spark, link_schema, [(B1, review_id, False), (B1, review_id - 5, True)]
        )
        batch.upsert(reviews.PENDING_LINKS, changes)
        batch.append(BOOK_REVIEWS, changes.filter("NOT deleted"))

    for review_id in range(11):
        stored = store(partial(write_changes, review_id))
    pending_links = stored.current(reviews.PENDING_LINKS)
    appended_links = stored.appended(BOOK_REVIEWS)
    assert_rows_equal(pending_links, [(B1, review_id) for review_id in range(6, 11)])
    assert_rows_equal(appended_links, [(B1, review_id) for review_id in range(11)])
    for table in (pending_links, appended_links):
        assert len({file.rpartition("/")[0] for file in table.inputFiles()}) == 3


def test_batch_bytes_splits_backlog_into_micro_batches(spark, tmp_path):
    for seq in range(2):
        write_inbox_file(tmp_path, "move_requests", [make_request(seq, 0)])
    requests = read_inbox(spark, tmp_path, "move_requests", batch_bytes=1)
    demand.start_hourly_requests(requests, tmp_path / "out").awaitTermination()
    stored = results.StreamResults.in_folder(spark, tmp_path / "out")
    assert len(stored.snapshots) == 2
    assert_rows_equal(stored.current(demand.HOURS), [(1, NOON, 2, 2)])


def test_backfill_without_requests_writes_opening_stock(spark, shop_of):
    shop = shop_of(stores=[(1,)], stores_inventory=[(1, B1, 3)])
    assert_rows_equal(stock.move_books_stream(spark, shop), [(1, B1, 3)])


def test_stream_uses_rocksdb_state_store_without_changing_session_conf(
    spark, run, tmp_path
):
    run(demand.start_hourly_requests, move_requests=[make_request(1, 0)])
    assert "RocksDB" in (tmp_path / "out/checkpoint/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


@pytest.mark.parametrize(
    ("batches", "error"), [(0, RuntimeError), (1, StreamingQueryException)]
)
def test_stream_fails_when_output_does_not_match_checkpoint(
    spark, run, tmp_path, batches, error
):
    for _ in range(batches):
        run(demand.start_hourly_requests, move_requests=[make_request(1, 0)])
    for _ in range(batches + 1):
        with SnapshotFolder(spark, tmp_path / "out").create():
            pass
    with pytest.raises(error, match="do not match"):
        run(demand.start_hourly_requests, move_requests=[make_request(2, 0)])
