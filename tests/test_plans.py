from decimal import Decimal

import pytest

from shelfworks import SnapshotFolder
from shelfworks.integrity.checks import validate_database
from shelfworks.plans import close, publish
from tests.comparison import assert_rows_equal, rows
from tests.golden import GOLDEN_TABLES
from tests.shuffles import NO_BROADCAST_CONF, collect_shuffle_metrics


def stop(*_):
    raise InterruptedError


def test_publish_preserves_column_labels_and_rerun_replaces_reports(
    spark, shop_of, tmp_path
):
    publish.publish_reports(spark, shop_of(**GOLDEN_TABLES), tmp_path)
    publish.publish_reports(spark, shop_of(stores=[(1, "Ny")]), tmp_path)
    summary = SnapshotFolder(spark, tmp_path).latest().read("store_inventory_summary")
    assert summary.columns == ["Namn", "Titlar", "Totalt i lager", "Lagervärde (SEK)"]
    assert_rows_equal(summary, [("Ny", 0, None, None)])
    assert_rows_equal(spark.table("store_inventory_summary"), [("Ny", 0, None, None)])


def test_interrupted_close_resumes_without_reapplying_transfers(
    spark, shop_of, tmp_path, monkeypatch
):
    shop = shop_of(**GOLDEN_TABLES)
    for failing_stage in ("write_transfers", "write_reports"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(close, failing_stage, stop)
            close.run_close_pipeline(spark, shop, tmp_path)
    assert_rows_equal(
        close.run_close_pipeline(spark, shop, tmp_path),
        [
            (1, 3, 0, 2, 995, Decimal("99520.00")),
            (2, 0, 2, 2, 10, Decimal("1005.00")),
            (3, 1, 2, 1, 5, Decimal("25.00")),
        ],
    )
    for stage in ("load", "transfers", "reports"):
        assert len(SnapshotFolder(spark, tmp_path / stage).complete()) == 1

    next_run = close.run_close_pipeline(spark, shop_of(stores=[(7,)]), tmp_path)
    assert_rows_equal(next_run, [(7, 0, 0, 0, None, None)])


def test_close_restarts_when_input_changes(spark, shop_of, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(close, "write_reports", stop)
        close.run_close_pipeline(spark, shop_of(**GOLDEN_TABLES), tmp_path)
    corrected = close.run_close_pipeline(spark, shop_of(stores=[(7, "Ny")]), tmp_path)
    assert_rows_equal(corrected, [(7, 0, 0, 0, None, None)])
    (published,) = SnapshotFolder(spark, tmp_path / "reports").complete()
    assert_rows_equal(
        published.read("store_inventory_summary"), [("Ny", 0, None, None)]
    )


def test_close_merges_and_aggregates_stock_only_once(spark, shop_of, settings):
    settings(NO_BROADCAST_CONF)
    shuffles = collect_shuffle_metrics(
        lambda: close.run_close_pipeline(spark, shop_of(**GOLDEN_TABLES))
    )
    shuffled_columns = [shuffle.columns for shuffle in shuffles]
    assert shuffled_columns.count({"store_id", "isbn", "quantity"}) == 2
    assert {"store_id", "isbn"} not in shuffled_columns
    assert not any("lane" in columns for columns in shuffled_columns)
