"""Tests for the physical plan properties that the reports need at scale."""

import re

import pytest

from shelfworks import Shop
from shelfworks.analytics.stock import store_shelf_load
from shelfworks.integrity.checks import find_all_violations, check_not_null
from shelfworks.reports import views
from shelfworks.reports.figures import aggregate_stock_by_store
from shelfworks.sources.scratch import materialize
from tests.comparison import get_executed_plan, find_plan_nodes

REPORTS = [
    views.titles_per_author,
    views.store_inventory_summary,
    views.store_inventory_details,
    views.book_summary,
    views.book_review_list,
]


def get_shuffle_keys(df):
    return re.findall(r"Exchange hashpartitioning\((.*)\)", get_executed_plan(df))


def get_shuffled_columns(df):
    return [set(node.schema().fieldNames()) for node in find_plan_nodes(df, "Exchange")]


@pytest.fixture
def shop(spark, data_dir):
    return Shop.from_folder(spark, data_dir / "sf0.001")


@pytest.mark.parametrize("report", REPORTS)
def test_reports_need_no_broadcast_python_or_single_partition(
    spark, shop, settings, report
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(report(spark, shop))
    for operator in ("Broadcast", "Cartesian", "Python", "SinglePartition"):
        assert operator not in plan


def test_review_text_column_is_pruned_when_unused(spark, shop):
    assert "text#" in get_executed_plan(views.book_review_list(spark, shop))
    assert "text#" not in get_executed_plan(views.book_summary(spark, shop))
    assert "text#" not in get_executed_plan(find_all_violations(shop))


def test_filters_are_pushed_down_through_deduplication(spark, shop):
    assert "GreaterThan(quantity,0)" in get_executed_plan(store_shelf_load(spark, shop))


@pytest.mark.parametrize("job", [check_not_null])
def test_job_uses_single_shuffle(spark, shop, job):
    assert len(get_shuffle_keys(job(spark, shop))) == 1


def test_unique_tables_skip_deduplication_shuffle(spark, shop):
    unique_shop = shop.replace(
        **{name: shop.delivered(name) for name in ("books", "stores_inventory")}
    )
    assert any(
        "isbn" in keys
        for keys in get_shuffle_keys(aggregate_stock_by_store(spark, shop))
    )
    assert not any(
        "isbn" in keys
        for keys in get_shuffle_keys(aggregate_stock_by_store(spark, unique_shop))
    )


@pytest.mark.parametrize(
    ("report", "shuffles", "once"),
    [
        (views.titles_per_author, 7, "quantity"),
        (views.store_inventory_summary, 4, "quantity"),
        (views.store_inventory_details, 7, None),
        (views.book_summary, 9, None),
        (views.book_review_list, 7, "text"),
    ],
)
def test_largest_input_is_shuffled_once(spark, shop, settings, report, shuffles, once):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffled_columns = get_shuffled_columns(report(spark, shop))
    assert len(shuffled_columns) <= shuffles
    assert once is None or sum(once in columns for columns in shuffled_columns) == 1
