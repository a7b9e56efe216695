"""Tests that jobs return the same rows after losing shuffle output, e.g. on executor failure."""

import pytest

from shelfworks.analytics.stock import stock_abc_classes
from shelfworks.definitions import load_sql_definition
from shelfworks.transfers.audit import stockout_spells
from tests.comparison import Result, assert_matches_sql


@pytest.mark.parametrize("job", [stockout_spells, stock_abc_classes])
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, data_dir, lose_shuffle_output, job
):
    result = job(spark, data_dir / "sf0.01")
    for _ in ("computed", "computed again"):
        assert_matches_sql(
            Result(result), data_dir / "sf0.01", load_sql_definition(job.__name__)
        )
        lose_shuffle_output()
