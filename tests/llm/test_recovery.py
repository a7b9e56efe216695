"""Verify that operators return the same rows after repeated loss of shuffle output."""

import pytest

from shelfworks.llm import jobs
from tests.comparison import assert_rows_equal, rows


@pytest.mark.parametrize("job", [jobs.passage_removals, jobs.training_mixture])
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dir, request, job):
    expected = rows(job(spark, data_dir / "sf0.001"))
    lose_shuffle_output = request.getfixturevalue("lose_shuffle_output")
    result_df = job(spark, data_dir / "sf0.001")
    for _ in ("computed", "computed again"):
        assert_rows_equal(result_df, expected)
        lose_shuffle_output()
