from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from shelfworks.reports.views import store_inventory_details
from shelfworks.transfers import audit, fold
from tests.comparison import assert_rows_equal, rows
from tests.golden import CLOSING_STOCK, GOLDEN_TABLES
from tests.one_by_one import STORE_IDS, replay_requests

STORE_ROWS = [(store_id,) for store_id in STORE_IDS]
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_detail_view_shows_closing_stock_after_diff_report(spark, shop_of):
    audit.diff_stock_report(spark, shop_of(**GOLDEN_TABLES))
    detail_df = spark.table(audit.DETAIL_VIEW).select("store_id", "quantity")
    assert_rows_equal(
        detail_df, [(store_id, quantity) for store_id, _, quantity in CLOSING_STOCK]
    )


_STORE = st.sampled_from([*STORE_IDS[:3], 99])
_ISBN = st.sampled_from("abc")
_QUANTITY = st.none() | st.integers(-2, 4)
_REQUEST = st.tuples(_STORE | st.none(), _STORE | st.none(), _ISBN, _QUANTITY)


@hypothesis_settings(max_examples=300, deadline=None, database=None)
@given(
    shelves=st.dictionaries(st.tuples(_STORE, _ISBN), _QUANTITY),
    calls=st.lists(_REQUEST, max_size=40),
    batch_rows=st.integers(1, 9),
    retry=st.booleans(),
)
def test_fold_matches_sequential_replay_for_any_batch_size_with_shared_partition_key(
    shelves, calls, batch_rows, retry
):
    stock = [(*stock_key, quantity) for stock_key, quantity in shelves.items()]
    requests = [(seq, *request) for seq, request in enumerate(calls)]
    partition_keys = {"a": -1, "b": 7, "c": 7}
    schema = pa.schema(
        dict.fromkeys(["seq", "from_store_id", "to_store_id"], pa.int64())
        | {"isbn": pa.string(), "quantity": pa.int64()}
        | {"known_destination": pa.bool_(), "lane": pa.int64()}
    )
    input_rows = requests[::-1] + [
        (None, store_id, None, isbn, on_hand) for store_id, isbn, on_hand in stock
    ]
    input_rows = [
        (*row, row[2] in STORE_IDS, partition_keys[row[3]]) for row in input_rows * 2
    ]
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in input_rows], schema
    )
    table = table.sort_by(
        [("lane", "ascending"), ("seq", "ascending")], null_placement="at_start"
    )
    batches = fold.fold_partition(table.to_batches(batch_rows), fold.guarded, retry)
    actual = [
        (row["seq"], row["moved_in_pass"])
        for batch in batches
        for row in batch.to_pylist()
    ]
    assert Counter(actual) == Counter(
        replay_requests(stock, requests, retry)[1].items()
    )
