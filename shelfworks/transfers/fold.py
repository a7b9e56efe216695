"""Applies each book's requests sequentially, the only transfer step with no Spark built-in.

Runs on executors, over rows that Spark has sorted by ``lane`` (a hash of the ISBN) and ``seq``.
Stock rows have a null ``seq`` and sort first. The fold records only each request's prior balances
and whether it was accepted; statuses, ledgers and closing stock are derived by regular queries.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count, groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A balance is one store's stock of one book. Both sentinels are less than any real quantity.
MISSING_ROW_SENTINEL = -(2**63)
NULL_QUANTITY_SENTINEL = MISSING_ROW_SENTINEL + 1
# Replaces a null request quantity so that no balance can cover it.
UNFULFILLABLE_QUANTITY = 2**63 - 1

# Requests awaiting a retry spill to the task's local disk beyond this many bytes.
_SPILL_THRESHOLD_BYTES = 64 << 20

# The columns added to each request. ``step`` orders the transfers for one book.
RESULT_DDL = (
    "source_before bigint, destination_before bigint, credited boolean, "
    "moved_in_pass int, step bigint"
)
_RESULT_COLUMNS = [column.split()[0] for column in RESULT_DDL.split(", ")]

# Source and destination balance indices, quantity, and whether the destination store is known.
Move = tuple[int, int, int, bool]
# Prior source and destination balances, and whether the debit and the credit were applied.
MoveResult = tuple[int, int, bool, bool]
# Applies moves to a list of stock balances, in place.
TransferRule = Callable[[list[int], Iterable[Move]], Iterator[MoveResult]]


def guarded(held: list[int], moves: Iterable[Move]) -> Iterator[MoveResult]:
    """Apply each move only if both the debit and the credit are valid."""
    for source, target, quantity, is_known_store in moves:
        source_qty = held[source]
        target_qty = held[target]
        is_valid = (
            source_qty >= quantity > 0
            and is_known_store
            and source != target
            and target_qty != NULL_QUANTITY_SENTINEL
        )
        if is_valid:
            held[source] = source_qty - quantity or MISSING_ROW_SENTINEL
            held[target] = (
                quantity
                if target_qty == MISSING_ROW_SENTINEL
                else target_qty + quantity
            )
        yield source_qty, target_qty, is_valid, is_valid


def unguarded(held: list[int], moves: Iterable[Move]) -> Iterator[MoveResult]:
    """Debit the source whenever it has enough stock, even if the credit cannot be applied."""
    for source, target, quantity, is_known_store in moves:
        source_qty = held[source]
        debited = source_qty >= quantity
        if debited:
            held[source] = source_qty - quantity or MISSING_ROW_SENTINEL
        target_qty = held[target]
        credited = debited and (
            is_known_store
            if target_qty == MISSING_ROW_SENTINEL
            else target_qty != NULL_QUANTITY_SENTINEL
        )
        if credited:
            held[target] = (
                quantity
                if target_qty == MISSING_ROW_SENTINEL
                else target_qty + quantity
            )
        yield source_qty, target_qty, debited, credited


def fold_partition(
    batches: Iterable[pa.RecordBatch], rule: TransferRule, retry: bool
) -> Iterator[pa.RecordBatch]:
    """Apply a partition's requests, keeping at most one batch and one lane's stock in memory."""
    for _, chunks in groupby(_iter_deduplicated_chunks(batches), itemgetter(0)):
        state = _StockState(rule)
        result_batches = (state.apply(chunk, 1) for _, chunk in chunks)
        yield from (
            _retry_rejected_requests(result_batches, state) if retry else result_batches
        )


def _iter_deduplicated_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Deduplicate requests and yield ``(group_id, chunk)`` pairs. No lane spans two groups."""
    group_id, last_seq = 0, None
    for batch in filter(len, batches):
        seq = batch["seq"]
        previous_seq = pa.concat_arrays([pa.array([last_seq], seq.type), seq[:-1]])
        rows = batch.filter(pc.not_equal(seq, previous_seq).fill_null(True))
        last_seq = seq[-1].as_py()
        last_lane_start = np.searchsorted(
            _to_numpy(rows["lane"]), batch["lane"][-1].as_py()
        )
        if last_lane_start > 0:
            yield group_id, rows.slice(0, last_lane_start)
            group_id += 1
        yield group_id, rows.slice(last_lane_start)


class _StockState:
    """Stock balances for a group of lanes, carried from one chunk to the next."""

    def __init__(self, rule: TransferRule) -> None:
        self._rule = rule
        self._stock: list[pa.Table] = []
        self._steps = 0

    def apply(self, chunk: pa.RecordBatch, pass_number: int) -> pa.RecordBatch:
        """Load the chunk's stock rows, apply its requests and return them with result columns."""
        rows = pa.concat_tables(
            [pa.table(chunk), *self._stock], promote_options="default"
        )
        is_request = _to_numpy(rows["seq"].is_valid())
        key_codes = _encode_stock_keys(rows)
        balances = np.full(key_codes.max(initial=-1) + 1, MISSING_ROW_SENTINEL)
        balances[key_codes[0, ~is_request]] = _to_numpy(
            rows["quantity"].fill_null(NULL_QUANTITY_SENTINEL)
        )[~is_request]

        requests = chunk.filter(is_request[: len(chunk)])
        balances = balances.tolist()
        move_columns = (
            *key_codes[:, is_request],
            _to_numpy(requests["quantity"].fill_null(UNFULFILLABLE_QUANTITY)),
            _to_numpy(requests["known_destination"]),
        )
        results = self._rule(
            balances, zip(*(column.tolist() for column in move_columns), strict=True)
        )
        results = np.fromiter(chain.from_iterable(results), np.int64).reshape(-1, 4)
        self._keep(rows, key_codes, np.array(balances, np.int64))

        source_qty, target_qty, debited, credited = results.T
        steps = np.arange(self._steps, self._steps + len(requests))
        self._steps += len(requests)
        result_arrays = (
            pa.array(source_qty, mask=source_qty <= NULL_QUANTITY_SENTINEL),
            pa.array(target_qty, mask=target_qty <= NULL_QUANTITY_SENTINEL),
            pa.array(credited == 1),
            pa.array(np.full(len(steps), pass_number, np.int32), mask=debited == 0),
            pa.array(steps, mask=debited == 0),
        )
        return pa.record_batch(
            [*requests.columns, *result_arrays], [*chunk.column_names, *_RESULT_COLUMNS]
        )

    def _keep(self, rows: pa.Table, numbers: np.ndarray, held: np.ndarray) -> None:
        """Save the current balances as stock rows, skipping keys marked as missing."""
        key_positions = np.empty(len(held), np.int64)
        key_positions[numbers.ravel()] = np.arange(numbers.size)
        key_positions = key_positions[held != MISSING_ROW_SENTINEL]
        store_ids = pa.chunked_array(
            rows["from_store_id"].chunks + rows["to_store_id"].chunks
        )
        stock_columns = {
            "from_store_id": store_ids.take(key_positions),
            "quantity": held[held != MISSING_ROW_SENTINEL],
        }
        self._stock = [
            pa.table(
                stock_columns
                | {"isbn": rows["isbn"].take(key_positions % max(len(rows), 1))}
            )
        ]


def _retry_rejected_requests(
    result_batches: Iterable[pa.RecordBatch], shelves: _StockState
) -> Iterator[pa.RecordBatch]:
    """Retry rejected requests in every lane whose previous pass accepted at least one request."""
    for pass_number in count(2):
        active_lanes = set()
        spill_file = SpooledTemporaryFile(_SPILL_THRESHOLD_BYTES)
        num_batches = 0
        for batch in result_batches:
            accepted = batch.filter(batch["step"].is_valid())
            active_lanes.update(accepted["lane"].unique().to_pylist())
            pickle.dump(batch.filter(batch["step"].is_null()), spill_file)
            num_batches += 1
            yield accepted
        rejected = _read_spilled_batches(spill_file, num_batches)
        if not active_lanes:
            yield from rejected
            return
        result_batches = _run_retry_pass(
            rejected, list(active_lanes), shelves, pass_number
        )


def _read_spilled_batches(
    spill_file: SpooledTemporaryFile, num_batches: int
) -> Iterator[pa.RecordBatch]:
    with spill_file:
        spill_file.seek(0)
        yield from (pickle.load(spill_file) for _ in range(num_batches))


def _run_retry_pass(
    rejected: Iterable[pa.RecordBatch],
    lanes: list[int],
    shelves: _StockState,
    pass_number: int,
) -> Iterator[pa.RecordBatch]:
    for batch in rejected:
        retry_mask = np.isin(batch["lane"], lanes)
        if not retry_mask.all():
            yield batch.filter(~retry_mask)
        if retry_mask.any():
            yield shelves.apply(
                batch.filter(retry_mask).drop_columns(_RESULT_COLUMNS), pass_number
            )


def _encode_stock_keys(rows: pa.Table) -> np.ndarray:
    """Encode each row's source and destination (store, ISBN) keys as dense integer codes."""
    isbn_codes = np.tile(_factorize(rows["isbn"].chunks), 2)
    store_codes = _factorize(rows["from_store_id"].chunks + rows["to_store_id"].chunks)
    return _factorize([pa.array(isbn_codes * len(store_codes) + store_codes)]).reshape(
        2, -1
    )


def _factorize(parts: list[pa.Array]) -> np.ndarray:
    """Encode distinct values as zero-based integer codes; null gets its own code."""
    encoded = pa.concat_arrays(parts).dictionary_encode(null_encoding="encode")
    return _to_numpy(encoded.indices).astype(np.int64)


def _to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)
