"""Counts the items shared by each pair of owners using block matrix multiplication.

Given the item-by-owner incidence matrix A, the result is ``A.T @ A``, which is a sum over blocks of
items. Each task multiplies its own blocks and emits only their sum, so the shuffle holds one row
per owner pair and task rather than one per owner pair and item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

# Owners are hashed into tiles of about this size to bound the matrix size per task.
OWNERS_PER_TILE = 1024
ITEMS_PER_BLOCK = 4096


def count_overlaps(
    df: DataFrame,
    owner_col: str,
    item_col: str,
    num_owners: int,
    owners_per_tile: int = OWNERS_PER_TILE,
) -> DataFrame:
    """Return ``a``, ``b`` and the ``shared`` item count for owners a <= b with an item in common.

    The row with a = b holds that owner's item count. ``num_owners`` is an upper bound on the
    number of owners. Duplicate (owner, item) pairs count once.
    """
    num_tiles = max(1, ceil(num_owners / owners_per_tile))
    item_owners = df.groupBy(
        item_col, pmod(xxhash64(owner_col), lit(num_tiles)).alias("tile")
    ).agg(collect_set(owner_col).alias("a"))
    blocks = (
        item_owners.join(item_owners.toDF(item_col, "other_tile", "b"), item_col)
        .drop(item_col)
        .sortWithinPartitions("tile", "other_tile")
    )
    partial_counts = blocks.mapInArrow(
        _make_tile_multiplier(num_tiles), "a bigint, b bigint, shared bigint"
    )
    return partial_counts.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def _make_tile_multiplier(
    num_tiles: int,
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function as a closure, so it is serialised to executors by value."""

    def build_incidence_matrix(owner_lists: pa.ListArray) -> pd.DataFrame:
        owner_codes = owner_lists.flatten().dictionary_encode()
        matrix = np.zeros((len(owner_lists), len(owner_codes.dictionary)), np.float32)
        matrix[owner_lists.value_parent_indices(), owner_codes.indices] = 1
        return pd.DataFrame(matrix, columns=owner_codes.dictionary.to_numpy())

    def iter_block_products(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, pd.DataFrame]]:
        for batch in batches:
            for start in range(0, len(batch), ITEMS_PER_BLOCK):
                rows = batch.slice(start, ITEMS_PER_BLOCK)
                tile_pairs = (
                    rows["tile"].to_numpy() * num_tiles + rows["other_tile"].to_numpy()
                )
                for tile_pair in np.unique(tile_pairs):
                    block = rows.filter(tile_pairs == tile_pair)
                    yield tile_pair, build_incidence_matrix(
                        block["a"]
                    ).T @ build_incidence_matrix(block["b"])

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, products in groupby(
            iter_block_products(batches), lambda entry: entry[0]
        ):
            shared = pd.DataFrame(dtype=np.float64)
            for _, product in products:
                shared = shared.add(product.astype(np.float64), fill_value=0)
            a = shared.index.to_numpy(np.int64)
            b = shared.columns.to_numpy(np.int64)
            i, j = np.nonzero((shared.to_numpy() > 0) & (a[:, None] <= b))
            counts = shared.to_numpy()[i, j].astype(np.int64)
            yield pa.record_batch({"a": a[i], "b": b[j], "shared": counts})

    return multiply
