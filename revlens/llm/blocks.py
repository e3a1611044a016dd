"""Comparing bounded blocks of rows with a stream of visiting rows.

Rows are dealt by block and sorted so that a block's own rows (role 0) come first. A task
holds one block and one batch of visitors at a time, however many visitors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors without null or non-finite components, and not empty."""
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce((F.size(vector) > 0) & fine, F.lit(False))


def matrix(column: pa.Array, dtype=np.float64) -> np.ndarray:
    """The vectors of a list column as the rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(dtype, copy=False)


def chunk_counts(sizes: np.ndarray, block_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that each group is cut into, and the number of its first one."""
    counts = np.maximum(1, -(-sizes // block_rows)).astype(np.int64)
    return counts, np.concatenate([[0], np.cumsum(counts)])


def spread(ids: np.ndarray) -> np.ndarray:
    """Even, repeatable numbers from row ids, to deal the rows of a group over its blocks."""
    x = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((x ^ (x >> np.uint64(32))) >> np.uint64(3)).astype(np.int64)


def compare_blocks(rows: DataFrame, opened: Callable, schema: str, partitions: int) -> DataFrame:
    """Runs ``opened(own rows)`` for each value of ``block``.

    The object it returns has ``visit(batch)``, called for each batch of role 1, and
    ``finish()``; both give record batches of ``schema``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, own, state = None, [], None
        for batch in batches:
            keys, roles = (batch.column(n).to_numpy() for n in ("block", "role"))
            cuts = np.flatnonzero((np.diff(keys) != 0) | (np.diff(roles) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if keys[start] != current:
                    if own:
                        yield from (state or opened(pa.Table.from_batches(own).combine_chunks().to_batches()[0])).finish()
                    current, own, state = keys[start], [], None
                if roles[start] == 0:
                    own.append(part)
                elif own:
                    state = state or opened(pa.Table.from_batches(own).combine_chunks().to_batches()[0])
                    yield from state.visit(part)
        if own:
            yield from (state or opened(pa.Table.from_batches(own).combine_chunks().to_batches()[0])).finish()

    return rows.repartition(partitions, "block").sortWithinPartitions("block", "role").mapInArrow(run, schema)
