"""Exact nearest neighbours by inner product, as a join of Voronoi groups.

Queries and data are grouped by their closest pivot. One more dimension turns the largest
inner product into the smallest distance. Each group's summary (its extent and its few
smallest pivot distances) bounds how far a query's neighbours can be, so a row is only
copied to the query groups whose bounds it meets, and each group is solved on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.blocks import chunk_counts, compare_blocks, matrix, spread, usable
from revlens.llm.components import store

MAX_PIVOTS = 512
FOUND = "query_id long, id long, score long"
CELLS = 1 << 21


def whole_numbers(column: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, exact in double precision."""
    return np.floor(scale * matrix(column))


class Pivots:
    """Distances between lifted vectors and pivots."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.longest = longest
        self.points = np.hstack([vectors, self.height(vectors)])

    def height(self, x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, self.longest - (x * x).sum(axis=1, keepdims=True)))

    def distances(self, x: np.ndarray, queries: bool = False) -> np.ndarray:
        lifted = np.hstack([x, np.zeros((len(x), 1)) if queries else self.height(x)])
        squares = (lifted**2).sum(axis=1)[:, None] + (self.points**2).sum(axis=1) - 2 * lifted @ self.points.T
        return np.sqrt(np.maximum(0, squares))


class _Queries:
    """The queries of one group and the best rows each has met."""

    def __init__(self, own: pa.RecordBatch, k: int, scale: int):
        self.k, self.scale = k, scale
        self.ids, self.vectors = own.column("id").to_numpy(), whole_numbers(own.column("vector"), scale)
        self.score = np.full((len(self.ids), k), -np.inf)
        self.best = np.full((len(self.ids), k), np.iinfo(np.int64).max)

    def visit(self, rows: pa.RecordBatch) -> list[pa.RecordBatch]:
        ids, vectors = rows.column("id").to_numpy(), whole_numbers(rows.column("vector"), self.scale)
        order = np.argsort(ids, kind="stable")
        step = max(self.k, CELLS // max(1, len(self.ids)))
        for at in range(0, len(ids), step):
            some = order[at:at + step]
            score = self.vectors @ vectors[some].T
            score[self.ids[:, None] == ids[some]] = -np.inf
            if len(some) > self.k:
                # The k-th best score is the bar; a row at the bar counts by its place in id order.
                bar = -np.partition(-score, self.k - 1, axis=1)[:, self.k - 1, None]
                above = score > bar
                level = (score == bar) & (np.cumsum(score == bar, axis=1) <= self.k - above.sum(axis=1, keepdims=True))
                columns = np.nonzero(above | level)[1].reshape(len(self.ids), self.k)
            else:
                columns = np.broadcast_to(np.arange(len(some)), score.shape)
            scores = np.hstack([self.score, np.take_along_axis(score, columns, 1)])
            rows_met = np.hstack([self.best, ids[some][columns]])
            first = np.lexsort((rows_met, -scores), axis=1)[:, :self.k]
            self.score, self.best = np.take_along_axis(scores, first, 1), np.take_along_axis(rows_met, first, 1)
        return []

    def finish(self) -> list[pa.RecordBatch]:
        query, place = np.nonzero(np.isfinite(self.score))
        return [pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(self.best[query, place]),
                                            pa.array(self.score[query, place].astype(np.int64))], ["query_id", "id", "score"])]


def nearest_by_product(queries: DataFrame, data: DataFrame, k: int = 5, scale: int = 256, id: str = "vec_id",
                       vector: str = "embedding", group_rows: int = 8192) -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` rows of ``data`` with the largest product.

    The score is the inner product of the vectors in whole numbers, floor(scale * x);
    equal scores go to the smaller id. A query never finds rows with its own id. Vectors that are
    null, empty or hold null or non-finite components, and rows without an id, take no part. The
    products must stay below 2**53, where doubles are exact.
    """
    spark = data.sparkSession
    rows, asked = [t.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector")).where(
        usable("vector") & F.col("id").isNotNull()) for t in (data, queries)]
    whole = F.transform("vector", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    longest, total = rows.agg(F.max(F.aggregate(whole, F.lit(0.0), lambda s, x: s + x * x)), F.count(F.lit(1))).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    n_pivots = min(MAX_PIVOTS, max(1, -(-total // group_rows)))
    drawn = F.pmod(F.xxhash64("id", F.lit(9)), F.lit(1 << 30)) < min(1.0, 20 * n_pivots / total) * (1 << 30)
    picked = [r[0] for r in rows.where(drawn).select("vector").limit(n_pivots).collect()] or [rows.select("vector").first()[0]]
    chosen = np.unique(np.floor(scale * np.array(picked, dtype=np.float64)), axis=0)
    pivots, count = Pivots(chosen, longest), len(chosen)
    kind = dict(rows.dtypes)["vector"]

    def grouped(batches):
        for b in batches:
            far = pivots.distances(whole_numbers(b.column("vector"), scale))
            cell = far.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([b.column("id"), b.column("vector"), pa.array(cell), pa.array(far[np.arange(len(b)), cell])],
                                             ["id", "vector", "cell", "far"])

    placed = store(rows.mapInArrow(grouped, f"id long, vector {kind}, cell long, far double"), "cells")
    closest = Window.partitionBy("cell").orderBy("far")
    near = np.full((count, k + 1), np.inf)  # a query may itself be among them, hence one more
    for cell, far, place in placed.select("cell", "far", F.row_number().over(closest).alias("n")).where(F.col("n") <= k + 1).collect():
        near[cell, place - 1] = far
    sizes = np.zeros(count, np.int64)
    for cell, n in placed.groupBy("cell").count().collect():
        sizes[cell] = n
    chunks, starts = chunk_counts(sizes, group_rows)

    def reach(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pivot distances of queries, and a radius that holds k neighbours of each."""
        far = pivots.distances(x, queries=True)
        bound = (far[:, :, None] + near).reshape(len(x), -1)
        return far, np.partition(bound, min(k, bound.shape[1] - 1), axis=1)[:, min(k, bound.shape[1] - 1)] * (1 + 1e-9) + 1e-3

    widest = np.zeros(count)
    for cell, far in placed.groupBy("cell").agg(F.max("far")).collect():
        widest[cell] = far

    def extents(batches):
        low, high = np.full((count, count), np.inf), np.full((count, count), -np.inf)
        for b in batches:
            for at in range(0, len(b), 512):
                far, radius = reach(whole_numbers(b.column("vector").slice(at, 512), scale))
                group = far.argmin(axis=1)
                np.minimum.at(low, group, far - radius[:, None])
                np.maximum.at(high, group, far + radius[:, None])
        group, cell = np.nonzero(low <= high)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (group, cell, low[group, cell], high[group, cell])], ["g", "cell", "low", "high"])

    low, high = np.full((count, count), np.inf), np.full((count, count), -np.inf)
    ranges = asked.mapInArrow(extents, "g long, cell long, low double, high double").groupBy("g", "cell").agg(F.min("low"), F.max("high"))
    for group, cell, a, b in ranges.collect():
        low[group, cell], high[group, cell] = a, b
    blocks = int(starts[-1])

    def needed(batches):
        for b in batches:
            cell, far = b.column("cell").to_numpy(), b.column("far").to_numpy()
            chunk = starts[cell] + spread(b.column("id").to_numpy()) % chunks[cell]
            row, group = np.nonzero((low[:, cell] <= far).T & (high[:, cell] >= far).T)
            for s in range(0, len(row), 8192):
                r, g = row[s:s + 8192], group[s:s + 8192]
                part = b.take(pa.array(r))
                yield pa.RecordBatch.from_arrays([pa.array(g * blocks + chunk[r]), pa.array(np.ones(len(r), np.int32)), part.column("id"),
                                                  part.column("vector")], ["block", "role", "id", "vector"])

    cell_of_chunk = np.repeat(np.arange(count), chunks)

    def asking(batches):
        for b in batches:
            for at in range(0, len(b), 512):
                part = b.slice(at, 512)
                far, radius = reach(whole_numbers(part.column("vector"), scale))
                row, chunk = np.nonzero((far - radius[:, None] <= widest)[:, cell_of_chunk])
                some = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(far.argmin(axis=1)[row] * blocks + chunk), pa.array(np.zeros(len(row), np.int32)),
                                                  some.column("id"), some.column("vector")], ["block", "role", "id", "vector"])

    schema = f"block long, role int, id long, vector {kind}"
    dealt = placed.mapInArrow(needed, schema).unionByName(asked.mapInArrow(asking, schema))
    found = compare_blocks(dealt, lambda own: _Queries(own, k, scale), FOUND, max(blocks, spark.sparkContext.defaultParallelism))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
