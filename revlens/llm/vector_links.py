"""Near-duplicate vectors: all pairs above a cosine, found in tiles along principal axes.

Vectors are turned so that the directions of most variance come first. Tiles are boxes in
those directions, and a vector only visits tiles near enough for the cosine to be reached.
Between a tile and its visitors the products of the leading dimensions are summed first;
with the norms of what follows they bound the cosine, and only pairs that can still
reach the threshold are worked out in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.blocks import chunk_counts, compare_blocks, matrix, spread, usable
from revlens.llm.components import connected_components, store

SAMPLE = 20_000
MAX_TILES = 1024
LINKS = "kind int, a long, b long"
STEP = 1 << 19


def principal_axes(unit: np.ndarray) -> np.ndarray:
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1]


def unit_rows(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True, initial=1e-300)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def tile_boxes(turned: np.ndarray, tiles: int) -> tuple[np.ndarray, np.ndarray]:
    """Boxes that cut space into ``tiles`` (a power of two) parts with equal shares of the sample."""
    d = turned.shape[1]
    boxes = [(np.full(d, -np.inf), np.full(d, np.inf), turned)]
    while len(boxes) < tiles:
        halves = []
        for low, high, rows in boxes:
            axis = int(rows.var(axis=0).argmax()) if len(rows) else 0
            cut = float(np.median(rows[:, axis])) if len(rows) else 0.0
            left, right = high.copy(), low.copy()
            left[axis] = right[axis] = np.clip(cut, low[axis], high[axis])
            halves += [(low, left, rows[rows[:, axis] < cut]), (right, high, rows[rows[:, axis] >= cut])]
        boxes = halves
    return np.array([b[0] for b in boxes]), np.array([b[1] for b in boxes])


def gaps(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each box; 0 inside."""
    out = np.zeros((len(x), len(low)))
    for axis in np.flatnonzero(np.isfinite(low).any(axis=0) | np.isfinite(high).any(axis=0)):
        c = x[:, axis, None]
        out += np.maximum(0, np.maximum(low[:, axis] - c, c - high[:, axis])) ** 2
    return out


class _Tile:
    """Own vectors of a tile; counts links and keeps a spanning set of them for each batch."""

    def __init__(self, own: pa.RecordBatch, axes: np.ndarray, threshold: float):
        self.axes, self.threshold, self.lead = axes, threshold, max(1, len(axes) // 4)
        self.ids, self.copies, self.unit, self.bound = self.prepared(own)
        self.first = self.links(self.ids, self.copies, self.unit, self.bound, True)

    def prepared(self, rows: pa.RecordBatch):
        unit = unit_rows(matrix(rows.column("vector")))
        turned = unit @ self.axes
        suffix = np.linalg.norm(turned[:, self.lead:], axis=1, keepdims=True)
        return rows.column("id").to_numpy(), rows.column("copies").to_numpy(), unit, np.hstack([turned[:, :self.lead], suffix]).astype(np.float32)

    def links(self, ids, copies, unit, bound, itself: bool) -> list[pa.RecordBatch]:
        mine, theirs = np.zeros(len(self.ids), np.int64), np.zeros(len(ids), np.int64)
        label = np.arange(len(self.ids) + len(ids))
        step = max(1, STEP // max(1, len(self.ids)))
        for start in range(0, len(ids), step):
            # The suffix norms are the last column, so this product bounds the cosine from above.
            i, j = np.nonzero(self.bound @ bound[start:start + step].T >= self.threshold - 1e-4)
            j += start
            if itself:
                i, j = i[i < j], j[i < j]
            near = np.concatenate([np.einsum("ij,ij->i", self.unit[i[s:s + STEP]], unit[j[s:s + STEP]]) >= self.threshold
                                   for s in range(0, len(i), STEP)] or [np.zeros(0, bool)])
            i, j = i[near], j[near]
            np.add.at(mine, i, copies[j])
            np.add.at(theirs, j, self.copies[i])
            j = j if itself else j + len(self.ids)
            while len(i):  # links in this batch that are still between different labels
                a, b = label[i], label[j]
                apart = a != b
                if not apart.any():
                    break
                i, j, a, b = i[apart], j[apart], a[apart], b[apart]
                np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
                while (label[label] != label).any():
                    label = label[label]
        everyone = np.concatenate([self.ids, ids])
        counted = np.concatenate([mine + theirs if itself else mine, theirs * (not itself)])
        some, tied = np.flatnonzero(counted), np.flatnonzero(label != np.arange(len(label)))
        return [pa.RecordBatch.from_arrays([
            pa.array(np.repeat([0, 1], [len(some), len(tied)]), pa.int32()), pa.array(np.concatenate([everyone[some], everyone[tied]]), pa.int64()),
            pa.array(np.concatenate([counted[some], everyone[label[tied]]]), pa.int64())], ["kind", "a", "b"])]

    def visit(self, rows: pa.RecordBatch) -> list[pa.RecordBatch]:
        return self.links(*self.prepared(rows), False)

    def finish(self) -> list[pa.RecordBatch]:
        return self.first


def link_vectors(df: DataFrame, threshold: float = 0.95, id: str = "vec_id", vector: str = "embedding",
                 block_rows: int = 4096) -> DataFrame:
    """(id, n_links, component_id) of every row.

    ``n_links`` counts the other rows with a cosine of at least ``threshold``, in double
    precision; ``component_id`` is the smallest id that links lead to. Null and zero
    vectors, those with null or non-finite components, and rows without an id link with nothing. Equal vectors are
    compared once and counted as often as they occur. Only the sample that shapes the tiles
    is bounded; every pair that can reach the threshold is compared.
    """
    spark = df.sparkSession
    every = df.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"))
    fit = usable("vector") & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("id").isNotNull()
    rows = every.where(fit)
    alone = every.where(~fit).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    groups = store(rows.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    total = groups.count()
    drawn = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1 << 30)) < min(1.0, SAMPLE / max(total, 1)) * (1 << 30)
    sample = [r[0] for r in groups.where(drawn).select("vector").limit(SAMPLE).collect()] or [r[0] for r in groups.select("vector").limit(1).collect()]
    if not sample:
        return alone
    unit = unit_rows(np.array(sample, dtype=np.float64))
    axes = principal_axes(unit)
    tiles = min(MAX_TILES, 1 << max(0, int(np.ceil(np.log2(total / block_rows)))))
    low, high = tile_boxes(unit @ axes, tiles)
    reach = 2 - 2 * threshold + 1e-9

    def tile_of(x: np.ndarray) -> np.ndarray:
        inside = np.ones((len(x), tiles), bool)
        for axis in np.flatnonzero(np.isfinite(low).any(axis=0) | np.isfinite(high).any(axis=0)):
            inside &= (x[:, axis, None] >= low[:, axis]) & (x[:, axis, None] < high[:, axis])
        return inside.argmax(axis=1)

    def sizes(batches):
        n = np.zeros(tiles, np.int64)
        for b in batches:
            n += np.bincount(tile_of(unit_rows(matrix(b.column(0))) @ axes), minlength=tiles)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(tiles)), pa.array(n)], ["tile", "n"])

    counts = {r[0]: r[1] for r in groups.select("vector").mapInArrow(sizes, "tile long, n long").groupBy("tile").agg(F.sum("n")).collect()}
    chunks, starts = chunk_counts(np.array([counts.get(t, 0) for t in range(tiles)]), block_rows)
    blocks = int(starts[-1])
    tile_of_block = np.repeat(np.arange(tiles), chunks)

    def visits(batches):
        for whole in batches:
            for at in range(0, len(whole), 1024):
                b = whole.slice(at, 1024)
                turned = unit_rows(matrix(b.column("vector"))) @ axes
                tile = tile_of(turned)
                own = starts[tile] + spread(b.column("id").to_numpy()) % chunks[tile]
                near = (gaps(turned, low, high) <= reach)[:, tile_of_block]
                ahead = np.arange(blocks) - own[:, None]
                # Of two blocks one visits the other; taking turns evens out who does.
                near &= np.where(ahead > 0, ahead % 2 == 0, ahead % 2 == 1) | (ahead == 0)
                row, block = np.nonzero(near)
                for s in range(0, len(row), 8192):
                    r, k = row[s:s + 8192], block[s:s + 8192]
                    part = b.take(pa.array(r))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(k, pa.int64()), pa.array((own[r] != k).astype(np.int32)), *(part.column(n) for n in ("id", "copies", "vector"))],
                        ["block", "role", "id", "copies", "vector"])

    kind = dict(groups.dtypes)["vector"]
    dealt = groups.mapInArrow(visits, f"block long, role int, id long, copies long, vector {kind}")
    found = store(compare_blocks(dealt, lambda own: _Tile(own, axes, threshold), LINKS, blocks), "pairs")
    linked = found.where("kind = 0").groupBy(F.col("a").alias("first")).agg(F.sum("b").alias("others"))
    parts = connected_components(found.where("kind = 1").select("a", "b")).withColumnRenamed("id", "first")
    known = groups.withColumnRenamed("id", "first").join(linked, "first", "left").join(parts, "first", "left")
    return rows.join(known, "vector").select(
        "id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first").alias("component_id")).unionByName(alone)
