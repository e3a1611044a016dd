"""Finding and cutting long passages that occur more than once in a corpus.

A passage is a window of bytes. The smallest hash inside a window, its anchor, is the same
wherever the window occurs, so windows only need comparing among equal anchors. Anchors
met once are ruled out by a bit table of fixed size; for the others, the stretch of text
whose windows share the anchor is sent along. Equal stretches are counted as one run, and
the windows of the remaining ones are hashed and matched. Where very many stretches share
an anchor, as around a common footer, their windows are counted by hash over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from revlens.llm.components import store
from revlens.llm.shingles import BASE, mixed, powers

GRAM = 48
# Texts are looked at in pieces, so that arrays stay small however long a text is.
PIECE = 1 << 19
TABLE_BITS = 28
SEGMENTS = 256
FOUND = "key long, start long, end long"
STRETCHES = "anchor long, key long, start long, windows long, same long, bytes binary"
GATHERED = 1 << 25
# Stretches of one anchor that a task may hold at once.
CROWD = 10_000
WINDOWS = "hash long, n long, key long, start long, end long"

_BYTE = np.random.default_rng(21).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS, _INVERSE = powers(PIECE + 4096), powers(PIECE + 4096, pow(BASE, -1, 2**64))


def rolling(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each position on."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _POWERS[:len(data)], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * _INVERSE[:len(data) - size + 1])


def content_hash(data: bytes) -> int:
    return xxh3_64_intdigest(data) - 2**63


def sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    padded = np.concatenate([x, np.full(-len(x) % size, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, size)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(x) - size + 1], ahead[size - 1:len(x)])


def anchors(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece: its offset, and per anchor the hash, first window and window count.

    Every window of ``length`` bytes belongs to one anchor, the leftmost of its smallest hashes.
    """
    for offset in range(0, len(data) - length + 1, PIECE):
        piece = data[offset:offset + PIECE + length - 1]
        grams = rolling(piece, GRAM)
        placed = (grams & np.uint64(2**64 - 2**20)) | np.arange(len(grams), dtype=np.uint64)
        at = (sliding_min(placed, length - GRAM + 1) & np.uint64(2**20 - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        yield offset, grams[at[first]], first, np.diff(np.append(first, len(at)))


def _table_of_repeated(keyed: DataFrame, length: int) -> np.ndarray:
    """Bits of the anchors that occur more than once; others may share a bit, which costs time alone."""

    def each(batches):
        for b in batches:
            found = [h for t in b.column(0) for _, h, _, _ in anchors(np.frombuffer((t.as_py() or "").encode(errors="replace"), np.uint8), length)]
            if found:
                h, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(np.minimum(n, 2))], ["anchor", "n"])

    def bits(batches):
        table = {}
        for b in batches:
            spot = b.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - TABLE_BITS)
            size = (1 << TABLE_BITS) // SEGMENTS
            segment = (spot // np.uint64(size)).astype(np.int64)
            for s in np.unique(segment):
                table.setdefault(int(s), np.zeros(size, bool))[(spot[segment == s] % np.uint64(size)).astype(np.int64)] = True
            if len(table) > 64:
                yield from packed(table)
                table = {}
        yield from packed(table)

    def packed(table):
        yield pa.RecordBatch.from_arrays([pa.array(list(table), pa.int32()), pa.array([np.packbits(v).tobytes() for v in table.values()], pa.binary())], ["segment", "bits"])

    # Anchors go to tasks by their leading bits, so each part of the table is made in one place.
    segment = F.shiftrightunsigned("anchor", 64 - 8)
    repeated = (keyed.select("text").mapInArrow(each, "anchor long, n long").withColumn("segment", segment)
                .groupBy("segment", "anchor").agg(F.sum("n").alias("n")).where("n > 1"))
    whole = np.zeros((SEGMENTS, (1 << TABLE_BITS) // SEGMENTS // 8), np.uint8)
    for s, part in repeated.select("anchor").repartition(32, F.shiftrightunsigned("anchor", 64 - 8)).mapInArrow(bits, "segment int, bits binary").toLocalIterator():
        whole[s] |= np.frombuffer(part, np.uint8)
    return whole.ravel()


def _matched(rows: list[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The repeated spans among stretches that hold all occurrences of their anchors."""
    key, start, windows, same = (np.concatenate([b.column(n).to_numpy() for b in rows]) for n in ("key", "start", "windows", "same"))
    held = [v for b in rows for v in b.column("bytes")]
    _, run, size = np.unique(same, return_inverse=True, return_counts=True)
    whole = size[run] > 1
    ends = start + windows - 1 + length
    out = [(key[whole], start[whole], ends[whole])]
    stored = np.array([i for i, v in enumerate(held) if v.is_valid], np.int64)
    stored = stored[np.unique(run[stored], return_index=True)[1]]  # one of each run
    hashes, group = [], 0
    while group < len(stored):
        part = stored[group:group + 256]
        data = np.frombuffer(b"".join(held[i].as_py() for i in part), np.uint8)
        n = windows[part]
        firsts = np.cumsum(n + length - 1) - (n + length - 1)
        spots = np.repeat(firsts - np.cumsum(n) + n, n) + np.arange(n.sum())
        hashes.append(rolling(data, length)[spots])
        group += 256
    if hashes:
        every = np.concatenate(hashes)
        order = np.argsort(every)
        equal = every[order][1:] == every[order][:-1]
        repeated = np.zeros(len(every) + 2, bool)
        repeated[1 + order[1:][equal]] = repeated[1 + order[:-1][equal]] = True
        n = windows[stored]
        owner, place = np.repeat(np.arange(len(stored)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        hit = repeated[1:-1]
        opens = np.flatnonzero(hit & (~repeated[:-2] | (place == 0)))
        closes = np.flatnonzero(hit & (~repeated[2:] | (place == n[owner] - 1)))
        i = stored[owner[opens]]
        out.append((key[i], start[i] + place[opens], start[i] + place[closes] + length))
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["key", "start", "end"])


def _crowded_spans(stretches: DataFrame, length: int) -> DataFrame:
    """The repeated spans of anchors with any number of stretches, by counting hashes over all tasks.

    Windows that repeat within some rows are told at once and counted as one row, so a common
    window makes few rows.
    """

    def hashed(batches):
        for b in batches:
            for at in range(0, len(b), 2048):
                yield from each(b.slice(at, 2048))

    def each(b):
        key, start, windows, same = (b.column(n).to_numpy() for n in ("key", "start", "windows", "same"))
        yield rows(same, np.ones(len(b), np.int64), key, start, start + windows - 1 + length)
        stored = np.flatnonzero(np.asarray(b.column("bytes").is_valid()))
        if not len(stored):
            return
        n = windows[stored]
        data = np.frombuffer(b"".join(b.column("bytes")[int(i)].as_py() for i in stored), np.uint8)
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        firsts = np.cumsum(n + length - 1) - (n + length - 1)
        hashes = np.concatenate([rolling(data[f:f + w + length - 1], length) for f, w in zip(firsts, n)]).view(np.int64)
        owner = np.repeat(stored, n)
        different, group, times = np.unique(hashes, return_inverse=True, return_counts=True)
        told = times[group] > 1
        more = different[times > 1]
        yield rows(more, np.full(len(more), 2), None, None, None)
        opens = told & ~(np.concatenate([[False], told[:-1]]) & (place > 0))
        closes = told & ~(np.concatenate([told[1:], [False]]) & (place < windows[owner] - 1))
        yield rows(None, None, key[owner[opens]], start[owner[opens]] + place[opens], start[owner[closes]] + place[closes] + length)
        once = ~told
        first = start[owner[once]] + place[once]
        yield rows(hashes[once], np.ones(len(first), np.int64), key[owner[once]], first, first + length)

    def rows(*columns):
        size = max(len(c) for c in columns if c is not None)
        return pa.RecordBatch.from_arrays([pa.nulls(size, pa.int64()) if c is None else pa.array(c, pa.int64()) for c in columns],
                                          ["hash", "n", "key", "start", "end"])

    windows = store(stretches.select("key", "start", "windows", "same", "bytes").mapInArrow(hashed, WINDOWS), "windows")
    repeated = windows.where("hash is not null").groupBy("hash").agg(F.sum("n").alias("times")).where("times > 1").select("hash")
    told = windows.where("hash is null").select("key", "start", "end")
    return told.unionByName(windows.where("key is not null").join(repeated, "hash").select("key", "start", "end"))


def repeated_spans(keyed: DataFrame, length: int = 400) -> DataFrame:
    """(key, start, end) of byte spans made of windows that also start elsewhere.

    ``keyed`` has ``key`` (long) and ``text``. Spans of a text may touch or overlap.
    """
    table = keyed.sparkSession.sparkContext.broadcast(_table_of_repeated(keyed, length))

    def stretches(batches):
        bits, texts, met = table.value, {}, {}
        for b in batches:
            rows, size = [], 0
            for key, scalar in zip(b.column(0).to_pylist(), b.column(1)):
                raw = (scalar.as_py() or "").encode(errors="replace")
                if len(raw) < length:
                    continue
                whole = content_hash(raw)
                texts[whole] = times = texts.get(whole, 0) + 1
                if times > 2:  # two copies have told each other; further ones are known to be repeated
                    rows.append((key, key, 0, len(raw) - length + 1, None, None))
                    continue
                data = np.frombuffer(raw, np.uint8)
                for offset, h, first, n in anchors(data, length):
                    spot = (h >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
                    for k in np.flatnonzero(bits[spot >> 3] >> (7 - (spot & 7)).astype(np.uint8) & 1):
                        at = offset + int(first[k])
                        content = raw[at:at + int(n[k]) + length - 1]
                        same = content_hash(content)
                        met[same] = times = met.get(same, 0) + 1
                        if times > 2:  # known to be repeated, so a common passage doesn't fill one task
                            rows.append((key, key, at, int(n[k]), None, None))
                        else:
                            rows.append((int(h[k].view(np.int64)), key, at, int(n[k]), same, content if times == 1 else None))
                            size += len(content) if times == 1 else 0
                if size > 1 << 23:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    kinds = [pa.int64()] * 5 + [pa.binary()]
    names = [c.split()[0] for c in STRETCHES.split(", ")]

    def match(batches):
        held, size = [], 0
        for b in batches:
            known = np.asarray(b.column("same").is_null())
            if known.any():
                k = b.filter(pa.array(known))
                start, n = k.column("start").to_numpy(), k.column("windows").to_numpy()
                yield pa.RecordBatch.from_arrays([k.column("key"), k.column("start"), pa.array(start + n - 1 + length)], ["key", "start", "end"])
                b = b.filter(pa.array(~known))
            if not len(b):
                continue
            if size > GATHERED:  # all but the last anchor are complete
                anchor = b.column("anchor").to_numpy()
                last = held[-1].column("anchor")[-1].as_py()
                cut = int(np.searchsorted(anchor, last, side="right"))
                if cut < len(b):
                    yield from _matched([*held, b.slice(0, cut)], length)
                    held, size, b = [], 0, b.slice(cut)
            held.append(b)
            size += b.nbytes
        if held:
            yield from _matched(held, length)

    sent = store(keyed.select("key", "text").mapInArrow(stretches, STRETCHES), "stretches")
    crowds = store(sent.where("same is not null").groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor"), "crowds")
    crowded = sent.where("same is not null").join(F.broadcast(crowds), "anchor", "left_semi")
    others = sent.join(F.broadcast(crowds.withColumn("crowd", F.lit(True))), "anchor", "left").where("crowd is null or same is null").drop("crowd")
    found = others.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(match, FOUND)
    return found if crowds.isEmpty() else found.unionByName(_crowded_spans(crowded, length))


def cut_spans(text: Column, spans: Column) -> Column:
    """struct<kept binary, n_removed, n_spans>: the bytes outside ``spans``, and what was cut."""

    @F.arrow_udf("struct<kept: binary, n_removed: long, n_spans: long>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for scalar, ranges in zip(texts, found):
            raw, kept, end, removed, runs = (scalar.as_py() or "").encode(errors="replace"), [], 0, 0, 0
            for r in sorted((r["start"], r["end"]) for r in ranges.as_py() or []):
                if r[0] > end or not runs:
                    kept.append(raw[end:r[0]])
                    runs += 1
                    end = r[0]
                removed += max(0, r[1] - end)
                end = max(end, r[1])
            out.append({"kept": b"".join([*kept, raw[end:]]), "n_removed": removed, "n_spans": runs})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    # Else a filter on the outcome would make Spark cut every text twice.
    return cut.asNondeterministic()(text, spans)


def without_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """Adds ``cut``: the bytes of each text left when all repeated passages are removed.

    Each byte is removed that lies in a string of ``length`` bytes which also starts
    anywhere else in the texts, overlaps and the same text included; every occurrence goes. Null
    texts are empty. Repeated rows are repeated texts. All columns stay, but for ``cut``.
    """
    keyed = docs.drop("cut").withColumn("_key", F.xxhash64(F.col(id).cast("string"), F.col(text)))
    spans = store(repeated_spans(keyed.select(F.col("_key").alias("key"), F.col(text).alias("text")), length), "spans")
    listed = spans.groupBy(F.col("key").alias("_key")).agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    return keyed.join(listed, "_key", "left").withColumn("cut", cut_spans(F.col(text), F.col("_spans"))).drop("_key", "_spans")
