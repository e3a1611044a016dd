"""Which sources of a language use its words differently, and which words tell them apart.

The first pass over the texts finds exactly which terms each language keeps. These are
numbered by minimal perfect hashes, so the second pass only increments dense counters, one
for each source and term. Comparing the sources then takes one shard of terms at a time.
All arithmetic is in whole numbers.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.components import store
from revlens.llm.perfect_hash import PerfectHash

# Letters A-Z and a-z and all characters beyond ASCII form terms; the rest parts them.
TERM_BYTE = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)
# Texts are split this many bytes at a time.
SLICE_BYTES = 8 << 20
# Most terms of one perfect hash, and most counters (sources x terms) that one task compares.
SHARD_TERMS = 1 << 18
SHARD_CELLS = 1 << 22
# Most bytes of perfect hashes sent to the tasks at once; more take further passes.
BROADCAST_BYTES = 64 << 20
# Counters a task holds before it hands them on.
HELD_COUNTERS = 1 << 23
SCALE = 1_000_000_000
LISTED_TERMS = 10


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of a column of texts, A-Z in lower case, and the row each one is from."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or bounds[0] == bounds[-1]:
        return pa.array([], pa.large_binary()), np.empty(0, np.int64)
    data = TERM_BYTE[np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]]
    bounds = bounds - bounds[0]
    inside = data != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    first[cuts], last[cuts - 1] = inside[cuts], inside[cuts - 1]
    starts = np.flatnonzero(first)
    offsets = np.concatenate([[0], np.cumsum(np.flatnonzero(last) + 1 - starts)])
    terms = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return terms, np.searchsorted(bounds, starts, "right") - 1


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in runs of about SLICE_BYTES of text; a longer text comes alone."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64))
        start = 0
        while start < len(sizes):
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
            yield batch.slice(start, end - start)
            start = end


def coded(column: pa.Array) -> tuple[np.ndarray, list]:
    encoded = column.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_pylist()


def kept_terms(texts: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term) of all terms that at least ``min_docs`` rows of their language hold."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            terms, rows = split_terms(batch.column("text"))
            words = terms.dictionary_encode()
            codes, n = words.indices.to_numpy().astype(np.int64), max(1, len(words.dictionary))
            once = np.unique(rows * n + codes)
            of_row, langs = coded(batch.column("lang"))
            pairs, docs = np.unique(of_row[once // n] * n + once % n, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()).take(pa.array(pairs // n)), words.dictionary.take(pa.array(pairs % n)).cast(pa.binary()),
                 pa.array(docs, pa.int64())], ["lang", "term", "docs"])

    found = texts.select("lang", "text").mapInArrow(counted, "lang string, term binary, docs long")
    return found.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).select("lang", "term")


def hash_terms(terms: DataFrame) -> DataFrame:
    """(lang, shard, hash) with a stored perfect hash for the terms of each shard."""

    def build(rows: pa.Table) -> pa.Table:
        made = PerfectHash(sorted(rows.column("term").to_pylist()))
        return pa.table({"lang": rows.column("lang")[:1], "shard": rows.column("shard")[:1], "hash": [pickle.dumps(made)]})

    return terms.groupBy("lang", "shard").applyInArrow(build, "lang string, shard int, hash binary")


class HeldTerms:
    """The perfect hashes of one language that a pass holds, laid end to end."""

    def __init__(self, shards: int, hashes: dict[int, bytes]):
        self.shards, self.hashes, self.starts, self.size = shards, {}, {}, 0
        for shard, made in sorted(hashes.items()):
            self.hashes[shard], self.starts[shard] = pickle.loads(made), self.size
            self.size += len(self.hashes[shard])

    def find(self, terms: pa.Array) -> np.ndarray:
        """The counter of each term, -1 for those not held."""
        found = np.full(len(terms), -1, np.int64)
        keys = np.array(terms.to_pylist(), object)
        shard = np.fromiter((zlib.crc32(k) % self.shards for k in keys), np.int64, len(keys)) if self.shards > 1 else np.zeros(len(keys), np.int64)
        for number, made in self.hashes.items():
            at = np.flatnonzero(shard == number)
            slots = made.find(keys[at].tolist())
            found[at] = np.where(slots >= 0, slots + self.starts[number], -1)
        return found

    def places(self, counters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shard and slot of each counter."""
        numbers, starts = np.array(list(self.starts)), np.array(list(self.starts.values()))
        at = np.searchsorted(starts, counters, "right") - 1
        return numbers[at], counters - starts[at]


def count_terms(texts: DataFrame, hashes: DataFrame, shards: dict[str, int]) -> DataFrame:
    """(lang, source, shard, slot, n) of the terms in ``hashes``, which is small enough to send out."""
    by_lang: dict[str, dict[int, bytes]] = {}
    for row in hashes.toLocalIterator():
        by_lang.setdefault(row["lang"], {})[row["shard"]] = bytes(row["hash"])
    sent = texts.sparkSession.sparkContext.broadcast({lang: (shards[lang], found) for lang, found in by_lang.items()})

    def handed_on(held: dict[str, HeldTerms], counters: dict[tuple[str, str], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in counters.items():
            used = np.flatnonzero(counts)
            shard, slot = held[lang].places(used)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(used)), pa.repeat(source, len(used)), pa.array(shard, pa.int32()), pa.array(slot, pa.int32()),
                 pa.array(counts[used])], ["lang", "source", "shard", "slot", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {lang: HeldTerms(*found) for lang, found in sent.value.items()}
        counters: dict[tuple[str, str], np.ndarray] = {}
        for batch in slices(batches):
            terms, rows = split_terms(batch.column("text"))
            (of_row, langs), (source_of_row, sources) = coded(batch.column("lang")), coded(batch.column("source"))
            lang_of_term, source_of_term = of_row[rows], source_of_row[rows]
            for number, lang in enumerate(langs):
                if lang not in held:
                    continue
                mine = np.flatnonzero(lang_of_term == number)
                words = terms.take(pa.array(mine)).dictionary_encode()
                found = held[lang].find(words.dictionary)[words.indices.to_numpy()]
                mine, found = mine[found >= 0], found[found >= 0]
                order = np.argsort(source_of_term[mine], kind="stable")
                origin, found = source_of_term[mine][order], found[order]
                edges = np.flatnonzero(np.diff(origin, prepend=-1))
                for start, end in zip(edges, [*edges[1:], len(origin)]):
                    group = lang, sources[origin[start]]
                    if group not in counters:
                        if (len(counters) + 1) * held[lang].size > HELD_COUNTERS:
                            yield from handed_on(held, counters)
                            counters = {}
                        counters[group] = np.zeros(held[lang].size, np.int64)
                    slots, times = np.unique(found[start:end], return_counts=True)
                    counters[group][slots] += times
        yield from handed_on(held, counters)

    return texts.select("lang", "source", "text").mapInArrow(counted, "lang string, source string, shard int, slot int, n long")


def scaled_share(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(SCALE * counts / total) without overflow for totals below 9e15."""
    share, rest = np.zeros_like(counts), counts
    for _ in range(3):
        whole, rest = np.divmod(rest, total)
        share, rest = (share + whole) * 1000, rest * 1000
    return 1 + share + rest // total


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def compare_shard(members: pa.Table, counts: pa.Table, n_terms: int) -> Iterator[tuple[str, str, str, int]]:
    """(part, source, item, value) of one shard of a language's terms."""
    order = np.argsort(members.column("number").to_numpy())
    sources = [members.column("source")[int(i)].as_py() for i in order]
    totals = members.column("total").to_numpy()[order]
    made = next((h for h in members.column("hash").to_pylist() if h is not None), None)
    terms = pickle.loads(made).keys if made else pa.array([], pa.large_binary())
    grid = np.zeros((len(sources), len(terms)), np.int64)
    grid[counts.column("row").to_numpy(), counts.column("slot").to_numpy()] = counts.column("n").to_numpy()
    both = 2 * n_terms
    if len(terms):
        usual = scaled_share(grid.sum(axis=0) + 2, int(totals.sum()) + both)
        by_name = np.empty(len(terms), np.int64)
        by_name[pc.sort_indices(terms).to_numpy()] = np.arange(len(terms))
    shares = np.array([scaled_share(row + 2, int(total) + both) for row, total in zip(grid, totals)]) if len(terms) else grid
    for i, source in enumerate(sources):
        for j, value in enumerate(distance(shares, shares[i]).sum(axis=1).tolist()):
            if j != i:
                yield "pair", source, sources[j], value
        if len(terms):
            at = np.flatnonzero((grid[i] > 0) & (shares[i] > usual))
            value = distance(shares[i][at], usual[at])
            for k in np.lexsort((by_name[at], -value))[:LISTED_TERMS]:
                yield "term", source, terms[int(at[k])].as_py().decode(errors="replace"), int(value[k])


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 10) -> DataFrame:
    """How far the word use of each source is from the other sources of its language.

    Returns lang, source, part, item, value and rank. Part ``pair`` has every other source
    of the language by distance; part ``term`` has up to LISTED_TERMS terms that the source uses more
    than its language does. Terms count if ``min_docs`` rows of the language hold them.
    With p as 1 + floor(1e9 * (count + 2) / (total + 2 * terms)), a term's distance is
    floor((p - q)**2 / (p + q)); ties go by the item's bytes. Null texts, languages and
    sources count as empty strings, repeated rows count each time, and a language without
    terms has distances of 0. Other columns are ignored.
    """
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((text, "text"), (lang, "lang"), (source, "source"))])
    kept = store(kept_terms(texts, min_docs), "kept-terms")
    groups = texts.select("lang", "source").distinct()
    width = F.greatest(F.col("n_terms") * F.col("n_sources") / SHARD_CELLS, F.col("n_terms") / SHARD_TERMS, F.lit(1))
    langs = store(groups.groupBy("lang").agg(F.count("*").alias("n_sources"))
                  .join(kept.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left").fillna(0, "n_terms")
                  .withColumn("shards", F.ceil(width).cast("int")), "languages")
    sharded = kept.join(langs, "lang").select("lang", "term", (F.crc32("term") % F.col("shards")).cast("int").alias("shard"))
    hashes = store(hash_terms(sharded), "term-hashes")

    # Passes over the texts, each with as many hashes as may be sent out at once.
    sizes = hashes.select("lang", "shard", F.length("hash").alias("size")).orderBy("lang", "shard").collect()
    shards = {r["lang"]: r["shards"] for r in langs.where("n_terms > 0").collect()}
    passes, room = [], 0
    for r in sizes:
        if r["size"] > room:
            passes.append([])
            room = BROADCAST_BYTES
        passes[-1].append(F.struct(F.lit(r["lang"]), F.lit(r["shard"])))
        room -= r["size"]
    counted = [count_terms(texts, hashes.where(F.struct("lang", "shard").between(held[0], held[-1])), shards) for held in passes]
    none = texts.sparkSession.createDataFrame([], "lang string, source string, shard int, slot int, n long")
    counts = store(reduce(DataFrame.unionByName, counted, none).groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n")), "term-counts")

    numbered = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").fillna(0, "total").withColumn(
        "number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    numbered = store(numbered, "sources")
    members = (numbered.join(langs, "lang").withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
               .join(hashes.withColumn("number", F.lit(0)), ["lang", "shard", "number"], "left")
               .select("lang", "shard", "n_terms", "number", "source", "total", "hash"))
    placed = counts.join(numbered.select("lang", "source", "number"), ["lang", "source"]).select("lang", "shard", F.col("number").alias("row"), "slot", "n")

    def compared(mine: pa.Table, found: pa.Table) -> pa.Table:
        name, n_terms = mine.column("lang")[0].as_py(), mine.column("n_terms")[0].as_py()
        parts = list(zip(*compare_shard(mine, found, n_terms))) or [[]] * 4
        return pa.table([pa.array([name] * len(parts[0]), pa.string()), *[pa.array(p, t) for p, t in zip(parts, [pa.string()] * 3 + [pa.int64()])]],
                        names=["lang", "part", "source", "item", "value"])

    found = members.groupBy("lang", "shard").cogroup(placed.groupBy("lang", "shard")).applyInArrow(
        compared, "lang string, part string, source string, item string, value long")
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(best)).where((F.col("part") == "pair") | (F.col("rank") <= LISTED_TERMS))
