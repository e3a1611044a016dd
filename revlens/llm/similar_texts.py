"""Joining documents whose word shingles overlap, with a matrix of tokens and groups.

Similar documents are gathered into groups first, each document being compared with one
leader. A matrix then holds which tokens (shingles) occur in which group. The tokens a
document shares with a group's union bound what it can share with any member, so only
groups that can reach the threshold are opened and compared document by document.

Tokens are taken in one order, from rare to common. Two sets that overlap enough must share
several tokens near the front of that order, so the matrix holds just those. Where a shared
token stands in both sets bounds what the sets can share from there on, which rules out
most groups that have nothing but a common passage in common.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.blocks import compare_blocks
from revlens.llm.components import connected_components, store
from revlens.llm.shingles import shingle_set

# Documents whose tokens show which are common, looked at in two halves. This shapes the
# order alone, never the result.
ORDER_SAMPLE = 40_000
SLACK = 40
BATCH = 1 << 18
BLOCK_ROWS = 512
LINKS = "a long, b long"


def _front(size: str) -> str:
    """SQL for the length of the front part of a set, which two linked sets share some of."""
    return f"({size} - ({size} * {{percent}} + 99) div 100 + 1 + {size} div {SLACK})"


def _needed(percent: int) -> Column:
    """Front tokens that a set of ``size`` shares with each partner.

    Linked sets of x and y tokens have a = p (x + y) / (100 + p) in common. Of those, all but
    x - front(x) stand in the front of x, and likewise for y.
    """
    low, high = f"((size * {percent} + 99) div 100)", f"(size * 100 div {percent})"
    common = "(({percent} * (size + {other}) + 99 + {percent}) div (100 + {percent}))"
    mine = f"{_front('size')} - size + {common}".format(percent=percent, other=low)
    theirs = f"{_front('{other}')} - {{other}} + {common} - 2".format(percent=percent, other=high)
    return F.expr(f"greatest(1, least({mine}, {theirs}))")


def _longs(*columns: np.ndarray, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c, pa.int64()) for c in columns], names)


def _fresh(batches, seen: set):
    """Texts of a task that it has not met before, as (id, text); equal ones are skipped."""
    for b in batches:
        for i, text in zip(b.column(0).to_pylist(), b.column(1)):
            value = text.as_py() or ""
            key = hashlib.blake2b(value.encode(errors="replace"), digest_size=16).digest()
            if key not in seen:
                seen.add(key)
                yield i, value


def _sizes(batches):
    """(id, size, same): set sizes, and the first document of the task that has an id and an equal text."""
    seen: dict[bytes, tuple[int | None, int]] = {}
    for b in batches:
        rows = []
        for i, text in zip(b.column(0).to_pylist(), b.column(1)):
            value = text.as_py() or ""
            key = hashlib.blake2b(value.encode(errors="replace"), digest_size=16).digest()
            if key not in seen:
                seen[key] = i, len(shingle_set(value))
            elif seen[key][0] is None:
                seen[key] = i, seen[key][1]
            rows.append((i, seen[key][1], seen[key][0]))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["id", "size", "same"]) if rows else \
            pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 3, ["id", "size", "same"])


def _shared(batches):
    """Keeps tokens that occur in two documents or more, with the smallest id as ``leader``.

    Rows come sorted by token and id, and a token's rows may span batches.
    """
    token, ids, size, place, leader = *[np.empty(0, np.int64)] * 4, None
    for b in batches:
        t, i, s, p = (np.concatenate([old, b.column(n).to_numpy()]) for n, old in enumerate((token, ids, size, place)))
        if not len(t):
            continue
        first = np.concatenate([[True], t[1:] != t[:-1]])
        starts = np.flatnonzero(first)
        lead = np.repeat(i[starts], np.diff(np.append(starts, len(t))))
        if leader is not None and t[0] == leader[0]:
            lead[:starts[1] if len(starts) > 1 else len(t)] = leader[1]
        many = ~first | np.append(~first[1:], False) | (lead != i)
        # The last token's first row waits for the next batch, unless company is already known.
        wait = first[-1] and not many[-1]
        token, ids, size, place = (x[-1:] if wait else x[:0] for x in (t, i, s, p))
        leader = (t[-1], lead[-1])
        yield _longs(t[many], i[many], s[many], p[many], lead[many], names=["token", "id", "n", "place", "leader"])


def _linked(common: np.ndarray | int, x: int, y: np.ndarray | int, percent: int):
    return 100 * common >= percent * (x + y - common)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets overlap enough."""

    def compare(batches):
        for batch in batches:
            good = []
            for n, m, x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), batch.column(4), batch.column(5)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
                small, large = (x, y) if len(x) < len(y) else (y, x)
                spot = np.minimum(np.searchsorted(large, small), len(large) - 1)
                good.append(_linked(int((large[spot] == small).sum()), n, m, percent))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("size").alias("n"), F.col("tokens").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("size").alias("m"), F.col("tokens").alias("y")), "b"))
    return both.select("a", "b", "n", "m", "x", "y").mapInArrow(compare, LINKS)


class _Members:
    """Sets of some members of a group, as one sorted list of tokens with their owners."""

    def __init__(self, own: pa.RecordBatch, percent: int):
        self.percent, self.ids, self.sizes = percent, own.column("id").to_numpy(), own.column("size").to_numpy()
        sets = [np.frombuffer(v.as_buffer(), np.uint32) for v in own.column("tokens")]
        tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        order = np.argsort(tokens, kind="stable")
        self.tokens, self.owner = tokens[order], owner[order]

    def visit(self, rows: pa.RecordBatch) -> list[pa.RecordBatch]:
        links = []
        for i, size, tokens in zip(rows.column("id").to_pylist(), rows.column("size").to_pylist(), rows.column("tokens")):
            x = np.frombuffer(tokens.as_buffer(), np.uint32)
            first, last = (np.searchsorted(self.tokens, x, side) for side in ("left", "right"))
            n = last - first
            hits = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            common = np.bincount(self.owner[hits], minlength=len(self.ids))
            found = np.flatnonzero(_linked(common, size, self.sizes, self.percent))
            if len(found):  # the members are one group already, so one link ties it
                links.append((i, int(self.ids[found[0]])))
        return [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])] if links else []

    def finish(self) -> list[pa.RecordBatch]:
        return []


def common_tokens(texts: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted tokens that occur in several documents of a bounded sample, and in how many."""
    drawn = F.pmod(F.xxhash64("id", F.lit(13)), F.lit(1 << 30)) < min(1.0, ORDER_SAMPLE / max(total, 1)) * (1 << 30)

    def repeated(batches):
        sets = [shingle_set(value) for _, value in _fresh(batches, set())]
        tokens, counts = np.unique(np.concatenate(sets or [np.empty(0, np.uint64)]), return_counts=True)
        tokens, counts = tokens[counts > 1], counts[counts > 1]
        for at in range(0, len(tokens), BATCH):
            yield _longs(tokens[at:at + BATCH], counts[at:at + BATCH], names=["token", "count"])

    often = texts.where(drawn).limit(2 * ORDER_SAMPLE).repartition(2).mapInArrow(repeated, "token long, count long").toArrow()
    tokens, place = np.unique(often.column(0).to_numpy().view(np.uint64), return_inverse=True)
    return tokens, np.bincount(place, often.column(1).to_numpy(), len(tokens)).astype(np.int32)


def similar_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """(id, n_shingles, component_id) of every row.

    Two documents are linked when the shared five-word shingles are at least ``percent`` of
    all that either has; ``component_id`` is the smallest id that links lead to. Texts that
    are null or without words have no shingles and no links. Whole sets are compared by
    32-bit hashes, so one shingle in some millions of a pair may be taken for another. Rows that repeat an id count
    as one document with both texts' links; rows without an id have no component.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    sizes = store(texts.mapInArrow(_sizes, "id long, size long, same long"), "sizes")
    common = spark.sparkContext.broadcast(common_tokens(texts.where("id is not null"), sizes.count()))

    def fronts(batches):
        held, n = [], 0
        often, counts = common.value
        for i, value in _fresh(batches, set()):
            tokens = shingle_set(value)
            if len(often):
                spot = np.minimum(np.searchsorted(often, tokens), len(often) - 1)
                seen = np.where(often[spot] == tokens, counts[spot], 0)
                tokens = tokens[np.argsort(seen, kind="stable")]
            size = len(tokens)
            tokens = tokens[:size - -(-size * percent // 100) + 1 + size // SLACK]
            held.append((tokens, np.full(len(tokens), i, np.int64), np.full(len(tokens), size, np.int64), np.arange(len(tokens))))
            n += len(tokens)
            if n > BATCH:
                yield _longs(*map(np.concatenate, zip(*held)), names=["token", "id", "n", "place"])
                held, n = [], 0
        if held:
            yield _longs(*map(np.concatenate, zip(*held)), names=["token", "id", "n", "place"])

    known = texts.where("id is not null")
    front = "token long, id long, n long, place long"
    tokens = store(known.mapInArrow(fronts, front).repartition("token").sortWithinPartitions("token", "id")
                   .mapInArrow(_shared, f"{front}, leader long"), "tokens")
    wanted = sizes.where("id is not null and size > 0").groupBy("id").agg(F.min("size").alias("size"))
    alive = store(tokens.groupBy("id").count().join(wanted, "id").where(F.col("count") >= _needed(percent)).select("id", "size"), "alive")

    def whole_sets(batches):
        for b in batches:
            sets = [shingle_set(t.as_py()) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([
                b.column(0), pa.array([len(x) for x in sets], pa.int64()),
                pa.array([np.unique(x.astype(np.uint32)).tobytes() for x in sets], pa.binary())], ["id", "size", "tokens"])

    sets = store(known.join(alive.select("id"), "id").select("id", "text").mapInArrow(whole_sets, "id long, size long, tokens binary"), "sets")
    # First every document meets the leader it shares most tokens with.
    led = tokens.where("id != leader").groupBy("id", "leader").count().groupBy("id").agg(F.max_by("leader", F.struct("count", "leader")).alias("b"))
    copies = sizes.where("size > 0 and id != same").select(F.col("id").alias("a"), F.col("same").alias("b"))
    links = store(copies.unionByName(_verified(led.select(F.col("id").alias("a"), "b"), sets, percent)), "links")
    groups = connected_components(links)

    # The matrix of tokens and groups.
    owned = store(alive.join(groups, "id", "left").select("id", F.coalesce("component_id", "id").alias("group")), "owned")
    extents = owned.groupBy("group").agg(F.count("*").alias("members"))
    grouped = store(owned.join(extents, "group"), "groups")
    # Of c tokens that sets of x and y tokens share, the first few stand where c - few + 1 or more are left in
    # each set, and c is at least p (x + y) / (100 + p). Only tokens that stand so for some member count.
    few = f"(1 + (n * {percent} + 99) div 100 div {SLACK})"
    room = f"(100 * n - {100 + percent} * (place - {few} + 1))"
    matrix = tokens.join(grouped, "id").select("token", "group", "members", "n", "place").repartition("token").groupBy("token", "group", "members").agg(
        F.min("n").alias("least"), F.max(F.expr(f"100 * n - {100 + percent} * place")).alias("reach"), F.min(F.expr(few)).alias("few"),
        F.max(F.expr(f"if({percent} * ((n * {percent} + 99) div 100) <= {room}, {room}, null)")).alias("room"),
        F.min(F.expr(f"{percent} * n - {100 + percent} * ({few} - 1)")).alias("need"))
    # Near copies share whole runs of tokens. Tokens that the same groups hold count together, as one with a weight,
    # so a pair of groups costs a row or two and not one for each token. Should two sets of groups have one
    # signature, more pairs are opened than need be.
    holders = Window.partitionBy("token")
    kinds = matrix.select("*", F.bit_xor(F.xxhash64("group")).over(holders).alias("kind"), F.count("*").over(holders).alias("held")).where("held > 1")
    kinds = kinds.groupBy("kind", "held", F.struct("members", "group").alias("rank")).agg(
        F.count("*").alias("tokens"), F.min("least").alias("least"), F.max("reach").alias("reach"), F.min("few").alias("few"),
        F.max("room").alias("room"), F.min("need").alias("need"))
    # Members of the smaller group ask the larger one, so a huge group is asked as a whole and never asks.
    asked = kinds.select("kind", "held", F.col("rank").alias("larger"), F.col("least").alias("fewest"), F.col("reach").alias("farthest"))
    shared = kinds.select("kind", "held", "rank", "tokens", "few", "room", "need").join(asked, ["kind", "held"]).where(
        F.expr(f"rank < larger and {percent} * fewest <= room and need <= farthest"))
    opened = store(shared.groupBy("rank", "larger").agg(F.sum("tokens").alias("tokens"), F.min("few").alias("few")).where("tokens >= few").select(
        F.col("rank.group").alias("asker"), "larger.group", F.ceil(F.col("larger.members") / BLOCK_ROWS).alias("parts")), "opened")

    # Open groups: each part of a group meets all documents that its bound lets in.
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    home = (grouped.join(opened.select("group", "parts").distinct(), "group")
            .select(F.xxhash64("group", part).alias("block"), F.lit(0).alias("role"), "id"))
    guests = (opened.join(grouped.select("id", F.col("group").alias("asker")), "asker").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select(F.xxhash64("group", "part").alias("block"), F.lit(1).alias("role"), "id"))
    met = home.unionByName(guests).join(sets, "id").select("block", "role", "id", "size", "tokens")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    more = compare_blocks(met, lambda own: _Members(own, percent), LINKS, partitions)
    components = connected_components(links.unionByName(more))
    return sizes.join(components, "id", "left").select(
        "id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def one_of_each_group(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """``docs`` with one document of each group of similar ones, all columns as they were.

    Rows are told apart by id and text together, so null and repeated ids lose no text. Of equal
    rows one stays. Texts without words are similar to nothing and stay.
    """
    key = F.xxhash64(F.col(id).cast("string"), F.col(text))
    keyed = docs.withColumn("_key", key)
    stay = similar_documents(keyed, "_key", text, percent).where("id = component_id").select(F.col("id").alias("_key")).distinct()
    first = F.row_number().over(Window.partitionBy("_key").orderBy(F.lit(0)))
    return keyed.join(stay, "_key").withColumn("_n", first).where("_n = 1").select(*docs.columns)
