"""Mixing documents to target shares of several margins at once.

The tokens in each combination of source, language and topic are raked (iterative
proportional fitting) until the sums along every margin meet their targets. A document
is then kept with the probability that its combination's tokens were scaled by.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import store

TOPICS = 8


def rake(tokens: np.ndarray, targets: list[np.ndarray], total: float, rounds: int = 500,
         places: list[np.ndarray] | None = None) -> np.ndarray:
    """Tokens to take of each cell so that every margin gets its share of ``total``.

    ``places`` tells where each cell stands in each margin; without it, the axes of ``tokens``
    are the margins. No cell gives more than it has; where that makes a target unreachable,
    the cells come as near as they can.
    """
    places = [p.ravel() for p in (np.indices(tokens.shape) if places is None else places)]
    held = tokens.ravel()
    taken = held * min(1.0, total / max(held.sum(), 1e-300))
    for _ in range(rounds):
        before = taken
        for place, share in zip(places, targets):
            now = np.bincount(place, taken, len(share)).astype(float)
            scale = np.divide(share * total, now, out=np.ones_like(now), where=now > 0)
            taken = np.minimum(taken * scale[place], held)
        if np.abs(taken - before).max(initial=0) <= 1e-9 * total:
            break
    return taken.reshape(tokens.shape)


def tempered_targets(docs: DataFrame, column: str, weight: str, power: float = 0.7) -> DataFrame:
    """(value, share) of every value of ``column``, evened out by ``power``; null is a value of its own."""
    sums = docs.groupBy(F.col(column).cast("string").alias("value")).agg(F.coalesce(F.sum(weight), F.lit(0)).cast("double").alias("w"))
    evened = sums.select("value", F.pow("w", F.lit(power)).alias("share"))
    whole = evened.agg(F.sum("share")).first()[0] or 1.0
    return evened.withColumn("share", F.col("share") / whole)


def _code(*values: Column) -> Column:
    """A hash of values in which null differs from every text."""
    return F.xxhash64(*[F.coalesce(F.concat(F.lit("="), v.cast("string")), F.lit("")) for v in values])


def _margin(codes: np.ndarray, shares: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The place of each code in a margin, and the margin's shares; the last is for values not listed."""
    listed, given = (shares.column(n).to_numpy() for n in range(2))
    order = np.argsort(listed)
    spot = np.searchsorted(listed, codes, sorter=order)
    found = order[np.minimum(spot, len(order) - 1)] if len(order) else np.zeros(len(codes), np.int64)
    known = listed[found] == codes if len(order) else np.zeros(len(codes), bool)
    given = np.append(given, max(0.0, 1 - given.sum()))
    return np.where(known, found, len(listed)), given / given.sum()


def mix_to_targets(docs: DataFrame, weight: str, targets: dict[str, DataFrame | dict[str, float]], share: float, key: list[str],
                   seed: int = 0) -> DataFrame:
    """Adds ``keep_probability`` and ``kept``, so that kept documents meet the targets on average.

    ``targets`` gives each margin column the shares of its values, as a dictionary or as a table
    (value, share). Values not listed share what is left to 1, and so do nulls unless the table
    lists null. ``share`` is the part of all tokens to keep. Whether a document stays depends on
    ``seed`` and its ``key`` columns. The table is read twice, so derived columns should be
    stored first. Documents without tokens stay.

    The driver holds some numbers for each combination of values that occurs.
    """
    spark, columns = docs.sparkSession, [F.col(c) for c in targets]
    sums = docs.groupBy(*[c.cast("string").alias(f"v{i}") for i, c in enumerate(columns)]).agg(F.coalesce(F.sum(weight), F.lit(0)).cast("double").alias("w"))
    values = [F.col(f"v{i}") for i in range(len(columns))]
    cells = sums.select(_code(*values).alias("_cell"), "w", *[_code(v).alias(f"c{i}") for i, v in enumerate(values)]).toArrow()
    tokens = cells.column("w").to_numpy()
    margins = []
    for i, shares in enumerate(targets.values()):
        table = shares if isinstance(shares, DataFrame) else spark.createDataFrame(list(shares.items()), "value string, share double")
        margins.append(_margin(cells.column(f"c{i}").to_numpy(), table.select(_code(F.col("value")), "share").toArrow()))
    places, wanted = zip(*margins)
    taken = rake(tokens, list(wanted), share * tokens.sum(), places=list(places))
    chance = np.divide(taken, tokens, out=np.ones_like(tokens), where=tokens > 0)
    chances = spark.createDataFrame(pa.table({"_cell": cells.column("_cell"), "keep_probability": chance}))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / float(1 << 53)
    mixed = docs.drop("keep_probability", "kept").withColumn("_cell", _code(*columns)).join(F.broadcast(chances), "_cell", "left").drop("_cell")
    return mixed.withColumn("kept", (draw < F.col("keep_probability")) | (F.coalesce(F.col(weight), F.lit(0)) == 0))


def words(text: str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")


def with_topics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``topic`` (a cluster of word use) and ``n_words``.

    Word weights and clusters are fitted on all documents, equal texts counting once. Where
    fewer than TOPICS texts differ, all are topic 0.
    """
    rows = docs.drop("topic", "n_words").withColumn("_words", words(text)).withColumn("n_words", F.size("_words").cast("long"))
    counts = HashingTF(inputCol="_words", outputCol="_counts", numFeatures=512)
    counted = counts.transform(rows.where("n_words > 0").select("_words", F.xxhash64(text).alias("_text")))
    different = store(counted.groupBy("_text").agg(F.first("_counts").alias("_counts")).select("_counts"), "word-counts")
    if different.isEmpty():
        return rows.withColumn("topic", F.lit(0)).drop("_words")
    weights = IDF(inputCol="_counts", outputCol="_weights").fit(different)
    weighted = weights.transform(different).select("_weights")
    if weighted.select(F.xxhash64("_weights")).distinct().limit(TOPICS).count() < TOPICS:
        return rows.withColumn("topic", F.lit(0)).drop("_words")
    topics = KMeans(featuresCol="_weights", predictionCol="topic", k=TOPICS, seed=7, maxIter=8).fit(weighted)
    return topics.transform(weights.transform(counts.transform(rows))).drop("_words", "_counts", "_weights")
