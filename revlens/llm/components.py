"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.session import scratch_path


# The links left shrink by a constant part each round, so even 2**64 of them need fewer.
MOST_ROUNDS = 200


def store(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared scratch folder and reads it back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in the links (``a``, ``b``); the component is its smallest id.

    In each round every id joins the neighbour with the least hash, and the links are
    redrawn between what has joined. Fresh hashes keep chains from joining one by one, so
    the links left shrink by a constant part each round, and long chains end too.
    """
    edges = store(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    joined = None
    for turn in range(MOST_ROUNDS):
        if edges.isEmpty():
            break

        def rank(column: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), column).alias("h"), F.col(column).alias("to"))

        both = edges.select(F.col("a").alias("id"), rank("b").alias("r")).unionByName(edges.select(F.col("b").alias("id"), rank("a").alias("r")))
        best = both.groupBy("id").agg(F.min("r").alias("r"))
        moves = store(best.select("id", F.least("r", rank("id"))["to"].alias("to")), "moves")
        joined = moves.select("id", F.col("to").alias("root")) if joined is None else store(
            joined.join(moves.select(F.col("id").alias("root"), "to"), "root", "left").select("id", F.coalesce("to", "root").alias("root")), "roots")
        redrawn = (edges.join(moves.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
                   .join(moves.select(F.col("id").alias("b"), F.col("to").alias("y")), "b"))
        edges = store(redrawn.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where("a < b").distinct(), "links")
    else:
        raise RuntimeError(f"links are left after {MOST_ROUNDS} rounds of joining")
    if joined is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    least = joined.groupBy("root").agg(F.min("id").alias("component_id"))
    return joined.join(least, "root").select("id", F.least("id", "component_id").alias("component_id"))
