"""Reproducible shuffling of a table into equal shards by a Feistel permutation.

Rows get gapless global row numbers; a keyed permutation of those numbers is the
shuffled order. Shard and slot follow from the permuted number alone, so any row's
place can be computed without the table, and changing the seed reshuffles it.
Everything is built-in SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
# Longest walk back into range. The domain exceeds the range by less than its square
# root, so a chain of this length has a probability far below that of a disk error.
WALK = 24
NUMBER_BUCKETS = 16_384


def _round_trip(x: Column, left: Column, right: Column, seed: int) -> Column:
    """One pass of the Feistel rounds over the numbers 0 .. left * right - 1."""
    state = F.struct((x % left).alias("l"), F.floor(x / left).cast("long").alias("r"))
    rounds = F.array(*[F.lit(i) for i in range(ROUNDS)])

    def mix(s: Column, i: Column) -> Column:
        on_left = (s["l"] + F.pmod(F.xxhash64(F.lit(seed), i, s["r"]), left)) % left
        on_right = (s["r"] + F.pmod(F.xxhash64(F.lit(seed), i, s["l"]), right)) % right
        return F.struct(F.when(i % 2 == 0, on_left).otherwise(s["l"]).alias("l"),
                        F.when(i % 2 == 0, s["r"]).otherwise(on_right).alias("r"))

    return F.aggregate(rounds, state, mix, lambda s: s["r"] * left + s["l"])


def permuted(number: Column, total: Column, seed: int = 0) -> Column:
    """Maps ``number`` in 0 .. total - 1 to its place in the shuffled order, one to one.

    Numbers that the rounds carry past ``total`` walk along their cycle until they
    return into range.
    """
    left = F.ceil(F.sqrt(total.cast("double"))).cast("long")
    right = F.ceil(total / left).cast("long")
    walked = F.aggregate(
        F.array_repeat(F.lit(0), WALK), _round_trip(number, left, right, seed),
        lambda s, _: F.when(s >= total, _round_trip(s, left, right, seed)).otherwise(s))
    return walked


def number_rows(df: DataFrame, order_by: list[str], number: str = "row_number",
                total: str = "row_total") -> DataFrame:
    """Adds a gapless number from 0 and the table's row count.

    Rows are dealt into hash buckets of ``order_by``, counted, and numbered inside each
    bucket after the rows of the buckets before it, so no task sees the whole table.
    ``order_by`` should tell rows apart; rows equal in it may exchange their numbers.
    """
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order_by), F.lit(NUMBER_BUCKETS)).cast("int"))
    counts = dealt.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
                           F.sum("_n").over(everything).alias(total))
    inside = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_by)) - 1
    # At most NUMBER_BUCKETS rows of three numbers, whatever the table's size.
    return (dealt.withColumn("_inside", inside).join(F.broadcast(starts), "_bucket")
            .withColumn(number, (F.col("_start") + F.col("_inside")).cast("long"))
            .drop("_bucket", "_start", "_inside"))


def assign_shards(df: DataFrame, order_by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Adds ``shard`` (0 .. shards - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most. Nulls in ``order_by`` are ordinary values,
    repeated rows get slots of their own, an empty table stays empty. Existing columns
    named ``shard`` or ``slot`` are replaced; names starting with an underscore followed
    by ``bucket``, ``start`` or ``inside`` are reserved.
    """
    numbered = number_rows(df, order_by, "_row", "_rows")
    placed = numbered.withColumn("_place", permuted(F.col("_row"), F.col("_rows"), seed))
    return (placed.withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
            .drop("_row", "_rows", "_place"))
