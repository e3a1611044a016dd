"""Exact ranks within a few large groups without one task per group.

``row_number() over (partition by class order by key)`` sends a whole class to one
task; with three sentiment classes that is three tasks for the whole table. Here the
order key is cut into ranges, the rows per (group, range) are counted (a small
table), running offsets are taken over that small table, and rows are numbered
inside each (group, range) only. The result equals the plain window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def _bucket_expr(order_col: str, lo, hi, buckets: int):
    span = F.lit(float(hi) - float(lo) + 1.0)
    pos = (F.col(order_col).cast("double") - F.lit(float(lo))) / span * F.lit(float(buckets))
    return F.least(F.greatest(F.floor(pos), F.lit(0)), F.lit(buckets - 1)).cast("int")


def rank_within(df: DataFrame, group_cols: list[str], order_col: str, tie_cols: list[str] | None = None,
                rank_col: str = "rank", buckets: int = DEFAULT_BUCKETS, max_rank: int | None = None,
                descending: bool = False, bounds: tuple | None = None) -> DataFrame:
    """Adds ``rank_col`` = 1-based position of each row within its group by ``order_col``.

    ``order_col`` must be numeric; ``tie_cols`` break ties. With ``max_rank`` only rows
    ranked at or below it are kept, and ranges past the limit are pruned before ranking.
    ``bounds``, the least and greatest order value if known, saves the job that finds them.
    """
    tie_cols = tie_cols or []
    key = order_col
    work = df
    if descending:
        key = "__neg_order"
        work = work.withColumn(key, -F.col(order_col).cast("double"))
    lo, hi = bounds or work.agg(F.min(key), F.max(key)).first()
    if lo is None:
        out = work.withColumn(rank_col, F.lit(None).cast("long")).limit(0)
        return out.drop("__neg_order") if descending else out
    bcol = "__bucket"
    work = work.withColumn(bcol, _bucket_expr(key, lo, hi, buckets))
    counts = work.groupBy(*group_cols, bcol).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*group_cols).orderBy(bcol).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    if max_rank is not None:
        offsets = offsets.where(F.col("__offset") < max_rank)
    renamed = [f"__g{i}" for i in range(len(group_cols))]
    offsets = offsets.select(*[F.col(c).alias(r) for c, r in zip(group_cols, renamed)],
                             F.col(bcol).alias("__b"), "__offset")
    cond = [F.col(c).eqNullSafe(F.col(r)) for c, r in zip(group_cols, renamed)]
    cond.append(F.col(bcol) == F.col("__b"))
    joined = work.join(offsets, cond, "inner").drop(*renamed, "__b")
    inner = Window.partitionBy(*[F.col(c) for c in group_cols], F.col(bcol)).orderBy(
        F.col(key).asc(), *[F.col(c).asc() for c in tie_cols])
    ranked = joined.withColumn(rank_col, (F.col("__offset") + F.row_number().over(inner)).cast("long"))
    if max_rank is not None:
        ranked = ranked.where(F.col(rank_col) <= max_rank)
    ranked = ranked.drop(bcol, "__offset")
    return ranked.drop("__neg_order") if descending else ranked


def running_totals(df: DataFrame, bucket_col: str, order_cols: list, value_cols: list[str],
                   prefix: str = "cum_", group_cols: list[str] | None = None, how: str = "sum") -> DataFrame:
    """Adds ``prefix + v`` = running sum (or max) of each value column in ``order_cols`` order,
    within ``group_cols`` if given.

    ``bucket_col`` must be monotone in the order (e.g. the day of a timestamp). Totals
    per (group, bucket) form a small table whose running offsets are combined with a
    running aggregate inside each bucket, so no single task sees a whole timeline.
    """
    group_cols = group_cols or []
    agg = F.sum if how == "sum" else F.max
    totals = df.groupBy(*group_cols, bucket_col).agg(*[agg(v).alias(f"__t_{v}") for v in value_cols])
    w = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))).orderBy(
        bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    renamed = [f"__og{i}" for i in range(len(group_cols))]
    offsets = totals.select(*[F.col(c).alias(r) for c, r in zip(group_cols, renamed)],
                            F.col(bucket_col).alias("__ob"),
                            *[agg(f"__t_{v}").over(w).alias(f"__o_{v}") for v in value_cols])
    cond = [F.col(c).eqNullSafe(F.col(r)) for c, r in zip(group_cols, renamed)] + [F.col(bucket_col) == F.col("__ob")]
    joined = df.join(offsets, cond, "inner").drop("__ob", *renamed)
    inner = Window.partitionBy(*group_cols, bucket_col).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, 0)
    for v in value_cols:
        running = agg(v).over(inner)
        if how == "sum":
            joined = joined.withColumn(prefix + v, F.coalesce(F.col(f"__o_{v}"), F.lit(0)) + running)
        else:
            joined = joined.withColumn(prefix + v, F.greatest(F.col(f"__o_{v}"), running))
    return joined.drop(*[f"__o_{v}" for v in value_cols])
