"""Reading the input tables.

Tables are Parquet files named after the table; ``read_table`` keeps the read lazy so
Catalyst pushes projections and filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

REVIEW_COLUMNS = ["review_id", "review_text", "rating", "sentiment", "source", "ingested_at"]


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Reads a table; with ``spread``, a table stored in fewer splits than the cluster
    has cores is redistributed (round robin) so per-row text work uses every core.

    Large tables arrive in many splits and are left as they are. Filters and column
    pruning still reach the Parquet scan below the redistribution.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    return spread_rows(df) if spread else df


def spread_rows(df: DataFrame) -> DataFrame:
    """Round-robin redistribution when the input has fewer partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
