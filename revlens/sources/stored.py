"""Tables that grow over many runs: rows are added once, or replace those with their key.

A table is a Parquet folder split by one column. Only the parts that new rows fall into are
read and written. Spark stages what it writes and puts it in place when all of it is there,
so a run that stops before that leaves the table as it was, and the same run can be repeated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import is_missing_path


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty if nothing has been stored yet."""
    stored = _stored(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def beside(rows: DataFrame, path: str, schema: str, part: str) -> DataFrame | None:
    """What is stored in the parts that the rows fall into; None before the first run.

    The driver sees the values of ``part`` among the rows, at most as many as the table has parts.
    """
    stored = _stored(rows.sparkSession, path, schema)
    return None if stored is None else stored.where(F.col(part).isin([r[0] for r in rows.select(part).distinct().collect()]))


def append_once(rows: DataFrame, path: str, schema: str, keys: list[str], part: str) -> None:
    """Adds the rows whose keys are not stored yet. A key must always come with the same ``part``."""
    stored, new = beside(rows, path, schema, part), rows.dropDuplicates(keys)
    if stored is not None:
        new = new.join(stored.select(*keys), keys, "left_anti").select(*rows.columns)
    new.write.mode("append").partitionBy(part).parquet(path)


def replace_keys(rows: DataFrame, path: str, schema: str, keys: list[str], part: str) -> None:
    """Stores the rows in place of all stored ones with their keys; a key may have several rows.

    A key must always come with the same ``part``. The rows are read more than once.
    """
    stored, new = beside(rows, path, schema, part), rows
    if stored is not None:
        new = rows.unionByName(stored.join(rows.select(*keys).distinct(), keys, "left_anti").select(*rows.columns))
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)
