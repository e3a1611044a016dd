"""Session settings the operators rely on.

The operators work on any session, but they assume UTC as the session time zone
(timestamps in the data are UTC) and ANSI mode (they use try_* functions where a
value may not convert). ``build_session`` is a convenience for jobs and tests.
"""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings every job of this library wants, whatever the cluster size.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # JSON objects with a repeated key keep the last value, as most JSON readers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "revlens",
                  extra: dict | None = None, driver_memory: str = "12g") -> SparkSession:
    """A session with the settings above; in local mode the driver heap holds all tasks."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(BASE_CONF)
    if master.startswith("local"):
        conf["spark.driver.memory"] = driver_memory
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    for key, value in conf.items():
        if not key.startswith("spark.ui") and not key.startswith("spark.driver"):
            try:
                spark.conf.set(key, value)
            except Exception:
                pass
    return spark


def is_missing_path(error: AnalysisException) -> bool:
    """True if a read failed because nothing is stored there, not for any other fault."""
    return error.getCondition() == "PATH_NOT_FOUND"


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` as the cluster names it. When it is unset, a local
    session gets a fresh local folder; on a cluster, whose machines would not see each
    other's files there, it is an error.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    master = spark.sparkContext.master
    if not re.match(r"local(\[|$)", master):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all machines of {master} share")
    local = tempfile.mkdtemp(prefix="revlens-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder for a job's own output."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{os.urandom(6).hex()}")


def materialize(df, name: str):
    """Writes ``df`` as Parquet under the shared checkpoint folder and reads it back.

    Cuts the lineage of a result that several later steps reuse, and survives the
    loss of any executor, unlike a cached or locally checkpointed copy.
    """
    from revlens.sources.tables import spread_rows

    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spread_rows(spark.read.parquet(path))
