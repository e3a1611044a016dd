"""Streaming jobs: scoring, service health, intake, feedback, cooldown and rates."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from revlens.operators import feedback as fb_ops
from revlens.operators import models as model_ops
from revlens.operators import telemetry as tel_ops
from revlens.plans.intake_run import take_in


def _batch_path(base: str, table: str, batch_id: int) -> str:
    return os.path.join(base, table, f"batch_id={batch_id}")


def _read_batches(spark: SparkSession, base: str, table: str, before: int | None = None) -> DataFrame | None:
    """All batch folders of a sink table, optionally only those of earlier batches; None if none yet."""
    from pyspark.errors import AnalysisException

    path = os.path.join(base, table)
    try:
        df = spark.read.option("basePath", path).parquet(path)
    except AnalysisException:
        return None
    return df.where(F.col("batch_id") < before) if before is not None else df


def _run(query, available_now: bool = True):
    query.awaitTermination() if available_now else query.processAllAvailable()
    return query


# ---------------------------------------------------------------- scoring

def stream_scores(stream: DataFrame, model: model_ops.LinearModel, out_dir: str, checkpoint: str,
                  id_col: str = "seq", text_col: str = "text", trigger_once: bool = True):
    """Scores each micro-batch with a fixed model; output per batch id under ``out_dir``."""
    def score(batch: DataFrame, batch_id: int) -> None:
        scored = model_ops.score_texts(model, batch.select(id_col, text_col), id_col, text_col)
        scored.write.mode("overwrite").parquet(_batch_path(out_dir, "scores", batch_id))

    writer = stream.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return _run(writer.start(), trigger_once)


# ---------------------------------------------------------------- service health

def stream_service_health(stream: DataFrame, out_dir: str, checkpoint: str, lateness_seconds: int = 600,
                          trigger_once: bool = True):
    """Maintains per-minute health of a request-log stream read in logged_at order.

    Each micro-batch: the largest started_at read before it comes from earlier
    batches' markers; within the batch a running maximum in (logged_at, request_id)
    order decides lateness row by row; on-time rows not already accepted (same
    request_id) are appended. ``health_table`` aggregates the accepted rows.
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        markers = _read_batches(spark, out_dir, "markers", before=batch_id)
        prior = markers.agg(F.max("max_started_us")).first()[0] if markers is not None else None
        rows = batch.withColumn("__us", F.unix_micros("started_at"))
        w = Window.partitionBy(F.to_date("logged_at")).orderBy("logged_at", "request_id").rowsBetween(
            Window.unboundedPreceding, -1)
        day_max = rows.groupBy(F.to_date("logged_at").alias("__d")).agg(F.max("__us").alias("__dm"))
        wd = Window.partitionBy(F.lit(0)).orderBy("__d").rowsBetween(Window.unboundedPreceding, -1)
        before = day_max.select("__d", F.max("__dm").over(wd).alias("__before"))
        prev = F.greatest(F.lit(prior).cast("long"), F.col("__before"), F.max("__us").over(w))
        judged = rows.join(before, F.to_date("logged_at") == F.col("__d")).withColumn("__prev", prev)
        on_time = judged.where(F.col("__prev").isNull()
                               | (F.col("__us") >= F.col("__prev") - F.lit(lateness_seconds * 1_000_000)))
        on_time = on_time.drop("__d", "__before", "__prev", "__us").dropDuplicates(["request_id"])
        accepted = _read_batches(spark, out_dir, "accepted", before=batch_id)
        if accepted is not None:
            on_time = on_time.join(accepted.select("request_id"), "request_id", "left_anti")
        on_time.write.mode("overwrite").parquet(_batch_path(out_dir, "accepted", batch_id))
        mx = batch.agg(F.max(F.unix_micros("started_at")).alias("max_started_us"))
        if prior is not None:
            mx = mx.select(F.greatest(F.col("max_started_us"), F.lit(prior)).alias("max_started_us"))
        mx.write.mode("overwrite").parquet(_batch_path(out_dir, "markers", batch_id))

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return _run(writer.start(), trigger_once)


def health_table(spark: SparkSession, out_dir: str, length: int = 60) -> DataFrame:
    """Per-minute health of the accepted rows of ``stream_service_health``."""
    accepted = _read_batches(spark, out_dir, "accepted")
    if accepted is None:
        raise FileNotFoundError(f"no accepted rows under {out_dir}")
    rows = accepted.drop("batch_id")
    per = rows.groupBy(tel_ops.pane_start(F.col("started_at"), length).alias("pane")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status_code").between(500, 599)).alias("errors"),
        F.count_if(F.col("status_code") == 422).alias("invalid"),
        F.count_if(F.col("model_version") == "fallback").alias("fallback"))
    return per.select(F.timestamp_seconds("pane").alias("window_start"), "requests", "errors", "invalid", "fallback",
                      (F.col("errors") / F.col("requests")).alias("error_share"),
                      (F.col("invalid") / F.col("requests")).alias("invalid_share"),
                      (F.col("fallback") / F.col("requests")).alias("fallback_share"))


# ---------------------------------------------------------------- intake

def stream_intake(stream: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True):
    """Takes in a stream of arrivals (file_id, file_name, modified_at, content).

    Every micro-batch is one ``take_in`` run over its own arrivals, so replays and restarts
    add no rows. ``read_intake`` gives the accepted records, the ledger, the files turned
    away and the event log.
    """
    writer = stream.writeStream.foreachBatch(lambda batch, _: take_in(batch, out_dir)).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return _run(writer.start(), trigger_once)


# ---------------------------------------------------------------- feedback

def stream_feedback(stream: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True):
    """Validates each micro-batch of log lines; ``feedback_tables`` gives corrections and funnel."""
    def process(batch: DataFrame, batch_id: int) -> None:
        validated = fb_ops.validate_feedback(fb_ops.read_feedback_log(batch))
        validated.write.mode("overwrite").parquet(_batch_path(out_dir, "validated", batch_id))

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return _run(writer.start(), trigger_once)


def feedback_tables(spark: SparkSession, out_dir: str, max_corrections: int = 1000) -> dict[str, DataFrame]:
    validated = _read_batches(spark, out_dir, "validated").drop("batch_id")
    return {
        "corrections": fb_ops.corrections_columns(fb_ops.latest_corrections(validated, max_corrections)),
        "invalid": validated.where(F.col("reason").isNotNull()).select("line_id", "log_file", "line_no", "reason"),
        "funnel": fb_ops.feedback_funnel(validated, max_corrections),
    }


# ---------------------------------------------------------------- cooldown

COOLDOWN_OUT = "check_id long, deployment string, wants_trigger boolean, action string"


def stream_cooldown(stream: DataFrame, hours: float = 6.0, threshold: float = 0.25) -> DataFrame:
    """Cooldown per deployment on a stream of drift checks, state = last accepted trigger.

    Checks of one deployment are expected in time order across micro-batches; within
    a batch they are sorted by (checked_at, check_id).
    """
    limit = pd.Timedelta(hours=float(hours))

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = pd.Timestamp(state.get[0], unit="us", tz="UTC") if state.exists else None
        pdf = pd.concat(list(batches)).sort_values(["checked_at", "check_id"])
        actions, wants_all = [], []
        for t, detected, score in zip(pdf["checked_at"], pdf["drift_detected"], pdf["drift_score"]):
            t = pd.Timestamp(t)
            t = t.tz_localize("UTC") if t.tzinfo is None else t
            wants = bool(detected is True or (score is not None and not pd.isna(score) and score > threshold))
            wants_all.append(wants)
            if not wants:
                actions.append("continue_monitoring")
            elif hours <= 0 or last is None or t >= last + limit:
                actions.append("trigger_retraining")
                last = t
            else:
                actions.append("cooldown_active")
        if last is not None:
            state.update((int(last.value // 1000),))
        yield pd.DataFrame({"check_id": pdf["check_id"].astype("int64").to_numpy(), "deployment": key[0],
                            "wants_trigger": wants_all, "action": actions})

    return stream.groupBy("deployment").applyInPandasWithState(
        step, COOLDOWN_OUT, "last_us long", "append", GroupStateTimeout.NoTimeout)


# ---------------------------------------------------------------- rates and totals

def stream_event_rates(stream: DataFrame, delay: str = "4 hours", length: int = 60, slide: int = 15,
                       reason_length: int = 300) -> DataFrame:
    """Sliding request rates on a stream; with a delay covering late rows, the final
    append output equals the batch ``event_rates``."""
    rows = stream.withWatermark("started_at", delay).dropDuplicatesWithinWatermark(["request_id"])
    counted = rows.select("started_at", F.explode(tel_ops.rate_dimensions()).alias("d")).select("started_at", "d.*")
    reasons = F.col("dimension") == "invalid_reason"
    parts = [counted.where(kept).groupBy(F.window("started_at", f"{seconds} seconds", f"{slide} seconds"), "dimension", "value").count()
             .select(F.col("window.start").alias("window_start"), "dimension", "value", (F.col("count") / float(seconds)).alias("rate"))
             for kept, seconds in ((~reasons, length), (reasons, reason_length))]
    return parts[0].unionByName(parts[1])


def stream_traffic_totals(stream: DataFrame, delay: str = "4 hours") -> DataFrame:
    """Running totals per (endpoint, method, status) for update-mode output."""
    rows = stream.withWatermark("logged_at", delay).dropDuplicatesWithinWatermark(["request_id"])
    return rows.groupBy("endpoint", "method", "status_code").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status_code") >= 500).alias("errors"),
        *[F.count_if(F.col("predicted_sentiment") == c).alias(f"predicted_{c}") for c in ("negative", "neutral",
                                                                                           "positive")],
        F.avg("text_length").alias("mean_text_length"))
