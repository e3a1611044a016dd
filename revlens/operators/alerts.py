"""Sustained alert rules over service series.

Each rule has a condition evaluated every 15 s on one or more series, a hold
period and a severity. A rule is pending from the first true evaluation, firing once
the condition has held for the whole hold period, and resolved when it stops. A sample
counts until the next one of its series, for a bounded time: a minute for scraped
series, so that a missed scrape ends nothing, and a day for the values of reports.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators import telemetry as tel

STEP = 15
# Seconds that a value counts when no newer one follows.
SCRAPE_CARRY = 60
REPORT_CARRY = 86400


@dataclass(frozen=True)
class AlertRule:
    name: str
    severity: str
    hold_seconds: int
    description: str


# The alert rules: name, severity, hold period (s) and condition.
RULES = (
    AlertRule("SentimentApiDown", "critical", 60, "up{job=api} == 0"),
    AlertRule("SentimentApiHighErrorRate", "warning", 120, "5xx ratio over 5m > 0.05"),
    AlertRule("SentimentApiHighInvalidReviewRate", "warning", 120, "invalid reviews per second over 5m > 0.2"),
    AlertRule("SentimentApiActiveRequestsHigh", "warning", 120, "requests in flight > 20"),
    AlertRule("SentimentModelNotLoaded", "warning", 60, "model_loaded == 0"),
    AlertRule("SentimentModelFallbackMode", "warning", 60, "model_fallback_mode == 1"),
    AlertRule("SentimentModelAcceptanceFailed", "critical", 60, "model_accepted == 0"),
    AlertRule("SentimentDriftDetected", "warning", 60, "drift flag set or drift score > 0.25"),
    AlertRule("SentimentPipelineDurationHigh", "warning", 60, "training run duration > 300 s"),
    AlertRule("SentimentRejectedRowsHigh", "warning", 60, "rejected row ratio > 0.05"),
    AlertRule("SentimentBatchQuarantined", "warning", 60, "an intake batch was quarantined"),
    AlertRule("SentimentBatchChunkFailures", "warning", 60, "failed intake chunks > 0"),
    AlertRule("SentimentApiLatencyHigh", "warning", 120, "inference p95 over 5m > 0.2 s"),
    AlertRule("SentimentApiLatencyAnomaly", "warning", 180, "p95 > 1.8 x trailing 1h mean and > 0.2 s"),
    AlertRule("SentimentApiProcessMemoryHigh", "warning", 300, "process resident memory > 512 MiB"),
    AlertRule("SentimentApiProcessCpuHigh", "warning", 300, "process cpu percent > 85"),
    AlertRule("NodeExporterDown", "critical", 60, "up{job=node} == 0"),
    AlertRule("HostCpuUsageHigh", "warning", 300, "host cpu percent over 2m > 85"),
    AlertRule("HostMemoryUsageHigh", "warning", 300, "host memory percent > 85"),
    AlertRule("HostDiskUsageHigh", "warning", 300, "host disk percent > 85"),
    AlertRule("AlertManagerDown", "critical", 60, "up{job=alertmanager} == 0"),
)


def _grid(ts: Column) -> Column:
    return tel.nearest_grid(ts, STEP)


def _cond(df: DataFrame, rule: str, ts: Column, series: Column, cond: Column,
          carry: int = SCRAPE_CARRY) -> DataFrame:
    return df.select(F.lit(rule).alias("rule"), series.cast("string").alias("series"), ts.alias("ts"),
                     cond.alias("cond"), F.lit(carry).alias("carry"))


def _any_of(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def metric_conditions(samples: DataFrame) -> DataFrame:
    """Conditions of the rules read straight from scraped samples."""
    s = tel.clean_samples(samples)
    inst = F.element_at(F.col("labels"), F.lit("instance"))
    job = F.element_at(F.col("labels"), F.lit("job"))
    g = _grid(F.col("ts"))
    parts = []
    for rule, job_name in (("SentimentApiDown", "api"), ("NodeExporterDown", "node"),
                           ("AlertManagerDown", "alertmanager")):
        up = s.where((F.col("metric") == "up") & (job == job_name))
        parts.append(_cond(up, rule, g, inst, F.col("value") == 0))
    simple = (("SentimentModelNotLoaded", "model_loaded", F.col("value") == 0),
              ("SentimentModelFallbackMode", "model_fallback_mode", F.col("value") == 1),
              ("SentimentModelAcceptanceFailed", "model_accepted", F.col("value") == 0),
              ("SentimentDriftDetected", "data_drift_score", F.col("value") > 0.25),
              ("SentimentApiProcessMemoryHigh", "process_resident_memory_bytes", F.col("value") > 536870912),
              ("SentimentApiProcessCpuHigh", "process_cpu_percent", F.col("value") > 85))
    for rule, metric, cond in simple:
        parts.append(_cond(s.where(F.col("metric") == metric), rule, g, inst, cond))
    res = tel.resource_utilization(samples)
    for rule, resource in (("HostCpuUsageHigh", "cpu"), ("HostMemoryUsageHigh", "memory"),
                           ("HostDiskUsageHigh", "disk")):
        r = res.where(F.col("resource") == resource)
        ts = F.col("ts") + F.expr("INTERVAL 120 SECONDS") if resource == "cpu" else F.col("ts")
        parts.append(_cond(r, rule, ts, F.concat_ws(" ", "instance", "mountpoint"), F.col("pct") > 85))
    return _any_of(parts)


def request_conditions(requests: DataFrame) -> DataFrame:
    """Conditions from the request log; a window's evaluation time is its end."""
    end5 = F.col("window_start") + F.expr("INTERVAL 300 SECONDS")
    err = tel.error_ratios(requests)
    parts = [_cond(err, "SentimentApiHighErrorRate", end5, F.lit("api"), F.col("ratio_5xx") > 0.05)]
    inv = tel.invalid_input_rates(requests).groupBy("window_start").agg(F.sum("rate").alias("rate"))
    parts.append(_cond(inv, "SentimentApiHighInvalidReviewRate", end5, F.lit("api"), F.col("rate") > 0.2))
    # one running count over all endpoints; it stays as it is until it changes
    flight = tel.active_requests(requests.withColumns({"endpoint": F.lit("all"), "method": F.lit("all")}))
    last = flight.groupBy(tel.pane_start(F.col("ts"), STEP).alias("pane")).agg(F.max_by("in_flight", "ts").alias("m"))
    parts.append(_cond(last, "SentimentApiActiveRequestsHigh", F.timestamp_seconds(F.col("pane") + STEP),
                       F.lit("api"), F.col("m") > 20, REPORT_CARRY))
    q = tel.latency_quantiles(requests)
    p95 = q.where((F.col("series") == "inference") & (F.col("quantile") == 0.95))
    parts.append(_cond(p95, "SentimentApiLatencyHigh", end5, F.lit("api"), F.col("value") > 0.2))
    anomaly = tel.latency_anomaly(q)
    parts.append(_cond(anomaly, "SentimentApiLatencyAnomaly", end5, F.lit("api"), F.col("anomaly")))
    return _any_of(parts)


def check_conditions(drift_checks: DataFrame, stage_timings: DataFrame) -> DataFrame:
    """Drift checks and training-run durations as conditions at their report times."""
    reported = drift_checks.where("drift_detected is not null or drift_score is not null")
    drift = _cond(reported, "SentimentDriftDetected", _grid(F.col("checked_at")), F.col("deployment"),
                  F.coalesce(F.col("drift_detected"), F.lit(False))
                  | F.coalesce(F.col("drift_score") > 0.25, F.lit(False)), REPORT_CARRY)
    runs = tel.stage_throughput(stage_timings).where(F.col("stage").isNull()).join(
        stage_timings.groupBy("run_id").agg(F.max("recorded_at").alias("at")), "run_id")
    dur = _cond(runs, "SentimentPipelineDurationHigh", _grid(F.col("at")), F.lit("training"),
                F.col("seconds") > 300, REPORT_CARRY)
    return drift.unionByName(dur)


def report_conditions(gauges: DataFrame) -> DataFrame:
    """Conditions of the cleaning and intake reports, whose gauges are scraped."""
    return _any_of([_cond(gauges.where(F.col("metric") == metric), rule, _grid(F.col("ts")), F.col("instance"), cond)
                    for rule, metric, cond in (
                        ("SentimentRejectedRowsHigh", "data_rejected_ratio", F.col("value") > 0.05),
                        ("SentimentBatchQuarantined", "batch_pipeline_quarantined", F.col("value") == 1),
                        ("SentimentBatchChunkFailures", "batch_pipeline_failed_chunks", F.col("value") > 0))])


def sustained_alerts(conditions: DataFrame, rules=RULES) -> DataFrame:
    """One row per time that a condition held without a break: pending_at, firing_at (NULL if
    it did not last for the hold period), resolved_at (the next sample against it, or when
    the last one no longer counts) and the number of samples for it."""
    spark = conditions.sparkSession
    rule_table = spark.createDataFrame([(r.name, r.severity, r.hold_seconds) for r in rules],
                                       "rule string, severity string, hold_seconds int")
    at = (F.floor(F.unix_seconds("ts") / STEP) * STEP).cast("long")
    points = conditions.groupBy("rule", "series", at.alias("t")).agg(
        F.coalesce(F.max("cond"), F.lit(False)).alias("on"), F.max("carry").alias("carry"))
    w = Window.partitionBy("rule", "series").orderBy("t")
    points = points.withColumn("until", F.least(F.lead("t").over(w), F.col("t") + F.col("carry")))
    goes_on = F.coalesce(F.lag("on").over(w) & (F.lag("until").over(w) >= F.col("t")), F.lit(False))
    points = points.withColumn("starts", (F.col("on") & ~goes_on).cast("int"))
    runs = points.withColumn("run", F.sum("starts").over(w)).where("on").groupBy("rule", "series", "run").agg(
        F.min("t").alias("t0"), F.max("until").alias("t1"), F.count(F.lit(1)).alias("evaluations"))
    # the rule table has one row per rule
    runs = runs.join(F.broadcast(rule_table), "rule")
    fires = F.col("t1") - STEP - F.col("t0") >= F.col("hold_seconds")
    return runs.select(
        "rule", "severity", "series", F.timestamp_seconds("t0").alias("pending_at"),
        F.when(fires, F.timestamp_seconds(F.col("t0") + F.col("hold_seconds"))).alias("firing_at"),
        F.timestamp_seconds("t1").alias("resolved_at"), F.col("evaluations").cast("long"))


def evaluate_alerts(requests: DataFrame, samples: DataFrame, drift_checks: DataFrame,
                    stage_timings: DataFrame, report_gauges: DataFrame) -> DataFrame:
    """All rules over the series that these tables carry."""
    return sustained_alerts(_any_of([metric_conditions(samples), request_conditions(requests),
                                     check_conditions(drift_checks, stage_timings), report_conditions(report_gauges)]))
