"""Service telemetry over the request log and scraped metric samples.

Sliding windows are computed from panes: rows are first counted per slide-sized pane
(one partial aggregate over the rows), then each pane is credited to the
length/slide windows that contain it. A five-minute window sliding by 15 s would
otherwise copy every row 20 times. Windows are [start, end) and aligned to the epoch;
only windows holding at least one row appear. Request rows logged twice (same
request_id) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.labels import LABELS
from revlens.functions.rows import long_rows
from revlens.operators.ranking import running_totals

# Upper bounds (seconds) of the latency histogram buckets; a final +Inf bucket follows.
LATENCY_BUCKETS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0)
SKIPPED_FSTYPES = ("tmpfs", "overlay", "squashfs")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (copies are identical in every column)."""
    return requests.dropDuplicates(["request_id"])


def _epoch_seconds(ts: Column) -> Column:
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def pane_start(ts: Column, slide: int) -> Column:
    return (F.floor(_epoch_seconds(ts) / slide) * slide).cast("long")


def sliding_from_panes(panes: DataFrame, keys: list[str], sums: list[str], length: int, slide: int,
                       pane_col: str = "pane") -> DataFrame:
    """Sums per (window_start, keys) from per-pane sums; each pane feeds length/slide windows."""
    if length % slide:
        raise ValueError("window length must be a multiple of the slide")
    k = length // slide
    starts = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.col(pane_col) - i * slide)
    exploded = panes.select(*keys, *sums, F.explode(starts).alias("__ws"))
    agg = exploded.groupBy("__ws", *keys).agg(*[F.sum(c).alias(c) for c in sums])
    return agg.withColumn("window_start", F.timestamp_seconds("__ws")).drop("__ws")


def rate_dimensions() -> Column:
    """The (dimension, value) pairs that a request counts for; reasons belong to 422 responses only."""
    def pair(dimension: str, value: Column) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), value.alias("value"))

    invalid = (F.col("status_code") == 422) & F.col("invalid_reason").isNotNull()
    pairs = F.array(pair("all", F.lit("")), pair("status", F.col("status_code").cast("string")), pair("endpoint", F.col("endpoint")),
                    F.when(F.col("predicted_sentiment").isNotNull(), pair("predicted", F.col("predicted_sentiment"))),
                    F.when(invalid, pair("invalid_reason", F.col("invalid_reason"))))
    return F.filter(pairs, lambda d: d.isNotNull())


def event_rates(requests: DataFrame, length: int = 60, slide: int = 15, reason_length: int = 300) -> DataFrame:
    """Requests per second per window: overall, by status, by endpoint and by predicted
    label over ``length`` seconds, by reason of invalid input over ``reason_length``."""
    exploded = distinct_requests(requests).select(pane_start(F.col("started_at"), slide).alias("pane"),
                                                  F.explode(rate_dimensions()).alias("d")).select("pane", "d.*")
    panes = exploded.groupBy("pane", "dimension", "value").agg(F.count(F.lit(1)).alias("n"))
    reasons = F.col("dimension") == "invalid_reason"
    parts = [sliding_from_panes(panes.where(rows), ["dimension", "value"], ["n"], seconds, slide).select(
        "window_start", "dimension", "value", (F.col("n") / float(seconds)).alias("rate"))
        for rows, seconds in ((~reasons, length), (reasons, reason_length))]
    return parts[0].unionByName(parts[1])


def invalid_input_rates(requests: DataFrame, length: int = 300, slide: int = 15) -> DataFrame:
    """Invalid-input (422) rate per reason over five-minute windows."""
    rows = distinct_requests(requests).where(F.col("status_code") == 422)
    panes = rows.groupBy(pane_start(F.col("started_at"), slide).alias("pane"),
                         F.col("invalid_reason").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    win = sliding_from_panes(panes, ["value"], ["n"], length, slide)
    return win.select("window_start", F.lit("invalid_reason").alias("dimension"), "value",
                      (F.col("n") / float(length)).alias("rate"))


def error_ratios(requests: DataFrame, length: int = 300, slide: int = 15) -> DataFrame:
    """5xx share and non-2xx share per window; the total rate is floored at 0.001/s."""
    rows = distinct_requests(requests)
    panes = rows.groupBy(pane_start(F.col("started_at"), slide).alias("pane")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code").between(500, 599)).alias("server_errors"),
        F.count_if(~F.col("status_code").between(200, 299)).alias("non_success"))
    win = sliding_from_panes(panes, [], ["requests", "server_errors", "non_success"], length, slide)
    floor_rate = F.greatest(F.col("requests") / float(length), F.lit(0.001))
    return win.select("window_start", F.col("requests").cast("long"),
                      ((F.col("server_errors") / float(length)) / floor_rate).alias("ratio_5xx"),
                      ((F.col("non_success") / float(length)) / floor_rate).alias("ratio_non_2xx"))


def _bucket_counts(value: Column) -> list[Column]:
    """One 0/1 column per histogram bucket (value <= bound), the last one +Inf."""
    cols = [F.when(value <= b, 1).otherwise(0).alias(f"b{i}") for i, b in enumerate(LATENCY_BUCKETS)]
    cols.append(F.lit(1).alias(f"b{len(LATENCY_BUCKETS)}"))
    return cols


def histogram_quantile(q: float, cum_cols: list[str]) -> Column:
    """Prometheus-style quantile from cumulative bucket counts (last column is +Inf).

    rank = q * n; the first bucket whose cumulative count reaches the rank is
    interpolated linearly from its lower bound (0 for the first); the +Inf bucket
    reports the largest finite bound.

    The search is one CASE WHEN chain over the bucket columns, so it stays inside
    generated code instead of building and scanning an array per row.
    """
    cums = [F.col(c).cast("double") for c in cum_cols]
    n = cums[-1]
    rank = F.lit(q) * n
    expr = F.when(n <= 0, F.lit(None).cast("double"))
    for i, hi in enumerate(LATENCY_BUCKETS):
        lo = 0.0 if i == 0 else LATENCY_BUCKETS[i - 1]
        prev = F.lit(0.0) if i == 0 else cums[i - 1]
        in_bucket = cums[i] - prev
        frac = F.when(in_bucket > 0, (rank - prev) / in_bucket).otherwise(F.lit(0.0))
        expr = expr.when(cums[i] >= rank, F.lit(lo) + F.lit(hi - lo) * frac)
    return expr.otherwise(F.lit(LATENCY_BUCKETS[-1]))


def latency_quantiles(requests: DataFrame, length: int = 300, slide: int = 15) -> DataFrame:
    """p50 and p95 of inference time, and p95 of request duration per endpoint and method."""
    rows = distinct_requests(requests)
    nb = len(LATENCY_BUCKETS) + 1
    bucket_names = [f"b{i}" for i in range(nb)]
    inf = rows.where(F.col("inference_s").isNotNull()).select(
        pane_start(F.col("started_at"), slide).alias("pane"), F.lit("inference").alias("series"),
        F.lit(None).cast("string").alias("endpoint"), F.lit(None).cast("string").alias("method"),
        *_bucket_counts(F.col("inference_s")))
    dur = rows.select(pane_start(F.col("started_at"), slide).alias("pane"), F.lit("duration").alias("series"),
                      "endpoint", "method", *_bucket_counts(F.col("duration_s")))
    keys = ["series", "endpoint", "method"]
    panes = inf.unionByName(dur).groupBy("pane", *keys).agg(*[F.sum(b).alias(b) for b in bucket_names])
    win = sliding_from_panes(panes, keys, bucket_names, length, slide)
    inf_q = win.where(F.col("series") == "inference").select(
        "window_start", *keys, F.explode(long_rows(["quantile", "value"], [
            (0.5, histogram_quantile(0.5, bucket_names)), (0.95, histogram_quantile(0.95, bucket_names))])).alias("q"))
    dur_q = win.where(F.col("series") == "duration").select(
        "window_start", *keys, F.explode(long_rows(["quantile", "value"], [
            (0.95, histogram_quantile(0.95, bucket_names))])).alias("q"))
    return inf_q.unionByName(dur_q).select("window_start", *keys, F.col("q.quantile").cast("double").alias("quantile"),
                                           F.col("q.value").alias("value"))


def latency_anomaly(quantiles: DataFrame, factor: float = 1.8, floor: float = 0.2,
                    trailing_seconds: int = 3600) -> DataFrame:
    """Inference p95 against its trailing mean over (t - trailing_seconds, t].

    The p95 series has one row per 15 s window start, so its size follows the time
    span, not the request volume.
    """
    p95 = quantiles.where((F.col("series") == "inference") & (F.col("quantile") == 0.95)).select(
        "window_start", F.col("value").alias("p95"))
    secs = F.unix_seconds("window_start")
    w = Window.partitionBy(F.lit(0)).orderBy(secs).rangeBetween(-(trailing_seconds - 1), 0)
    out = p95.withColumn("trailing_mean", F.avg("p95").over(w))
    return out.select("window_start", "p95", "trailing_mean",
                      ((F.col("p95") > F.lit(factor) * F.col("trailing_mean")) & (F.col("p95") > floor)).alias("anomaly"))


def request_end(ts: Column, seconds: Column) -> Column:
    """ts + seconds, to the microsecond."""
    return F.timestamp_micros(F.unix_micros(ts) + F.round(seconds * 1_000_000).cast("long"))


def active_requests(requests: DataFrame) -> DataFrame:
    """Requests in flight per endpoint and method at every time the count changes."""
    rows = distinct_requests(requests)
    events = rows.select("endpoint", "method", F.explode(F.array(
        F.struct(F.col("started_at").alias("ts"), F.lit(1).alias("d")),
        F.struct(request_end(F.col("started_at"), F.col("duration_s")).alias("ts"), F.lit(-1).alias("d")))).alias("e"))
    per_ts = events.groupBy("endpoint", "method", F.col("e.ts").alias("ts")).agg(F.sum("e.d").alias("d"))
    per_ts = per_ts.withColumn("__minute", F.date_trunc("minute", "ts"))
    cum = running_totals(per_ts, "__minute", [F.col("ts")], ["d"], group_cols=["endpoint", "method"])
    return cum.select("endpoint", "method", "ts", F.col("cum_d").cast("long").alias("in_flight"))


def traffic_totals(requests: DataFrame) -> DataFrame:
    """Totals per (endpoint, method, status): requests, errors, predictions by label, mean text length."""
    rows = distinct_requests(requests)
    return rows.groupBy("endpoint", "method", "status_code").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status_code") >= 500).alias("errors"),
        *[F.count_if(F.col("predicted_sentiment") == c).alias(f"predicted_{c}") for c in LABELS],
        F.avg("text_length").alias("mean_text_length"))


def service_health(requests: DataFrame, lateness_seconds: int = 600, length: int = 60) -> DataFrame:
    """Per-minute health of the request log as read in logged_at order.

    A row is late, and excluded, when its started_at is more than ``lateness_seconds``
    before the largest started_at of the rows read before it. The running maximum is
    taken per logged day plus the maximum of all earlier days, so no single task
    holds the whole log.
    """
    keyed = requests.withColumn("__sec", F.unix_micros("started_at")).withColumn("__day", F.to_date("logged_at"))
    # largest started_at of all earlier days (a table of one row per day), then of earlier rows that day
    per_day = keyed.groupBy("__day").agg(F.max("__sec").alias("__dmax"))
    w_days = Window.partitionBy(F.lit(0)).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    before = per_day.select(F.col("__day").alias("__d2"), F.max("__dmax").over(w_days).alias("__before"))
    w_prev = Window.partitionBy("__day").orderBy("logged_at", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = keyed.join(before, F.col("__day") == F.col("__d2")).withColumn(
        "__prev", F.greatest(F.col("__before"), F.max("__sec").over(w_prev)))
    on_time = with_prev.where(F.col("__prev").isNull()
                              | (F.col("__sec") >= F.col("__prev") - F.lit(lateness_seconds * 1_000_000)))
    rows = on_time.drop("__before", "__d2", "__prev", "__sec", "__day").dropDuplicates(["request_id"])
    per = rows.groupBy(pane_start(F.col("started_at"), length).alias("pane")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status_code").between(500, 599)).alias("errors"),
        F.count_if(F.col("status_code") == 422).alias("invalid"),
        F.count_if(F.col("model_version") == "fallback").alias("fallback"))
    return per.select(F.timestamp_seconds("pane").alias("window_start"), "requests", "errors", "invalid", "fallback",
                      (F.col("errors") / F.col("requests")).alias("error_share"),
                      (F.col("invalid") / F.col("requests")).alias("invalid_share"),
                      (F.col("fallback") / F.col("requests")).alias("fallback_share"))


# ---------------------------------------------------------------- metric samples

def clean_samples(samples: DataFrame) -> DataFrame:
    """Distinct samples without NaN values; labels as a sorted entry array so they can be grouped."""
    s = samples.where(~F.isnan("value")).select(
        "ts", "metric", F.array_sort(F.map_entries("labels")).alias("__labels"), "value")
    s = s.dropDuplicates(["ts", "metric", "__labels", "value"])
    return s.withColumn("labels", F.map_from_entries("__labels"))


def _label(name: str) -> Column:
    return F.element_at(F.col("labels"), F.lit(name))


def nearest_grid(ts: Column, step: int = 15) -> Column:
    """The nearest multiple of ``step`` seconds, halfway the later: a scrape's jittered samples share it."""
    return F.timestamp_seconds((F.floor((F.unix_micros(ts) + step * 500_000) / (step * 1_000_000)) * step).cast("long"))


def cpu_utilization(samples: DataFrame, length: int, step: int) -> DataFrame:
    """(instance, ts, pct) for each window of ``length`` seconds from ``ts`` on.

    A cpu's idle rate is the rise of its idle counter between the samples inside the
    window, over the time from the first to the last of them. A lower value means that
    the counter began anew. Cpus with one sample in a window don't count there.
    """
    idle = samples.where((F.col("metric") == "node_cpu_seconds_total") & (_label("mode") == "idle")).select(
        _label("instance").alias("instance"), _label("cpu").alias("cpu"), "ts", "value")
    before = F.lag("value").over(Window.partitionBy("instance", "cpu").orderBy("ts", "value"))
    rise = F.when(before.isNull(), 0.0).when(F.col("value") >= before, F.col("value") - before).otherwise(F.col("value"))
    panes = idle.withColumn("rise", rise).groupBy("instance", "cpu", pane_start(F.col("ts"), step).alias("pane")).agg(
        F.sum("rise").alias("rise"), F.min(F.struct("ts", "value", "rise")).alias("first"), F.max("ts").alias("last"))
    starts = F.transform(F.sequence(F.lit(0), F.lit(length // step - 1)), lambda i: F.col("pane") - i * step)
    windows = panes.select("*", F.explode(starts).alias("start")).groupBy("instance", "cpu", "start").agg(
        F.sum("rise").alias("rise"), F.min("first").alias("first"), F.max("last").alias("last"))
    # The first sample's rise began before the window.
    elapsed = _epoch_seconds(F.col("last")) - _epoch_seconds(F.col("first.ts"))
    rates = windows.where(F.col("last") > F.col("first.ts")).select(
        "instance", "start", ((F.col("rise") - F.col("first.rise")) / elapsed).alias("rate"))
    return rates.groupBy("instance", "start").agg((100.0 - 100.0 * F.avg("rate")).alias("pct")).select(
        "instance", F.timestamp_seconds("start").alias("ts"), "pct")


def resource_utilization(samples: DataFrame, cpu_window: int = 120, step: int = 15) -> DataFrame:
    """Host CPU, memory and disk utilization percent per instance.

    Memory and disk at each scrape are 100 * (1 - available / total) of the latest samples
    nearest to its grid point; disks of type tmpfs, overlay and squashfs are skipped.
    """
    s = clean_samples(samples)

    def used(resource: str, available: str, total: str, mountpoint: Column, rows: Column) -> DataFrame:
        def latest(metric: str) -> Column:
            return F.max(F.when(F.col("metric") == metric, F.struct("ts", "value")))["value"]

        per = s.where(F.col("metric").isin(available, total) & rows).groupBy(
            _label("instance").alias("instance"), mountpoint.alias("mountpoint"), nearest_grid(F.col("ts"), step).alias("at")).agg(
            latest(available).alias("available"), latest(total).alias("total"))
        return per.where(F.col("available").isNotNull() & (F.col("total") > 0)).select(
            "instance", F.col("at").alias("ts"), F.lit(resource).alias("resource"), "mountpoint",
            (100.0 * (1.0 - F.col("available") / F.col("total"))).alias("pct"))

    none = F.lit(None).cast("string")
    cpu = cpu_utilization(s, cpu_window, step).select("instance", "ts", F.lit("cpu").alias("resource"), none.alias("mountpoint"), "pct")
    memory = used("memory", "node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes", none, F.lit(True))
    disk = used("disk", "node_filesystem_avail_bytes", "node_filesystem_size_bytes", _label("mountpoint"),
                ~F.coalesce(_label("fstype").isin(*SKIPPED_FSTYPES), F.lit(False)))
    return cpu.unionByName(memory).unionByName(disk)


def stage_throughput(timings: DataFrame) -> DataFrame:
    """Latest record per (run, stage) and rows per second, plus one total row per run (stage NULL)."""
    latest = timings.groupBy("run_id", "stage").agg(
        F.max(F.struct("recorded_at", "timing_id", "seconds", "row_count")).alias("r"))
    per = latest.select("run_id", "stage", F.col("r.seconds").alias("seconds"), F.col("r.row_count").alias("row_count"))
    per = per.withColumn("rows_per_second", F.when(F.col("row_count").isNotNull(),
                                                   F.col("row_count") / F.greatest(F.col("seconds"), F.lit(1e-9))))
    totals = per.groupBy("run_id").agg(F.sum("seconds").alias("seconds")).select(
        "run_id", F.lit(None).cast("string").alias("stage"), "seconds", F.lit(None).cast("long").alias("row_count"),
        F.lit(None).cast("double").alias("rows_per_second"))
    return per.unionByName(totals)
