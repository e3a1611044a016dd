"""CSV intake and service telemetry."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import intake as I
from revlens.operators import telemetry as T
from revlens.sources.intake_csv import parse_csv_files, read_intake_csv
from revlens.sources.tables import read_table
from tests.conftest import data_dir

FILES = "file_id long, file_name string, modified_at timestamp, content string"


def _files(spark, contents):
    t0 = dt.datetime(2026, 9, 1)
    return spark.createDataFrame([(i, name, t0 + dt.timedelta(hours=i), c) for i, (name, c) in enumerate(contents)],
                                 FILES)


def test_csv_parsing_by_header(spark):
    contents = [
        ("a.csv", '﻿rating,extra,review_text\r\n4,x,"Quoted, with comma and ""quotes"""\r\n2.9,y,"multi\nline"\r\n'),
        ("b.csv", "review_text,rating\n"),
        ("c.csv", "rating\n5\n"),
    ]
    got = read_intake_csv(_files(spark, contents)).orderBy("file_id", "record_no").collect()
    assert [(r.file_id, r.record_no) for r in got] == [(0, 1), (0, 2), (2, 1)]
    assert got[0].review_text == 'Quoted, with comma and "quotes"' and got[0].rating == "4"
    assert got[1].review_text == "multi\nline" and got[1].review_id is None
    assert got[2].missing_required is True and got[0].missing_required is False


def test_normalize_defaults_only_for_absent_columns(spark):
    contents = [("a.csv", "review_text,rating\nGood enough product here,5\nBad one,1\nMid,abc\n"),
                ("b.csv", "review_id,review_text,sentiment\n ,x, Positive \n")]
    parsed = parse_csv_files(_files(spark, contents))
    got = {(r.file_id, r.record_no): r for r in I.normalize_incoming(parsed).collect()}
    assert got[(0, 1)].review_id == "incoming-000001" and got[(0, 1)].sentiment == "positive"
    assert got[(0, 2)].sentiment == "negative" and got[(0, 3)].rating is None
    assert got[(1, 1)].review_id == "" and got[(1, 1)].sentiment == "positive" and got[(1, 1)].rating is None
    assert got[(0, 1)].source == "incoming_review_batch"


def test_ratings_that_are_no_whole_number_do_not_fail_the_job(spark):
    parsed = parse_csv_files(_files(spark, [("a.csv", "review_text,rating\na,nan\nb,99999999999\nc,-2.9\nd,inf\n")]))
    got = I.normalize_incoming(parsed).orderBy("record_no").collect()
    assert [r.rating for r in got] == [None, None, -2, None]


def test_replayed_old_file_is_not_the_newest_batch(spark):
    old, new = "review_text\nfirst\n", "review_text\nsecond\nthird\n"
    got = I.latest_batch_events(_files(spark, [("old.csv", old), ("new.csv", new), ("old.csv", old)])).collect()
    assert {r.batch_file_name for r in got} == {"new.csv"} and {r.rows for r in got} == {2}


def test_quarantine_first_reason(spark):
    contents = [("ok.csv", "review_text,rating\nFine,2.9\n"),
                ("bad_rating.csv", "review_text,rating\nFine,5.5\nAlso,\n"),
                ("no_text.csv", "rating\n1\n2\n"),
                ("empty_text.csv", "review_text,rating\n  ,9\n"),
                ("bad_label.csv", "review_text,sentiment\nx,Mixed\n"),
                ("header_only.csv", "review_text\n"), ("other_header_only.csv", "rating,source\n")]
    got = {r.file_name: (r.reason, r.bad_rows) for r in I.quarantine_batches(_files(spark, contents)).collect()}
    assert got == {"bad_rating.csv": ("invalid_rating", 2), "no_text.csv": ("missing_review_text_column", 2),
                   "empty_text.csv": ("empty_review_text", 1), "bad_label.csv": ("invalid_sentiment", 1)}


def test_replay_keeps_batch_and_adds_no_rows(spark):
    body = "review_id,review_text,rating\n" + "".join(f"r{i},Text number {i},{1 + i % 5}\n" for i in range(1200))
    contents = [("x.csv", body), ("y.csv", "review_text\nOther\n"), ("x.csv", body), ("x.csv", body + "r-new,New,3\n")]
    files = _files(spark, contents)
    ledger = {(r.file_name, r.rows): r for r in I.batch_ledger(files).collect()}
    replayed = ledger[("x.csv", 1200)]
    assert replayed.batch_id == 0 and replayed.arrivals == 2 and replayed.last_seen_at == dt.datetime(2026, 9, 1, 2)
    assert ledger[("x.csv", 1201)].duplicate_ids == 0
    assert I.intake_result(files).count() == 1200 + 1 + 1201
    chunks = {(r.batch_id, r.chunk): r.rows for r in I.chunk_stats(files).collect()}
    assert chunks[(0, 1)] == 500 and chunks[(0, 3)] == 200
    summary = {r.batch_id: r for r in I.batch_summary(I.chunk_stats(files)).collect()}
    assert summary[0].notify is True and summary[1].notify is False and summary[0].status == "COMPLETED"


def test_histogram_quantile_matches_definition(spark):
    values = [0.001, 0.02, 0.03, 0.2, 0.6, 12.0, 0.004, 0.07]
    df = spark.createDataFrame([(v,) for v in values], "x double").select(*T._bucket_counts(F.col("x")))
    names = [f"b{i}" for i in range(len(T.LATENCY_BUCKETS) + 1)]
    sums = df.groupBy().agg(*[F.sum(n).alias(n) for n in names])
    got = sums.select(T.histogram_quantile(0.5, names).alias("q50"), T.histogram_quantile(0.95, names).alias("q95")).first()
    bounds = list(T.LATENCY_BUCKETS) + [float("inf")]
    cum = [sum(v <= b for v in values) for b in bounds]

    def expected(q):
        rank = q * len(values)
        i = next(k for k, c in enumerate(cum) if c >= rank)
        if i == len(bounds) - 1:
            return T.LATENCY_BUCKETS[-1]
        lo = 0.0 if i == 0 else bounds[i - 1]
        prev = 0 if i == 0 else cum[i - 1]
        return lo + (bounds[i] - lo) * (rank - prev) / (cum[i] - prev)

    assert got.q50 == pytest.approx(expected(0.5)) and got.q95 == pytest.approx(expected(0.95))


def test_sliding_windows_match_brute_force(spark):
    req = read_table(spark, data_dir(), "api_requests")
    got = {r.window_start: r.requests for r in T.error_ratios(req).collect()}
    starts = {}
    for r in req.dropDuplicates(["request_id"]).collect():
        sec = r.started_at.replace(tzinfo=dt.timezone.utc).timestamp()
        pane = int(sec // 15) * 15
        for k in range(20):
            ws = pane - 15 * k
            starts[ws] = starts.get(ws, 0) + 1
    want = {dt.datetime.fromtimestamp(k, dt.timezone.utc).replace(tzinfo=None): v for k, v in starts.items()}
    assert got == want


def test_active_requests_never_negative(spark):
    req = read_table(spark, data_dir(), "api_requests")
    rows = T.active_requests(req).collect()
    assert rows and min(r.in_flight for r in rows) >= 0
    last = {}
    for r in sorted(rows, key=lambda r: (r.endpoint, r.method, r.ts)):
        last[(r.endpoint, r.method)] = r.in_flight
    assert set(last.values()) == {0}


def test_latency_anomaly_trailing_mean(spark):
    t0 = dt.datetime(2026, 9, 1)
    rows = [(t0 + dt.timedelta(seconds=15 * i), "inference", None, None, 0.95, v)
            for i, v in enumerate([0.1] * 10 + [0.5])]
    q = spark.createDataFrame(rows, "window_start timestamp, series string, endpoint string, method string, "
                                    "quantile double, value double")
    got = T.latency_anomaly(q).orderBy("window_start").collect()
    assert got[-1].anomaly is True and got[-1].trailing_mean == pytest.approx(np.mean([0.1] * 10 + [0.5]))
    assert not any(r.anomaly for r in got[:-1])


def test_service_health_drops_late_rows(spark):
    t0 = dt.datetime(2026, 9, 1, 12)
    schema = ("request_id long, started_at timestamp, logged_at timestamp, status_code int, model_version string")
    rows = [(1, t0, t0, 200, None), (2, t0 + dt.timedelta(minutes=30), t0 + dt.timedelta(minutes=30), 500, None),
            (3, t0 + dt.timedelta(minutes=5), t0 + dt.timedelta(minutes=31), 200, None),
            (4, t0 + dt.timedelta(minutes=25), t0 + dt.timedelta(minutes=32), 422, "fallback"),
            (4, t0 + dt.timedelta(minutes=25), t0 + dt.timedelta(minutes=33), 422, "fallback")]
    got = {r.window_start: r for r in T.service_health(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {t0, t0 + dt.timedelta(minutes=30), t0 + dt.timedelta(minutes=25)}
    assert got[t0 + dt.timedelta(minutes=25)].fallback == 1 and got[t0 + dt.timedelta(minutes=25)].requests == 1


SAMPLES = "ts timestamp, metric string, labels map<string,string>, value double"


def test_cpu_utilization_over_gaps_and_resets(spark):
    t0 = dt.datetime(2026, 10, 31, 23, 0)

    def samples(cpu, values):
        labels = {"instance": "n1", "cpu": cpu, "mode": "idle"}
        return [(t0 + dt.timedelta(seconds=s), "node_cpu_seconds_total", labels, v) for s, v in values.items()]

    # cpu 0 starts anew after 15 s; cpu 1 misses two scrapes; cpu 2 has one sample, so it never counts
    rows = samples("0", {0: 100.0, 15: 112.0, 30: 3.0, 45: 15.0}) + samples("1", {0: 50.0, 45: 59.0}) + samples("2", {15: 1.0})
    df = spark.createDataFrame(rows + rows[:2] + [(t0, "node_cpu_seconds_total", rows[0][2], float("nan"))], SAMPLES)
    got = {(r.ts - t0).total_seconds(): r.pct for r in T.resource_utilization(df).where("resource = 'cpu'").collect()}
    whole = 100 - 100 * ((12 + 3 + 12) / 45 + 9 / 45) / 2
    want = {-15.0 * k: whole for k in range(5)}  # windows that hold all samples
    want |= {-75.0: 100 - 100 * (12 + 3) / 30, -90.0: 100 - 100 * 12 / 15, 15.0: 100 - 100 * (3 + 12) / 30, 30.0: 100 - 100 * 12 / 15}
    assert got == pytest.approx(want)


def test_latest_memory_and_disk_sample_of_a_scrape_counts(spark):
    t0 = dt.datetime(2026, 10, 31, 23, 0)

    def at(seconds, metric, value, **labels):
        return t0 + dt.timedelta(seconds=seconds), metric, {"instance": "n1", **labels}, value

    disk = {"mountpoint": "/", "fstype": "ext4"}
    rows = [at(-1, "node_memory_MemTotal_bytes", 100.0), at(-2, "node_memory_MemAvailable_bytes", 90.0), at(3, "node_memory_MemAvailable_bytes", 40.0),
            at(7.5, "node_memory_MemAvailable_bytes", 10.0), at(20, "node_memory_MemTotal_bytes", 100.0), at(60, "node_memory_MemTotal_bytes", 100.0),
            at(0, "node_filesystem_size_bytes", 10.0, **disk), at(1, "node_filesystem_avail_bytes", 4.0, **disk),
            at(0, "node_filesystem_size_bytes", 10.0, mountpoint="/t", fstype="tmpfs"), at(0, "node_filesystem_avail_bytes", 4.0, mountpoint="/t", fstype="tmpfs")]
    got = {(r.resource, r.mountpoint, (r.ts - t0).total_seconds()): r.pct for r in T.resource_utilization(spark.createDataFrame(rows, SAMPLES)).collect()}
    assert got == pytest.approx({("memory", None, 0.0): 60.0, ("memory", None, 15.0): 90.0, ("disk", "/", 0.0): 60.0})


def test_invalid_input_rates_over_five_minutes(spark):
    t0 = dt.datetime(2026, 9, 1, 12)
    schema = "request_id long, started_at timestamp, status_code int, endpoint string, predicted_sentiment string, invalid_reason string"
    rows = [(1, t0, 422, "/predict", None, "empty"), (1, t0, 422, "/predict", None, "empty"), (2, t0 + dt.timedelta(seconds=290), 422, "/predict", None, "empty"),
            (3, t0, 422, "/predict", None, None), (4, t0, 200, "/predict", "positive", "empty")]
    got = {r.window_start: r.rate for r in T.event_rates(spark.createDataFrame(rows, schema)).where("dimension = 'invalid_reason'").collect()}
    assert len(got) == 20 + 19 and got[t0] == pytest.approx(2 / 300) and got[t0 - dt.timedelta(seconds=15)] == pytest.approx(1 / 300)
