"""Alert rules on small made-up series."""

import datetime as dt

from revlens.operators import alerts as A

T0 = dt.datetime(2026, 9, 1)


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def _alerts(spark, rule, points, carry=A.SCRAPE_CARRY):
    rows = [(rule, "a", _at(t), on, carry) for t, on in points]
    found = A.sustained_alerts(spark.createDataFrame(rows, "rule string, series string, ts timestamp, cond boolean, carry int"))
    return [((r.pending_at - T0).seconds, r.firing_at and (r.firing_at - T0).seconds, (r.resolved_at - T0).seconds)
            for r in found.orderBy("pending_at").collect()]


def test_one_missed_scrape_ends_nothing(spark):
    points = [(0, True), (15, True), (45, True), (60, True), (75, True), (90, False)]
    assert _alerts(spark, "SentimentApiDown", points) == [(0, 60, 90)]


def test_false_sample_and_long_gap_end_a_run(spark):
    points = [(0, True), (15, False), (30, True), (300, True)]
    assert _alerts(spark, "SentimentApiDown", points) == [(0, None, 15), (30, None, 90), (300, None, 360)]


def test_drift_flag_fires_after_its_hold(spark):
    checks = spark.createDataFrame([(1, "eu", _at(0), 0.1, False), (2, "eu", _at(3600), 0.1, True),
                                    (3, "eu", _at(5400), None, None), (4, "eu", _at(7200), 0.1, False)],
                                   "check_id long, deployment string, checked_at timestamp, drift_score double, drift_detected boolean")
    timings = spark.createDataFrame([(1, "r1", "fit", _at(600), 400.0, 10), (2, "r2", "fit", _at(1200), 20.0, 10)],
                                    "timing_id long, run_id string, stage string, recorded_at timestamp, seconds double, row_count long")
    found = {r.rule: r for r in A.sustained_alerts(A.check_conditions(checks, timings)).collect()}
    drift, slow = found["SentimentDriftDetected"], found["SentimentPipelineDurationHigh"]
    assert (drift.pending_at, drift.firing_at, drift.resolved_at) == (_at(3600), _at(3660), _at(7200))
    assert (slow.firing_at, slow.resolved_at) == (_at(660), _at(1200))


def test_requests_in_flight_add_up_over_endpoints(spark):
    # eleven requests on each of two endpoints: neither has more than 20 in flight, both together have
    rows = [(i, _at(0), _at(200), "/a" if i % 2 else "/b", "POST", 200, 200.0, 0.1, 10, "positive", None, "v1") for i in range(22)]
    requests = spark.createDataFrame(rows, "request_id long, started_at timestamp, logged_at timestamp, endpoint string, "
                                     "method string, status_code int, duration_s double, inference_s double, text_length int, "
                                     "predicted_sentiment string, invalid_reason string, model_version string")
    found = A.sustained_alerts(A.request_conditions(requests)).where("rule = 'SentimentApiActiveRequestsHigh'").collect()
    assert [(r.pending_at, r.firing_at) for r in found] == [(_at(15), _at(135))]
