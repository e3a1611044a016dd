"""Feedback log handling, drift and the retraining decision."""

import collections
import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from revlens.operators import drift as D
from revlens.operators import feedback as FB
from revlens.sources.tables import read_table
from tests.conftest import data_dir

LINES = "line_id long, log_file string, line_no long, line string"


def _log(spark, lines):
    # made-up feedback lines for the test
    return spark.createDataFrame([(i, "f.jsonl", i + 1, l) for i, l in enumerate(lines)], LINES)


def test_scan_tags_bad_lines(spark):
    lines = ["", "   ", '{"review_text": "half a reco', "[1]", "null", "42", '"thanks"', "{}",
             '{"review_text": "fine", "predicted_sentiment": "positive"} trailing',
             ' {"review_text": "ok", "actual_sentiment": null}\r']
    got = {r.line_no: r for r in FB.read_feedback_log(_log(spark, lines)).collect()}
    assert 1 not in got and 2 not in got
    assert [got[i].tag for i in range(3, 11)] == ["invalid_json", "not_object", "not_object", "not_object",
                                                   "not_object", None, "invalid_json", None]
    assert got[10].review_text == "ok" and got[10].actual_sentiment is None


def test_scan_takes_only_whole_lines_as_json(spark):
    # made-up lines: text after the first value, or brackets that would close a wrapper
    bad = ['{"review_text":"x"} {"b":1}', '{"review_text":"x"}}', "42 abc", "[1] [2]", "1] [2", "1} {", "1, 2", '{"a":1}, {"b":2}', "{"]
    fine = ["42", "null", "[1, 2]", '"a ] } b"', "[]"]
    objects = ['{"review_text":"x] }"}', "{}"]
    lines = spark.createDataFrame([(i, "a.jsonl", i, x) for i, x in enumerate(bad + fine + objects)],
                                  "line_id long, log_file string, line_no long, line string")
    got = [r.tag for r in FB.read_feedback_log(lines).orderBy("line_id").collect()]
    assert got == ["invalid_json"] * len(bad) + ["not_object"] * len(fine) + [None] * len(objects)


def test_validate_reasons_and_defaults(spark):
    text = "This blender stopped working after a week."
    lines = [
        f'{{"review_text": "{text}", "predicted_sentiment": "positive", "actual_sentiment": " Negative ", '
        f'"submitted_at": "2026-09-02T21:33:42+05:30"}}',
        f'{{"review_text": "{text}", "predicted_sentiment": "neutral", "actual_sentiment": "neutral"}}',
        f'{{"review_text": "short", "predicted_sentiment": "neutral", "actual_sentiment": "positive"}}',
        f'{{"review_text": "{text}", "predicted_sentiment": "great", "actual_sentiment": "positive"}}',
        f'{{"review_text": "{text}", "predicted_sentiment": "neutral", "actual_sentiment": "positive", '
        f'"submitted_at": "", "created_at": "2026-09-04 19:20:01"}}',
        f'{{"review_text": "{text}", "predicted_sentiment": "neutral", "actual_sentiment": "positive", '
        f'"submitted_at": "now", "created_at": "2026-09-04 19:20:01"}}',
    ]
    got = {r.line_no: r for r in FB.validate_feedback(FB.read_feedback_log(_log(spark, lines))).collect()}
    assert got[1].reason is None and got[1].feedback_id == "feedback-1" and got[1].actual_sentiment == "negative"
    assert got[1].submitted_at == dt.datetime(2026, 9, 2, 16, 3, 42) and got[1].source == "feedback"
    assert [got[i].reason for i in (2, 3, 4)] == ["not_a_correction", "below_min_text_length",
                                                  "invalid_predicted_sentiment"]
    assert got[5].submitted_at == dt.datetime(2026, 9, 4, 19, 20, 1)
    assert got[6].submitted_at == dt.datetime(1970, 1, 1)


def test_accuracy_counts_undated_corrections(spark):
    lines = ['{"predicted_sentiment": "positive", "actual_sentiment": "positive", "submitted_at": "2026-09-01T00:00:00Z"}',
             '{"predicted_sentiment": "positive", "actual_sentiment": "negative"}',
             '{"predicted_sentiment": "neutral", "actual_sentiment": "negative", "submitted_at": "2026-08-01T00:00:00Z"}',
             '{"predicted_sentiment": "neutral", "actual_sentiment": "negative", "submitted_at": "2026-09-01T00:00:00Z"}',
             "[1]"]
    r = FB.feedback_accuracy(FB.read_feedback_log(_log(spark, lines)), "2026-09-04 00:00:00", 72.0).first()
    assert (r["count"], r.matches, r.corrections, r.recent_corrections) == (4, 1, 3, 2)
    assert r.accuracy == 0.25
    r0 = FB.feedback_accuracy(FB.read_feedback_log(_log(spark, lines)), "2026-09-04 00:00:00", 0).first()
    assert r0.recent_corrections == 3


def test_latest_corrections_and_merge_idempotent(spark):
    scan = FB.read_feedback_log(read_table(spark, data_dir(), "feedback_lines"))
    validated = FB.validate_feedback(scan)
    latest = FB.latest_corrections(validated, 50)
    rows = latest.collect()
    assert len(rows) == 50
    keys = {(r.review_text.lower(), r.actual_sentiment) for r in rows}
    assert len(keys) == 50
    corr = FB.feedback_to_reviews(latest)
    train = read_table(spark, data_dir(), "review_rows").select("row_no", "review_id", "review_text", "rating",
                                                                "sentiment", "source").orderBy("row_no").limit(300)
    once = FB.merge_feedback(train, corr)
    again = FB.merge_feedback(once.withColumn("row_no", F.monotonically_increasing_id()), corr)
    assert once.count() == again.count()
    ids = [r.review_id for r in corr.collect()]
    assert all(i.startswith("feedback-") and len(i) == 25 for i in ids)


def test_capture_marks_corrections(spark):
    lines = ['{"review_text": "Works as described, happy.", "predicted_sentiment": "positive", '
             '"actual_sentiment": "positive"}']
    r = FB.capture_feedback(FB.read_feedback_log(_log(spark, lines)), "2026-10-01 00:00:00").first()
    assert (r.is_correction, r.feedback_type, r.source) == (False, "confirmation", "demo")
    assert r.submitted_at == dt.datetime(2026, 10, 1)


def test_distribution_drift_identical_and_disjoint(spark):
    a = spark.createDataFrame([("negative",), ("positive",)], "sentiment string")
    b = spark.createDataFrame([("neutral",), (None,)], "sentiment string")
    assert D.distribution_drift(a, a).first().drift == 0.0
    assert D.distribution_drift(a, b).first().drift == 1.0


CHECKS = "check_id long, deployment string, checked_at timestamp, drift_score double, drift_detected boolean"


def test_cooldown_hours_0_4_6(spark):
    t0 = dt.datetime(2026, 9, 1)
    rows = [(i, "d", t0 + dt.timedelta(hours=h), 0.42, None) for i, h in enumerate([0, 4, 6, 7])]
    rows.append((9, "d", t0 + dt.timedelta(hours=20), 0.25, False))
    got = {r.check_id: r.action for r in D.retrain_cooldown(spark.createDataFrame(rows, CHECKS)).collect()}
    assert got == {0: "trigger_retraining", 1: "cooldown_active", 2: "trigger_retraining", 3: "cooldown_active",
                   9: "continue_monitoring"}
    off = {r.check_id: r.action for r in D.retrain_cooldown(spark.createDataFrame(rows, CHECKS), hours=0).collect()}
    assert off[1] == "trigger_retraining"


def test_policy_reasons(spark):
    t0 = dt.datetime(2026, 9, 10)
    checks = spark.createDataFrame([(1, "d", t0, 0.42, None), (2, "e", t0, 0.02, False)], CHECKS)
    match = '{"predicted_sentiment": "positive", "actual_sentiment": "positive", "submitted_at": "2026-09-09T00:00:00Z"}'
    miss = '{"predicted_sentiment": "positive", "actual_sentiment": "negative", "submitted_at": "2026-09-09T00:00:00Z"}'
    future = '{"predicted_sentiment": "positive", "actual_sentiment": "negative", "submitted_at": "2026-09-11T00:00:00Z"}'
    scan = FB.read_feedback_log(_log(spark, [match] * 4 + [miss] * 10 + [future] * 20))
    got = {r.check_id: r for r in D.retraining_policy(checks, scan).collect()}
    assert got[1].reasons == ["data_drift", "feedback_accuracy_drop", "feedback_correction_threshold"]
    assert got[1].action == "trigger_retraining"
    scan_ok = FB.read_feedback_log(_log(spark, [match] * 12))
    got = {r.check_id: r for r in D.retraining_policy(checks, scan_ok).collect()}
    assert got[2].reasons == [] and got[2].action == "continue_monitoring"


def test_baseline_sections_and_moments(spark):
    rows = spark.createDataFrame([(1, "great battery life", "positive", 5), (2, "battery died quickly", "negative", 1),
                                  (3, "okay battery", "neutral", 3)],
                                 "row_no long, review_text string, sentiment string, rating int")
    base = D.drift_baseline(rows)
    means = {r.key for r in base.where("section = 'tfidf_mean'").collect()}
    variances = {r.key for r in base.where("section = 'tfidf_variance'").collect()}
    assert means == variances and "battery" in means
    assert all(r.value >= 0 for r in base.where("section = 'tfidf_variance'").collect())
    report = D.drift_report(rows, rows).first()
    assert report.score == pytest.approx(0.0) and report.drift_detected is False


ODD_REVIEWS = [(1, "great battery life, great price", "positive", 5), (1, "battery died", "negative", 1),
               (2, "okay battery", None, 3), (3, None, "neutral", None), (4, "", "neutral", 3), (None, "great case", "positive", 5)]


def _odd(spark):
    """Reviews made up for the test: a repeated id, a missing id, and missing and empty texts."""
    return spark.createDataFrame(ODD_REVIEWS, "row_no long, review_text string, sentiment string, rating int")


def _moments(rows, terms):
    """Mean and variance of the weights of ``terms``, worked out in plain Python; texts of one id count as one."""
    found = collections.defaultdict(collections.Counter)
    for id_, text, *_ in rows:
        words = re.findall(r"\w{2,}", (text or "").lower())
        found[id_].update(t for t in words + [f"{a} {b}" for a, b in zip(words, words[1:])] if t in terms)
    idf = {t: math.log((1 + len(rows)) / (1 + sum(t in c for c in found.values()))) + 1 for t in terms}
    weights = collections.defaultdict(list)
    for counts in found.values():
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in counts.items()))
        for t, n in counts.items():
            weights[t].append(n * idf[t] / norm)
    means = {t: sum(weights[t]) / len(rows) for t in terms}
    return means, {t: max(0.0, sum(w * w for w in weights[t]) / len(rows) - means[t] ** 2) for t in terms}


def _cuts(df):
    """How often a query cuts its texts into words."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all")


def test_baseline_cuts_texts_once_for_its_moments(spark):
    base = D.drift_baseline(_odd(spark), n_terms=4, vocabulary_cap=6)
    assert _cuts(base) == 1
    got = collections.defaultdict(dict)
    for r in base.collect():
        got[r.section][r.key] = r.value
    means, variances = _moments(ODD_REVIEWS, ["battery", "great", "battery died", "battery life"])
    assert got["tfidf_mean"] == pytest.approx(means) and got["tfidf_variance"] == pytest.approx(variances)
    assert got["vocabulary_size"] == {"terms": 6.0}
    none = D.drift_baseline(_odd(spark).limit(0))
    assert [(r.section, r.value) for r in none.where("section not in ('length')").collect()] == [("vocabulary_size", 0.0)]


def test_feature_drift_fits_idf_on_each_side(spark):
    now = [(7, "battery price, battery case", "neutral", 3), (7, "great", "positive", 5), (8, None, None, None)]
    drift = D.feature_drift(_odd(spark), spark.createDataFrame(now, _odd(spark).schema), n_terms=4)
    terms = ["battery", "great", "battery died", "battery life"]
    want = [sum(abs(c[t] - b[t]) / max(b[t], 0.001) for t in terms) / 4 for b, c in zip(_moments(ODD_REVIEWS, terms), _moments(now, terms))]
    assert list(drift.first()) == pytest.approx(want)
    assert _cuts(drift) <= 3


def test_report_on_odd_reviews_cuts_texts_no_more_than_feature_drift(spark):
    now = spark.createDataFrame([(7, "battery price", "neutral", 3), (7, None, None, None)], _odd(spark).schema)
    report, features = D.drift_report(_odd(spark), now, n_terms=4), D.feature_drift(_odd(spark), now, n_terms=4)
    assert _cuts(report) == _cuts(features) <= 3
    got, want = report.first(), features.first()
    length = sum(len(text or "") for _, text, *_ in ODD_REVIEWS) / len(ODD_REVIEWS)
    assert got.length_delta == pytest.approx(abs(len("battery price") / 2 - length) / length)
    assert got.label_delta == pytest.approx((2 / 6 + 1 / 6 + abs(2 / 6 - 1 / 2) + abs(1 / 6 - 1 / 2)) / 2)
    assert (got.mean_delta, got.variance_delta) == pytest.approx(tuple(want))
    assert got.score == max(got[:4]) and got.drift_detected is True
