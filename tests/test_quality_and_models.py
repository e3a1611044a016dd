"""Validation checks, length statistics, models and evaluation."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from revlens.operators import quality as Q
from revlens.operators.features import FeatureSpec, tfidf_features
from revlens.sources.tables import read_table
from tests.conftest import data_dir

SCHEMA = "review_id string, review_text string, rating int, sentiment string, source string, ingested_at timestamp"
T = "2026-01-01 00:00:00"


def _reviews(spark, rows):
    import datetime as dt
    ts = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([r + ("test", ts) for r in rows], SCHEMA)


def _checks(report):
    return {r.check: r for r in report.collect()}


def test_validation_valid_table(spark):
    df = _reviews(spark, [("1", "This one was a terrible purchase overall.", 1, "negative"),
                          ("2", "It is acceptable, nothing special at all.", 3, "neutral"),
                          ("3", "Absolutely wonderful, would buy it again.", 5, "positive")])
    report = Q.validate_review_table(df)
    assert {r.status for r in report.collect()} == {"success"}
    assert Q.enforce_validation(report) == "success"


def test_validation_bad_rating_fails(spark):
    df = _reviews(spark, [("1", "This one was a terrible purchase overall.", 9, "negative"),
                          ("2", "It is acceptable, nothing special at all.", 3, "neutral"),
                          ("3", "Absolutely wonderful, would buy it again.", 5, "positive")])
    checks = _checks(Q.validate_review_table(df))
    assert checks["invalid_rating"].value == 1 and not checks["invalid_rating"].passed
    with pytest.raises(Q.ValidationFailed):
        Q.enforce_validation(Q.validate_review_table(df))


def test_validation_duplicate_text_warns(spark):
    df = _reviews(spark, [("1", "Same words in this review text.", 1, "negative"),
                          ("2", "same words in this review text.", 1, "negative"),
                          ("3", "It is acceptable, nothing special at all.", 3, "neutral"),
                          ("4", "Absolutely wonderful, would buy it again.", 5, "positive")])
    checks = _checks(Q.validate_review_table(df))
    assert checks["duplicate_review_text"].value == 1 and checks["duplicate_review_text"].severity == "warning"
    assert checks["null_values"].status == "success"


def test_length_stats_match_numpy(spark):
    reviews = read_table(spark, data_dir(), "review_rows")
    lens = np.array([len(r.review_text or "") for r in reviews.collect()], dtype=float)
    got = Q.length_stats(reviews).first()
    assert got.n == len(lens) and got.min == lens.min() and got.max == lens.max()
    assert got.mean == pytest.approx(lens.mean())
    assert got.variance == pytest.approx(lens.var(ddof=1))
    for name, q in (("median", 0.5), ("p95", 0.95), ("p99", 0.99)):
        assert getattr(got, name) == pytest.approx(np.quantile(lens, q))


def test_histogram_counts_all_rows(spark):
    reviews = read_table(spark, data_dir(), "review_rows")
    hist = Q.length_histogram(reviews).orderBy("bin").collect()
    assert [r.bin for r in hist] == list(range(1, 41))
    assert sum(r["count"] for r in hist) == reviews.count()


def test_single_length_histogram(spark):
    df = spark.createDataFrame([("abc",), ("xyz",)], "review_text string")
    hist = Q.length_histogram(df).orderBy("bin").collect()
    assert hist[0]["count"] == 2 and all(r["count"] == 0 and r.lower == 3.0 for r in hist[1:])


def test_top_terms_remove_stop_words_before_bigrams(spark):
    df = spark.createDataFrame([("the cat and the hat",), ("cat hat cat",)], "review_text string")
    got = {r.term: r["count"] for r in Q.top_terms(df, 10).collect()}
    assert got["cat hat"] == 2 and got["cat"] == 3 and "the" not in got


def test_tfidf_rows_have_unit_norm(spark):
    reviews = read_table(spark, data_dir(), "review_rows")
    tf = tfidf_features(reviews, spec=FeatureSpec(1, 2, 2, 5000, True))
    norms = tf.groupBy("row_no").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert norms and all(abs(r.s - 1.0) < 1e-9 for r in norms)


def _labelled(spark):
    return read_table(spark, data_dir(), "review_rows")


def _board(spark, rows):
    return spark.createDataFrame(rows, "candidate_name string, validation_macro_f1 double, test_macro_f1 double, "
                                       "latency_ms_per_row double, accepted boolean, list_order int")


def _hash_shuffles_run(df) -> int:
    """Hash shuffles in the final adaptive plan after running ``df``; reused ones not counted."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return sum(1 for line in plan.splitlines()
               if "Exchange hashpartitioning" in line and "ReusedExchange" not in line)


def test_vocabulary_cut_keeps_alphabetical_ties(spark):
    """The cut leaves the largest totals and, of terms that tie at the cut, the first in the alphabet."""
    from revlens.operators.features import fit_vocabulary, frequent_enough

    totals = {"a": 1, "b": 5, "c": 3, "d": 3, "e": 3, "f": 9, "g": 1}
    counts = spark.createDataFrame([(1, t, n) for t, n in totals.items()], "row_no long, term string, count long")
    for n in range(1, 9):
        got = [r.term for r in fit_vocabulary(counts, "row_no", 1, 1, n).orderBy("idx").collect()]
        assert got == sorted(totals, key=lambda t: (-totals[t], t))[:n]
    stats = counts.select("term", F.col("count").alias("total"))
    assert {r.term for r in frequent_enough(stats, 3).collect()} == {"b", "c", "d", "e", "f"}
    assert fit_vocabulary(counts.limit(0), "row_no", 0, 1, 3).count() == 0


def test_more_text_is_counted_in_more_parts(spark, monkeypatch):
    """A task's share of the terms stays the same size; texts with the same id are still counted as one."""
    from revlens.operators import features

    monkeypatch.setattr(features, "PART_CHARACTERS", 100)
    rows = spark.createDataFrame([(i // 2, "good good lamp") for i in range(1000)], "row_no long, review_text string")
    counts = features.term_counts(rows, "row_no", "review_text", 1, 1)
    assert counts.rdd.getNumPartitions() == 140  # 14,000 characters
    assert {(r.term, r["count"]) for r in counts.collect()} == {("good", 4), ("lamp", 2)} and counts.count() == 1000
    assert features.term_counts(rows.limit(0), "row_no", "review_text").count() == 0


def test_few_texts_are_fitted_in_few_parts(spark, monkeypatch):
    """A pass over few texts starts few tasks; more text makes more parts."""
    from revlens.operators import features

    rows = spark.createDataFrame([("made up text",)] * 100, "review_text string").repartition(4)
    assert features.fit_parts(rows, "review_text") == 1 == features.fit_parts(rows.limit(0), "review_text")
    monkeypatch.setattr(features, "PART_CHARACTERS", 3)
    assert features.fit_parts(rows, "review_text") == 50  # 1,200 characters
