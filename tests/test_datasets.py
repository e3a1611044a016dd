"""Stored datasets and their run reports. All rows are made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from revlens.operators import feedback, prepare
from revlens.operators.quality import ValidationFailed
from revlens.plans import datasets, reports
from revlens.sources.review_csv import MissingColumns, read_review_csv, write_review_csv
from revlens.sources.tables import read_table
from tests.conftest import data_dir
from tests.frames import spark_rows

REVIEWS = "row_no long, review_id string, review_text string, rating int, sentiment string, source string, ingested_at timestamp"
NOON = dt.datetime(2026, 9, 1, 12, 0, 0, 123456)


def report(path):
    (name,) = [n for n in os.listdir(path) if n.startswith("part-")]
    with open(os.path.join(path, name), encoding="utf-8") as file:
        return [json.loads(line) for line in file]


def test_csv_keeps_odd_texts(spark, tmp_path):
    texts = [None, "NA", ' padded "quoted" ', "a,b\r\nc\rd\n\n", "back\\slash\\", '"', '""', "\\\"", "tab\tend ", "ünï 🙂", "#x", "null"]
    rows = spark.createDataFrame([(i, str(i), t, i % 5 or None, t, "s", NOON) for i, t in enumerate(texts)], REVIEWS)
    write_review_csv(rows.union(rows), str(tmp_path / "a"))
    assert spark_rows(read_review_csv(spark, str(tmp_path / "a"))) == spark_rows(rows.union(rows))
    write_review_csv(rows.where("row_no = 3").selectExpr("'' as sentiment", "1 as extra", *[c for c in reversed(rows.columns) if c != "sentiment"]), str(tmp_path / "b"))
    (got,) = read_review_csv(spark, str(tmp_path / "b")).collect()
    assert (got.row_no, got.review_text, got.rating, got.sentiment, got.ingested_at) == (3, texts[3], 3, None, NOON)


def test_all_missing_columns_are_named(spark, tmp_path):
    write_review_csv(spark.createDataFrame([(1, "x")], "rating int, review_text string"), str(tmp_path / "a"))
    with pytest.raises(MissingColumns) as error:
        read_review_csv(spark, str(tmp_path / "a"))
    assert error.value.columns == ["review_id", "sentiment", "source", "ingested_at"] and "review_id" in str(error.value)


def test_exported_datasets_lose_nothing(spark, tmp_path):
    for tables in (data_dir(), os.path.join(os.environ["TEST_DATA_DIR"], "odd")):
        reviews = read_table(spark, tables, "review_rows")
        datasets.export_datasets(reviews.limit(50), str(tmp_path))
        got = datasets.export_datasets(reviews, str(tmp_path))
        want = prepare.preprocess_reviews(reviews, more=("source", "ingested_at")).withColumn("dataset", F.coalesce("split", F.lit("rejected")))
        want = want.selectExpr(*[f"nullif({c}, '') as {c}" if t == "string" else c for c, t in got.dtypes])
        assert spark_rows(got) == spark_rows(want)
        assert sum(r["count"] for r in report(tmp_path / "summary") if r["section"] == "input") == reviews.count()


def test_ingest_report_accounts_for_every_record(spark):
    long = "A review of more than twenty characters"
    rows = [(i, str(i), long, 4) for i in range(5)] + [(9, "9", long, None), (10, "10", "short", 0), (11, "11", None, 2), (12, "12", long, 1), (13, "13", long, 0)]
    source = spark.createDataFrame(rows, "seq long, record_id string, text string, label int")
    got = {(r.metric, r.key): r.value for r in prepare.ingest_report(source, 6).collect()}
    assert got == {("seen", ""): 10, ("converted", ""): 9, ("dropped", "unconverted"): 1, ("dropped", "ineligible"): 3, ("dropped", "surplus"): 3,
                   ("kept", ""): 3, ("kept_by_sentiment", "negative"): 1, ("kept_by_sentiment", "neutral"): 0, ("kept_by_sentiment", "positive"): 2,
                   ("kept_by_rating", "1"): 1, ("kept_by_rating", "3"): 0, ("kept_by_rating", "5"): 2}
    table = read_table(spark, data_dir(), "source_reviews")
    counts = {(r.metric, r.key): r.value for r in prepare.ingest_report(table).collect()}
    kept = reports.ingest_public_reviews(spark, data_dir()).groupBy("sentiment").count().collect()
    assert {("kept_by_sentiment", r.sentiment): r["count"] for r in kept}.items() <= counts.items()


def test_counts_are_taken_while_writing(spark, tmp_path):
    source = spark.createDataFrame([(1, "a", "x", 4), (2, "b", None, None), (3, "c", "", 9), (4, "d", "y" * 5001, 0)], "seq long, record_id string, text string, label int")
    stored, counts = datasets.store_canonical(source, str(tmp_path))
    assert counts == {"seen": 4, "dropped": 1} and report(tmp_path / "canonical_report") == [counts] and stored.count() == 3
    verdicts, counts = datasets.store_requests(source, str(tmp_path))
    assert counts == {"requests": 4, "missing_review_text": 1, "empty_review_text": 1, "review_text_too_long": 1}
    assert {r.seq: (r.valid, r.reason) for r in verdicts.collect()}[3] == (False, "empty_review_text")
    assert {r.seq for r in spark.read.parquet(str(tmp_path / "dead_letters")).collect()} == {2, 3, 4}


def test_ingest_falls_back_to_stored_then_generated_reviews(spark, tmp_path):
    def broken():
        raise ConnectionError("no answer")

    stored = spark.createDataFrame([(0, "a", "t", 2, "positive", "public_reviews", NOON), (1, "b", None, None, "x", "other", None)], REVIEWS)
    rows, counts = datasets.ingest_or_reuse(spark, broken, stored, str(tmp_path))
    assert [r.sentiment for r in rows.orderBy("row_no").collect()] == ["negative", None]
    assert (counts["used"], counts["source_error"], counts["negative"]) == ("stored", "ConnectionError: no answer", 1)
    for unfit in (None, stored.drop("source"), stored.where("row_no = 1"), stored.limit(0)):
        rows, counts = datasets.ingest_or_reuse(spark, broken, unfit, str(tmp_path), seed_rows=300)
        got = rows.collect()
        assert counts["used"] == "generated" and len({r.review_text for r in got}) == 900 and {r.row_no for r in got} == set(range(900))
        assert {(r.review_id[:-5], r.sentiment, r.rating) for r in got} == {("negative", "negative", 1), ("neutral", "neutral", 3), ("positive", "positive", 5)}
        assert min(r.review_id for r in got) == "negative-0000" and max(r.review_id for r in got) == "positive-0299"
    # The stored table may be the one that is replaced.
    kept = f"{tmp_path}/raw_reviews"
    stored.write.mode("overwrite").parquet(kept)
    assert datasets.ingest_or_reuse(spark, broken, spark.read.parquet(kept), str(tmp_path))[0].count() == 2
    with pytest.raises(ConnectionError):
        datasets.ingest_or_reuse(spark, broken, stored, str(tmp_path), may_fall_back=False)
    source = read_table(spark, data_dir(), "source_reviews")
    rows, counts = datasets.ingest_or_reuse(spark, lambda: source, stored, str(tmp_path))
    assert (counts["used"], counts["source_error"]) == ("source", None) and counts["rows"] == rows.count() > 2


def test_merge_report_agrees_with_the_merged_table(spark, tmp_path):
    train = spark.createDataFrame([(1, "a", "Same text", 5, "positive", "s"), (2, "b", "Other", 1, "negative", "s")],
                                  "row_no long, review_id string, review_text string, rating int, sentiment string, source string")
    corrections = spark.createDataFrame([("f1", "same TEXT", 5, "positive", "f", NOON), ("f2", "same text", 1, "negative", "f", NOON)],
                                        "review_id string, review_text string, rating int, sentiment string, source string, ingested_at timestamp")
    merged, counts = datasets.store_merged_train(train, corrections, str(tmp_path))
    assert counts == {"base_rows": 2, "correction_rows": 2, "duplicates_removed": 1, "merged_rows": 3, "net_added_rows": 1}
    assert report(tmp_path / "merge_report") == [counts] and {r.review_id for r in merged.collect()} == {"b", "f1", "f2"}


def test_failed_validation_is_stored_and_raised(spark, tmp_path):
    with pytest.raises(ValidationFailed):
        datasets.store_validation(read_table(spark, data_dir(), "review_rows"), str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/validation").where("status = 'failed'").count() == 11


def test_feedback_is_captured_once(spark, tmp_path):
    scan = feedback.read_feedback_log(read_table(spark, data_dir(), "feedback_lines")).where("tag is null")
    captured, log = feedback.capture_feedback(scan, "2026-11-01"), str(tmp_path / "log")
    feedback.append_feedback(captured.where("line_id % 2 = 0"), log)
    feedback.append_feedback(captured, log)
    feedback.append_feedback(captured, log)
    assert spark_rows(spark.read.parquet(log).drop("part")) == spark_rows(captured)
    tables = datasets.store_corrections(read_table(spark, data_dir(), "feedback_lines"), str(tmp_path))
    funnel = {(r.stage, r.reason): r["count"] for r in spark.read.parquet(f"{tmp_path}/funnel").collect()}
    assert funnel["kept", ""] == tables.count()
    assert sum(n for (stage, _), n in funnel.items() if stage == "invalid") == spark.read.parquet(f"{tmp_path}/invalid_lines").count()
