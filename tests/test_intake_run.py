"""Repeated intake runs over stored tables. All files are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException

from revlens.operators import intake
from revlens.plans import intake_run
from revlens.plans.intake_run import accepted_records, read_intake, take_in
from revlens.sources.stored import append_once, read_stored, replace_keys
from tests.frames import spark_rows

FILES = "file_id long, file_name string, modified_at timestamp, content string"
BODY = 'review_id,review_text,rating\na,"Two\nlines",5\nb,Fine,3\nb,Poor,1\n'


def arrivals(spark, *rows):
    start = dt.datetime(2026, 9, 1, 23, 0)
    return spark.createDataFrame([(i, name, start + dt.timedelta(hours=i), body) for i, name, body in rows], FILES)


FIRST = [(0, "a.csv", BODY), (1, "bad.csv", "review_text,rating\nx,9\n"), (2, "heads.csv", "review_text\n")]
LATER = [(3, "a.csv", BODY), (4, "a.csv", BODY + "c,New,4\n"), (5, "none.csv", "rating\n1\n")]


def tables(spark, out):
    return {table: spark_rows(read_intake(spark, out, table)) for table in intake_run.SCHEMAS}


def test_second_run_adds_nothing_and_a_replay_changes_one_row(spark, tmp_path):
    out = str(tmp_path)
    take_in(arrivals(spark, *FIRST), out)
    once = tables(spark, out)
    assert [len(once[t]) for t in ("records", "ledger", "quarantine", "events")] == [3, 2, 1, 7]
    take_in(arrivals(spark, *FIRST), out)
    take_in(arrivals(spark), out)
    assert tables(spark, out) == once

    take_in(arrivals(spark, *FIRST, *LATER), out)
    after = tables(spark, out)
    assert set(once["events"]) < set(after["events"]) and len(after["events"]) == 7 + 3 + 3 + 1
    assert len(set(once["ledger"]) - set(after["ledger"])) == 1 and len(after["ledger"]) == 3
    replayed = read_intake(spark, out, "ledger").where("batch_id = 0").first()
    assert (replayed.arrival_ids, replayed.latest_file_id, replayed.rows, replayed.duplicate_ids) == ([0, 3], 3, 3, 1)
    assert replayed.label_counts == {"negative": 1, "neutral": 1, "positive": 1}
    assert replayed.created_at == dt.datetime(2026, 9, 1, 23) and replayed.last_seen_at == dt.datetime(2026, 9, 2, 2)
    events = {(r.file_id, r.event_type): (r.batch_id, r.severity) for r in read_intake(spark, out, "events").collect()}
    assert events[3, "batch_finalized"] == (0, "info") and events[5, "batch_quarantined"] == (None, "error")
    # Several runs leave what one run over all arrivals gives.
    assert spark_rows(accepted_records(spark, out)) == spark_rows(intake.intake_result(arrivals(spark, *FIRST, *LATER)))


def test_a_stopped_run_is_repeated(spark, tmp_path, monkeypatch):
    out, whole = str(tmp_path / "stopped"), str(tmp_path / "whole")
    take_in(arrivals(spark, *FIRST), out)
    before = tables(spark, out)
    appended = []

    def stop(*args):
        appended.append(args)
        raise OSError("stopped")

    monkeypatch.setattr(intake_run, "append_once", stop)
    with pytest.raises(OSError):
        take_in(arrivals(spark, *LATER), out)
    assert appended and tables(spark, out)["events"] == before["events"]
    monkeypatch.undo()
    take_in(arrivals(spark, *LATER), out)
    take_in(arrivals(spark, *FIRST, *LATER), whole)
    assert tables(spark, out) == tables(spark, whole)


def test_a_failed_write_leaves_the_table_readable(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "id long, v string, part string"
    rows = spark.createDataFrame([(1, "a", "x"), (1, "b", "x"), (2, "c", "y"), (3, "d", "y")], schema)
    replace_keys(rows, path, schema, ["id"], "part")
    broken = spark.createDataFrame([(1, "new", "x"), (9, "new", "x")], schema).selectExpr(
        "id", "if(id = 9, string(raise_error('lost')), v) as v", "part")
    with pytest.raises(PySparkException):
        replace_keys(broken, path, schema, ["id"], "part")
    assert spark_rows(read_stored(spark, path, schema)) == spark_rows(rows)
    untouched = os.listdir(f"{path}/part=y")
    replace_keys(spark.createDataFrame([(1, "new", "x")], schema), path, schema, ["id"], "part")
    append_once(spark.createDataFrame([(1, "again", "x"), (4, "e", "x"), (4, "e", "x")], schema), path, schema, ["id"], "part")
    assert sorted(tuple(r) for r in read_stored(spark, path, schema).collect()) == [(1, "new", "x"), (2, "c", "y"), (3, "d", "y"), (4, "e", "x")]
    assert os.listdir(f"{path}/part=y") == untouched
