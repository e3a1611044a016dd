"""Taking CSV arrivals into stored tables, run after run.

Under one folder a run keeps the accepted records, the ledger of distinct files, the files
it turned away and a log of what happened to each arrival. The log is written last: an
arrival counts as taken in once it is there, and a run that stopped earlier is simply
repeated, as every table takes the same rows only once.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.intake import ARRIVAL_ORDER, REASON_ORDER, normalize_incoming, record_checks
from revlens.session import materialize
from revlens.sources.intake_csv import parse_csv_files
from revlens.sources.stored import append_once, beside, read_stored, replace_keys

KEY = ["file_name", "content_sha256"]
SCHEMAS = {
    "records": "file_id long, record_no long, review_id string, review_text string, rating int, sentiment string, source string, "
               "file_name string, content_sha256 string, day date",
    "ledger": "file_name string, content_sha256 string, batch_id long, created_at timestamp, last_seen_at timestamp, "
              "latest_file_id long, arrival_ids array<long>, rows long, duplicate_ids long, label_counts map<string,long>, day date",
    "quarantine": "file_id long, file_name string, reason string, bad_rows long, day date",
    "events": "file_id long, event_type string, batch_id long, file_name string, severity string, message string, "
              "created_at timestamp, day date",
}
# Accepted files have no other labels.
COUNTED_LABELS = ("negative", "neutral", "positive", "unknown")


def read_intake(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """One of the stored tables (a key of SCHEMAS), empty before the first run."""
    return read_stored(spark, os.path.join(out_dir, table), SCHEMAS[table])


def accepted_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """All records taken in so far, in the review schema."""
    return read_intake(spark, out_dir, "records").select(
        "file_id", "record_no", "review_id", "review_text", "rating", "sentiment", "source")


def file_reports(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per arrival: the first rule that a record breaks and how many do, else its counts."""
    checked = normalize_incoming(parsed, *[rule.alias(name) for name, rule in record_checks().items()])
    per_file = checked.groupBy("file_id").agg(
        *[F.count_if(name).alias(name) for name in REASON_ORDER], F.count("*").alias("rows"),
        # A file fits into one row, so its ids fit as well.
        (F.count("*") - F.size(F.collect_set("review_id"))).alias("duplicate_ids"),
        *[F.count_if(F.col("sentiment") == label).alias(f"n_{label}") for label in COUNTED_LABELS])
    broken = F.coalesce(*[F.when(F.col(name) > 0, F.struct(F.lit(name).alias("reason"), F.col(name).alias("bad_rows"))) for name in REASON_ORDER])
    labels = F.filter(F.array(*[F.struct(F.lit(label).alias("label"), F.coalesce(f"n_{label}", F.lit(0).cast("long")).alias("n"))
                                for label in COUNTED_LABELS]), lambda e: e["n"] > 0)
    return files.join(per_file.withColumn("broken", broken), "file_id", "left").select(
        *ARRIVAL_ORDER, F.sha2("content", 256).alias("content_sha256"), F.to_date("modified_at").alias("day"), "broken.reason", "broken.bad_rows",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("rows", "duplicate_ids")], F.map_from_entries(labels).alias("label_counts"))


def updated_ledger(ledger: DataFrame, accepted: DataFrame) -> DataFrame:
    """The ledger's new rows for accepted arrivals: a replayed file keeps its id, creation time and place."""
    order = F.struct(*ARRIVAL_ORDER)
    incoming = accepted.groupBy(*KEY).agg(
        F.min(order).alias("first"), F.max(order).alias("last"), F.collect_set("file_id").alias("ids"),
        *[F.any_value(c).alias(c) for c in ("rows", "duplicate_ids", "label_counts")])
    known = ledger.select(*KEY, "batch_id", "created_at", F.struct(F.col("last_seen_at").alias("modified_at"), "file_name", F.col("latest_file_id").alias(
        "file_id")).alias("seen"), "arrival_ids", "day")
    last = F.greatest("last", "seen")
    return incoming.join(known, KEY, "left").select(
        *KEY, F.coalesce("batch_id", "first.file_id").alias("batch_id"), F.coalesce("created_at", "first.modified_at").alias("created_at"),
        last["modified_at"].alias("last_seen_at"), last["file_id"].alias("latest_file_id"),
        F.array_sort(F.array_union("ids", F.coalesce("arrival_ids", F.array().cast("array<long>")))).alias("arrival_ids"),
        "rows", "duplicate_ids", "label_counts", F.coalesce("day", F.to_date("first.modified_at")).alias("day"))


def arrival_events(reports: DataFrame, ledger: DataFrame) -> DataFrame:
    """Three events for an accepted arrival, one for a file turned away, which belongs to no batch."""
    def event(kind: str, severity: str, message: Column) -> Column:
        return F.struct(F.lit(kind).alias("event_type"), F.lit(severity).alias("severity"), message.alias("message"))

    name = F.col("file_name")
    accepted = F.array(event("batch_prepared", "info", F.concat(F.lit("Read "), name)),
                       event("batch_finalized", "info", F.concat(F.lit("Stored the records of "), name)),
                       event("batch_archived", "info", F.concat(F.lit("Archived "), name)))
    refused = F.array(event("batch_quarantined", "error", F.concat(F.lit("Quarantined "), name, F.lit(": "), F.col("reason"))))
    ids = ledger.select(*KEY, "batch_id")
    joined = reports.join(ids, KEY, "left").withColumn("event", F.explode(F.when(F.col("reason").isNull(), accepted).otherwise(refused)))
    return joined.select("file_id", "event.event_type", F.when(F.col("reason").isNull(), F.col("batch_id")).alias("batch_id"), "file_name",
                         "event.severity", "event.message", F.col("modified_at").alias("created_at"), "day")


def take_in(files: DataFrame, out_dir: str) -> None:
    """Takes in the arrivals (file_id, file_name, modified_at, content) that the log doesn't have yet.

    A file with a bad record is turned away whole. Of files with equal name and content,
    the latest arrival's records are kept. Arrivals are expected in order of time over the
    runs; within a run any order will do.
    """
    spark = files.sparkSession
    folder = {table: os.path.join(out_dir, table) for table in SCHEMAS}
    fresh = files.select("file_id", "file_name", "modified_at", "content")
    logged = beside(files.select(F.to_date("modified_at").alias("day")), folder["events"], SCHEMAS["events"], "day")
    if logged is not None:
        fresh = fresh.join(logged.select("file_id").distinct(), "file_id", "left_anti")
    # Kept while the tables are written; lost blocks are worked out again with the same result.
    parsed = parse_csv_files(fresh).persist()
    reports = file_reports(fresh, parsed).persist()
    ledger = materialize(updated_ledger(read_intake(spark, out_dir, "ledger"), reports.where("reason is null")), "ledger")
    try:
        latest = ledger.select(*KEY, F.col("latest_file_id").alias("file_id"), "day")
        replace_keys(normalize_incoming(parsed).join(latest, "file_id"), folder["records"], SCHEMAS["records"], KEY, "day")
        replace_keys(ledger, folder["ledger"], SCHEMAS["ledger"], KEY, "day")
        append_once(reports.where("reason is not null").select("file_id", "file_name", "reason", "bad_rows", "day"),
                    folder["quarantine"], SCHEMAS["quarantine"], ["file_id"], "day")
        append_once(arrival_events(reports, ledger), folder["events"], SCHEMAS["events"], ["file_id", "event_type"], "day")
    finally:
        for cached in (reports, parsed):
            cached.unpersist()
