"""Incremental CSV intake: normalize each arrival, quarantine whole files with a bad
row, keep a ledger keyed by (file name, content hash), cut accepted files into
chunks and summarize batches.

Arrivals are rows of a files table (file_id, file_name, modified_at, content). Every
step is a DataFrame job, so many files are handled in parallel; a replay of the
same name and content lands on the same ledger key and replaces, never adds, rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.labels import LABELS, sentiment_from_rating
from revlens.functions.text import strip_ws
from revlens.sources.intake_csv import parse_csv_files

CHUNK_SIZE = 500
NOTIFY_ROWS = 1000
DEFAULT_SOURCE = "incoming_review_batch"
ARRIVAL_ORDER = ["modified_at", "file_name", "file_id"]


def normalize_incoming(parsed: DataFrame, *more: Column) -> DataFrame:
    """Review-schema rows of parsed intake records.

    Text and ids are stripped; rating is a lenient number truncated toward zero;
    NULL if it is no number or too large; sentiment is stripped and lowercased. Defaults apply only to columns absent from
    the file's header: id incoming-<record_no, 6 digits>, sentiment from the rating
    (or 'unknown' without one), source incoming_review_batch, rating NULL. ``more`` are
    further columns, taken from the parsed records.
    """
    rating_num = F.col("rating").try_cast("double")
    rating = F.when(F.col("has_rating"), rating_num.try_cast("int"))
    review_id = F.when(F.col("has_review_id"), strip_ws("review_id")).otherwise(
        F.format_string("incoming-%06d", F.col("record_no")))
    sentiment = (F.when(F.col("has_sentiment"), F.lower(strip_ws("sentiment")))
                 .when(F.col("has_rating"), sentiment_from_rating(rating))
                 .otherwise(F.lit("unknown")))
    source = F.when(F.col("has_source"), F.col("source")).otherwise(F.lit(DEFAULT_SOURCE))
    return parsed.select("file_id", "record_no", review_id.alias("review_id"),
                         strip_ws("review_text").alias("review_text"), rating.alias("rating"),
                         sentiment.alias("sentiment"), source.alias("source"), *more)


def record_checks() -> dict[str, Column]:
    """The rules that a parsed record can break, in the order in which they are reported.

    A record of a file without the text column breaks that rule alone.
    """
    rating = F.col("rating").try_cast("double")
    rules = {
        "empty_review_text": F.coalesce(strip_ws("review_text"), F.lit("")) == "",
        "empty_review_id": F.col("has_review_id") & (F.coalesce(strip_ws("review_id"), F.lit("")) == ""),
        "invalid_rating": F.col("has_rating") & (rating.isNull() | ~rating.between(1, 5)),
        "invalid_sentiment": F.col("has_sentiment")
        & ~F.coalesce(F.lower(strip_ws("sentiment")), F.lit("")).isin(*LABELS),
    }
    present = ~F.col("missing_required")
    return {"missing_review_text_column": F.col("missing_required"), **{name: present & rule for name, rule in rules.items()}}


REASON_ORDER = ("missing_review_text_column", "empty_review_text", "empty_review_id", "invalid_rating",
                "invalid_sentiment")


def quarantine_batches(files: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Files rejected whole: the first failing rule in file order of rules, and how many
    records fail that rule. Files with a header alone pass.
    """
    parsed = parsed if parsed is not None else parse_csv_files(files)
    per_file = parsed.groupBy("file_id").agg(*[F.count_if(rule).alias(name) for name, rule in record_checks().items()])
    broken = F.coalesce(*[F.when(F.col(name) > 0, F.struct(F.lit(name).alias("reason"), F.col(name).alias("bad_rows")))
                          for name in REASON_ORDER])
    return per_file.select("file_id", broken.alias("broken")).where(F.col("broken").isNotNull()).join(
        files.select("file_id", "file_name"), "file_id").select("file_id", "file_name", "broken.reason", "broken.bad_rows")


def quarantine_events(quarantined: DataFrame, files: DataFrame) -> DataFrame:
    """One error event per quarantined file; it belongs to no batch."""
    return quarantined.join(files.select("file_id", "modified_at"), "file_id").select(
        F.lit(None).cast("long").alias("batch_id"), F.col("file_id"),
        F.col("modified_at").alias("event_time"), F.lit("batch_quarantined").alias("event_type"),
        F.lit("error").alias("severity"),
        F.concat(F.lit("Quarantined "), F.col("file_name"), F.lit(": "), F.col("reason")).alias("message"))


def _arrivals_with_keys(files: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Accepted arrivals with their ledger key and the key's first and latest arrival."""
    accepted = files.join(quarantined.select("file_id"), "file_id", "left_anti").select(
        "file_id", "file_name", "modified_at", F.sha2(F.col("content"), 256).alias("content_sha256"))
    key = ["file_name", "content_sha256"]
    first = F.min(F.struct(*[F.col(c) for c in ARRIVAL_ORDER]))
    last = F.max(F.struct(*[F.col(c) for c in ARRIVAL_ORDER]))
    per_key = accepted.groupBy(*key).agg(first.alias("first"), last.alias("last"),
                                         F.count(F.lit(1)).alias("arrivals"))
    return per_key.select(*key, F.col("first.file_id").alias("batch_id"),
                          F.col("first.modified_at").alias("created_at"),
                          F.col("last.modified_at").alias("last_seen_at"),
                          F.col("last.file_id").alias("latest_file_id"), F.col("arrivals").cast("long"))


def accepted_records(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accepted rows of the latest arrival per ledger key, ledger keys, quarantined files)."""
    parsed = parse_csv_files(files)
    quarantined = quarantine_batches(files, parsed)
    keys = _arrivals_with_keys(files, quarantined)
    normalized = normalize_incoming(parsed)
    latest = keys.select(F.col("latest_file_id").alias("file_id"), "batch_id")
    rows = normalized.join(latest, "file_id", "inner")
    return rows, keys, quarantined


def intake_result(files: DataFrame) -> DataFrame:
    """Accepted records in the review schema: one row per record of the latest arrival
    of each (file name, content hash)."""
    rows, _, _ = accepted_records(files)
    return rows.select("file_id", "record_no", "review_id", "review_text", "rating", "sentiment", "source")


def _label_counts(col: str = "sentiment") -> Column:
    """map<label, count> from a per-label aggregate held in a list of structs."""
    return F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(col), F.col("__n")))))


def batch_ledger(files: DataFrame) -> DataFrame:
    """One row per (file name, content hash) of accepted arrivals, with counts."""
    rows, keys, _ = accepted_records(files)
    per_label = rows.groupBy("batch_id", F.coalesce("sentiment", F.lit("NULL")).alias("sentiment")).agg(
        F.count(F.lit(1)).alias("__n"))
    labels = per_label.groupBy("batch_id").agg(_label_counts().alias("label_counts"))
    counts = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct("review_id"))).alias("duplicate_ids"))
    out = keys.join(counts, "batch_id", "left").join(labels, "batch_id", "left")
    return out.select("file_name", "content_sha256", "batch_id", "created_at", "last_seen_at", "arrivals",
                      F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                      F.coalesce(F.col("duplicate_ids"), F.lit(0)).cast("long").alias("duplicate_ids"),
                      F.coalesce(F.col("label_counts"), F.create_map().cast("map<string,bigint>"))
                      .alias("label_counts"))


def chunk_stats(files: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Rows and label counts per consecutive chunk of ``chunk_size`` records."""
    rows, _, _ = accepted_records(files)
    chunked = rows.withColumn("chunk", (F.floor((F.col("record_no") - 1) / chunk_size) + 1).cast("int"))
    per_label = chunked.groupBy("batch_id", "chunk", F.coalesce("sentiment", F.lit("NULL")).alias("sentiment")) \
        .agg(F.count(F.lit(1)).alias("__n"))
    return per_label.groupBy("batch_id", "chunk").agg(F.sum("__n").cast("long").alias("rows"),
                                                      _label_counts().alias("label_counts"))


def batch_summary(chunks: DataFrame, failed: DataFrame | None = None) -> DataFrame:
    """Per batch: rows, completed and failed chunks, status and whether it needs notice.

    ``failed`` optionally lists (batch_id, chunk) pairs whose processing raised.
    """
    c = chunks
    if failed is not None:
        c = c.join(failed.select("batch_id", "chunk", F.lit(True).alias("__failed")), ["batch_id", "chunk"], "left")
    else:
        c = c.withColumn("__failed", F.lit(False))
    failed_flag = F.coalesce(F.col("__failed"), F.lit(False))
    agg = c.groupBy("batch_id").agg(
        F.sum(F.when(~failed_flag, F.col("rows")).otherwise(0)).cast("long").alias("rows"),
        F.count_if(~failed_flag).alias("completed_chunks"), F.count_if(failed_flag).alias("failed_chunks"))
    return agg.select("batch_id", "rows", "completed_chunks", "failed_chunks",
                      F.when(F.col("failed_chunks") > 0, "COMPLETED_WITH_ERRORS").otherwise("COMPLETED").alias("status"),
                      ((F.col("rows") >= NOTIFY_ROWS) | (F.col("failed_chunks") > 0)).alias("notify"))


def ledger_events(files: DataFrame) -> DataFrame:
    """All ledger events: prepared and completed per accepted arrival, and one error
    event (no batch) per quarantined file."""
    rows, keys, quarantined = accepted_records(files)
    arrivals = files.join(quarantined.select("file_id"), "file_id", "left_anti").select(
        "file_id", "file_name", "modified_at", F.sha2(F.col("content"), 256).alias("content_sha256"))
    with_batch = arrivals.join(keys.select("file_name", "content_sha256", "batch_id"),
                               ["file_name", "content_sha256"])
    prepared = with_batch.select("batch_id", "file_id", F.col("modified_at").alias("event_time"),
                                 F.lit("batch_prepared").alias("event_type"), F.lit("info").alias("severity"),
                                 F.concat(F.lit("Prepared "), F.col("file_name")).alias("message"))
    completed = with_batch.select("batch_id", "file_id", F.col("modified_at").alias("event_time"),
                                  F.lit("batch_completed").alias("event_type"), F.lit("info").alias("severity"),
                                  F.concat(F.lit("Completed "), F.col("file_name")).alias("message"))
    return prepared.unionByName(completed).unionByName(quarantine_events(quarantined, files))


def latest_batch_events(files: DataFrame, limit: int = 10) -> DataFrame:
    """The newest batch and its ``limit`` newest events that belong to it or to no batch,
    newest first. A replayed file stays the batch it was, so it does not become the newest."""
    ledger = batch_ledger(files)
    newest = ledger.orderBy(F.col("created_at").desc(), F.col("batch_id").desc()).limit(1).select(
        F.col("batch_id").alias("newest_batch_id"), "file_name", "rows", "last_seen_at")
    events = ledger_events(files)
    order = [F.col("event_time").desc(), F.col("file_id").desc(), F.col("event_type").desc()]
    # the newest batch is one row
    joined = events.join(F.broadcast(newest), F.col("batch_id").isNull()
                         | (F.col("batch_id") == F.col("newest_batch_id")), "inner")
    top = joined.orderBy(*order).limit(limit)
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return top.select("newest_batch_id", F.col("file_name").alias("batch_file_name"), "rows",
                      F.row_number().over(w).cast("int").alias("event_rank"), "batch_id", "file_id",
                      "event_time", "event_type", "severity", "message")
