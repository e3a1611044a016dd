"""User feedback: tolerant scan of the JSONL log, validation, newest correction per
text and label, conversion to training rows, merging into the training split,
funnel counts, accuracy against user labels, and capturing new feedback.

The log is a table of physical lines (line_id, log_file, line_no, line); each line
is parsed on its own with ``try_parse_json`` so a bad line never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.labels import LABELS, rating_from_label
from revlens.functions.rows import long_rows, settle
from revlens.functions.text import char_length, clean_text, strip_ws
from revlens.functions.times import first_present, parse_iso_timestamp
from revlens.sources.stored import append_once

FEEDBACK_FIELDS = ("review_text", "predicted_sentiment", "actual_sentiment", "source", "submitted_at",
                   "timestamp", "created_at")
# Lines of the log that share one part of the captured table.
LINES_PER_PART = 10_000_000
UNKNOWN_TIME = "1970-01-01 00:00:00"


def read_feedback_log(lines: DataFrame) -> DataFrame:
    """One row per non-blank line with its tag (invalid_json, not_object or NULL) and
    the object's fields as strings (NULL when absent or when the line is no object).

    Strict JSON: anything after the first value makes the line invalid.
    """
    body = strip_ws("line")
    parsed = lines.select("line_id", "log_file", "line_no", body.alias("__body")).where(F.col("__body") != "")
    parsed = parsed.withColumn("__v", F.try_parse_json("__body"))
    kind = F.schema_of_variant(F.col("__v"))
    is_object = kind.startswith("OBJECT")
    # The parser stops after the first value. Only a line that is one value and nothing else
    # still parses as the single item of an array and as the value of a field.
    item = F.try_parse_json(F.concat(F.lit("["), "__body", F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"v":'), "__body", F.lit("}")))
    whole = item.isNotNull() & field.isNotNull() & F.try_variant_get(item, "$[1]", "variant").isNull()
    tag = (F.when(F.col("__v").isNull() | ~whole, F.lit("invalid_json"))
           .when(~is_object, F.lit("not_object")))
    parsed = parsed.withColumn("tag", tag)
    fields = [F.when(F.col("tag").isNull(), F.try_variant_get("__v", f"$.{name}", "string")).alias(name)
              for name in FEEDBACK_FIELDS]
    return settle(parsed.select("line_id", "log_file", "line_no", "tag", *fields))


def feedback_time(scan: DataFrame | None = None) -> Column:
    """First non-empty of submitted_at, timestamp, created_at, parsed as ISO-8601 (NULL if bad)."""
    return parse_iso_timestamp(first_present("submitted_at", "timestamp", "created_at"))


def validate_feedback(scan: DataFrame, min_length: int = 20, max_length: int = 3000) -> DataFrame:
    """Per scanned line: the first failing reason, or a clean correction row.

    Reasons in order: the scan tag, empty_review_text, below_min_text_length,
    above_max_text_length, invalid_predicted_sentiment, invalid_actual_sentiment,
    not_a_correction. Valid rows get id feedback-<line_no>, source default
    'feedback' and their parsed time, or the epoch when unknown.
    """
    text = clean_text(F.coalesce(F.col("review_text"), F.lit("")))
    pred = F.lower(F.coalesce(strip_ws("predicted_sentiment"), F.lit("")))
    act = F.lower(F.coalesce(strip_ws("actual_sentiment"), F.lit("")))
    v = scan.select("line_id", "log_file", "line_no", "tag", text.alias("__text"), pred.alias("__pred"),
                    act.alias("__act"), "source", feedback_time().alias("__time"))
    length = char_length("__text")
    reason = (F.when(F.col("tag").isNotNull(), F.col("tag"))
              .when(length == 0, "empty_review_text")
              .when(length < min_length, "below_min_text_length")
              .when(length > max_length, "above_max_text_length")
              .when(~F.col("__pred").isin(*LABELS), "invalid_predicted_sentiment")
              .when(~F.col("__act").isin(*LABELS), "invalid_actual_sentiment")
              .when(F.col("__pred") == F.col("__act"), "not_a_correction"))
    v = v.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return settle(v.select(
        "line_id", "log_file", "line_no", "reason",
        F.when(ok, F.concat(F.lit("feedback-"), F.col("line_no").cast("string"))).alias("feedback_id"),
        F.when(ok, F.col("__text")).alias("review_text"),
        F.when(ok, F.col("__pred")).alias("predicted_sentiment"),
        F.when(ok, F.col("__act")).alias("actual_sentiment"),
        F.when(ok, F.coalesce(F.col("source"), F.lit("feedback"))).alias("source"),
        F.when(ok, F.coalesce(F.col("__time"), F.lit(UNKNOWN_TIME).cast("timestamp"))).alias("submitted_at")))


def _newest_first_key() -> Column:
    """Ordering struct: newer time first, then the later line of the log."""
    return F.struct(F.col("submitted_at"), F.col("log_file"), F.col("line_no"), F.col("line_id"))


def latest_corrections(validated: DataFrame, max_corrections: int = 1000) -> DataFrame:
    """Newest valid correction per (lowercased text, actual label), then the newest
    ``max_corrections`` overall.

    The per-key pick is an aggregate (max of an ordering struct), so a text repeated
    many times is combined before the shuffle; the final cap is a top-k.
    """
    valid = validated.where(F.col("reason").isNull())
    row = F.struct(_newest_first_key().alias("k"), F.col("feedback_id"), F.col("review_text"),
                   F.col("predicted_sentiment"), F.col("actual_sentiment"), F.col("source"))
    newest = (valid.groupBy(F.lower("review_text").alias("__key"), "actual_sentiment")
              .agg(F.max(row).alias("r")).select("r.*")
              .select("k.*", "feedback_id", "review_text", "predicted_sentiment", "actual_sentiment", "source"))
    return (newest.orderBy(F.col("submitted_at").desc(), F.col("log_file").desc(), F.col("line_no").desc())
            .limit(int(max_corrections)))


def corrections_columns(corr: DataFrame) -> DataFrame:
    return corr.select("line_id", "feedback_id", "review_text", "predicted_sentiment", "actual_sentiment",
                       "source", "submitted_at")


def feedback_to_reviews(corrections: DataFrame) -> DataFrame:
    """Kept corrections as review rows; id = feedback- + 16 hex digits of SHA-256('text|label')."""
    digest = F.substring(F.sha2(F.concat_ws("|", "review_text", "actual_sentiment"), 256), 1, 16)
    return corrections.select(
        F.concat(F.lit("feedback-"), digest).alias("review_id"), "review_text",
        rating_from_label("actual_sentiment").cast("int").alias("rating"),
        F.col("actual_sentiment").alias("sentiment"), F.lit("user_feedback_correction").alias("source"),
        F.col("submitted_at").alias("ingested_at"))


def merge_feedback(train: DataFrame, corrections: DataFrame) -> DataFrame:
    """Training rows then corrections (oldest to newest); the last row per
    (lowercased text, label) wins. A correction may sit beside a differently
    labelled copy of its text. Merging the same corrections again adds no rows.

    ``train`` needs row_no for its order; corrections are ordered by ingested_at.
    """
    t = train.select("review_id", "review_text", "rating", "sentiment", "source",
                     F.struct(F.lit(0).alias("origin"), F.col("row_no").cast("long").alias("pos"),
                              F.lit(None).cast("timestamp").alias("ts"),
                              F.lit(None).cast("string").alias("rid")).alias("__ord"))
    c = corrections.select("review_id", "review_text", "rating", "sentiment", "source",
                           F.struct(F.lit(1).alias("origin"), F.lit(0).cast("long").alias("pos"),
                                    F.col("ingested_at").alias("ts"), F.col("review_id").alias("rid")).alias("__ord"))
    both = t.unionByName(c)
    row = F.struct(F.col("__ord").alias("o"), "review_id", "review_text", "rating", "sentiment", "source")
    last = (both.groupBy(F.lower("review_text").alias("__key"), "sentiment").agg(F.max(row).alias("r"))
            .select("r.review_id", "r.review_text", "r.rating", "r.sentiment", "r.source"))
    return last


def feedback_funnel(validated: DataFrame, max_corrections: int = 1000) -> DataFrame:
    """(stage, reason, count): raw, invalid per reason, valid, deduplicated_away,
    capped_away and kept. reason is '' except for invalid rows."""
    counts = validated.groupBy(F.coalesce(F.col("reason"), F.lit("")).alias("reason")).agg(
        F.count(F.lit(1)).alias("count"))
    keys = (validated.where(F.col("reason").isNull())
            .select(F.lower("review_text").alias("k"), "actual_sentiment").distinct()
            .groupBy().agg(F.count(F.lit(1)).alias("count")).select(F.lit(None).cast("string").alias("reason"),
                                                                   "count"))
    invalid = counts.where(F.col("reason") != "").select(F.lit("invalid").alias("stage"), "reason", "count")
    totals = counts.unionByName(keys).groupBy().agg(
        F.sum(F.when(F.col("reason").isNotNull(), F.col("count")).otherwise(0)).alias("raw"),
        F.sum(F.when(F.col("reason") == "", F.col("count")).otherwise(0)).alias("valid"),
        F.sum(F.when(F.col("reason").isNull(), F.col("count")).otherwise(0)).alias("keys"))
    kept = F.least(F.col("keys"), F.lit(int(max_corrections)))
    summary = totals.select(F.explode(long_rows(["stage", "reason", "count"], [
        ("raw", "", F.col("raw")),
        ("valid", "", F.col("valid")),
        ("deduplicated_away", "", F.col("valid") - F.col("keys")),
        ("capped_away", "", F.col("keys") - kept),
        ("kept", "", kept)])).alias("s")).select("s.*")
    return invalid.unionByName(summary.select("stage", "reason", F.col("count").cast("long")))


def feedback_accuracy(scan: DataFrame, as_of, window_hours: float = 72.0) -> DataFrame:
    """count, matches, corrections, accuracy and recent corrections over the log's objects.

    A match compares the raw labels; two missing labels match. A correction is
    recent when it is undated or at or after as_of - window (no cutoff when the
    window is <= 0).
    """
    objects = scan.where(F.col("tag").isNull())
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    match = F.col("predicted_sentiment").eqNullSafe(F.col("actual_sentiment"))
    t = feedback_time()
    if window_hours is not None and window_hours > 0:
        cutoff = as_of_col - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(window_hours) * 3600.0))
        recent = t.isNull() | (t >= cutoff)
    else:
        recent = F.lit(True)
    return objects.agg(
        F.count(F.lit(1)).alias("count"), F.count_if(match).alias("matches"),
        F.count_if(~match).alias("corrections"),
        F.when(F.count(F.lit(1)) > 0, F.count_if(match) / F.count(F.lit(1))).cast("double").alias("accuracy"),
        F.count_if(~match & recent).alias("recent_corrections"))


def capture_feedback(objects: DataFrame, as_of, default_source: str = "demo") -> DataFrame:
    """Stamps feedback with time, correction flag and type, as the log writer does."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    is_corr = ~F.col("predicted_sentiment").eqNullSafe(F.col("actual_sentiment"))
    return objects.select(
        "line_id", "review_text", "predicted_sentiment", "actual_sentiment",
        F.coalesce(F.col("source"), F.lit(default_source)).alias("source"),
        F.coalesce(feedback_time(), as_of_col).alias("submitted_at"),
        is_corr.alias("is_correction"),
        F.when(is_corr, "correction").otherwise("confirmation").alias("feedback_type"))


CAPTURED = ("line_id long, review_text string, predicted_sentiment string, actual_sentiment string, source string, "
            "submitted_at timestamp, is_correction boolean, feedback_type string, part int")


def append_feedback(captured: DataFrame, log_path: str) -> None:
    """Adds captured rows to the log table, each line_id once however often it is sent."""
    append_once(captured.withColumn("part", (F.col("line_id") / LINES_PER_PART).cast("int")), log_path, CAPTURED, ["line_id"], "part")
