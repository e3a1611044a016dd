"""Jobs that leave stored datasets and the counts of their run under an output folder.

Each job writes its tables once, replacing those of the run before, and returns what it
stored. Counts of what went in and what was dropped are taken in the pass that writes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from revlens.functions.labels import LABELS, rating_from_label, sentiment_from_rating
from revlens.operators import feedback as fb_ops
from revlens.operators import prepare as prep_ops
from revlens.operators import quality as quality_ops
from revlens.session import materialize
from revlens.sources.review_csv import read_review_csv, write_review_csv
from revlens.sources.tables import REVIEW_COLUMNS

SPLITS = ("train", "validation", "test")
MAX_REQUEST_LENGTH = 5000


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _report(spark: SparkSession, path: str, facts: dict) -> dict:
    """Stores a small report as one JSON object."""
    spark.createDataFrame([tuple(facts.values())], ", ".join(
        f"{name} {'string' if value is None or isinstance(value, str) else 'bigint'}" for name, value in facts.items())).coalesce(1).write.mode(
        "overwrite").json(path)
    return facts


def store_canonical(source: DataFrame, out_dir: str, source_name: str = "public_reviews", as_of=None) -> tuple[DataFrame, dict]:
    """Source records as reviews, and how many were seen and dropped for want of a label."""
    counts = Observation()
    seen = source.observe(counts, F.count("*").alias("seen"), F.count_if(F.col("label").isNull()).alias("dropped"))
    stored = _stored(prep_ops.canonicalize_reviews(seen, source_name, as_of), f"{out_dir}/canonical_reviews")
    return stored, _report(source.sparkSession, f"{out_dir}/canonical_report", counts.get)


def store_raw_reviews(source: DataFrame, out_dir: str, max_rows_total: int = 15000, seed: int = 42, source_name: str = "public_reviews",
                      as_of=None) -> DataFrame:
    """The raw review table, with the report of where every source record went."""
    _stored(prep_ops.ingest_report(source, max_rows_total), f"{out_dir}/ingest_report")
    return _stored(prep_ops.ingest_public_reviews(source, max_rows_total, seed, source_name, as_of), f"{out_dir}/raw_reviews")


def seed_reviews(spark: SparkSession, per_class: int) -> DataFrame:
    """Generated reviews to start from when there are no others; all texts differ."""
    opinions = {"negative": "broke within days and support never answered", "neutral": "does its job, no more and no less",
                "positive": "works very well and was worth every cent"}
    things = F.array(*[F.lit(x) for x in ("kettle", "lamp", "headset", "backpack", "keyboard", "blender", "tent", "charger")])
    label = F.element_at(F.array(*[F.lit(x) for x in LABELS]), (F.col("id") / per_class).cast("int") + 1)
    number = F.col("id") % per_class
    opinion = F.create_map(*[F.lit(x) for pair in opinions.items() for x in pair])[F.col("sentiment")]
    return (spark.range(len(LABELS) * per_class).withColumn("sentiment", label).select(
        F.col("id").alias("row_no"), F.concat("sentiment", F.lit("-"), F.lpad(number.cast("string"), 4, "0")).alias("review_id"),
        F.concat(F.lit("The "), F.element_at(things, (number % 8).cast("int") + 1), F.lit(" from order "), (number + 1).cast("string"), F.lit(" "),
                 opinion, F.lit(".")).alias("review_text"),
        rating_from_label("sentiment").cast("int").alias("rating"), "sentiment", F.lit("seed_reviews").alias("source"),
        F.current_timestamp().alias("ingested_at")))


def ingest_or_reuse(spark: SparkSession, load: Callable[[], DataFrame], stored: DataFrame | None, out_dir: str, source_name: str = "public_reviews",
                    seed_rows: int = 300, may_fall_back: bool = True) -> tuple[DataFrame, dict]:
    """Raw reviews from the source or, if it can't be read, from the table of an earlier run.

    ``load`` reads the source records. If it fails, ``stored`` is reused, relabelled from its
    ratings, provided it has all review columns and a row of this source; else reviews are
    generated. The report names the rows used, the source's error and the distributions.
    Without ``may_fall_back`` the error is raised.
    """
    error = None
    try:
        rows = materialize(prep_ops.ingest_public_reviews(load(), source_name=source_name).withColumnRenamed("seq", "row_no"), "ingested")
        used = "source"
    except Exception as failure:
        if not may_fall_back:
            raise
        error = f"{type(failure).__name__}: {failure}"
        fits = stored is not None and set(REVIEW_COLUMNS) <= set(stored.columns) and not stored.where(F.col("source") == source_name).isEmpty()
        used = "stored" if fits else "generated"
        # Copied first, as the stored table may be the one that is replaced.
        rows = materialize(stored.withColumn("sentiment", sentiment_from_rating("rating")) if fits else seed_reviews(spark, seed_rows), "reused")
    counts = Observation()
    ratings = [F.count_if(F.col("rating") == r).alias(f"rating_{r}") for r in range(1, 6)]
    labels = [F.count_if(F.col("sentiment") == label).alias(label) for label in LABELS]
    kept = _stored(rows.select("row_no", *REVIEW_COLUMNS).observe(counts, F.count("*").alias("rows"), *labels, *ratings), f"{out_dir}/raw_reviews")
    return kept, _report(spark, f"{out_dir}/ingest_report", {"used": used, "source_error": error, **counts.get})


def store_validation(reviews: DataFrame, out_dir: str, fail: bool = True) -> DataFrame:
    """The validation report; raises ``ValidationFailed`` after storing it if an error check failed."""
    report = _stored(quality_ops.validate_review_table(reviews), f"{out_dir}/validation")
    quality_ops.enforce_validation(report, fail)
    return report


def store_splits(reviews: DataFrame, out_dir: str, seed: int = 42, more: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned rows in the parts train, validation, test and rejected of one table, and the summary."""
    prepared = prep_ops.preprocess_reviews(reviews, seed=seed, more=more)
    path = f"{out_dir}/prepared"
    prepared.withColumn("dataset", F.coalesce("split", F.lit("rejected"))).write.mode("overwrite").partitionBy("dataset").parquet(path)
    stored = reviews.sparkSession.read.parquet(path)
    prep_ops.preprocess_summary(stored).coalesce(1).write.mode("overwrite").json(f"{out_dir}/summary")
    return stored


def export_datasets(reviews: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """The splits and the rejected reviews as CSV datasets, read back with their origin in ``dataset``."""
    spark = reviews.sparkSession
    prepared = store_splits(reviews, out_dir, seed, more=("source", "ingested_at"))
    read = []
    for name in (*SPLITS, "rejected"):
        columns = [*REVIEW_COLUMNS, *(["rejection_reason"] if name == "rejected" else [])]
        write_review_csv(prepared.where(F.col("dataset") == name).select("row_no", *columns), f"{out_dir}/{name}.csv")
        rows = read_review_csv(spark, f"{out_dir}/{name}.csv", columns)
        reason = F.col("rejection_reason") if name == "rejected" else F.lit(None).cast("string")
        read.append(rows.select("row_no", *REVIEW_COLUMNS, reason.alias("rejection_reason"), F.lit(name).alias("dataset")))
    return read[0].unionByName(read[1]).unionByName(read[2]).unionByName(read[3])


def store_merged_train(train: DataFrame, corrections: DataFrame, out_dir: str) -> tuple[DataFrame, dict]:
    """The training split with user corrections folded in, and how many rows they added."""
    base, added, merged = Observation(), Observation(), Observation()
    rows = fb_ops.merge_feedback(train.observe(base, F.count("*").alias("n")), corrections.observe(added, F.count("*").alias("n")))
    stored = _stored(rows.observe(merged, F.count("*").alias("n")), f"{out_dir}/train_augmented")
    n_base, n_added, n_merged = (o.get["n"] for o in (base, added, merged))
    return stored, _report(train.sparkSession, f"{out_dir}/merge_report", {
        "base_rows": n_base, "correction_rows": n_added, "duplicates_removed": n_base + n_added - n_merged, "merged_rows": n_merged,
        "net_added_rows": n_merged - n_base})


def store_corrections(lines: DataFrame, out_dir: str, max_corrections: int = 1000) -> DataFrame:
    """Corrections from the feedback log, the lines turned away with their reasons, and the funnel."""
    validated = _stored(fb_ops.validate_feedback(fb_ops.read_feedback_log(lines)), f"{out_dir}/validated")
    _stored(validated.where("reason is not null").select("line_id", "log_file", "line_no", "reason"), f"{out_dir}/invalid_lines")
    _stored(fb_ops.feedback_funnel(validated, max_corrections), f"{out_dir}/funnel")
    return _stored(fb_ops.corrections_columns(fb_ops.latest_corrections(validated, max_corrections)), f"{out_dir}/corrections")


def request_reason(text: Column) -> Column:
    """Why a scoring request can't be served, NULL if it can; texts are judged as sent."""
    return (F.when(text.isNull(), "missing_review_text").when(F.length(text) == 0, "empty_review_text")
            .when(F.length(text) > MAX_REQUEST_LENGTH, "review_text_too_long"))


def store_requests(requests: DataFrame, out_dir: str) -> tuple[DataFrame, dict]:
    """Scoring requests (seq, text) with their verdict; those that can't be served also go to a dead-letter table."""
    counts = Observation()
    reasons = ("missing_review_text", "empty_review_text", "review_text_too_long")
    judged = requests.withColumn("reason", request_reason(F.col("text")))
    seen = judged.observe(counts, F.count("*").alias("requests"), *[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
    seen.where("reason is not null").select("seq", "text", "reason").write.mode("overwrite").parquet(f"{out_dir}/dead_letters")
    verdicts = judged.select("seq", F.col("reason").isNull().alias("valid"), "reason")
    return verdicts, _report(requests.sparkSession, f"{out_dir}/request_report", counts.get)
