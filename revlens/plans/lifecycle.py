"""The whole training flow as one Spark application.

ingest -> validate -> clean and split -> prepare feedback -> merge corrections into
train -> drift baseline -> train and select -> acceptance gate -> drift check of the
test split. Each stage's output is written under ``out_dir`` (tables are the hand-off
between stages, as in the original flow) and timed; the timings form a stage log
that ``stage_throughput`` reads.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.labels import is_label
from revlens.operators import drift as drift_ops
from revlens.operators import feedback as fb_ops
from revlens.operators import prepare as prep_ops
from revlens.operators import quality as quality_ops
from revlens.plans.training import train_models

SUMMARY_SCHEMA = (
    "run_id string, raw_rows bigint, processed_rows bigint, rejected_rows bigint, rejected_ratio double, "
    "feedback_rows bigint, augmented_rows bigint, candidates bigint, accepted_candidates bigint, "
    "selected_model string, test_macro_f1 double, accepted boolean, drift_score double, drift_detected boolean, "
    "validation_status string, status string, total_seconds double")


class _Stages:
    def __init__(self, run_id: str):
        self.run_id = run_id
        self.rows = []

    def timed(self, stage: str, action):
        start = time.perf_counter()
        result, count = action()
        self.rows.append((self.run_id, stage, time.perf_counter() - start, count))
        return result


def _save(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    path = os.path.join(out_dir, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_lifecycle(spark: SparkSession, source: DataFrame, feedback_lines: DataFrame, candidates: DataFrame,
                  out_dir: str, seed: int = 42, as_of: str = "2026-11-01 00:00:00",
                  max_rows_total: int = 15000) -> DataFrame:
    """Runs every stage and returns the one-row summary (also written to ``summary``)."""
    run_id = "run-" + uuid.uuid4().hex[:12]
    st = _Stages(run_id)
    t0 = time.perf_counter()

    def ingest():
        kept = prep_ops.ingest_public_reviews(source, max_rows_total, seed, "public_reviews", as_of)
        order = prep_ops.seeded_shuffle(kept.select("seq"), seed, "seq")
        raw = kept.join(order, "seq").withColumnRenamed("shuffle_rank", "row_no")
        raw = _save(raw, out_dir, "raw_reviews")
        return raw, raw.count()
    raw = st.timed("ingest", ingest)

    def validate():
        report = _save(quality_ops.validate_review_table(raw), out_dir, "validation")
        return quality_ops.enforce_validation(report, fail=False), raw.count()
    validation_status = st.timed("validate", validate)

    def preprocess():
        prepared = _save(prep_ops.preprocess_reviews(raw, seed=seed), out_dir, "prepared")
        return prepared, prepared.count()
    prepared = st.timed("preprocess", preprocess)

    def feedback():
        validated = fb_ops.validate_feedback(fb_ops.read_feedback_log(feedback_lines))
        corrections = _save(fb_ops.feedback_to_reviews(fb_ops.latest_corrections(validated, 1000)), out_dir,
                            "corrections")
        return corrections, corrections.count()
    corrections = st.timed("prepare_feedback", feedback)

    def merge():
        train = prepared.where(F.col("split") == "train").join(raw.select("row_no", "source"), "row_no")
        merged = fb_ops.merge_feedback(train, corrections)
        merged = merged.withColumn("row_no", F.xxhash64("review_id", "review_text", "sentiment"))
        merged = _save(merged, out_dir, "train_augmented")
        return merged, merged.count()
    augmented = st.timed("merge_feedback", merge)

    def baseline():
        b = _save(drift_ops.drift_baseline(augmented.where(is_label("sentiment"))), out_dir, "baseline")
        return b, augmented.count()
    st.timed("baseline", baseline)

    holdout = prepared.where(F.col("split").isin("validation", "test")).select(
        "row_no", "review_text", "sentiment", "split")
    splits = augmented.select("row_no", "review_text", "sentiment", F.lit("train").alias("split")).unionByName(holdout)

    def train():
        board, model, gate = train_models(spark, None, candidates, seed, out_dir=os.path.join(out_dir, "training"),
                                          splits=splits)
        return (board, gate), board.count()
    board, gate = st.timed("train", train)

    def drift():
        test = prepared.where(F.col("split") == "test")
        report = _save(drift_ops.drift_report(augmented, test), out_dir, "drift")
        return report, test.count()
    drift_row = st.timed("drift", drift).first()

    gate_row = gate.first()
    counts = prepared.groupBy().agg(F.count_if(F.col("rejection_reason").isNull()).alias("kept"),
                                    F.count_if(F.col("rejection_reason").isNotNull()).alias("rejected")).first()
    board_counts = board.groupBy().agg(F.count(F.lit(1)).alias("n"), F.count_if("accepted").alias("acc")).first()
    raw_rows = st.rows[0][3]
    summary = spark.createDataFrame([(
        run_id, raw_rows, counts["kept"], counts["rejected"],
        (counts["rejected"] / raw_rows) if raw_rows else 0.0, corrections.count(), augmented.count(),
        board_counts["n"], board_counts["acc"], gate_row["candidate_name"], gate_row["macro_f1"],
        gate_row["accepted"], drift_row["score"], drift_row["drift_detected"], validation_status,
        "success" if gate_row["accepted"] else "rejected", time.perf_counter() - t0)], SUMMARY_SCHEMA)
    summary.write.mode("overwrite").parquet(os.path.join(out_dir, "summary"))
    spark.createDataFrame([(r, s, float(sec), int(n), ) for r, s, sec, n in st.rows],
                          "run_id string, stage string, seconds double, row_count bigint") \
        .withColumn("recorded_at", F.current_timestamp()) \
        .write.mode("append").parquet(os.path.join(out_dir, "stage_timings"))
    return summary
