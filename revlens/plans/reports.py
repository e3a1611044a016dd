"""Ready-to-run reports: each function takes a session and the folder holding the
input tables (``<name>.parquet``) and returns the report as a DataFrame.

These are the jobs a data team schedules; each composes the operators with the
default parameters of the review service. Time-dependent reports use AS_OF, the
end of the period the tables cover, so reruns give the same answer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.labels import LABELS, is_label, sentiment_from_rating
from revlens.functions.text import clean_text as clean_text_expr
from revlens.operators import drift as drift_ops
from revlens.operators import evaluate as eval_ops
from revlens.operators import feedback as fb_ops
from revlens.operators import intake as intake_ops
from revlens.operators import models as model_ops
from revlens.operators import prepare as prep_ops
from revlens.operators import quality as quality_ops
from revlens.operators import telemetry as tel_ops
from revlens.operators.features import FeatureSpec, count_features as count_features_op
from revlens.operators.features import tfidf_features as tfidf_features_op
from revlens.plans import datasets
from revlens.plans.intake_run import read_intake, take_in
from revlens.session import materialize, scratch_path
from revlens.sources import intake_csv
from revlens.sources.tables import read_table

AS_OF = "2026-11-01 00:00:00"
SEED = 42
MODEL_VERSION = "v1"
NB_SPEC = FeatureSpec(ngram_min=1, ngram_max=2, min_df=2, max_features=50000)


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _texts(spark, base_dir) -> DataFrame:
    return _t(spark, base_dir, "source_reviews").select("seq", "text")


def _nb_model(spark, base_dir) -> model_ops.LinearModel:
    reviews = _t(spark, base_dir, "review_rows")
    return model_ops.with_version(model_ops.fit_naive_bayes(reviews, spec=NB_SPEC, alpha=0.5), MODEL_VERSION)


# ---------------------------------------------------------------- preparation

def canonicalize_reviews(spark, base_dir):
    return datasets.store_canonical(_t(spark, base_dir, "source_reviews"), scratch_path(spark, "canonical"), "public_reviews", AS_OF)[0]


def label_from_rating(spark, base_dir):
    return _t(spark, base_dir, "review_rows").select(
        "row_no", "rating", sentiment_from_rating("rating").alias("derived_sentiment"))


def filter_eligible(spark, base_dir):
    return prep_ops.filter_eligible(_t(spark, base_dir, "source_reviews"))


def clean_text(spark, base_dir):
    return _t(spark, base_dir, "source_reviews").select("seq", clean_text_expr("text").alias("cleaned"))


def balanced_sample(spark, base_dir):
    return prep_ops.balanced_sample(_t(spark, base_dir, "source_reviews"), 15000)


def ingest_public_reviews(spark, base_dir):
    return datasets.store_raw_reviews(_t(spark, base_dir, "source_reviews"), scratch_path(spark, "ingest"), 15000, SEED, "public_reviews", AS_OF)


def ingest_report(spark, base_dir):
    """Where every source record of the ingest run went: converted, dropped by cause, kept per class and rating."""
    return prep_ops.ingest_report(_t(spark, base_dir, "source_reviews"), 15000)


def write_datasets(spark, base_dir):
    """The cleaned splits and the rejected reviews, exported as CSV datasets and read back."""
    return datasets.export_datasets(_t(spark, base_dir, "review_rows"), scratch_path(spark, "datasets"), SEED)


def reject_audit(spark, base_dir):
    return prep_ops.reject_audit(_t(spark, base_dir, "review_rows"))


def dedup_reviews(spark, base_dir):
    return prep_ops.dedup_reviews(_t(spark, base_dir, "review_rows"))


def seeded_shuffle(spark, base_dir):
    return prep_ops.seeded_shuffle(_t(spark, base_dir, "review_rows"), SEED)


def stratified_split(spark, base_dir):
    rows = _t(spark, base_dir, "review_rows").select("row_no", "sentiment")
    return prep_ops.stratified_split(rows, SEED).select("row_no", "sentiment", "split")


def preprocess_reviews(spark, base_dir):
    return datasets.store_splits(_t(spark, base_dir, "review_rows"), scratch_path(spark, "prepared"), SEED).drop("dataset")


def preprocess_summary(spark, base_dir):
    return prep_ops.preprocess_summary(prep_ops.preprocess_reviews(_t(spark, base_dir, "review_rows"), seed=SEED))


def clean_top_terms_by_class(spark, base_dir):
    """Top 15 terms of each sentiment among the rows kept after cleaning and de-duplication."""
    audited = prep_ops.reject_audit(_t(spark, base_dir, "review_rows"), keep_columns=["sentiment"])
    kept = audited.where(F.col("rejection_reason").isNull())
    return quality_ops.top_terms_by_class(kept)


# ---------------------------------------------------------------- quality

def quality_profile(spark, base_dir):
    return quality_ops.quality_profile(_t(spark, base_dir, "review_rows"))


def duplicate_counts(spark, base_dir):
    return quality_ops.duplicate_counts(_t(spark, base_dir, "review_rows"))


def label_conflicts(spark, base_dir):
    return quality_ops.label_conflicts(_t(spark, base_dir, "review_rows"))


def class_distribution(spark, base_dir):
    return quality_ops.class_distribution(_t(spark, base_dir, "review_rows"))


def length_stats(spark, base_dir):
    return quality_ops.length_stats(_t(spark, base_dir, "review_rows"))


def length_histogram(spark, base_dir):
    return quality_ops.length_histogram(_t(spark, base_dir, "review_rows"))


def label_domain_check(spark, base_dir):
    return quality_ops.label_domain_check(_t(spark, base_dir, "review_rows"))


def validate_review_table(spark, base_dir):
    """The stored validation report; a job that must not go on with bad data uses ``fail=True``."""
    return datasets.store_validation(_t(spark, base_dir, "review_rows"), scratch_path(spark, "validation"), fail=False)


def profile_reviews(spark, base_dir):
    return quality_ops.profile_reviews(_t(spark, base_dir, "review_rows"))


def top_terms(spark, base_dir):
    return quality_ops.top_terms(_t(spark, base_dir, "review_rows"), 20)


def top_terms_by_class(spark, base_dir):
    return quality_ops.top_terms_by_class(_t(spark, base_dir, "review_rows"), 15, 10)


# ---------------------------------------------------------------- features and models

def count_features(spark, base_dir):
    return count_features_op(_t(spark, base_dir, "review_rows"), "row_no", "review_text", NB_SPEC)


def tfidf_features(spark, base_dir):
    return tfidf_features_op(_t(spark, base_dir, "review_rows"), "row_no", "review_text", NB_SPEC)


def train_naive_bayes(spark, base_dir):
    return model_ops.naive_bayes_table(_nb_model(spark, base_dir))


def train_logistic(spark, base_dir):
    _, pred = model_ops.fit_logistic(_t(spark, base_dir, "review_rows"),
                                     spec=FeatureSpec(1, 2, 2, 2500, False), c=1.0, max_iter=1000, predictions=True)
    return pred


def train_ovr_logloss(spark, base_dir):
    _, pred = model_ops.fit_ovr_logloss(_t(spark, base_dir, "review_rows"),
                                        spec=FeatureSpec(1, 3, 2, 80000, True), alpha=1e-5, max_iter=2000,
                                        predictions=True)
    return pred


def score_reviews(spark, base_dir):
    return model_ops.score_texts(_nb_model(spark, base_dir), _texts(spark, base_dir), "seq", "text")


def explain_predictions(spark, base_dir):
    return model_ops.explain_predictions(_nb_model(spark, base_dir), _texts(spark, base_dir), "seq", "text", 5)


def feature_importance(spark, base_dir):
    return model_ops.feature_importance(_nb_model(spark, base_dir), 20)


def keyword_sentiment(spark, base_dir):
    return model_ops.keyword_sentiment(_texts(spark, base_dir), "seq", "text")


def score_saved_model(spark, base_dir):
    """Saves the naive Bayes model as version v1 under a fresh folder, then scores with it."""
    store = scratch_path(spark, "models")
    model_ops.save_model(_nb_model(spark, base_dir), store, MODEL_VERSION)
    return model_ops.score_saved_model(spark, store, MODEL_VERSION, _texts(spark, base_dir), "seq", "text")


def validate_requests(spark, base_dir):
    """Every source text as a scoring request; those that can't be served go to a dead-letter table."""
    return datasets.store_requests(_texts(spark, base_dir), scratch_path(spark, "requests"))[0]


# ---------------------------------------------------------------- evaluation

def _rating_pairs(spark, base_dir, valid_only: bool) -> DataFrame:
    reviews = _t(spark, base_dir, "review_rows")
    rows = reviews.where(is_label("sentiment")) if valid_only else reviews.where(F.col("sentiment").isNotNull())
    return rows.select(F.col("sentiment").alias("actual"), sentiment_from_rating("rating").alias("predicted"))


def class_report(spark, base_dir):
    return eval_ops.class_report(_rating_pairs(spark, base_dir, True))


def macro_metrics(spark, base_dir):
    return eval_ops.macro_metrics(_rating_pairs(spark, base_dir, False))


def confusion_matrix(spark, base_dir):
    from revlens.plans.training import test_split_confusion
    return test_split_confusion(_t(spark, base_dir, "review_rows"), SEED)


def _train_models(spark, base_dir):
    from revlens.plans.training import train_models as run
    return run(spark, _t(spark, base_dir, "review_rows"), _t(spark, base_dir, "model_candidates"), SEED,
               out_dir=scratch_path(spark, "training"), version=MODEL_VERSION)


def train_models(spark, base_dir):
    from revlens.plans.training import leaderboard_columns
    board, _, _ = _train_models(spark, base_dir)
    return leaderboard_columns(board)


def compare_candidates(spark, base_dir):
    board, _, _ = _train_models(spark, base_dir)
    return board


def select_model(spark, base_dir):
    board, _, _ = _train_models(spark, base_dir)
    return eval_ops.select_model(board)


def acceptance_gate(spark, base_dir):
    _, _, gate = _train_models(spark, base_dir)
    return gate


# ---------------------------------------------------------------- feedback

def _scan(spark, base_dir):
    return fb_ops.read_feedback_log(_t(spark, base_dir, "feedback_lines"))


def read_feedback_log(spark, base_dir):
    return _scan(spark, base_dir)


def validate_feedback(spark, base_dir):
    return fb_ops.validate_feedback(_scan(spark, base_dir)).select(
        "line_id", "reason", "feedback_id", "review_text", "predicted_sentiment", "actual_sentiment", "source",
        "submitted_at")


def _latest(spark, base_dir):
    return fb_ops.latest_corrections(fb_ops.validate_feedback(_scan(spark, base_dir)), 1000)


def latest_corrections(spark, base_dir):
    return _latest(spark, base_dir).select("line_id", "review_text", "actual_sentiment", "submitted_at")


def prepare_feedback(spark, base_dir):
    return datasets.store_corrections(_t(spark, base_dir, "feedback_lines"), scratch_path(spark, "corrections"))


def feedback_to_reviews(spark, base_dir):
    return fb_ops.feedback_to_reviews(_latest(spark, base_dir))


def _merged(spark, base_dir):
    prepared = prep_ops.preprocess_reviews(_t(spark, base_dir, "review_rows"), seed=SEED, more=("source",))
    return datasets.store_merged_train(prepared.where("split = 'train'"), feedback_to_reviews(spark, base_dir), scratch_path(spark, "merged"))


def merge_feedback(spark, base_dir):
    return _merged(spark, base_dir)[0]


def merge_report(spark, base_dir):
    """How many rows user corrections add to the training split."""
    _, counts = _merged(spark, base_dir)
    return spark.createDataFrame([tuple(counts.values())], ", ".join(f"{name} bigint" for name in counts))


def feedback_funnel(spark, base_dir):
    return fb_ops.feedback_funnel(fb_ops.validate_feedback(_scan(spark, base_dir)), 1000)


def feedback_accuracy(spark, base_dir):
    return fb_ops.feedback_accuracy(_scan(spark, base_dir), AS_OF, 72.0)


def capture_feedback(spark, base_dir):
    """Feedback objects as stored in the captured log, which takes each line once."""
    log = scratch_path(spark, "feedback-log")
    fb_ops.append_feedback(fb_ops.capture_feedback(_scan(spark, base_dir).where(F.col("tag").isNull()), AS_OF), log)
    return spark.read.parquet(log).drop("part")


# ---------------------------------------------------------------- drift

def _drift_split(spark, base_dir):
    return drift_ops.split_by_time(_t(spark, base_dir, "review_rows"))


def drift_baseline(spark, base_dir):
    return drift_ops.drift_baseline(_t(spark, base_dir, "review_rows").where(is_label("sentiment")))


def distribution_drift(spark, base_dir):
    return drift_ops.distribution_drift(*_drift_split(spark, base_dir))


def feature_drift(spark, base_dir):
    return drift_ops.feature_drift(*_drift_split(spark, base_dir))


def drift_report(spark, base_dir):
    return materialize(drift_ops.drift_report(*_drift_split(spark, base_dir)), "drift-report")


def retrain_cooldown(spark, base_dir):
    return drift_ops.retrain_cooldown(_t(spark, base_dir, "drift_checks"), 6.0)


def retraining_policy(spark, base_dir):
    return drift_ops.retraining_policy(_t(spark, base_dir, "drift_checks"), _scan(spark, base_dir))


# ---------------------------------------------------------------- intake

def _files(spark, base_dir):
    return _t(spark, base_dir, "intake_files")


def read_intake_csv(spark, base_dir):
    return intake_csv.read_intake_csv(_files(spark, base_dir))


def normalize_incoming(spark, base_dir):
    return intake_ops.normalize_incoming(intake_csv.parse_csv_files(_files(spark, base_dir)))


def _taken_in(spark, base_dir, table):
    """A table that an intake run over all arrivals leaves in a fresh folder."""
    out = scratch_path(spark, "intake")
    take_in(_files(spark, base_dir), out)
    return read_intake(spark, out, table)


def quarantine_batches(spark, base_dir):
    """Files turned away, as the intake run stores them next to their error events."""
    return _taken_in(spark, base_dir, "quarantine").select("file_id", "file_name", "reason", "bad_rows")


def batch_ledger(spark, base_dir):
    """The stored ledger: one row per distinct accepted file, however often it arrived."""
    return _taken_in(spark, base_dir, "ledger").select(
        "file_name", "content_sha256", "batch_id", "created_at", "last_seen_at", F.size("arrival_ids").cast("long").alias("arrivals"),
        "rows", "duplicate_ids", "label_counts")


def batch_event_log(spark, base_dir):
    """The stored log of what happened to every arrival."""
    return _taken_in(spark, base_dir, "events").select(
        "file_id", "event_type", "batch_id", "file_name", "severity", "message", "created_at")


def chunk_stats(spark, base_dir):
    return intake_ops.chunk_stats(_files(spark, base_dir))


def batch_summary(spark, base_dir):
    return intake_ops.batch_summary(intake_ops.chunk_stats(_files(spark, base_dir)))


def latest_batch_events(spark, base_dir):
    return intake_ops.latest_batch_events(_files(spark, base_dir))


def intake_result(spark, base_dir):
    return intake_ops.intake_result(_files(spark, base_dir))


# ---------------------------------------------------------------- telemetry

def _requests(spark, base_dir):
    return _t(spark, base_dir, "api_requests")


def event_rates(spark, base_dir):
    return tel_ops.event_rates(_requests(spark, base_dir))


def error_ratios(spark, base_dir):
    return tel_ops.error_ratios(_requests(spark, base_dir))


def latency_quantiles(spark, base_dir):
    return tel_ops.latency_quantiles(_requests(spark, base_dir))


def latency_anomaly(spark, base_dir):
    return tel_ops.latency_anomaly(tel_ops.latency_quantiles(_requests(spark, base_dir)))


def active_requests(spark, base_dir):
    return tel_ops.active_requests(_requests(spark, base_dir))


def traffic_totals(spark, base_dir):
    return tel_ops.traffic_totals(_requests(spark, base_dir))


def resource_utilization(spark, base_dir):
    return tel_ops.resource_utilization(_t(spark, base_dir, "metric_samples"))


def stage_throughput(spark, base_dir):
    return tel_ops.stage_throughput(_t(spark, base_dir, "stage_timings"))


def service_health(spark, base_dir):
    return tel_ops.service_health(_requests(spark, base_dir))


def table_dir(base_dir: str) -> str:
    return os.path.abspath(base_dir)


def sustained_alerts(spark, base_dir):
    from revlens.operators.alerts import evaluate_alerts
    return evaluate_alerts(_requests(spark, base_dir), _t(spark, base_dir, "metric_samples"),
                           _t(spark, base_dir, "drift_checks"), _t(spark, base_dir, "stage_timings"),
                           _t(spark, base_dir, "report_gauges"))


def lifecycle_summary(spark, base_dir):
    from revlens.plans.lifecycle import run_lifecycle
    return run_lifecycle(spark, _t(spark, base_dir, "source_reviews"), _t(spark, base_dir, "feedback_lines"),
                         _t(spark, base_dir, "model_candidates"), scratch_path(spark, "lifecycle"), SEED, AS_OF)


def invalid_input_rates(spark, base_dir):
    """Five-minute invalid-input (422) request rates per reason."""
    return tel_ops.invalid_input_rates(_requests(spark, base_dir))
