"""Drift detection and the retraining decision.

A baseline is a long table (section, key, value): class and rating priors, length
moments, and mean and population variance of TF-IDF weights on a 50-term
vocabulary, where rows without a term count as zeros. Current data is compared with
it by label distribution (total variation distance), mean length and the relative
movement of the TF-IDF moments. Retraining is decided per drift check from the
drift result, the feedback log as of that check, and a cooldown after triggers.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.rows import long_rows
from revlens.functions.text import char_length, default_stop_words
from revlens.operators.features import fit_vocabulary, term_counts
from revlens.operators.feedback import feedback_time
from revlens.operators.quality import length_stats
from revlens.operators.ranking import running_totals
from revlens.session import materialize

DRIFT_THRESHOLD = 0.25
DEFAULT_CUTOFF = "2026-10-01 00:00:00"


def _stop(stop_words):
    return default_stop_words() if stop_words is None else stop_words


def split_by_time(reviews: DataFrame, cutoff=DEFAULT_CUTOFF, time_col: str = "ingested_at"):
    """(baseline, current): rows before the cutoff and rows on or after it; NULL times excluded."""
    c = F.lit(cutoff).cast("timestamp")
    return reviews.where(F.col(time_col) < c), reviews.where(F.col(time_col) >= c)


def id_term_counts(rows: DataFrame, ngram_min: int = 1, ngram_max: int = 2, stop_words=None,
                   id_col: str = "row_no", text_col: str = "review_text") -> DataFrame:
    """(id, term, count) with rows hash-partitioned by id once, up front.

    Counting per (id, term) and every per-row sum later run inside those partitions.
    The table is worked out anew by each step that reads it, as it is far larger than
    the texts; steps should store what little they take from it.
    """
    return term_counts(rows, id_col, text_col, ngram_min, ngram_max, _stop(stop_words))


def term_stats(counts: DataFrame) -> DataFrame:
    """(term, df, total): rows holding the term and its occurrences."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("total"))


def most_frequent(stats: DataFrame, k: int) -> DataFrame:
    """The k terms with most occurrences, ties alphabetical (a top-k, at most k rows)."""
    return stats.orderBy(F.col("total").desc(), F.col("term").asc()).limit(int(k))


def tracked_vocabulary(rows: DataFrame, n_terms: int = 50, ngram_min: int = 1, ngram_max: int = 2,
                       stop_words=None, id_col: str = "row_no", text_col: str = "review_text") -> DataFrame:
    """The ``n_terms`` most frequent terms (ties alphabetical) with their idf on ``rows``."""
    counts = term_counts(rows, id_col, text_col, ngram_min, ngram_max, _stop(stop_words))
    return fit_vocabulary(counts, id_col, rows.count(), min_df=1, max_features=n_terms)


def only_terms(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """The rows of (id, term, count) that hold one of a few terms.

    Spark moves a semi join below the counting, so other terms are dropped uncounted.
    """
    return counts.join(F.broadcast(terms.select("term")), "term", "left_semi")


def moments_from_counts(counts: DataFrame, terms: DataFrame, n_rows: int, id_col: str = "row_no") -> DataFrame:
    """(term, mean, variance) of L2-normalized TF-IDF weights over ``n_rows`` rows.

    ``counts`` is (id, term, count) partitioned by id; ``terms`` is the tracked vocabulary,
    a few rows with the ``df`` that each term has in ``counts``; weights are normalized over
    those terms only; rows without them count as zeros. Variance is population variance
    floored at 0.
    """
    idf = terms.select("term", (F.log(F.lit(1.0 + n_rows) / (F.lit(1.0) + F.col("df"))) + 1.0).alias("idf"))
    raw = only_terms(counts, terms).join(F.broadcast(idf), "term").withColumn("__raw", F.col("count") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("__raw") * F.col("__raw")).over(Window.partitionBy(id_col)))
    weights = raw.withColumn("w", F.col("__raw") / norm)
    n = float(max(n_rows, 1))
    sums = weights.groupBy("term").agg(F.sum("w").alias("s1"), F.sum(F.col("w") * F.col("w")).alias("s2"))
    out = terms.select("term").join(sums, "term", "left").select(
        "term", (F.coalesce(F.col("s1"), F.lit(0.0)) / n).alias("mean"),
        (F.coalesce(F.col("s2"), F.lit(0.0)) / n).alias("__m2"))
    return out.select("term", "mean", F.greatest(F.col("__m2") - F.col("mean") * F.col("mean"),
                                                 F.lit(0.0)).alias("variance"))


def tfidf_moments(rows: DataFrame, terms: DataFrame, ngram_min: int = 1, ngram_max: int = 2, stop_words=None,
                  id_col: str = "row_no", text_col: str = "review_text") -> DataFrame:
    """(term, mean, variance) of L2-normalized TF-IDF weights over ALL rows, with the idf fitted on them."""
    counts = only_terms(id_term_counts(rows, ngram_min, ngram_max, stop_words, id_col, text_col), terms)
    fitted = terms.select("term").join(term_stats(counts), "term", "left").select(
        "term", F.coalesce(F.col("df"), F.lit(0)).alias("df"))
    return moments_from_counts(counts, fitted, rows.count(), id_col)


def drift_baseline(rows: DataFrame, n_terms: int = 50, vocabulary_cap: int = 100,
                   stop_words=None, id_col: str = "row_no", text_col: str = "review_text") -> DataFrame:
    """Baseline statistics as (section, key, value).

    Sections: sentiment_prior, rating_prior (shares), length (mean, variance,
    median, p95, p99, min, max), vocabulary_size (min(cap, terms)), tfidf_mean and tfidf_variance per tracked term.
    The tracked terms are the n_terms most frequent of the same term counts. The size is
    capped, so the leading terms tell both; these few are stored, as several steps read them.
    """
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    s_prior = (rows.groupBy(F.col("sentiment").cast("string").alias("key")).agg(F.count(F.lit(1)).alias("n"))
               .select(F.lit("sentiment_prior").alias("section"), "key", (F.col("n") / total).alias("value")))
    r_prior = (rows.groupBy(F.col("rating").cast("string").alias("key")).agg(F.count(F.lit(1)).alias("n"))
               .select(F.lit("rating_prior").alias("section"), "key", (F.col("n") / total).alias("value")))
    stats = length_stats(rows, text_col)
    keys = ["mean", "variance", "median", "p95", "p99", "min", "max"]
    length = stats.select(F.explode(long_rows(["section", "key", "value"],
                                              [("length", k, F.col(k).cast("double")) for k in keys])).alias("r")
                          ).select("r.*")
    counts = id_term_counts(rows, 1, 2, stop_words, id_col, text_col)
    leading = materialize(most_frequent(term_stats(counts), max(n_terms, vocabulary_cap)), "leading-terms")
    vocab_size = leading.groupBy().agg(F.least(F.count(F.lit(1)), F.lit(vocabulary_cap)).cast("double")
                                        .alias("value")).select(F.lit("vocabulary_size").alias("section"),
                                                                F.lit("terms").alias("key"), "value")
    moments = moments_from_counts(counts, most_frequent(leading, n_terms), rows.count(), id_col)
    tfidf = moments.select(F.explode(long_rows(["section", "key", "value"],
                                               [("tfidf_mean", F.col("term"), F.col("mean")),
                                                ("tfidf_variance", F.col("term"), F.col("variance"))])).alias("r")
                           ).select("r.*")
    out = s_prior
    for part in (r_prior, length, vocab_size, tfidf):
        out = out.unionByName(part)
    return out


def distribution_drift(baseline: DataFrame, current: DataFrame, label_col: str = "sentiment") -> DataFrame:
    """Total variation distance between the label distributions; totals floored at 1.

    One pass over both inputs: per label the baseline and current counts, then the
    distance over the small per-label table.
    """
    both = (baseline.select(F.col(label_col).alias("label"), F.lit(1).alias("b"), F.lit(0).alias("c"))
            .unionByName(current.select(F.col(label_col).alias("label"), F.lit(0).alias("b"), F.lit(1).alias("c"))))
    per = both.groupBy("label").agg(F.sum("b").alias("nb"), F.sum("c").alias("nc"))
    whole = Window.partitionBy(F.lit(0))
    tb = F.greatest(F.sum("nb").over(whole), F.lit(1))
    tc = F.greatest(F.sum("nc").over(whole), F.lit(1))
    per = per.withColumn("__d", F.abs(F.col("nb") / tb - F.col("nc") / tc)).withColumn("__tb", F.sum("nb").over(whole)) \
        .withColumn("__tc", F.sum("nc").over(whole))
    return per.groupBy().agg(F.coalesce(F.max("__tb"), F.lit(0)).cast("long").alias("baseline_rows"),
                             F.coalesce(F.max("__tc"), F.lit(0)).cast("long").alias("current_rows"),
                             (F.coalesce(F.sum("__d"), F.lit(0.0)) / 2.0).alias("drift"))


def _relative_delta(ref: Column, cur: Column) -> Column:
    return F.abs(cur - ref) / F.greatest(F.abs(ref), F.lit(0.001))


def feature_drift(baseline: DataFrame, current: DataFrame, n_terms: int = 50, stop_words=None,
                  current_ngrams: tuple | None = None, id_col: str = "row_no",
                  text_col: str = "review_text") -> DataFrame:
    """Average relative change of TF-IDF means and variances on the baseline's terms.

    ``current_ngrams`` defaults to the baseline's (1, 2); (1, 1) refits the current
    side on unigrams only, so tracked bigrams read 0.
    """
    stops = _stop(stop_words)
    base_counts = id_term_counts(baseline, 1, 2, stops, id_col, text_col)
    tracked = materialize(most_frequent(term_stats(base_counts), n_terms), "tracked-terms")  # several steps read it
    ref = moments_from_counts(base_counts, tracked, baseline.count(), id_col)
    lo, hi = current_ngrams or (1, 2)
    cur = tfidf_moments(current, tracked, lo, hi, stops, id_col, text_col)
    joined = ref.join(cur.select("term", F.col("mean").alias("cm"), F.col("variance").alias("cv")), "term")
    return joined.groupBy().agg(
        F.coalesce(F.avg(_relative_delta(F.col("mean"), F.col("cm"))), F.lit(0.0)).alias("mean_delta"),
        F.coalesce(F.avg(_relative_delta(F.col("variance"), F.col("cv"))), F.lit(0.0)).alias("variance_delta"))


def drift_report(baseline: DataFrame, current: DataFrame, threshold: float = DRIFT_THRESHOLD, n_terms: int = 50,
                 stop_words=None, current_ngrams: tuple | None = None, id_col: str = "row_no",
                 text_col: str = "review_text") -> DataFrame:
    """One row: length, label, mean and variance deltas, score (their maximum) and flag (score > threshold)."""
    length = char_length(F.coalesce(F.col(text_col), F.lit(""))).cast("double")
    lengths = (baseline.select(length.alias("l"), F.lit(1).alias("b"))
               .unionByName(current.select(length.alias("l"), F.lit(0).alias("b"))))
    means = lengths.groupBy().agg(F.avg(F.when(F.col("b") == 1, F.col("l"))).alias("mb"),
                                  F.avg(F.when(F.col("b") == 0, F.col("l"))).alias("mc"))
    length_delta = means.select(F.lit("length_delta").alias("metric"), (F.abs(F.coalesce("mc", F.lit(0.0))
                                - F.coalesce("mb", F.lit(0.0))) / F.greatest(F.lit(1.0), F.coalesce("mb", F.lit(0.0))))
                                .alias("value"))
    label = distribution_drift(baseline, current).select(F.lit("label_delta").alias("metric"),
                                                         F.col("drift").alias("value"))
    feat = feature_drift(baseline, current, n_terms, stop_words, current_ngrams, id_col, text_col)
    feats = feat.select(F.explode(long_rows(["metric", "value"], [("mean_delta", F.col("mean_delta")),
                                                                  ("variance_delta", F.col("variance_delta"))]))
                        .alias("m")).select("m.*")
    parts = length_delta.unionByName(label).unionByName(feats)

    def pick(name):
        return F.max(F.when(F.col("metric") == name, F.col("value")))

    row = parts.groupBy().agg(*[pick(n).alias(n) for n in ("length_delta", "label_delta", "mean_delta",
                                                           "variance_delta")])
    score = F.greatest("length_delta", "label_delta", "mean_delta", "variance_delta")
    return row.select("length_delta", "label_delta", "mean_delta", "variance_delta", score.alias("score"),
                      (score > F.lit(threshold)).alias("drift_detected"))


# ---------------------------------------------------------------- retraining decision

def _cooldown_segments(checks: DataFrame, wants_col: str, hours: float, key_col: str = "deployment") -> DataFrame:
    """Adds __seg: wants of one deployment split where the gap to the previous want
    is at least the cooldown, since such a want is accepted whatever came before."""
    w = Window.partitionBy(key_col).orderBy("checked_at", "check_id")
    wants = checks.where(F.col(wants_col))
    prev = F.lag("checked_at").over(w)
    gap_ok = prev.isNull() | (F.col("checked_at") >= prev + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(float(hours) * 3600.0)))
    flagged = wants.withColumn("__start", gap_ok.cast("int"))
    return flagged.withColumn("__seg", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def apply_cooldown(checks: DataFrame, wants_col: str = "wants_trigger", hours: float = 6.0,
                   key_col: str = "deployment") -> DataFrame:
    """Adds ``accepted``: a wanted trigger is accepted unless it falls before the last
    accepted trigger of its deployment plus ``hours``; suppressed wants do not extend
    the cooldown. ``hours`` <= 0 accepts every want.

    Only wanted checks are examined. They are cut into independent segments at gaps
    of at least ``hours``; the greedy rule then runs per segment in pandas.
    """
    if hours is None or hours <= 0:
        return checks.withColumn("accepted", F.col(wants_col))
    segs = _cooldown_segments(checks, wants_col, hours, key_col).select(
        key_col, "__seg", "check_id", "checked_at")
    limit = pd.Timedelta(hours=float(hours))

    def greedy(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["checked_at", "check_id"])
        last = None
        accepted = []
        for t in pdf["checked_at"]:
            ok = last is None or t >= last + limit
            accepted.append(ok)
            if ok:
                last = t
        return pd.DataFrame({"check_id": pdf["check_id"].to_numpy(), "accepted": accepted})

    decided = segs.groupBy(key_col, "__seg").applyInPandas(greedy, "check_id long, accepted boolean")
    out = checks.join(decided.withColumnRenamed("check_id", "__cid"), F.col("check_id") == F.col("__cid"), "left")
    return out.withColumn("accepted", F.coalesce(F.col("accepted"), F.lit(False))).drop("__cid")


def retrain_cooldown(checks: DataFrame, hours: float = 6.0, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Per check: whether drift wants a trigger and the action after the cooldown."""
    wants = F.coalesce(F.col("drift_detected"), F.lit(False)) | F.coalesce(F.col("drift_score") > threshold,
                                                                          F.lit(False))
    base = checks.select("check_id", "deployment", "checked_at", wants.alias("wants_trigger"))
    decided = apply_cooldown(base, "wants_trigger", hours)
    action = (F.when(~F.col("wants_trigger"), "continue_monitoring")
              .when(F.col("accepted"), "trigger_retraining").otherwise("cooldown_active"))
    return decided.select("check_id", "deployment", "wants_trigger", action.alias("action"))


def feedback_as_of(scan: DataFrame, checks: DataFrame, window_hours: float = 72.0) -> DataFrame:
    """Feedback summary at each check time: objects dated at or before it, or undated.

    count, matches, accuracy and recent corrections (dated within ``window_hours``
    before the check, or undated). Events and check points share one timeline; a
    running sum bucketed by day gives the totals at every point.
    """
    objects = scan.where(F.col("tag").isNull())
    t = feedback_time()
    match = F.col("predicted_sentiment").eqNullSafe(F.col("actual_sentiment"))
    floor_ts = F.lit("0001-01-01 00:00:00").cast("timestamp")
    events = objects.select(
        F.coalesce(t, floor_ts).alias("ts"), F.lit(0).alias("ord"), F.lit(None).cast("long").alias("check_id"),
        F.lit(None).cast("string").alias("side"), F.lit(1).alias("n"), match.cast("int").alias("m"),
        (~match & t.isNotNull()).cast("int").alias("cd"), (~match & t.isNull()).cast("int").alias("cu"))
    window = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(window_hours) * 3600.0))
    upper = checks.select(F.col("checked_at").alias("ts"), F.lit(1).alias("ord"), "check_id",
                          F.lit("upper").alias("side"))
    lower = checks.select((F.col("checked_at") - window).alias("ts"), F.lit(-1).alias("ord"), "check_id",
                          F.lit("lower").alias("side"))
    zeros = [F.lit(0).alias(c) for c in ("n", "m", "cd", "cu")]
    points = upper.select("*", *zeros).unionByName(lower.select("*", *zeros))
    timeline = events.unionByName(points).withColumn("__day", F.to_date("ts"))
    cum = running_totals(timeline, "__day", [F.col("ts"), F.col("ord"), F.col("check_id")], ["n", "m", "cd", "cu"])
    at = cum.where(F.col("check_id").isNotNull())
    per = at.groupBy("check_id").agg(
        F.max(F.when(F.col("side") == "upper", F.col("cum_n"))).alias("count"),
        F.max(F.when(F.col("side") == "upper", F.col("cum_m"))).alias("matches"),
        (F.max(F.when(F.col("side") == "upper", F.col("cum_cd")))
         - F.max(F.when(F.col("side") == "lower", F.col("cum_cd")))
         + F.max(F.when(F.col("side") == "upper", F.col("cum_cu")))).alias("recent_corrections"))
    return per.select("check_id", F.col("count").cast("long"), F.col("matches").cast("long"),
                      F.when(F.col("count") > 0, F.col("matches") / F.col("count")).alias("accuracy"),
                      F.col("recent_corrections").cast("long"))


def retraining_policy(checks: DataFrame, scan: DataFrame, threshold: float = DRIFT_THRESHOLD,
                      min_feedback_count: int = 10, min_accuracy: float = 0.8, min_corrections: int = 10,
                      window_hours: float = 72.0, cooldown_hours: float = 6.0) -> DataFrame:
    """Per drift check: the reasons to retrain and the action after the cooldown."""
    fb = feedback_as_of(scan, checks, window_hours)
    joined = checks.join(fb, "check_id", "left")
    drift = F.coalesce(F.col("drift_detected"), F.lit(False)) | F.coalesce(F.col("drift_score") > threshold,
                                                                          F.lit(False))
    acc_drop = ((F.coalesce(F.col("count"), F.lit(0)) >= min_feedback_count) & F.col("accuracy").isNotNull()
                & (F.col("accuracy") < min_accuracy))
    corr = F.coalesce(F.col("recent_corrections"), F.lit(0)) >= min_corrections
    reasons = F.array_compact(F.array(F.when(drift, F.lit("data_drift")),
                                      F.when(F.coalesce(acc_drop, F.lit(False)), F.lit("feedback_accuracy_drop")),
                                      F.when(corr, F.lit("feedback_correction_threshold"))))
    base = joined.select("check_id", "deployment", "checked_at", reasons.alias("reasons"))
    base = base.withColumn("__wants", F.size("reasons") > 0)
    decided = apply_cooldown(base, "__wants", cooldown_hours)
    action = (F.when(~F.col("__wants"), "continue_monitoring")
              .when(F.col("accepted"), "trigger_retraining").otherwise("cooldown_active"))
    return decided.select("check_id", "deployment", "checked_at", "reasons", action.alias("action"))
