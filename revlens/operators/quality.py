"""Data-quality checks and profiles of a review table.

Every report is built from partial + final aggregates in long (key, value) form, so
no single task holds a whole column; exact quantiles of text length come from the
length histogram (lengths are small integers) instead of a sorted copy of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.labels import LABELS
from revlens.functions.rows import long_rows
from revlens.functions.text import (char_length, clean_text, default_stop_words, explode_terms, strip_ws,
                                    with_terms)
from revlens.sources.tables import REVIEW_COLUMNS


def _stripped_len():
    return char_length(F.coalesce(strip_ws("review_text"), F.lit("")))


def quality_profile(reviews: DataFrame, min_length: int = 20, max_length: int = 3000) -> DataFrame:
    """One row: rows, NULLs per column, bad ratings, empty / short / long stripped texts."""
    length = _stripped_len()
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in REVIEW_COLUMNS]
    aggs += [
        F.count_if(F.col("rating").isNull() | ~F.col("rating").between(1, 5)).alias("invalid_ratings"),
        F.count_if(length == 0).alias("empty_texts"),
        F.count_if(length < min_length).alias("short_texts"),
        F.count_if(length > max_length).alias("long_texts"),
    ]
    return reviews.agg(*aggs)


def duplicate_counts(reviews: DataFrame) -> DataFrame:
    """Surplus rows by review id and by lowercased text; NULL counts as one value."""
    return reviews.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct("review_id"))).alias("duplicate_ids"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(F.lower("review_text").alias("t")))).alias(
            "duplicate_texts"))


def label_conflicts(reviews: DataFrame) -> DataFrame:
    """Texts (lowercased, stripped) carrying two or more distinct non-NULL labels."""
    key = F.lower(F.coalesce(strip_ws("review_text"), F.lit("")))
    return (reviews.select(key.alias("text_key"), "sentiment")
            .groupBy("text_key")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("sentiment").alias("labels"))
            .where(F.col("labels") >= 2))


def class_distribution(reviews: DataFrame) -> DataFrame:
    """Counts and shares per sentiment value and per rating value, with the imbalance ratio."""
    pairs = F.array(
        F.struct(F.lit("sentiment").alias("dimension"), F.col("sentiment").cast("string").alias("value")),
        F.struct(F.lit("rating").alias("dimension"), F.col("rating").cast("string").alias("value")))
    counts = (reviews.select(F.explode(pairs).alias("p")).select("p.*")
              .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("count")))
    per_dim = Window.partitionBy("dimension")
    allowed = F.when((F.col("dimension") == "sentiment") & F.col("value").isin(*LABELS), F.col("count"))
    whole = Window.partitionBy(F.lit(0))
    hi = F.max(allowed).over(whole)
    lo = F.min(allowed).over(whole)
    return counts.select(
        "dimension", "value", "count",
        (F.col("count") / F.sum("count").over(per_dim)).alias("share"),
        F.coalesce(hi / lo, F.lit(0.0)).cast("double").alias("imbalance"))


def imbalance_ratio(reviews: DataFrame) -> DataFrame:
    """One row: largest / smallest count among the allowed labels present, 0 if none."""
    counts = reviews.where(F.col("sentiment").isin(*LABELS)).groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.agg(F.coalesce(F.max("n") / F.min("n"), F.lit(0.0)).cast("double").alias("imbalance"))


def length_histogram_counts(lengths: DataFrame, len_col: str = "len") -> DataFrame:
    """(len, n) counts: bounded by the longest text, not by the number of rows."""
    return lengths.groupBy(len_col).agg(F.count(F.lit(1)).alias("n"))


def _cumulative(counts: DataFrame, len_col: str = "len") -> DataFrame:
    """Adds running bounds [__lo, __hi) of each value's 0-based ranks and the total.

    The window runs over one row per distinct length, a table bounded by the
    longest text rather than by the number of rows.
    """
    w = Window.partitionBy(F.lit(0)).orderBy(len_col)
    whole = Window.partitionBy(F.lit(0))
    return (counts.withColumn("__hi", F.sum("n").over(w))
            .withColumn("__lo", F.col("__hi") - F.col("n"))
            .withColumn("__total", F.sum("n").over(whole)))


def _quantile_agg(q: float, len_col: str = "len"):
    """Linear interpolation at 0-based position q*(n-1) over cumulative counts."""
    pos = F.lit(q) * (F.col("__total") - 1)
    lo_idx, hi_idx = F.floor(pos), F.ceil(pos)
    at_lo = F.min(F.when((F.col("__lo") <= lo_idx) & (lo_idx < F.col("__hi")), F.col(len_col)))
    at_hi = F.min(F.when((F.col("__lo") <= hi_idx) & (hi_idx < F.col("__hi")), F.col(len_col)))
    frac = F.max(pos - lo_idx)
    return (at_lo + (at_hi - at_lo) * frac).cast("double")


def length_stats(reviews: DataFrame, text_col: str = "review_text") -> DataFrame:
    """n, min, max, mean, sample variance, median, p95, p99 of text length (NULL as 0).

    All figures come from the (length, count) histogram, so they are exact and no
    task sorts the table. Variance uses integer sums: (N*S2 - S1^2) / (N*(N-1)).
    """
    lengths = reviews.select(char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("len"))
    cum = _cumulative(length_histogram_counts(lengths))
    dec = "decimal(38,0)"
    n = F.sum("n").cast(dec)
    s1 = F.sum(F.col("len").cast(dec) * F.col("n").cast(dec))
    s2 = F.sum(F.col("len").cast(dec) * F.col("len").cast(dec) * F.col("n").cast(dec))
    variance = F.when(n >= 2, ((n * s2 - s1 * s1).cast("double") / (n * (n - 1)).cast("double")))
    return cum.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
        F.min("len").cast("long").alias("min"), F.max("len").cast("long").alias("max"),
        (s1.cast("double") / n.cast("double")).alias("mean"),
        variance.alias("variance"),
        _quantile_agg(0.5).alias("median"), _quantile_agg(0.95).alias("p95"), _quantile_agg(0.99).alias("p99"))


def length_histogram(reviews: DataFrame, bins: int = 40, text_col: str = "review_text") -> DataFrame:
    """Equal-width histogram from min to max length; the last bin is closed.

    Bins are assigned to distinct lengths (a small table), so the row scan is one
    partial aggregate. Empty bins are filled from a generated 1..bins grid.
    """
    spark = reviews.sparkSession
    counts = length_histogram_counts(
        reviews.select(char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("len")))
    whole = Window.partitionBy(F.lit(0))
    b = float(bins)
    with_bounds = counts.withColumn("lo", F.min("len").over(whole)).withColumn("hi", F.max("len").over(whole))
    width = (F.col("hi") - F.col("lo")) / F.lit(b)
    guess = F.least(F.floor((F.col("len") - F.col("lo")) / width) + 1, F.lit(bins))

    def lower(bin_):
        return F.col("lo") + (bin_ - 1) * width

    def upper(bin_):
        return F.col("lo") + bin_ * width

    # floating edges decide membership: lower <= len < upper, the last bin closed
    adjusted = (F.when(F.col("len") < lower(F.col("__g")), F.col("__g") - 1)
                .when((F.col("len") >= upper(F.col("__g"))) & (F.col("__g") < bins), F.col("__g") + 1)
                .otherwise(F.col("__g")))
    binned = (with_bounds.withColumn("__g", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(guess))
              .withColumn("bin", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(adjusted).cast("int")))
    per_bin = binned.groupBy("bin").agg(F.sum("n").alias("count"), F.first("lo").alias("blo"),
                                        F.first("hi").alias("bhi"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    filled = grid.join(per_bin, "bin", "left")
    lo = F.max("blo").over(whole)
    hi = F.max("bhi").over(whole)
    w = (hi - lo) / F.lit(b)
    same = lo == hi
    return filled.select(
        "bin",
        F.when(same, lo).otherwise(lo + (F.col("bin") - 1) * w).cast("double").alias("lower"),
        F.when(same, lo).otherwise(lo + F.col("bin") * w).cast("double").alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def label_domain_check(reviews: DataFrame, allowed=LABELS) -> DataFrame:
    """Observed labels outside the allowed set ('invalid') and allowed labels never seen ('missing')."""
    spark = reviews.sparkSession
    observed = reviews.where(F.col("sentiment").isNotNull()).select("sentiment").distinct()
    invalid = observed.where(~F.col("sentiment").isin(*allowed)).select(
        F.lit("invalid").alias("kind"), F.col("sentiment").alias("label"))
    allowed_df = spark.createDataFrame([(a,) for a in allowed], "label string")
    missing = allowed_df.join(observed, allowed_df["label"] == observed["sentiment"], "left_anti").select(
        F.lit("missing").alias("kind"), "label")
    return invalid.unionByName(missing)


def validate_review_table(reviews: DataFrame, min_length: int = 20, max_length: int = 3000,
                          imbalance_warning_ratio: float = 3.0) -> DataFrame:
    """Every validation check as (check, severity, value, passed, status).

    Errors: null_values, duplicate_review_id, invalid_rating, invalid_sentiment,
    empty_review_text, missing_classes. Warnings: duplicate_review_text,
    short_review_text, long_review_text, label_conflicts, class_imbalance_ratio.
    status is 'failed' when any error check fails, else 'success'.
    """
    length = char_length(clean_text(F.coalesce(F.col("review_text"), F.lit(""))))
    nulls = sum((F.col(c).isNull().cast("long") for c in REVIEW_COLUMNS), F.lit(0))
    main = reviews.agg(
        F.sum(nulls).alias("null_values"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct("review_id"))).alias("duplicate_review_id"),
        F.count_if(F.col("rating").isNull() | ~F.col("rating").between(1, 5)).alias("invalid_rating"),
        F.count_if(length == 0).alias("empty_review_text"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(F.lower("review_text").alias("t")))).alias(
            "duplicate_review_text"),
        F.count_if(length < min_length).alias("short_review_text"),
        F.count_if(length > max_length).alias("long_review_text"))
    main_long = main.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).cast("double").alias("value")) for c in main.columns
    ])).alias("m")).select("m.*")
    labels = label_domain_check(reviews).groupBy().agg(
        F.count_if(F.col("kind") == "invalid").cast("double").alias("invalid_sentiment"),
        F.count_if(F.col("kind") == "missing").cast("double").alias("missing_classes"))
    labels_long = labels.select(F.explode(long_rows(["check", "value"], [
        ("invalid_sentiment", F.col("invalid_sentiment")),
        ("missing_classes", F.col("missing_classes"))])).alias("m")).select("m.*")
    conflicts = label_conflicts(reviews).groupBy().agg(
        F.count(F.lit(1)).cast("double").alias("value")).select(F.lit("label_conflicts").alias("check"), "value")
    imbalance = imbalance_ratio(reviews).select(F.lit("class_imbalance_ratio").alias("check"),
                                                F.col("imbalance").alias("value"))
    checks = main_long.unionByName(labels_long).unionByName(conflicts).unionByName(imbalance)
    errors = ["null_values", "duplicate_review_id", "invalid_rating", "invalid_sentiment",
              "empty_review_text", "missing_classes"]
    severity = F.when(F.col("check").isin(*errors), "error").otherwise("warning")
    passed = F.when(F.col("check") == "class_imbalance_ratio",
                    F.col("value") <= imbalance_warning_ratio).otherwise(F.col("value") == 0)
    out = checks.select("check", severity.alias("severity"), "value", passed.alias("passed"))
    failed_error = F.max(((F.col("severity") == "error") & ~F.col("passed")).cast("int")).over(
        Window.partitionBy(F.lit(0)))
    return out.withColumn("status", F.when(failed_error == 1, "failed").otherwise("success"))


class ValidationFailed(RuntimeError):
    """Raised when a validation report has a failed error check."""


def enforce_validation(report: DataFrame, fail: bool = True) -> str:
    """Returns the report status; raises ``ValidationFailed`` when failed and ``fail`` is set.

    Collects only the failed error checks (at most one row per check).
    """
    failed = report.where((F.col("severity") == "error") & ~F.col("passed")).select("check").collect()
    status = "failed" if failed else "success"
    if failed and fail:
        raise ValidationFailed("validation failed: " + ", ".join(r["check"] for r in failed))
    return status


def top_terms(reviews: DataFrame, k: int = 20, stop_words=None, ngram_min: int = 1, ngram_max: int = 2,
              text_col: str = "review_text") -> DataFrame:
    """The k most frequent terms (unigrams and bigrams by default) after stop-word removal."""
    stops = default_stop_words() if stop_words is None else stop_words
    terms = with_terms(reviews.select(text_col), text_col, "terms", ngram_min, ngram_max, stops).select(
        explode_terms("terms").alias("term")).where(F.col("term").isNotNull())
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col("term").asc()).limit(k)
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("count").desc(), F.col("term").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "count")


def top_terms_by_class(reviews: DataFrame, k: int = 15, m: int = 10, stop_words=None,
                       ngram_min: int = 1, ngram_max: int = 2, class_col: str = "sentiment",
                       text_col: str = "review_text") -> DataFrame:
    """Top k terms per label and the label's summed count over its top m.

    ``row_number() <= k`` lets Spark insert a partial per-partition limit before the
    shuffle, so each class moves at most k rows per partition.
    """
    stops = default_stop_words() if stop_words is None else stop_words
    terms = with_terms(reviews.select(F.col(class_col).alias("sentiment"), text_col), text_col, "terms",
                       ngram_min, ngram_max, stops).select("sentiment", explode_terms("terms").alias("term"))
    terms = terms.where(F.col("term").isNotNull())
    counts = terms.groupBy("sentiment", "term").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("sentiment").orderBy(F.col("count").desc(), F.col("term").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    total = F.sum(F.when(F.col("rank") <= m, F.col("count")).otherwise(0)).over(
        Window.partitionBy("sentiment"))
    return ranked.select("sentiment", F.col("rank").cast("int"), "term", "count",
                         total.cast("long").alias("top10_total"))


def profile_reviews(reviews: DataFrame, min_length: int = 20, max_length: int = 3000, top_k: int = 20,
                    class_top_k: int = 15, stop_words=None) -> DataFrame:
    """Exploratory profile as (section, key, value) rows.

    Sections: rows, nulls per column, duplicates, label conflicts, class and rating
    distribution, length statistics, short and long counts by unstripped length, top
    terms overall and per label (value = count, key = 'label|rank|term').
    """
    base = reviews.select(*REVIEW_COLUMNS)

    def long_form(df, section, cols):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(section).alias("section"), F.lit(c).alias("key"),
                     F.col(c).cast("double").alias("value")) for c in cols])).alias("r")).select("r.*")

    raw_len = char_length(F.coalesce(F.col("review_text"), F.lit("")))
    counts = base.agg(F.count(F.lit(1)).alias("rows"),
                      *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in REVIEW_COLUMNS],
                      F.count_if(raw_len < min_length).alias("short_texts"),
                      F.count_if(raw_len > max_length).alias("long_texts"))
    parts = [long_form(counts, "counts", counts.columns)]
    dups = duplicate_counts(base).drop("rows")
    parts.append(long_form(dups, "duplicates", dups.columns))
    conflicts = label_conflicts(base).groupBy().agg(F.count(F.lit(1)).alias("label_conflicts"))
    parts.append(long_form(conflicts, "duplicates", ["label_conflicts"]))
    dist = class_distribution(base)
    parts.append(dist.select(F.concat_ws(":", "dimension").alias("section"),
                             F.coalesce(F.col("value"), F.lit("NULL")).alias("key"),
                             F.col("count").cast("double").alias("value")))
    parts.append(dist.groupBy().agg(F.max("imbalance").alias("imbalance")).select(
        F.lit("distribution").alias("section"), F.lit("imbalance").alias("key"), F.col("imbalance").alias("value")))
    stats = length_stats(base)
    parts.append(long_form(stats, "length", stats.columns))
    tt = top_terms(base, top_k, stop_words)
    parts.append(tt.select(F.lit("top_terms").alias("section"),
                           F.concat_ws("|", F.col("rank").cast("string"), "term").alias("key"),
                           F.col("count").cast("double").alias("value")))
    tc = top_terms_by_class(base, class_top_k, 10, stop_words)
    parts.append(tc.select(F.lit("top_terms_by_class").alias("section"),
                           F.concat_ws("|", F.coalesce("sentiment", F.lit("NULL")), F.col("rank").cast("string"),
                                       "term").alias("key"),
                           F.col("count").cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
