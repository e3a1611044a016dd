"""Preparing review tables: canonical rows, eligibility, balanced sampling, cleaning,
rejection with reasons, de-duplication, seeded shuffles and stratified splits.

Order-dependent rules ("first", "last") take an explicit unique order column
(``seq`` for source records, ``row_no`` for review rows) instead of file order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.labels import sentiment_from_rating
from revlens.functions.rows import long_rows
from revlens.functions.text import char_length, clean_text, strip_ws
from revlens.operators.ranking import rank_within

ELIGIBLE_RATINGS = (1, 3, 5)
# Hash keys are spread evenly over all 64-bit numbers.
HASH_BOUNDS = (-2**63, 2**63 - 1)
HASH_BUCKETS = 4096


def _as_of(as_of) -> Column:
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp")


def canonicalize_reviews(source: DataFrame, source_name: str = "public_reviews", as_of=None) -> DataFrame:
    """Source records to review rows; records without a label are dropped.

    Text keeps its inner whitespace and loses leading and trailing whitespace; NULL
    text becomes empty. rating = label + 1 with no range check.
    """
    return (source.where(F.col("label").isNotNull())
            .select("seq",
                    F.col("record_id").cast("string").alias("review_id"),
                    F.coalesce(strip_ws("text"), F.lit("")).alias("review_text"),
                    (F.col("label") + 1).cast("int").alias("rating"),
                    F.lit(source_name).alias("source"),
                    _as_of(as_of).alias("ingested_at"))
            .withColumn("sentiment", sentiment_from_rating("rating"))
            .select("seq", "review_id", "review_text", "rating", "sentiment", "source", "ingested_at"))


def filter_eligible(source: DataFrame, min_length: int = 20, max_length: int = 3000) -> DataFrame:
    """Records rated 1, 3 or 5 whose stripped text has min..max characters."""
    stripped = strip_ws("text")
    rating = (F.col("label") + 1).cast("int")
    return (source.select("seq", "record_id", stripped.alias("text"), rating.alias("rating"))
            .where(F.col("rating").isin(*ELIGIBLE_RATINGS)
                   & char_length("text").between(min_length, max_length)))


def per_class_limit(max_rows_total: int) -> int:
    return max(1, max_rows_total // 3)


def balanced_sample(source: DataFrame, max_rows_total: int = 15000, min_length: int = 20,
                    max_length: int = 3000) -> DataFrame:
    """The first k = max(1, total // 3) eligible records of each class by ``seq``."""
    k = per_class_limit(max_rows_total)
    eligible = (filter_eligible(source, min_length, max_length)
                .select("seq", sentiment_from_rating("rating").alias("sentiment")))
    ranked = rank_within(eligible, ["sentiment"], "seq", rank_col="rank", max_rank=k)
    return ranked.select("seq", "sentiment", F.col("rank").cast("int").alias("rank"))


def ingest_public_reviews(source: DataFrame, max_rows_total: int = 15000, seed: int = 42,
                          source_name: str = "public_reviews", as_of=None, min_length: int = 20,
                          max_length: int = 3000) -> DataFrame:
    """Raw review table from public records: clean, keep eligible, first k per class.

    ``shuffle_key`` is not part of the result columns; sort by
    ``xxhash64(seed, seq)`` when writing to get the seeded row order.
    """
    k = per_class_limit(max_rows_total)
    rows = (source.where(F.col("label").isNotNull())
            .select("seq",
                    F.col("record_id").cast("string").alias("review_id"),
                    clean_text(F.coalesce(F.col("text"), F.lit(""))).alias("review_text"),
                    (F.col("label") + 1).cast("int").alias("rating")))
    rows = rows.where(F.col("rating").isin(*ELIGIBLE_RATINGS)
                      & char_length("review_text").between(min_length, max_length))
    rows = rows.withColumn("sentiment", sentiment_from_rating("rating"))
    kept = rank_within(rows, ["sentiment"], "seq", rank_col="__rank", max_rank=k)
    return kept.select("review_id", "review_text", "rating", "sentiment",
                       F.lit(source_name).alias("source"), _as_of(as_of).alias("ingested_at"), "seq")


def ingest_report(source: DataFrame, max_rows_total: int = 15000, min_length: int = 20, max_length: int = 3000) -> DataFrame:
    """Where every source record of an ingest run went, as (metric, key, value), zeros included.

    One pass: how many of a class are kept follows from how many are eligible.
    """
    k = per_class_limit(max_rows_total)
    rating = F.col("label") + 1
    fits = char_length(clean_text(F.coalesce(F.col("text"), F.lit("")))).between(min_length, max_length)
    counts = source.agg(F.count("*").alias("seen"), F.count("label").alias("converted"),
                        *[F.count_if((rating == r) & fits).alias(f"eligible_{r}") for r in ELIGIBLE_RATINGS])
    eligible = [F.col(f"eligible_{r}") for r in ELIGIBLE_RATINGS]
    kept = [F.least(c, F.lit(k)).cast("long") for c in eligible]
    facts = [("seen", "", F.col("seen")), ("converted", "", F.col("converted")),
             ("dropped", "unconverted", F.col("seen") - F.col("converted")),
             ("dropped", "ineligible", F.col("converted") - sum(eligible, F.lit(0))),
             ("dropped", "surplus", sum(eligible, F.lit(0)) - sum(kept, F.lit(0))), ("kept", "", sum(kept, F.lit(0)))]
    facts += [("kept_by_sentiment", sentiment_from_rating(F.lit(r)), n) for r, n in zip(ELIGIBLE_RATINGS, kept)]
    facts += [("kept_by_rating", str(r), n) for r, n in zip(ELIGIBLE_RATINGS, kept)]
    return counts.select(F.explode(long_rows(["metric", "key", "value"], facts)).alias("m")).select(
        "m.metric", "m.key", F.col("m.value").cast("long").alias("value"))


def text_key(text_col: str = "review_text") -> Column:
    """De-duplication key: cleaned, lowercased text; NULL is the empty key."""
    return F.lower(clean_text(F.coalesce(F.col(text_col), F.lit(""))))


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """First row (smallest row_no) per cleaned lowercased text, with the group size.

    A plain aggregate: partial aggregation combines repeats of a hot text before
    the shuffle, so one text holding a large share of rows costs no single task.
    """
    return (reviews.select("row_no", text_key().alias("key"))
            .groupBy("key").agg(F.min("row_no").alias("row_no"), F.count(F.lit(1)).alias("dup_rows"))
            .select("row_no", "key", "dup_rows"))


def reject_audit(reviews: DataFrame, min_length: int = 20, max_length: int = 3000,
                 keep_columns: list[str] | None = None) -> DataFrame:
    """Cleans text and tags each row with its first failing rule, or NULL when kept.

    Rules in order: empty_review_text, below_min_text_length, above_max_text_length,
    then duplicate_review_text for rows whose lowercased text already appeared at a
    smaller row_no among rows that passed the length rules.
    """
    keep_columns = keep_columns or []
    text = clean_text(F.coalesce(F.col("review_text"), F.lit("")))
    base = reviews.select("row_no", *keep_columns, text.alias("review_text"))
    length = char_length("review_text")
    base = base.withColumn(
        "__reason",
        F.when(length == 0, "empty_review_text")
        .when(length < min_length, "below_min_text_length")
        .when(length > max_length, "above_max_text_length"))
    base = base.withColumn("__key", F.xxhash64(F.lower("review_text")))
    firsts = (base.where(F.col("__reason").isNull()).groupBy(F.lower("review_text"))
              .agg(F.min("row_no").alias("__first"), F.first("__key").alias("__fkey")))
    # joined by row, not by text, so a text that many rows share is no hot key
    joined = base.join(firsts, (F.col("row_no") == F.col("__first")) & (F.col("__key") == F.col("__fkey")), "left")
    reason = F.coalesce(F.col("__reason"),
                        F.when(F.col("__first").isNull(), F.lit("duplicate_review_text")))
    return joined.select("row_no", *keep_columns, "review_text", reason.alias("rejection_reason"))


def seeded_order_key(seed: int, id_col: str = "row_no") -> Column:
    """A 64-bit pseudo-random key that depends only on the seed and the row id."""
    return F.xxhash64(F.lit(int(seed)), F.col(id_col))


def seeded_shuffle(reviews: DataFrame, seed: int = 42, id_col: str = "row_no") -> DataFrame:
    """A repeatable permutation 1..n of the rows, independent of partitioning."""
    keyed = reviews.select(id_col, seeded_order_key(seed, id_col).alias("__h"))
    ranked = rank_within(keyed, [], "__h", tie_cols=[id_col], rank_col="shuffle_rank", bounds=HASH_BOUNDS,
                         buckets=HASH_BUCKETS)
    return ranked.select(id_col, F.col("shuffle_rank").cast("long"))


def _largest_remainder(counts: DataFrame, class_col: str, size_col: str, total_col: str,
                       part_col: str, out_col: str) -> DataFrame:
    """Shares ``part_col`` rows among classes in proportion to ``size_col``.

    Floors first; the leftover goes one row each to the largest remainders, ties by
    class name (NULL first). Integer arithmetic only, so it is exact.
    """
    dec = "decimal(38,0)"
    num = F.col(part_col).cast(dec) * F.col(size_col).cast(dec)
    total = F.col(total_col).cast(dec)
    floor_ = F.when(total > 0, ((num - F.pmod(num, total)) / total).cast("long")).otherwise(F.lit(0).cast("long"))
    rem = F.when(total > 0, F.pmod(num, total)).otherwise(F.lit(0).cast(dec))
    whole = Window.partitionBy(F.lit(0))
    ordered = Window.partitionBy(F.lit(0)).orderBy(F.col("__rem").desc(), F.col(class_col).asc_nulls_first())
    out = (counts.withColumn("__floor", floor_).withColumn("__rem", rem)
           .withColumn("__left", F.col(part_col) - F.sum("__floor").over(whole))
           .withColumn("__pos", F.row_number().over(ordered)))
    out = out.withColumn(out_col, F.col("__floor") + F.when(F.col("__pos") <= F.col("__left"), 1).otherwise(0))
    return out.drop("__floor", "__rem", "__left", "__pos")


def split_quotas(rows: DataFrame, class_col: str = "sentiment", validation: float = 0.15,
                 test: float = 0.15) -> DataFrame:
    """Per class: rows, holdout, test and validation sizes of the two-step split.

    holdout = ceil(n * (validation + test)) shared by class size; test =
    ceil(holdout * test / (validation + test)) shared by each class's holdout.
    Fractions are decimals, so 10 rows at 0.30 give a holdout of exactly 3.
    """
    v, t = Decimal(str(validation)), Decimal(str(test))
    frac_hold = v + t
    frac_test = (t / frac_hold) if frac_hold else Decimal(0)
    counts = rows.groupBy(class_col).agg(F.count(F.lit(1)).alias("n_c"))
    whole = Window.partitionBy(F.lit(0))
    counts = counts.withColumn("n", F.sum("n_c").over(whole))
    counts = counts.withColumn(
        "holdout", F.ceil(F.col("n").cast("decimal(38,0)") * F.lit(frac_hold)).cast("long"))
    counts = counts.withColumn(
        "test", F.ceil(F.col("holdout").cast("decimal(38,0)") * F.lit(frac_test)).cast("long"))
    counts = _largest_remainder(counts, class_col, "n_c", "n", "holdout", "holdout_c")
    counts = counts.withColumn("holdout_total", F.sum("holdout_c").over(whole))
    counts = _largest_remainder(counts, class_col, "holdout_c", "holdout_total", "test", "test_c")
    return counts.select(class_col, "n_c", "holdout_c", "test_c",
                         (F.col("holdout_c") - F.col("test_c")).alias("validation_c"))


def stratified_split(rows: DataFrame, seed: int = 42, validation: float = 0.15, test: float = 0.15,
                     class_col: str = "sentiment", id_col: str = "row_no") -> DataFrame:
    """Adds ``split`` (train / validation / test) with exact sizes per class.

    Rows are ranked inside their class by a seeded hash of the row id; the first
    test_c ranks go to test, the next validation_c to validation, the rest to train.
    """
    quotas = split_quotas(rows, class_col, validation, test).select(
        F.col(class_col).alias("__cls"), "test_c", "validation_c")
    keyed = rows.withColumn("__h", seeded_order_key(seed, id_col))
    ranked = rank_within(keyed, [class_col], "__h", tie_cols=[id_col], rank_col="__r", bounds=HASH_BOUNDS,
                         buckets=HASH_BUCKETS)
    joined = ranked.join(quotas, F.col(class_col).eqNullSafe(F.col("__cls")), "left")
    split = (F.when(F.col("__r") <= F.col("test_c"), "test")
             .when(F.col("__r") <= F.col("test_c") + F.col("validation_c"), "validation")
             .otherwise("train"))
    return joined.withColumn("split", split).drop("__h", "__r", "__cls", "test_c", "validation_c")


def preprocess_reviews(reviews: DataFrame, min_length: int = 20, max_length: int = 3000, seed: int = 42,
                       validation: float = 0.15, test: float = 0.15, more: tuple[str, ...] = ()) -> DataFrame:
    """Cleaning run: one row per input row with its rejection reason or its split.

    ``more`` names further columns of the input to carry along.
    """
    audited = reject_audit(reviews, min_length, max_length,
                           keep_columns=["review_id", "rating", "sentiment", *more])
    kept = audited.where(F.col("rejection_reason").isNull())
    rejected = audited.where(F.col("rejection_reason").isNotNull()).withColumn(
        "split", F.lit(None).cast("string"))
    split = stratified_split(kept, seed, validation, test, "sentiment", "row_no")
    cols = ["row_no", "review_id", "review_text", "rating", "sentiment", "rejection_reason", "split", *more]
    return split.select(*cols).unionByName(rejected.select(*cols))


def preprocess_summary(prepared: DataFrame) -> DataFrame:
    """Counts of a cleaning run as (section, key, value_key, count), in one pass."""
    def fact(section, key, value_key):
        return F.struct(F.lit(section).alias("section"), key.cast("string").alias("key"),
                        value_key.cast("string").alias("value_key"))

    kept = F.col("rejection_reason").isNull()
    facts = F.array(
        fact("input", F.lit("rows"), F.lit("")),
        F.when(~kept, fact("removed", F.col("rejection_reason"), F.lit(""))),
        F.when(kept, fact("final", F.lit("rows"), F.lit(""))),
        F.when(kept, fact("split_size", F.col("split"), F.lit(""))),
        F.when(kept, fact("split_sentiment", F.col("split"), F.col("sentiment"))),
        F.when(kept, fact("split_rating", F.col("split"), F.col("rating"))),
    )
    exploded = prepared.select(F.explode(F.filter(facts, lambda x: x.isNotNull())).alias("f")).select("f.*")
    return exploded.groupBy("section", "key", "value_key").agg(F.count(F.lit(1)).alias("count"))
