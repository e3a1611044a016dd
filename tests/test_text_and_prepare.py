"""Text expressions and preparation operators on small hand-built rows."""

import collections
import math
import os

from pyspark.sql import functions as F

from revlens.functions.labels import sentiment_from_rating
from revlens.functions.text import clean_text, default_stop_words, strip_ws, tokens, with_terms
from revlens.operators import prepare as P
from revlens.sources.tables import read_table
from tests.conftest import data_dir

NBSP = " "


def test_clean_text_collapses_unicode_whitespace(spark):
    rows = [("  padded\ttext\nwith  spaces  ",), (f"non{NBSP}breaking{NBSP}{NBSP}x",), ("em space",),
            ("line sep",), (None,), ("",), ("Keep CASE, punctuation!",)]
    df = spark.createDataFrame(rows, "t string").select(clean_text("t").alias("c"))
    got = [r.c for r in df.collect()]
    want = [None if t is None else " ".join(t.split()) for (t,) in rows]
    assert got == want


def test_clean_text_laws(spark):
    df = read_table(spark, data_dir(), "source_reviews").select(clean_text("text").alias("c"))
    twice = df.select("c", clean_text("c").alias("cc"))
    assert twice.where(~F.col("c").eqNullSafe(F.col("cc"))).count() == 0
    assert df.where(F.col("c").contains("  ") | F.col("c").rlike("^ | $")).count() == 0


def test_strip_keeps_inner_whitespace(spark):
    df = spark.createDataFrame([(f"{NBSP} a  b \n",)], "t string")
    assert df.select(strip_ws("t")).first()[0] == "a  b"


def test_tokens_and_bigrams_match_python(spark):
    import re
    texts = ["Naïve café déjà-vu 42 x y_z", "ÉCOLE über straße", "a b c", None, "one two three four"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = {r.id: r.terms for r in with_terms(df, "t", "terms", 1, 3).collect()}
    for i, t in enumerate(texts):
        toks = re.findall(r"[^\W]{2,}", (t or "").lower())
        want = toks + [" ".join(toks[j:j + 2]) for j in range(len(toks) - 1)] + \
            [" ".join(toks[j:j + 3]) for j in range(len(toks) - 2)]
        assert got[i] == want, t


def test_stop_words_are_looked_up_in_a_set(spark):
    df = spark.createDataFrame([(1, "The battery and the charger"), (2, "the and"), (3, ""), (4, None)], "id int, t string")
    stops = default_stop_words()
    kept = with_terms(df, "t", "terms", 1, 2, stops + stops[:1])
    assert {r.id: r.terms for r in kept.collect()} == {1: ["battery", "charger", "battery charger"], 2: [], 3: [], 4: []}
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "INSET" in plan and "array_contains" not in plan


def test_sentiment_from_rating(spark):
    df = spark.createDataFrame([(r,) for r in [1, 2, 3, 4, 5, 0, -2, 6, 9, None]], "r int")
    got = [x[0] for x in df.select(sentiment_from_rating("r")).collect()]
    assert got == ["negative", "negative", "neutral", "positive", "positive", "negative", "negative",
                   "positive", "positive", None]


def test_canonicalize_shifts_labels(spark):
    src = spark.createDataFrame([(1, "a", " text one ", 0), (2, "b", None, 2), (3, "c", "x", 4), (4, "d", "y", None)],
                                "seq long, record_id string, text string, label int")
    out = P.canonicalize_reviews(src, "test_source", "2026-01-01 00:00:00").orderBy("seq").collect()
    assert [r.rating for r in out] == [1, 3, 5]
    assert [r.review_text for r in out] == ["text one", "", "x"]


def test_reject_audit_reasons_and_boundaries(spark):
    rows = [(1, "x" * 19), (2, "y" * 20), (3, "z" * 3000), (4, "w" * 3001), (5, None), (6, "   "),
            (7, "Same text here for sure"), (8, "same  TEXT here for sure "), (9, "Same text here for sure")]
    df = spark.createDataFrame(rows, "row_no long, review_text string")
    got = {r.row_no: r.rejection_reason for r in P.reject_audit(df).collect()}
    assert got == {1: "below_min_text_length", 2: None, 3: None, 4: "above_max_text_length",
                   5: "empty_review_text", 6: "empty_review_text", 7: None, 8: "duplicate_review_text",
                   9: "duplicate_review_text"}


def test_split_sizes_exact_and_stable(spark):
    reviews = read_table(spark, data_dir(), "review_rows").select("row_no", "sentiment")
    a = P.stratified_split(reviews, 7)
    b = P.stratified_split(reviews.repartition(3, "sentiment"), 7)
    ra = {r.row_no: r.split for r in a.collect()}
    assert ra == {r.row_no: r.split for r in b.collect()}
    counts = collections.Counter()
    sizes = collections.Counter()
    for r in reviews.collect():
        sizes[r.sentiment] += 1
        counts[(r.sentiment, ra[r.row_no])] += 1
    n = sum(sizes.values())
    holdout = math.ceil(n * 3 / 10)
    assert sum(v for (c, s), v in counts.items() if s != "train") == holdout
    assert sum(v for (c, s), v in counts.items() if s == "test") == math.ceil(holdout / 2)
    for cls, size in sizes.items():
        h = counts[(cls, "test")] + counts[(cls, "validation")]
        assert abs(h - holdout * size / n) < 1.0 + 1e-9
    other = {r.row_no: r.split for r in P.stratified_split(reviews, 8).collect()}
    assert other != ra


def test_split_quota_largest_remainder(spark):
    rows = [(i, "a") for i in range(5)] + [(10 + i, "b") for i in range(3)] + [(20 + i, "c") for i in range(2)]
    q = {r.sentiment: r for r in P.split_quotas(spark.createDataFrame(rows, "row_no long, sentiment string")).collect()}
    # 10 rows: holdout 3 (floors 1, 0, 0; remainders .5 .9 .6), test 2
    assert (q["a"].holdout_c, q["b"].holdout_c, q["c"].holdout_c) == (1, 1, 1)
    assert sum(r.test_c for r in q.values()) == 2


def test_seeded_shuffle_is_a_permutation(spark):
    reviews = read_table(spark, data_dir(), "review_rows")
    a = {r.row_no: r.shuffle_rank for r in P.seeded_shuffle(reviews, 3).collect()}
    assert sorted(a.values()) == list(range(1, len(a) + 1))
    b = {r.row_no: r.shuffle_rank for r in P.seeded_shuffle(reviews.repartition(5), 3).collect()}
    assert a == b


def test_dedup_keeps_first_row(spark):
    rows = [(5, "Hello  World"), (2, "hello world"), (9, None), (3, ""), (4, "Other")]
    got = {r.key: (r.row_no, r.dup_rows) for r in P.dedup_reviews(spark.createDataFrame(rows, "row_no long, review_text string")).collect()}
    assert got == {"hello world": (2, 2), "": (3, 2), "other": (4, 1)}


def test_balanced_sample_matches_brute_force(spark):
    src = read_table(spark, data_dir(), "source_reviews")
    got = {(r.seq, r.sentiment, r.rank) for r in P.balanced_sample(src, 600).collect()}
    ranks = collections.defaultdict(int)
    want = set()
    for r in sorted(src.collect(), key=lambda r: r.seq):
        if r.label is None or r.text is None:
            continue
        rating = r.label + 1
        n = len(r.text.strip())
        if rating in (1, 3, 5) and 20 <= n <= 3000:
            cls = {1: "negative", 3: "neutral", 5: "positive"}[rating]
            ranks[cls] += 1
            if ranks[cls] <= 200:
                want.add((r.seq, cls, ranks[cls]))
    assert got == want


def test_preprocess_keeps_plus_rejects_equal_input(spark):
    reviews = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "review_rows")
    prep = P.preprocess_reviews(reviews)
    assert prep.count() == reviews.count()
    assert prep.where(F.col("rejection_reason").isNull() & F.col("split").isNull()).count() == 0
    summary = {(r.section, r.key, r.value_key): r["count"] for r in P.preprocess_summary(prep).collect()}
    removed = sum(v for (s, k, vk), v in summary.items() if s == "removed")
    assert summary[("input", "rows", "")] == removed + summary[("final", "rows", "")]
