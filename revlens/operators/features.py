"""N-gram vocabularies, term counts and TF-IDF weights in long (id, term, value) form.

The vocabulary is capped by ``max_features`` before it is used, so it is the one
table this module broadcasts: its size is bounded by that parameter, not by data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import explode_terms, with_terms
from revlens.operators.vectorize import count_terms, slices
from revlens.session import materialize

PART_CHARACTERS = 4_000_000  # their words and word pairs take about 300 MB while they are counted


@dataclass(frozen=True)
class FeatureSpec:
    """How texts become features."""

    ngram_min: int = 1
    ngram_max: int = 2
    min_df: int = 2
    max_features: int = 50000
    sublinear_tf: bool = False
    stop_words: tuple | None = None


def term_counts(rows: DataFrame, id_col: str, text_col: str, ngram_min: int = 1, ngram_max: int = 2,
                stop_words=None, carry: list[str] | None = None) -> DataFrame:
    """(id, term, count) for every term of every text.

    Texts are dealt out by id before they are cut into terms: they are much smaller than
    their terms, and counting per (id, term) and sums per id then need no other exchange.
    """
    carry = carry or []
    texts = rows.select(id_col, *carry, text_col)
    by_id = texts.repartition(text_parts(texts, text_col), id_col)
    terms = with_terms(by_id, text_col, "__terms", ngram_min, ngram_max, stop_words)
    return (terms.select(id_col, *carry, explode_terms("__terms").alias("term")).where(F.col("term").isNotNull())
            .groupBy(id_col, *carry, "term").agg(F.count(F.lit(1)).alias("count")))


def term_totals(rows: DataFrame, text_col: str, spec: FeatureSpec, class_col: str | None = None, classes: tuple = ()) -> DataFrame:
    """(term, df, total) of the terms in at least ``min_df`` texts, and a column with the total in each of the ``classes``.

    Each batch of texts is counted where it lies, so what is shuffled are sums. They are dealt
    out to as many tasks as the length of the texts asks for, and stored, as a vocabulary reads them twice.
    """
    place = F.coalesce(F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(class_col)), F.lit(0)) if classes else F.lit(0)
    texts = rows.select(text_col, place.cast("int").alias("__class"))
    parts, groups = text_parts(texts, text_col), range(len(classes) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch.column(0)):
                texts = batch.slice(some.start, some.stop - some.start)
                yield from count_terms(texts.column(0), texts.column(1).to_numpy(), len(groups), spec.ngram_min, spec.ngram_max)

    words = with_terms(texts, text_col, "__words", 1, 1, spec.stop_words).select("__words", "__class")
    counted = words.mapInArrow(count, ", ".join(["term string, df long", *[f"n{g} long" for g in groups]]))
    sums = counted.repartition(parts, "term").groupBy("term").agg(F.sum("df").alias("df"), *[F.sum(f"n{g}").alias(f"n{g}") for g in groups])
    total = sum((F.col(f"n{g}") for g in groups[1:]), F.col("n0"))
    return materialize(sums.where(F.col("df") >= spec.min_df).select(
        "term", "df", total.alias("total"), *[F.col(f"n{g}").alias(c) for g, c in enumerate(classes, 1)]), "terms")


def widest(specs: list[FeatureSpec]) -> FeatureSpec:
    """The features whose ``term_totals`` hold those of all ``specs``; these must drop the same stop words."""
    if len({s.stop_words for s in specs}) > 1:
        raise ValueError("terms counted without different stop words can't be shared")
    return FeatureSpec(min(s.ngram_min for s in specs), max(s.ngram_max for s in specs), min(s.min_df for s in specs),
                       max(s.max_features for s in specs), stop_words=specs[0].stop_words)


def totals_for(totals: DataFrame, spec: FeatureSpec) -> DataFrame:
    """The rows that ``term_totals`` gives for ``spec``, out of those for wider features."""
    words = F.length("term") - F.length(F.replace("term", F.lit(" "), F.lit(""))) + 1
    return totals.where(words.between(spec.ngram_min, spec.ngram_max) & (F.col("df") >= spec.min_df))


def text_parts(rows: DataFrame, text_col: str) -> int:
    """Into how many parts to deal texts that will be cut into terms.

    A task holds every different term of each of its texts, so parts are sized by the length of
    the texts: more text makes more parts, not larger ones.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-_length(rows, text_col) // PART_CHARACTERS))


def fit_parts(rows: DataFrame, text_col: str) -> int:
    """Into how many parts to deal texts that a fit passes over many times.

    Starting a task takes as long as a pass over some thousand texts, so few texts make fewer
    parts than there are cores. No task holds a part whole, so parts of many texts are larger.
    """
    length, cores = _length(rows, text_col), rows.sparkSession.sparkContext.defaultParallelism
    return max(1, min(cores, -(-length // (2 * PART_CHARACTERS))), -(-length // (8 * PART_CHARACTERS)))


def _length(rows: DataFrame, text_col: str) -> int:
    return rows.agg(F.sum(F.length(text_col).cast("long"))).first()[0] or 0


def frequent_enough(stats: DataFrame, n: int) -> DataFrame:
    """The rows of (term, total, ...) whose total may be among the ``n`` largest.

    A sort with a limit alone sends the first n terms of every partition to one task. After
    this only n terms and those that tie with the last of them are left in all. The terms
    are counted by total; there are few different totals, as T occurrences make at most sqrt(2 T).
    """
    larger = F.coalesce(F.sum("size").over(
        Window.partitionBy(F.lit(0)).orderBy(F.desc("total")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = stats.groupBy("total").agg(F.count(F.lit(1)).alias("size")).withColumn("larger", larger)
    least = sizes.where(F.col("larger") < n).agg(F.min("total").alias("__least"))  # one row
    return stats.join(F.broadcast(least), F.col("total") >= F.col("__least")).drop("__least")


def fit_vocabulary(counts: DataFrame, id_col: str, n_docs, min_df: int = 2, max_features: int | None = None,
                   sublinear_tf: bool = False) -> DataFrame:
    """Vocabulary (term, idx, df, total, idf) from (id, term, count) rows.

    Keeps terms in at least ``min_df`` documents, then the ``max_features`` with the
    most occurrences, ties alphabetical. idf = ln((1 + N) / (1 + df)) + 1 with N the
    number of documents (``n_docs``, an int or a one-value column expression).
    """
    stats = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("total"))
    return cut_vocabulary(stats.where(F.col("df") >= min_df), n_docs, max_features)


def cut_vocabulary(stats: DataFrame, n_docs, max_features: int | None = None) -> DataFrame:
    """The vocabulary of ``fit_vocabulary`` from (term, df, total, ...) rows; further columns stay."""
    order = [F.col("total").desc(), F.col("term").asc()]
    if max_features is not None:
        stats = frequent_enough(stats, int(max_features)).orderBy(*order).limit(int(max_features))
    idx = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)) - 1
    n = F.lit(float(n_docs)) if isinstance(n_docs, (int, float)) else n_docs
    idf = F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    more = [c for c in stats.columns if c not in ("term", "df", "total")]
    return stats.select("term", idx.cast("int").alias("idx"), F.col("df").cast("long"),
                        F.col("total").cast("long"), idf.alias("idf"), *more)


def vocabulary_from_texts(rows: DataFrame, id_col: str, text_col: str, spec: FeatureSpec) -> DataFrame:
    counts = term_counts(rows, id_col, text_col, spec.ngram_min, spec.ngram_max, spec.stop_words)
    n_docs = rows.count()
    return fit_vocabulary(counts, id_col, n_docs, spec.min_df, spec.max_features)


def count_features(rows: DataFrame, id_col: str = "row_no", text_col: str = "review_text",
                   spec: FeatureSpec = FeatureSpec(), vocabulary: DataFrame | None = None) -> DataFrame:
    """(id, term, count) restricted to a vocabulary, fitted on ``rows`` unless given."""
    counts = term_counts(rows, id_col, text_col, spec.ngram_min, spec.ngram_max, spec.stop_words)
    if vocabulary is None:
        vocabulary = fit_vocabulary(counts, id_col, rows.count(), spec.min_df, spec.max_features)
    # vocabulary size is capped by max_features
    vocab = F.broadcast(vocabulary.select("term"))
    return counts.join(vocab, "term", "left_semi").select(id_col, "term", F.col("count").cast("long"))


def tf_expr(count_col: str, sublinear: bool):
    c = F.col(count_col).cast("double")
    return (F.lit(1.0) + F.log(c)) if sublinear else c


def tfidf_features(rows: DataFrame, id_col: str = "row_no", text_col: str = "review_text",
                   spec: FeatureSpec = FeatureSpec(), vocabulary: DataFrame | None = None) -> DataFrame:
    """(id, term, weight): tf * idf, L2-normalized per row; rows without terms have no rows.

    The per-row norm is worked out where the row's terms were counted, without another shuffle.
    """
    counts = term_counts(rows, id_col, text_col, spec.ngram_min, spec.ngram_max, spec.stop_words)
    if vocabulary is None:
        vocabulary = fit_vocabulary(counts, id_col, rows.count(), spec.min_df, spec.max_features)
    # vocabulary size is capped by max_features
    vocab = F.broadcast(vocabulary.select("term", "idf"))
    weighted = counts.join(vocab, "term", "inner").withColumn(
        "__raw", tf_expr("count", spec.sublinear_tf) * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("__raw") * F.col("__raw")).over(Window.partitionBy(id_col)))
    return weighted.select(id_col, "term", (F.col("__raw") / norm).alias("weight"))

