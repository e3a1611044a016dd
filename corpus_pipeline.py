"""Turns a table of raw documents into subword pieces for training a language model.

Each stage takes the session, the documents that its predecessor kept and the folder of
the tables, and is stored before the next one starts, so a failed run loses one stage at
most. Rows with null ids, repeated rows and further columns pass through every stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.components import store
from revlens.llm.language_id import fit_dictionaries, identify_language
from revlens.llm.mixing import mix_to_targets, tempered_targets, with_topics
from revlens.llm.repeated_text import without_repeats
from revlens.llm.similar_texts import one_of_each_group
from revlens.llm.subword_dropout import encode_pieces

# Bytes of the repeated passages that are cut. Fifty words take more, even short ones.
PASSAGE_BYTES = 240
# Part of all words that the mix keeps.
MIX_SHARE = 0.8


SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": 2000, "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20}


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents whose language can't be told; fills in languages that were missing."""
    found = docs.withColumn("_found", identify_language(F.col("text"), fit_dictionaries(docs)))
    return found.where("_found.accepted").withColumn("lang", F.coalesce("lang", "_found.lang")).select(*docs.columns)


def one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group whose five-word shingles overlap by 75 percent or more."""
    return one_of_each_group(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts strings of PASSAGE_BYTES bytes that occur elsewhere; documents with nothing left go.

    A character that a cut would split goes with it.
    """
    cut = without_repeats(docs, length=PASSAGE_BYTES)
    left = F.translate(F.make_valid_utf8(F.col("cut.kept").cast("string")), "�", "")
    text = F.when(F.col("cut.n_removed") > 0, left).otherwise(F.col("text"))
    changed = cut.withColumn("text", text).where((F.col("cut.n_removed") == 0) | (F.trim("text") != ""))
    return changed.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Samples documents so that sources, languages and topics come nearer to equal shares."""
    described = store(with_topics(docs), "topics")
    targets = {c: tempered_targets(described, c, "n_words") for c in ("source", "lang", "topic")}
    return mix_to_targets(described, "n_words", targets, MIX_SHARE, ["doc_id"], seed=11).where("kept").select(*docs.columns)


def pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encodes every document into subword pieces, with one merge in ten skipped."""
    encoded = docs.select("doc_id", "source", "lang", encode_pieces(spark, F.col("text"), dropout=0.1, seed=1).alias("pieces"))
    return encoded.select("doc_id", "source", "lang", F.size("pieces.ids").alias("n_pieces"), "pieces.lossless",
                          F.col("pieces.ids").alias("piece_ids"))


def in_small_batches(stage: Callable) -> Callable:
    """Hands texts to Python some megabytes at a time, so long documents need little memory.

    The settings stay, as what a stage returns is worked out later; ``run`` puts them back.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
        for name, value in SMALL_BATCHES.items():
            spark.conf.set(name, value)
        return stage(spark, docs, tables)

    return run_stage


STAGES = [
    ("known language", in_small_batches(known_language)),
    ("one of similar documents", in_small_batches(one_of_similar)),
    ("no repeated passages", in_small_batches(no_repeated_passages)),
    ("mix to targets", in_small_batches(mixed)),
    ("subword pieces", in_small_batches(pieces)),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents`` in the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = {name: spark.conf.get(name) for name in SMALL_BATCHES}
    try:
        for name, stage in STAGES:
            docs = store(stage(spark, docs, tables), name.replace(" ", "-"))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return docs
