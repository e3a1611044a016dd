"""The whole pipeline on small documents."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from revlens.llm.similar_texts import one_of_each_group


def test_pipeline_on_tables(spark):
    for tables in ("sf0.001", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = corpus_pipeline.store(stage(spark, docs, folder), "stage")
            assert kept.columns == docs.columns and 0.5 * docs.count() < kept.count() <= docs.count()
            docs = kept
        last = corpus_pipeline.pieces(spark, docs, folder)
        assert last.count() == docs.count() and last.where("not lossless").isEmpty()


def test_one_of_each_group_keeps_texts_with_shared_ids(spark):
    same, other = "one two three four five six seven", "a b c d e f g h"
    rows = [(None, same, 1), (None, other, 2), (3, same, 3), (3, same, 3), (3, None, 4), (4, "", 5)]
    got = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, id int"))
    assert sorted((r.text or "") for r in got.collect()) == sorted([same, other, "", ""])


def test_empty_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").select("*", F.lit("x").alias("cut"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, "").count() == 0


def test_passages_of_more_than_fifty_words_are_cut(spark):
    rng = random.Random(2)

    def words(n):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(n))

    # Made up: each passage stands in two texts that share nothing else.
    passages = [words(n) for n in (51, 55, 70)]
    texts = [f"{words(80)} {p} {words(80)}" for p in passages for _ in range(2)] + [words(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_chars", F.length("text"))
    left = {r.doc_id: r.text for r in corpus_pipeline.no_repeated_passages(spark, docs, "").collect()}
    assert left[6] == texts[6]
    for i, p in enumerate(passages):
        assert all(p[10:-10] not in left[k] and len(left[k]) > 300 for k in (2 * i, 2 * i + 1))
