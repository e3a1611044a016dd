"""Archives read back exactly, and mixes that meet their margins."""

import hashlib

import numpy as np
from pyarrow.fs import FileSystem
from pyspark.sql import functions as F

from revlens.llm import mixing, warc


def test_archive_round_trip(spark, tmp_path):
    # Made up for the test: copies, empty and null payloads, a header-like text, a null id.
    rows = [(i, f"http://x/{i}", f"<p>{i % 7}</p>" * 40) for i in range(60)] + [
        (60, None, None), (61, "a b\nc", ""), (62, "u", "short"), (63, "u", "short"), (64, "u", "\r\n\r\nWARC/1.1\r\nü" * 50), (None, "n", "x" * 300)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, shard string")
    folders = [f"file://{tmp_path}/{n}" for n in "ab"]
    first, second = [warc.write_archive(p, f, shard_bytes=3000, roll_bytes=600).orderBy("file").collect()
                     for f, p in zip(folders, (pages, pages.repartition(5)))]
    assert first == second and len({r.shard for r in first}) > 2 and len(first) > len({r.shard for r in first})
    got = {r.page_id: r for r in warc.read_archive(spark, folders[0], payloads=True).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        data, r = (html or "").encode(), got[page]
        same = [p for p, _, h in rows if h == html and p is not None]
        revisit = len(data) >= 100 and page is not None and min(same) != page
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", min(same)) if revisit else ("response", None))
        assert r.html == (None if revisit else html or "")
    fs, path = FileSystem.from_uri(folders[0])
    assert not [f for f in fs.get_file_info(__import__("pyarrow.fs").fs.FileSelector(path)) if f.base_name.startswith(".0")]


def test_empty_archive(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archive(pages, f"file://{tmp_path}/none")
    assert warc.read_archive(spark, f"file://{tmp_path}/none").count() == 0


def test_raking_meets_margins_and_capacity():
    rng = np.random.default_rng(2)
    tokens = rng.uniform(50, 100, (4, 3, 2))
    targets = [np.array([.3, .3, .2, .2]), np.array([.4, .3, .3]), np.array([.55, .45])]
    taken = mixing.rake(tokens, targets, 0.4 * tokens.sum())
    for axis, share in enumerate(targets):
        got = taken.sum(axis=tuple(a for a in range(3) if a != axis)) / taken.sum()
        assert np.allclose(got, share, atol=1e-6)
    assert (mixing.rake(tokens, targets, 2 * tokens.sum()) <= tokens + 1e-9).all()


def test_mix_follows_targets(spark):
    docs = spark.range(20_000).select(
        "id", F.when(F.col("id") % 10 < 8, "big").when(F.col("id") % 10 == 8, "small").alias("source"),
        F.when(F.col("id") % 3 == 0, "en").otherwise("fr").alias("lang"), (F.col("id") % 5).alias("n"), F.lit("clash").alias("kept"))
    targets = {"source": {"big": 0.5, "small": 0.25}, "lang": {"en": 0.5, "fr": 0.5}}
    mixed = mixing.mix_to_targets(docs, "n", targets, 0.3, ["id"])
    got = {(r[0], r[1]): r[2] for r in mixed.where("kept").groupBy("source", "lang").agg(F.sum("n")).collect()}
    total = sum(got.values())
    assert abs(total / docs.agg(F.sum("n")).first()[0] - 0.3) < 0.02
    assert abs(sum(v for (s, _), v in got.items() if s == "small") / total - 0.25) < 0.03
    assert abs(sum(v for (_, lang), v in got.items() if lang == "en") / total - 0.5) < 0.03
    assert mixed.where("n = 0 and not kept").isEmpty()
    assert mixing.mix_to_targets(docs.limit(0), "n", targets, 0.3, ["id"]).count() == 0


def test_each_of_many_sources_has_its_own_target(spark):
    docs = spark.range(2500).select("id", F.when(F.col("id") % 250 > 0, F.col("id") % 250).alias("source"), (F.col("id") % 250 + 1).alias("n"))
    mixed = mixing.mix_to_targets(docs, "n", {"source": mixing.tempered_targets(docs, "source", "n")}, 0.1, ["id"])
    got = {r[0] or 0: r[1] for r in mixed.groupBy("source").agg(F.sum(F.col("keep_probability") * F.col("n"))).collect()}
    evened = np.arange(1, 251) ** 0.7
    assert np.allclose([got[i] for i in range(250)], 0.1 * 10 * np.arange(1, 251).sum() * evened / evened.sum())


def test_topics_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "a b  c", "x")] + [(i, f"w{i % 3} w{i % 3}", "y") for i in range(3, 60)],
                                 "doc_id long, text string, topic string")
    got = mixing.with_topics(docs).collect()
    assert len(got) == 60 and sum(r.n_words for r in got) == 3 + 57 * 2
    assert mixing.with_topics(docs.limit(0)).count() == 0


def test_copies_do_not_move_topics(spark):
    # Made up for the test: nine kinds of text, then one of them many times over.
    texts = [f"k{i % 9} k{i % 9} k{i % 9} w{i}" for i in range(180)]
    got = []
    for copies in (0, 3000):
        docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + texts[:1] * copies)], "doc_id long, text string")
        got.append([r.topic for r in mixing.with_topics(docs).where("doc_id < 180").orderBy("doc_id").collect()])
    assert got[0] == got[1] and len(set(got[0])) == mixing.TOPICS
