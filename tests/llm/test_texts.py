"""Token counts, subword pieces, languages and shards, against libraries and exact rules."""

import os
import random
from array import array
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from revlens.llm import language_id, sharding, subword_dropout, token_counts

# Made up for the tests: odd spacing, scripts, signs, special strings and long runs.
ODD_TEXTS = [None, "", " ", "a", "  Hello  world ", "don't we'll\n\n\tgo  ", "x<|endoftext|>y <|endoftext|>", "▁ a▁b ▁▁",
             "naïve ﬁn Ⅷ ½ 東京 мир 🙂‍↔️", "a" * 5000, "՘Ᲊ \U0001fae9 \x1c\x85　z", "!!! --- 12345 a1b2",
             "the the the " * 300, "\r\n \r\n", "  x"]


def random_texts(n=300):
    rng = random.Random(4)
    words = ["the", " ", "  ", "\n", "ing", "Über", "qu", "'s", "1", "99", ".", "!!", "ção", "\t", "▁", "я", "<s>"]
    return ["".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS + random_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(4)


def test_token_counts_equal_the_library(spark, texts):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = texts.select("text", token_counts.count_tokens(spark, F.col("text")).alias("n")).collect()
    assert len(rows) == texts.count()
    for r in rows:
        assert r.n == len(library.encode(r.text or "", add_special_tokens=False).ids), r.text


def test_pieces_without_dropout_equal_the_library(spark, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = texts.select("text", subword_dropout.encode_pieces(spark, F.col("text"), 0.0)["ids"].alias("ids")).collect()
    for r in rows:
        if "▁" not in (r.text or ""):  # the library reads this sign as a space
            assert r.ids == library.encode(r.text or ""), r.text


def test_dropout_varies_pieces_and_decodes_exactly(spark, texts):
    encoded = texts.select("doc_id", "text", *[subword_dropout.encode_pieces(spark, F.col("text"), p, seed)["ids"].alias(name)
                                               for name, p, seed in (("a", 0.3, 1), ("b", 0.3, 1), ("c", 0.3, 2), ("all", 1.0, 1))])
    rows = encoded.select("*", *[subword_dropout.decode_pieces(spark, F.col(c)).alias(f"{c}_text") for c in ("a", "c", "all")]).collect()
    for r in rows:
        assert r.a == r.b
        assert {r.a_text, r.c_text, r.all_text} == {r.text or ""}
    assert sum(r.a != r.c for r in rows) > len(rows) / 2


def test_each_occurrence_of_a_word_is_cut_anew():
    pieces = subword_dropout.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encode, rng, n = subword_dropout.Encoder(pieces, 0.1, 1), random.Random(3), 4000
    word, line_end = "understanding", encode("\n")[-1]
    # What comes of skipping one candidate in ten at random.
    drawn = Counter(encode.cuts.cut(word, iter([i for i in range(200) if rng.random() < 0.1]))[0] for _ in range(n))
    for texts in ([f"\n{word}" * n], [f"{i}\n{word}" for i in range(n)]):  # by place in a text, and by text
        got = Counter()
        for ids in map(list, map(encode, texts)):
            ends = [i for i, x in enumerate(ids) if x == line_end] + [len(ids)]
            got.update(array(encode.cuts.kind, ids[a + 1:b]).tobytes() for a, b in zip(ends, ends[1:]))
        assert sum(got.values()) == n and len(got) > 20
        assert all(abs(got[cut] - times) < 0.05 * n for cut, times in drawn.items())


def test_languages_of_held_out_texts(spark):
    words = {"en": "the and of to in that with for".split(), "de": "der die und das nicht mit ein ist".split()}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words[lang], k=40)), lang) for i in range(400) for lang in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame(rows + [(900, None, "en"), (901, "the", None), (None, "und", "de")], "doc_id long, text string, lang string")
    learned = language_id.fit_dictionaries(docs.where("doc_id < 300"))
    assert set(learned) == {"en", "de"}
    found = language_id.identify_language(F.col("text"), learned)
    got = docs.where("doc_id >= 300 and doc_id < 400").select("lang", found.alias("f")).collect()
    assert all(r.f.lang == r.lang and r.f.accepted and 0 <= r.f.score <= 1 for r in got)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("½ ²",)], "text string").select(found.alias("f")).collect()
    assert all((r.f.lang, r.f.score, r.f.accepted) == ("und", 0.0, False) for r in odd)
    assert language_id.fit_dictionaries(docs.limit(0)) == {}


@pytest.mark.parametrize("n", [0, 1, 2, 3, 24, 25, 1000])
def test_shards_are_equal_and_gapless(spark, n):
    rows = spark.range(n).select((F.col("id") % 700).alias("doc_id"), F.lit("old").alias("slot"))
    got = sharding.assign_shards(rows, ["doc_id"], 24, seed=3).collect()
    shards = {s: sorted(r.slot for r in got if r.shard == s) for s in {r.shard for r in got}}
    assert len(got) == n
    assert all(slots == list(range(len(slots))) for slots in shards.values())
    sizes = [len(shards.get(s, [])) for s in range(24)]
    assert max(sizes) - min(sizes) <= 1


def test_permutation_is_one_to_one_and_seeded(spark):
    for n in (5, 97, 2000):
        both = spark.range(n).select(*[sharding.permuted(F.col("id"), F.lit(n).cast("long"), s).alias(f"s{s}") for s in (1, 2)]).collect()
        assert sorted(r.s1 for r in both) == sorted(r.s2 for r in both) == list(range(n))
        assert [r.s1 for r in both] != [r.s2 for r in both]
