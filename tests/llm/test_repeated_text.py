"""Repeated passages against a plain search of every window."""

import random
from collections import Counter

import pytest

from revlens.llm import repeated_text


def expected(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(r, gone) if not g), sum(gone), runs))
    return out


@pytest.mark.parametrize("piece, crowd", [(150, 10_000), (1 << 19, 10_000), (1 << 19, 2), (150, 0)])
def test_cuts_equal_plain_search(spark, monkeypatch, piece, crowd):
    # Made up for the test: passages just under, at and over the length, copies, periods, edits.
    rng, length = random.Random(6), 100
    letters = "abcdefg é"

    def word(n):
        return "".join(rng.choices(letters, k=n))

    passages = [word(n) for n in (99, 100, 101, 180, 400)]
    texts = ["".join(word(rng.randrange(0, 90)) + rng.choice([*passages, ""]) for _ in range(rng.randrange(1, 5))) for _ in range(60)]
    texts += [texts[3]] * 5 + [None, "", "a" * 350, "ab" * 90, word(99), texts[5][:200] + "x" + texts[5][200:]]
    monkeypatch.setattr(repeated_text, "PIECE", piece)
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    data = spark.createDataFrame(rows, "doc_id long, text string, cut string").repartition(3)
    got = {r.doc_id: (bytes(r.cut.kept), r.cut.n_removed, r.cut.n_spans) for r in repeated_text.without_repeats(data, length=length).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts, length)


def test_long_texts_in_pieces():
    import numpy as np

    data = np.random.default_rng(1).integers(0, 4, repeated_text.PIECE * 2 + 1000).astype(np.uint8)
    pieces = list(repeated_text.anchors(data, 400))
    assert sum(int(n.sum()) for *_, n in pieces) == len(data) - 399


def test_repeated_rows_and_empty_table(spark):
    data = spark.createDataFrame([(None, "x" * 50 + "y" * 400)] * 2 + [(7, "z" * 399)], "doc_id long, text string")
    got = sorted((r.cut.n_removed, r.cut.n_spans) for r in repeated_text.without_repeats(data).collect())
    assert got == [(0, 0), (450, 1), (450, 1)]
    assert repeated_text.without_repeats(data.limit(0)).count() == 0
