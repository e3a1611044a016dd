"""Similar documents against brute force over plain Python sets."""

import random
import re

from revlens.llm.shingles import shingle_set
from revlens.llm.similar_texts import similar_documents

# Made up for the test: a shared passage, near copies at many distances, and odd rows.
RNG = random.Random(8)
VOCABULARY = [f"w{i}" for i in range(400)]


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def documents():
    passage = " ".join(RNG.choices(VOCABULARY, k=30))
    rows = []
    for _ in range(40):
        base = RNG.choices(VOCABULARY, k=RNG.choice([4, 12, 60, 150]))
        for _ in range(RNG.choice([1, 1, 5, 12])):
            words = list(base)
            for _ in range(RNG.choice([0, 0, 1, 2, 4])):
                words[RNG.randrange(len(words))] = RNG.choice(VOCABULARY)
            rows.append(" ".join(words) + (" " + passage if RNG.random() < 0.3 else ""))
    rows += [rows[0]] * 30 + [None, "", " \n", "One", "one", "ONE\ttwo", "one two\x0b", "é É", "É é"]
    ids = RNG.sample(range(10_000), len(rows))
    return list(zip(ids, rows))


def test_shingles_equal_plain_sets():
    for _, text in documents():
        assert len(shingle_set(text)) == len(plain_set(text)), text
    assert set(shingle_set("A b\nC d e f")) == set(shingle_set("a  b c d e f "))
    assert len(shingle_set("x" * 5000 + " y")) == 1
    long_words = [f"prefix-that-is-long-{i}-end" for i in range(3000)]  # words that differ late
    assert len({int(shingle_set(w)[0]) for w in long_words}) == 3000
    assert len(shingle_set(" ".join(long_words))) == 2996


def test_components_equal_brute_force(spark):
    rows = documents()
    sets = {i: plain_set(t) for i, t in rows}
    component = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= (component[a], component[b]) != (low, low)
            component[a] = component[b] = low
    data = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, token string").repartition(3)
    got = similar_documents(data).collect()
    assert len(got) == len(rows)
    assert {r.id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), component[i]) for i in sets}


def test_no_documents_and_no_ids(spark):
    data = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (5, "a b c d e f")], "doc_id long, text string")
    assert sorted((r.n_shingles, r.component_id or 0) for r in similar_documents(data).collect()) == [(2, 0), (2, 0), (2, 5)]
    assert similar_documents(data.limit(0)).count() == 0


def test_copies_stay_linked_after_a_row_without_id(spark):
    data = spark.createDataFrame([(i, "a b c d e f") for i in (None, 5, 6, None, 7, 8)], "doc_id long, text string").coalesce(1)
    assert sorted((r.id or 0, r.component_id or 0) for r in similar_documents(data).collect()) == [(0, 0), (0, 0), (5, 5), (6, 5), (7, 5), (8, 5)]
