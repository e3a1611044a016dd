"""Source, filter and personal-data audits against brute force. All rows are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from revlens.llm import queries, source_divergence
from revlens.llm.filter_audit import audit_filters
from revlens.llm.perfect_hash import PerfectHash
from revlens.llm.personal_data import KINDS, find_identifiers

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, number string"


def made_up_rows(n=160):
    rng = random.Random(5)
    words = ["the", "The", "of", "naïve", "Über", "x1y", "don't", "東京", "A", "BIG", "#", "is", "it", "\x7f", "ﬁn", "end."]
    rows = []
    for i in range(n):
        text = " ".join(rng.choices(words[:rng.randrange(1, len(words))], k=rng.choice([0, 1, 30, 60, 90])))
        rows.append((i, text, rng.choice(["en", "de", None]), rng.choice(["a", "b", "ä", None]), 0, "clash"))
    copies = [(n + i, rows[i % 5][1], "en", "hot", 0, "clash") for i in range(60)]
    odd = [(900, None, "fr", "only", 0, ""), (901, "", "", "", 0, ""), (None, "the of", "en", "a", 0, ""), (902, "the " * 30000, "en", "a", 0, ""),
           (903, rows[0][1], None, None, 0, ""), (903, rows[0][1], None, None, 0, "")]
    return rows + copies + odd


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(made_up_rows(), DOCUMENTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 200, 2)] + [(903, None, 1), (903, 1, None), (None, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def folders(folder):
    return [folder, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")]


def expected_divergence(rows, min_docs=10, listed=10):
    groups, by_lang = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r.text or "")]
        groups[r.lang or "", r.source or ""].update(terms)
        by_lang[r.lang or ""].update(set(terms))
    out = set()
    for lang, docs in by_lang.items():
        kept = [t for t, n in docs.items() if n >= min_docs]
        mine = {s: c for (name, s), c in groups.items() if name == lang}

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        usual = shares(sum(mine.values(), Counter()))
        by_source = {s: shares(c) for s, c in mine.items()}

        def apart(p, q, terms):
            return {t: (p[t] - q[t])**2 // (p[t] + q[t]) for t in terms}

        for source, p in by_source.items():
            pairs = {other: sum(apart(p, q, kept).values()) for other, q in by_source.items() if other != source}
            typical = apart(p, usual, [t for t in kept if mine[source][t] and p[t] > usual[t]])
            for part, values, limit in (("pair", pairs, None), ("term", typical, listed)):
                ranked = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))[:limit]
                out |= {(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return out


def test_source_divergence(spark, folder, monkeypatch):
    for path in folders(folder):
        want = expected_divergence(spark.read.parquet(f"{path}/documents.parquet").collect())
        got = queries.source_word_use(spark, path).select("lang", "source", "part", "item", "value", "rank").collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want
    # Many small shards, several passes and counters handed on early give the same rows.
    monkeypatch.setattr(source_divergence, "SHARD_TERMS", 3)
    monkeypatch.setattr(source_divergence, "BROADCAST_BYTES", 1500)
    want = expected_divergence(spark.read.parquet(f"{folder}/documents.parquet").collect())
    assert {tuple(r) for r in queries.source_word_use(spark, folder).select("lang", "source", "part", "item", "value", "rank").collect()} == want
    none = spark.createDataFrame([], DOCUMENTS)
    assert source_divergence.audit_sources(none).count() == 0


def test_shares_are_exact_beyond_64_bits():
    import numpy as np
    counts, total = np.array([2, 7 * 10**14, 8 * 10**15]), 8 * 10**15
    assert source_divergence.scaled_share(counts, total).tolist() == [1 + 10**9 * int(c) // total for c in counts]


def test_perfect_hash_numbers_its_keys_and_no_others():
    for n in (0, 1, 2, 1000, 20000):
        keys = [b"key%d" % i for i in range(n)]
        made = PerfectHash(keys)
        assert sorted(made.find(keys)) == list(range(n))
        assert set(made.find([b"", b"other", *[k + b"!" for k in keys]])) == {-1}


def expected_interactions(docs, labels):
    marks = defaultdict(lambda: [False, False])
    for r in labels:
        if r.doc_id is not None:
            marks[r.doc_id][0] |= r.quality == 1
            marks[r.doc_id][1] |= r.toxic == 1
    least = {}
    for r in docs:
        if r.doc_id is not None:
            least[r.text or ""] = min(least.get(r.text or "", r.doc_id), r.doc_id)
    cells = defaultdict(Counter)
    for r in docs:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "".join(letter for letter, failed in zip("ABCDE", [
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            bool(re.search("[#$%&*|]", text)), r.doc_id is not None and least[text] < r.doc_id]) if failed)
        cells[r.source or ""][fails, *marks[r.doc_id]] += 1
    out = {}
    for part, masks in cells.items():
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order):
                c = Counter()
                for (fails, good, toxic), n in masks.items():
                    gone, hit = set(order[:step]) & set(fails), letter in fails
                    c["kept"] += n * (not gone and not hit)
                    c["removed"] += n * (not gone and hit)
                    c["redundant"] += n * (bool(gone) and hit)
                    c["unique"] += n * (fails == letter)
                    c["good"] += n * (not gone and hit and good)
                    c["toxic"] += n * (not gone and hit and toxic)
                shapley[letter] += c["removed"]
                out[part, order, step + 1] = [c[k] for k in ("kept", "removed", "redundant", "unique", "good", "toxic")]
        for key in out:
            if key[0] == part:
                out[key].append(shapley[key[1][key[2] - 1]])
    return out


def test_filter_interactions(spark, folder):
    for path in folders(folder):
        want = expected_interactions(*[spark.read.parquet(f"{path}/{t}.parquet").collect() for t in ("documents", "labels")])
        got = queries.filter_interactions(spark, path).collect()
        assert len(got) == len(want) and {tuple(r[:3]): list(r[3:]) for r in got} == want


def test_filter_audit_limits(spark):
    none = spark.createDataFrame([], "part string, a boolean, b boolean")
    assert audit_filters(none, "part", ["a", "b"], {}).count() == 0
    with pytest.raises(ValueError):
        audit_filters(none, "part", list("abcdefg"), {})


def plain_spans(text):
    """The plain identifiers by the textbook patterns."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in m[0] if d.isdigit()]
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        if 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def test_plain_identifiers(spark, folder):
    rng = random.Random(9)
    pieces = ["a", "b.c", "@", ".", "1", "25", "255", "256", "+", " ", "-", "(", ")", "4111 1111 1111 1111", "+1 555 010", "é", "x@y.z", "0"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(5000)]
    for text in texts:
        assert [f[:3] for f in find_identifiers(text) if f[3] is None] == plain_spans(text), text
    for path in folders(folder):
        want = {}
        for r in spark.read.parquet(f"{path}/documents.parquet").collect():
            spans = plain_spans(r.text or "")
            joined = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
            want[r.doc_id] = (*[sum(s[1] == k for s in spans) for k in range(4)], hashlib.sha256(joined.encode()).hexdigest())
        got = queries.document_identifiers(spark, path).collect()
        assert {r.doc_id: tuple(r[1:6]) for r in got} == want


@pytest.mark.parametrize("text, kind, value", [
    ("write to john [at] example (dot) com!", "email", "john@example.com"),
    ("john dot doe at mail dot example dot com", "email", "john.doe@mail.example.com"),
    ("ｊohn＠example。com", "email", "john@example.com"),
    ("jоhn@exаmple.com", "email", "john@example.com"),
    ("a​@b​.co", "email", "a@b.co"),
    ("192[.]168[.]1[.]20", "ip", "192.168.1.20"),
    ("4l11-1111-1111-1111", "card", "4111-1111-1111-1111"),
    ("4111 1111 1111 one one one one", "card", "4111 1111 1111 1 1 1 1"),
    ("plus one five five five two three four five six seven", "phone", "+1 5 5 5 2 3 4 5 6 7"),
])
def test_disguised_identifiers_map_back_to_their_source(text, kind, value):
    for before, after in (("", ""), ("été, ", " fin."), ("(two) ", " ﬁn")):
        (start, k, end, plain), = find_identifiers(before + text + after)
        core = text.removeprefix("write to ").rstrip("!")
        assert (KINDS[k], plain, (before + text + after)[start:end]) == (kind, value, core)


def test_clean_and_long_texts_have_no_identifiers():
    clean = ["", None, "She looked at example.com one day.", "one two three", "at the dot", "version 1.2.3", "the 999.1.1.1 host", "+1 2"]
    assert not any(map(find_identifiers, clean))
    for run in ("a", "1", "@", "1.", "+1(", " ", "one "):
        assert len(find_identifiers(run * 200_000)) <= 200_000
    assert len(find_identifiers("x@y.org " * 20_000)) == 20_000


def test_personal_data_of_null_texts(spark):
    from revlens.llm.personal_data import personal_data
    got = spark.createDataFrame([(None,), ("",), ("x@y.org",)], "text string").select(F.size(personal_data(F.col("text"))).alias("n")).collect()
    assert [r.n for r in got] == [0, 0, 1]
