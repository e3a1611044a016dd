"""Vector search and vector links against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.vector_links import link_vectors
from revlens.llm.vector_search import nearest_by_product

SCHEMA = "vec_id long, embedding array<float>, block string"


@pytest.fixture(scope="module")
def vectors():
    """Made up for the test: groups of near copies, equal vectors, and unusable ones."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(120, 8)).astype(np.float32)
    near = base[rng.integers(0, 30, 150)] + rng.normal(scale=0.12, size=(150, 8)).astype(np.float32)
    same = np.repeat(base[:1] * np.float32(2), 60, axis=0)
    x = np.vstack([base, near, same])
    ids = rng.permutation(len(x)) * 3
    rows = [(int(i), v.tolist(), "clash") for i, v in zip(ids, x)]
    odd = [(2001, None, "c"), (2002, [0.0] * 8, "c"), (2003, [None] + [1.0] * 7, "c"), (2004, [float("nan")] * 8, "c"),
           (2005, [float("inf")] + [0.0] * 7, "c"), (2006, [], "c")]
    return x.astype(np.float64), ids, rows + odd


@pytest.mark.parametrize("size", [16, 64, 4096])
def test_links_equal_brute_force(spark, vectors, size):
    x, ids, rows = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    component = ids.copy()
    for _ in range(len(ids)):
        component = np.minimum(component, np.where(near, component, 10**9).min(axis=1))
    expected = {int(i): (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1), component)}
    expected |= {i: (0, i) for i in range(2001, 2007)}
    got = link_vectors(spark.createDataFrame(rows, SCHEMA), block_rows=size).collect()
    assert len(got) == len(rows) and {r.id: (r.n_links, r.component_id) for r in got} == expected


@pytest.mark.parametrize("size", [16, 4096])
def test_search_equals_brute_force(spark, vectors, size):
    x, ids, rows = vectors
    whole = np.floor(256 * x).astype(np.int64)
    expected = set()
    for q in np.flatnonzero(ids % 2 == 0):
        order = sorted((-int(whole[q] @ whole[j]), int(ids[j])) for j in range(len(ids)) if j != q)[:5]
        expected |= {(int(ids[q]), n + 1, i, -s) for n, (s, i) in enumerate(order)}
    expected |= {(2002, n + 1, i, 0) for n, i in enumerate(sorted(ids.tolist())[:5])}
    data = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in nearest_by_product(data.where("vec_id % 2 = 0"), data, group_rows=size).collect()}
    near_zero = {r for r in got if r[2] == 2002}  # the zero vector is a row like any other here
    assert not near_zero and got == expected


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    two = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [1.0, 0.0], "")], SCHEMA)
    assert link_vectors(none).count() == nearest_by_product(none, none).count() == 0
    assert sorted(map(tuple, link_vectors(two).collect())) == [(1, 1, 1), (2, 1, 1)]
    assert sorted(map(tuple, nearest_by_product(two, two).collect())) == [(1, 1, 2, 65536), (2, 1, 1, 65536)]
    assert nearest_by_product(none, two).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 160)] + [(300, 159)]
    links = spark.createDataFrame(chain + star + [(500, 500)], "a long, b long")
    got = {r.id: r.component_id for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 160)}, 300: 100}
    assert connected_components(links.where(F.lit(False))).count() == 0
