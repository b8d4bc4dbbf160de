"""Whitening against a library's eigenvectors, and near-duplicate vectors against comparing all of them."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stagecheck.llm import embedding_duplicates as duplicates
from stagecheck.llm import whitening
from stagecheck.llm.queries import embedding_groups, whitened_embeddings


def brute_groups(rows, cosine=0.98):
    """``{id: (n_links, component_id)}`` from (id, vector, label)."""
    size = len(rows[0][1])
    fit = lambda v: v is not None and len(v) == size and all(c is not None and math.isfinite(c) for c in v) and any(v)
    component, links = {r[0]: r[0] for r in rows}, {r[0]: 0 for r in rows}
    for label in {r[2] for r in rows if r[2] is not None}:
        own = [(i, np.array(v, float) / np.linalg.norm(v)) for i, v, other in rows if other == label and fit(v)]
        near = np.array([v for _, v in own]) @ np.array([v for _, v in own]).T >= cosine if own else []
        for i, (a, _) in enumerate(own):
            links[a] = int(near[i].sum()) - 1
        changed = True
        while changed:
            changed = False
            for i, (a, _) in enumerate(own):
                least = min(component[own[j][0]] for j in np.flatnonzero(near[i]))
                changed |= least < component[a]
                component[a] = least
    return {i: (links[i], component[i]) for i in component}


def vectors(seed=5, size=16):
    """A hot group of near copies, a chain, pairs, exact copies, strangers and vectors that can't be compared."""
    random = np.random.default_rng(seed)
    base = random.standard_normal(size)
    made = [base + random.standard_normal(size) * 0.08 for _ in range(150)]
    turn = lambda t: [math.cos(t), math.sin(t)] + [0.0] * (size - 2)
    made += [turn(0.15 * k) for k in range(12)]
    made += list(random.standard_normal((80, size)))
    made += [3 * made[-1], made[-2], made[-2]]
    rows = [(i * 3, [float(x) for x in v], i % 7 and 1) for i, v in enumerate(made)]
    odd = [None, [], [0.0] * size, [math.nan] * size, [None] * size, [1.0, 2.0], [math.inf] + [1.0] * (size - 1)]
    return rows + [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], None)]


def grouped(frame):
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in frame.collect()}
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in frame.collect())
    return got


@pytest.mark.parametrize("tile", [4096, 40])
def test_groups_equal_comparing_all_vectors(spark, monkeypatch, tile):
    monkeypatch.setattr(duplicates, "TILE", tile)
    rows = vectors()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, label int, n int, `class` string")
    assert grouped(duplicates.embedding_duplicates(docs)) == brute_groups(rows)


def test_groups_without_labels(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 2), (3, [0.0, 1.0], None)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert grouped(duplicates.embedding_duplicates(docs, label=None)) == {1: (1, 1), 2: (1, 1), 3: (0, 3)}


def test_tables_without_usable_vectors(spark):
    rows = [(1, None, 1), (2, [0.0], 1)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert grouped(duplicates.embedding_duplicates(docs)) == {1: (0, 1), 2: (0, 2)}
    assert duplicates.embedding_duplicates(docs.limit(0)).count() == 0


def test_codes_find_pairs_at_the_threshold():
    """Pairs drawn anew, right at the threshold, share a key in some table."""
    random = np.random.default_rng(8)
    codes = duplicates.learn(duplicates.units(random.standard_normal((2000, 64))), 1_000_000, 0.98)
    a = duplicates.units(random.standard_normal((2000, 64)))
    aside = random.standard_normal(a.shape)
    aside = duplicates.units(aside - (aside * a).sum(axis=1, keepdims=True) * a)
    b = 0.98 * a + math.sqrt(1 - 0.98**2) * aside
    met = (codes.keys(codes.signs(a)) == codes.keys(codes.signs(b))).any(axis=1)
    assert met.mean() > 0.98
    assert ((codes.signs(a) != codes.signs(b)).sum(axis=1) <= codes.most).mean() > 0.999


def test_groups_of_a_folder(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert grouped(embedding_groups(spark, folder)) == brute_groups(rows)


@pytest.mark.parametrize("kind", ["random", "equal values", "diagonal", "low rank", "zero"])
def test_eigenvectors(kind):
    random = np.random.default_rng(1)
    m = random.standard_normal((30, 30))
    turn = np.linalg.qr(m)[0]
    a = {
        "random": m @ m.T, "equal values": turn @ np.diag([5.0] * 3 + [4.0] * 3 + [1.0] * 24) @ turn.T, "diagonal": np.diag(np.arange(30.0)),
        "low rank": m[:, :2] @ m[:, :2].T, "zero": np.zeros((30, 30)),
    }[kind]
    a = (a + a.T) / 2
    values, vectors = whitening.eigenvectors(a, 5)
    scale = max(np.abs(a).max(), 1)
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:5], atol=1e-12 * scale)
    assert np.allclose(vectors @ vectors.T, np.eye(5), atol=1e-12)
    assert np.allclose(a @ vectors.T, vectors.T * values, atol=1e-11 * scale)


def test_whitened_embeddings_of_a_folder(spark, tmp_path):
    random = np.random.default_rng(2)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(random.standard_normal((60, 6)) * [5, 4, 3, 2, 1, 1])]
    rows += [(60, rows[0][1]), (61, None), (62, [None] * 6), (63, [math.nan] * 6), (64, [0.0] * 6), (65, [1.0])]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{folder}/embeddings.parquet")
    got = whitened_embeddings(spark, folder).orderBy("component", "vec_id").collect()

    used = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in rows if i not in (61, 62, 63, 65)]
    x, distinct = np.array([v for _, v in used]), np.unique([v for _, v in used], axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert [(r["vec_id"], r["component"]) for r in got] == [(i, k) for k in (1, 2, 3, 4) for i, _ in used]
    assert {r["n"] for r in got} == {n} and max(r["identity_error"] for r in got) < 1e-9
    assert [r["deviation"] for r in got] == ((n * x - sums) ** 2).sum(axis=1).tolist() * 4
    for k in range(4):
        own = np.array([r["whitened"] for r in got if r["component"] == k + 1])
        expected = (x - sums / n) @ directions[:, -1 - k] / math.sqrt(values[-1 - k])
        assert np.allclose(own, expected * np.sign(own @ expected), atol=1e-9)
        assert {round(r["explained"], 9) for r in got if r["component"] == k + 1} == {round(values[-1 - k] / values.sum(), 9)}


def test_whitening_without_variation(spark, tmp_path):
    for name, rows in (("none", []), ("one", [(1, [1.0, 2.0]), (2, [1.0, 2.0])])):
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert whitened_embeddings(spark, f"{tmp_path}/{name}").count() == 0


def test_deviations_stay_exact_or_become_null(spark):
    """Sums of squares beyond 64 bits can't be returned; those just below are exact."""
    frame = spark.createDataFrame([([3_000_000_000],), ([3_100_000_000],), ([0],)], "v array<long>")
    model = whitening.Whitening(1, np.array([0]), np.zeros(0), np.zeros((0, 1)), 0.0)
    got = [r[0] for r in frame.select(whitening.deviation(F.col("v"), model)).collect()]
    assert got == [9 * 10**18, None, 0]
