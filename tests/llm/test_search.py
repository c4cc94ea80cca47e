import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemend.llm import vector_search
from lakemend.llm.code_search import nearest_codes, vector_codes
from lakemend.llm.vector_search import nearest_vectors


@pytest.fixture(scope="module")
def vectors():
    """Clusters, copies and ties; the last rows cannot take part."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 32))
    rows = centres[rng.integers(0, 6, 1500)] + rng.normal(0, 0.4, (1500, 32))
    rows[200:500] = rows[3]
    good = {7 * i: rows[i].astype(np.float32).tolist() for i in range(len(rows))}
    bad = [None, [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, []]
    return good, [*good.items(), *((100_000 + 100 * i, v) for i, v in enumerate(bad))]


def expected(items, distance, k=10):
    ids = np.array(list(items))
    table = np.array(list(items.values()), float)
    out = {}
    for i, q in zip(ids, table, strict=True):
        if i % 100 == 0:
            d = distance(table, q)
            d[ids == i] = np.inf
            best = np.lexsort((ids, d))[:k]
            out[i] = [(int(ids[b]), float(d[b])) for b in best]
    return out


def by_query(df):
    got = {}
    for r in df.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.distance))
        assert r.rank == len(got[r.query_id])
    return got


def test_vector_search_recall(spark, vectors):
    good, rows = vectors
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("id", F.lit(1))
    got = by_query(nearest_vectors(df, F.col("vec_id") % 100 == 0))
    want = expected(good, lambda t, q: np.sqrt(((t - q) ** 2).sum(axis=1)))
    assert got.keys() == want.keys()
    assert all(len(v) == 10 for v in got.values())
    assert sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want) >= 0.97 * 10 * len(want)
    distances = {(q, i): d for q, found in want.items() for i, d in found}
    assert all(d == pytest.approx(distances[q, i], rel=1e-12) for q, found in got.items() for i, d in found if (q, i) in distances)


def test_code_search_is_exact(spark, vectors):
    good, rows = vectors
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = by_query(nearest_codes(vector_codes(df), F.col("vec_id") % 100 == 0))
    bits = {i: [x > 0 for x in v] for i, v in good.items()}
    assert got == expected(bits, lambda t, q: np.abs(t - q).sum(axis=1))


def test_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (0, [1.0, 2.0]), (5, [1.0, 2.5])], "vec_id long, embedding array<double>")
    assert by_query(nearest_vectors(df, F.col("vec_id") == 0)) == {0: [(5, 0.5)]}
    assert by_query(nearest_codes(vector_codes(df), F.col("vec_id") == 0)) == {0: [(5, 0.0)]}
    assert nearest_vectors(df.limit(0), F.col("vec_id") == 0).collect() == []


def test_one_of_several_rows_with_an_id_counts(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (5, [4.0, 2.0]), (5, [1.0, 3.0]), (5, None)], "vec_id long, embedding array<double>")
    for rows in (df, df.orderBy(F.desc("embedding"))):
        assert by_query(nearest_vectors(rows, F.col("vec_id") == 0)) == {0: [(5, 1.0)]}


def test_full_block_without_clusters(monkeypatch):
    """Directions spread evenly are the hardest case: all distances are much alike."""
    n, rng = 32_768, np.random.default_rng(2)
    rows = rng.normal(size=(n, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    ids, at = np.arange(n), np.arange(0, n, 1500)
    verified = []
    monkeypatch.setattr(vector_search, "nearest", lambda found, d, k, choose=vector_search.nearest: verified.append(len(found)) or choose(found, d, k))
    query_ids, found, _ = vector_search.collision_search(ids, rows, at, rows[at], 10)
    hits = 0
    for q in at:
        distance = ((rows - rows[q]) ** 2).sum(axis=1)
        distance[q] = np.inf
        hits += len(set(np.argsort(distance)[:10]) & set(found[query_ids == q]))
    assert hits >= 0.9 * 10 * len(at)
    assert sum(verified) < 0.3 * n * len(at)


def test_searches_start_close_to_their_end(monkeypatch):
    rows = np.random.default_rng(4).normal(size=(4096, 64))
    rounds = []
    monkeypatch.setattr(np, "bincount", lambda *args, count=np.bincount, **kwargs: rounds.append(1) or count(*args, **kwargs))
    at = np.arange(0, 4096, 100)
    vector_search.collision_search(np.arange(4096), rows, at, rows[at], 10)
    assert len(rounds) <= 5 * len(at)
