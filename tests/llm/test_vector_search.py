import math

import numpy as np

from donorlens.llm import exact_search, near_search, vectors
from tests.conftest import data_dir


def table(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/embeddings.parquet").collect()
    good = [r for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    return np.array([r.vec_id for r in good]), np.array([r.embedding for r in good], float)


def ranked(ids, scores, own, k):
    keep = ids != own
    order = np.lexsort((ids[keep], scores[keep]))[:k]
    return list(zip(ids[keep][order].tolist(), scores[keep][order].tolist()))


def grouped(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_best_products_are_exact(spark, monkeypatch):
    monkeypatch.setattr(vectors, "INDEX_BLOCK", 150)  # several blocks
    for folder in ("sf0.001", "odd"):
        ids, matrix = table(spark, folder)
        whole = np.floor(matrix * 256).astype(np.int64)
        got = grouped(exact_search.best_products(spark, data_dir(folder)).collect())
        want = {q: [(i, -s) for i, s in ranked(ids, -(whole @ whole[n]), q, 5)]
                for n, q in enumerate(ids.tolist()) if q % 50 == 0}
        assert got == want


def test_products_with_ties_repeats_and_large_numbers(spark):
    rows = [(i, [3.0, 0.0]) for i in range(300)] + [(1000, [2.0**40, 1.0]), (1001, [0.0, 0.0]), (1002, None),
                                                    (1003, [float("nan"), 1.0]), (1004, [1.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = grouped(exact_search.largest_products(df, df.where("vec_id in (7, 1001, 1002, 1004)"), 3).collect())
    assert got == {7: [(1000, 3 * 2**40), (0, 9), (1, 9)], 1001: [(0, 0), (1, 0), (2, 0)]}
    assert exact_search.largest_products(df.where("false"), df.where("false")).count() == 0


def test_trees_are_exact_at_factor_one_and_find_nine_in_ten_otherwise(spark, monkeypatch):
    monkeypatch.setattr(vectors, "INDEX_BLOCK", 1500)
    ids, matrix = table(spark, "sf0.1")
    df = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet")
    asked = df.where("vec_id % 100 = 0")
    want = {q: ranked(ids, np.sqrt(((matrix - matrix[n]) ** 2).sum(1)), q, 10)
            for n, q in enumerate(ids.tolist()) if q % 100 == 0}
    exact = grouped(near_search.nearest(df, asked, factor=1.0).collect())
    assert {q: [i for i, _ in r] for q, r in exact.items()} == {q: [i for i, _ in r] for q, r in want.items()}
    got = grouped(near_search.near_vectors(spark, data_dir("sf0.1")).collect())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    print("recall", hits / sum(map(len, want.values())))
    assert hits >= 0.95 * sum(map(len, want.values()))
    for q, r in got.items():
        assert len(r) == 10 and all(math.isclose(s, np.sqrt(((matrix[ids == i] - matrix[ids == q]) ** 2).sum()))
                                    for i, s in r)


def test_trees_with_few_zero_and_equal_vectors(spark):
    rows = [(i, [1.0, 1.0]) for i in range(200)] + [(500, [0.0, 0.0]), (501, [2.0, 1.0]), (502, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = grouped(near_search.nearest(df, df.where("vec_id in (3, 500, 501)"), 2).collect())
    assert got == {3: [(0, 0.0), (1, 0.0)], 501: [(0, 1.0), (1, 1.0)]}
    two = df.where("vec_id >= 199")
    assert grouped(near_search.nearest(two, two, 5).collect()) == {199: [(501, 1.0)], 501: [(199, 1.0)]}
