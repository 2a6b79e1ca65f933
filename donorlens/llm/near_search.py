"""Approximate nearest neighbours with a vantage-point tree for each block of vectors.

A node of a tree splits its vectors into the half nearer to a vantage point and
the half farther away.  A query enters the side on which it lies itself, and
the other side only if the border is near enough to hold something better:
``factor`` times the distance to the border must not exceed the k-th best
distance so far.  Factor 1 is the triangle inequality and finds the exact
neighbours; larger factors skip more.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm.vectors import search_all, usable

LEAF = 64
FACTOR = 1.5
K, EVERY = 10, 100


def build_tree(ids: np.ndarray, matrix: np.ndarray):
    """(ids, vectors) for a leaf; (vantage point, border, near half, far half) for a node."""
    if len(ids) <= LEAF:
        return ids, matrix
    # The vector farthest from the mean sees the others at the most different distances.
    point = matrix[((matrix - matrix.mean(0)) ** 2).sum(1).argmax()]
    distance = np.sqrt(((matrix - point) ** 2).sum(1))
    half = len(ids) // 2
    order = np.argpartition(distance, half)
    near, far = order[:half], order[half:]
    return point, distance[order[half]], build_tree(ids[near], matrix[near]), build_tree(ids[far], matrix[far])


def search_tree(tree, ids: np.ndarray, queries: np.ndarray, k: int, factor: float = FACTOR):
    """The ``k`` nearest found for each query, all queries going down the tree together."""
    best = np.full((len(ids), k), np.inf)
    found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def visit(node, rows):
        if not len(rows):
            return
        if len(node) == 2:
            there, matrix = node
            distance = np.sqrt(((queries[rows, None] - matrix) ** 2).sum(2))
            distance[ids[rows, None] == there] = np.inf
            scores = np.concatenate([best[rows], distance], 1)
            names = np.concatenate([found[rows], np.broadcast_to(there, distance.shape)], 1)
            top = np.lexsort((names, scores))[:, :k]
            best[rows], found[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
            return
        point, border, near, far = node
        distance = np.sqrt(((queries[rows] - point) ** 2).sum(1))
        inside, gap = distance < border, factor * np.abs(distance - border)
        visit(near, rows[inside])
        visit(far, rows[~inside])
        worth = gap <= best[rows, -1] * (1 + 1e-12)
        visit(far, rows[inside & worth])
        visit(near, rows[~inside & worth])

    visit(tree, np.arange(len(ids)))
    row, place = np.nonzero(np.isfinite(best))
    return row, found[row, place], best[row, place]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = K, factor: float = FACTOR) -> DataFrame:
    """(query_id, rank, vec_id, score): near neighbours by Euclidean distance; zero
    vectors take no part.  See ``vectors.search_all`` for ids and ties."""
    return search_all(usable(vectors, True), usable(queries, True), build_tree, partial(search_tree, factor=factor),
                      k, "double", lambda s: s.asc())


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every 100th vector, the ten nearest others that the trees find."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(rows, rows.where(F.col("vec_id") % EVERY == 0))
