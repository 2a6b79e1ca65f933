"""Exact largest inner products, found through distances to pivots.

Vectors get one more component that brings all of a block to the same length;
the largest inner product with a query is then the smallest distance to it.
The index keys each vector by its nearest pivot and its distance r to it,
sorted.  The triangle inequality puts every vector at least |d - r| away from
a query at distance d from the pivot, so a search starts at the ring r = d of
the most promising pivot, widens it on both sides, and stops a side, and then
the pivot, once nothing further out can beat the k-th best so far.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm.vectors import search_all, usable

PIVOTS, STEP = 16, 512
SCALE, K, EVERY = 256, 5, 50
EXACT_FLOAT = 2.0**53  # whole numbers below this are exact in doubles


@dataclass
class PivotIndex:
    ids: np.ndarray
    vectors: np.ndarray  # whole numbers, in order of (pivot, distance)
    length: float  # common length of the lifted vectors
    pivots: np.ndarray
    cells: np.ndarray  # where each pivot's vectors start, and the end
    distance: np.ndarray
    largest: float  # component, without its sign


def build_pivots(ids: np.ndarray, matrix: np.ndarray) -> PivotIndex:
    """Index whole-number vectors; the pivots are spread over the block by id order."""
    squares = (matrix.astype(float) ** 2).sum(1)
    lifted = np.column_stack([matrix.astype(float), np.sqrt(squares.max() - squares)])
    pivots = lifted[np.argsort(ids)[np.linspace(0, len(ids) - 1, min(PIVOTS, len(ids))).astype(int)]]
    to_pivots = np.stack([np.sqrt(((lifted - p) ** 2).sum(1)) for p in pivots], 1)
    nearest = to_pivots.argmin(1)
    distance = to_pivots[np.arange(len(ids)), nearest]
    order = np.lexsort((distance, nearest))
    cells = np.searchsorted(nearest[order], np.arange(len(pivots) + 1))
    return PivotIndex(ids[order], matrix[order], float(np.sqrt(squares.max())), pivots, cells, distance[order],
                      float(np.abs(matrix).max()))


def search_pivots(index: PivotIndex, ids: np.ndarray, queries: np.ndarray, k: int):
    """The ``k`` largest inner products of each query with the vectors of the index."""
    out = []
    for row, (own, query) in enumerate(zip(ids, queries)):
        lifted = np.append(query, 0.0)
        to_pivot = np.sqrt(((index.pivots - lifted) ** 2).sum(1))
        # Products that doubles can't hold are taken in whole numbers, whichever side is large.
        exact = np.abs(query).max() * index.largest * len(query) >= EXACT_FLOAT
        whole = query.astype(np.int64 if exact else float)
        reach = (query ** 2).sum() + index.length ** 2
        best = np.zeros(0, whole.dtype), np.zeros(0, np.int64)
        radius = np.inf
        gaps = []
        for a, b, d in zip(index.cells[:-1], index.cells[1:], to_pivot):
            gaps.append(max(0.0, index.distance[a] - d, d - index.distance[b - 1]) if b > a else np.inf)
        for cell in np.argsort(gaps, kind="stable"):
            if gaps[cell] > radius or gaps[cell] == np.inf:
                break
            low, high = index.cells[cell], index.cells[cell + 1]
            d = to_pivot[cell]
            left = right = low + np.searchsorted(index.distance[low:high], d)
            while left > low or right < high:
                inner = d - index.distance[left - 1] if left > low else np.inf
                outer = index.distance[right] - d if right < high else np.inf
                if min(inner, outer) > radius:
                    break
                a, b = (max(low, left - STEP), left) if inner <= outer else (right, min(high, right + STEP))
                left, right = (a, right) if inner <= outer else (left, b)
                other = index.ids[a:b] != own
                scores = np.concatenate([best[0], (index.vectors[a:b].astype(whole.dtype, copy=False) @ whole)[other]])
                found = np.concatenate([best[1], index.ids[a:b][other]])
                top = np.lexsort((found, -scores))[:k]
                best = scores[top], found[top]
                if len(top) == k:  # a little more than the k-th distance, for rounding and ties
                    radius = np.sqrt(max(0.0, reach - 2 * float(best[0][-1]))) * (1 + 1e-9) + 1e-6 * (1 + np.sqrt(reach))
        out.append((np.full(len(best[0]), row), best[1], best[0].astype(np.int64)))
    return tuple(map(np.concatenate, zip(*out)))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score) with the exact inner products of vectors of
    whole numbers, given as (vec_id, embedding); see ``vectors.search_all``."""
    return search_all(usable(vectors), usable(queries), build_pivots, search_pivots, k, "long", lambda s: s.desc())


def best_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every 50th vector, the five others with the largest inner product, all
    components scaled by 256 and rounded down."""
    rows = usable(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    whole = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x * SCALE)).alias("embedding"))
    return largest_products(whole, whole.where(F.col("vec_id") % EVERY == 0))
