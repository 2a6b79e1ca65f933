"""Searching all vectors of a table for each of many query vectors.

The vectors are hashed into blocks of bounded size, and each block gets an
index of its own.  Query vectors travel in blocks too: every pair of blocks is
one piece of work, whose memory is bounded whatever the table's size, and a
vector that occurs very often is spread over all blocks like any other.  The
best of each block are merged per query at the end.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INDEX_BLOCK, QUERY_BLOCK = 8192, 1024

#: search(index, ids, vectors of the queries) -> (row of the query, id found, score) arrays
Search = Callable[..., tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vectors: DataFrame, nonzero: bool = False) -> DataFrame:
    """(vec_id, embedding as doubles) without NULL ids, without vectors that are NULL,
    empty or hold NULL or non-finite components, and if asked without zero vectors."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    v = F.col("embedding").cast("array<double>")
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size(v) > 0) & F.forall(v, finite))
    if nonzero:
        rows = rows.where(F.exists(v, lambda x: x != 0))
    return rows.select(F.col("vec_id").cast("long"), v.alias("embedding"))


def _blocks(vectors: DataFrame, size: int, build: Callable) -> tuple[DataFrame, int]:
    """(dim, block, packed) and the number of blocks; vectors of one length per row."""
    count = max(1, -(-vectors.count() // size))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        made = build(part["vec_id"].to_numpy(), np.stack(part["embedding"].to_numpy()))
        return pd.DataFrame({"dim": part["dim"].iloc[:1], "block": part["block"].iloc[:1], "packed": [pickle.dumps(made)]})

    keyed = vectors.select("*", F.size("embedding").alias("dim"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias("block"))
    return keyed.groupBy("dim", "block").applyInPandas(pack, "dim int, block int, packed binary"), count


def search_all(vectors: DataFrame, queries: DataFrame, build: Callable, search: Search, k: int,
               score_type: str, best_first: Callable) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best of ``vectors`` for each of
    ``queries``, both as ``usable`` returns them.

    ``build`` makes the index of a block from ids and a matrix; ``best_first``
    orders the score column; ties go to the smaller vec_id.  A row is no
    candidate for a query of the same vec_id, and vectors of different lengths
    are not compared.
    """
    index, count = _blocks(vectors, INDEX_BLOCK, build)
    asked, _ = _blocks(queries, QUERY_BLOCK, lambda ids, matrix: (ids, matrix))
    at = ["dim", "block"]
    asked = (asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
             .withColumnRenamed("packed", "asked").repartition(count, *at))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for packed, wanted in zip(part["packed"], part["asked"]):
                ids, matrix = pickle.loads(wanted)
                row, found, score = search(pickle.loads(packed), ids, matrix, k)
                yield pd.DataFrame({"query_id": ids[row], "vec_id": found, "score": score})

    found = (index.repartition(count, *at).join(asked, at).select("packed", "asked")
             .mapInPandas(run, f"query_id long, vec_id long, score {score_type}"))
    order = Window.partitionBy("query_id").orderBy(best_first(F.col("score")), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
