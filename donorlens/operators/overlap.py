"""How many members every two sets share, without comparing the sets pair by pair.

Members are dealt into ranges by hash, and each range is one piece of work for one task.
There, a member of few sets names the pairs it is in; members of many sets are packed into
a 0/1 matrix of sets by members, whose product with itself counts all pairs at once.  So a
member of very many sets costs a column, and a range sends one row for each pair of sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_ROWS = 500_000
FEW = 16  # sets of a member that is counted by naming pairs
COLUMNS, TILE = 4096, 2048


def _tiles(owner: np.ndarray, member: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(a, b, count) of the sets that share some of these members, block by block."""
    sets, row = np.unique(owner, return_inverse=True)
    column = np.unique(member, return_inverse=True)[1]
    sides = []
    for start in range(0, len(sets), TILE):
        mine = (row >= start) & (row < start + TILE)
        side = np.zeros((min(TILE, len(sets) - start), column.max() + 1), np.float32)
        side[row[mine] - start, column[mine]] = 1
        sides.append(side)
    for i, x in enumerate(sides):
        for j, y in enumerate(sides[i:], i):
            shared = x @ y.T
            a, b = np.nonzero(np.triu(shared, 1) if i == j else shared)
            yield sets[a + i * TILE], sets[b + j * TILE], shared[a, b].astype(np.int64)


def count_pairs(owner: np.ndarray, member: np.ndarray) -> pd.DataFrame:
    """(a, b, shared) for sets a < b that share members.  Rows (owner, member) are distinct."""
    order = np.lexsort((owner, member))
    owner, member = owner[order], member[order]
    _, place, size = np.unique(member, return_inverse=True, return_counts=True)
    few = size[place] <= FEW
    found = [(np.zeros(0, np.int64),) * 3]
    for step in range(1, FEW):
        pair = np.flatnonzero(few[:-step] & (member[:-step] == member[step:]))
        found.append((owner[pair], owner[pair + step], np.ones(len(pair), np.int64)))
    many = np.flatnonzero(~few)
    cuts = np.searchsorted(place[many], np.unique(place[many])[::COLUMNS])
    for part in np.split(many, cuts[1:]) if len(many) else []:
        found.extend(_tiles(owner[part], member[part]))
    a, b, shared = map(np.concatenate, zip(*found))
    return pd.DataFrame({"a": a, "b": b, "shared": shared}).groupby(["a", "b"], as_index=False).sum()


def shared_members(rows: DataFrame) -> DataFrame:
    """(a, b, shared) for every two sets a < b with a common member.

    ``rows`` has owner (long, the set) and member (any type but NULL), each pair once.
    """
    ranges = 1 + rows.count() // RANGE_ROWS

    def count(part: pd.DataFrame) -> pd.DataFrame:
        return count_pairs(part["owner"].to_numpy(np.int64), pd.factorize(part["member"])[0])

    found = (rows.select("owner", "member", F.pmod(F.xxhash64("member"), F.lit(ranges)).alias("range"))
             .groupBy("range").applyInPandas(count, "a long, b long, shared long"))
    return found.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
