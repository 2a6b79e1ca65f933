"""Keeping one row per key: the latest version, or the first by a total order.

Most are a ``row_number() <= 1`` window.  Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, so a hot key is cut to one row per
map task before it moves, and columns the caller drops are pruned from
the scan.  That limit sorts every row once more, which ``first_of_few`` saves
where hardly any row would be cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__row_in_key"


def first_per_key(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """The first row of each ``keys`` group under ``order`` (a total order).

    Rows with a NULL key form one group per NULL combination, as in SQL
    window partitions; filter them first if that is not wanted.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def first_of_few(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """``first_per_key`` for a key that few rows share: the row with none before it in its
    group.  Rows are sorted only after the shuffle, and all rows of a key meet in one task."""
    before = F.lag(F.lit(1)).over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn(_RN, before).where(F.col(_RN).isNull()).drop(_RN)


def current_lines(filings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Current state of the filings: per contribution_id, the line with the greatest
    filed_at.  Lines equal in (contribution_id, filed_at) are copies, so the pick
    among them does not matter.  Lines of one id are equal in the columns ``within``."""
    return first_per_key(filings, [*within, "contribution_id"],
                         [F.col("filed_at").desc_nulls_last()])


def distinct_lines(filings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Each (contribution_id, filed_at) once; the table promises such lines are copies."""
    return filings.dropDuplicates([*within, "contribution_id", "filed_at"])
