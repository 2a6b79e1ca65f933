"""Exact ranks inside large groups without gathering a group into one task.

A window ``row_number() over (partition by g order by v desc)`` sends every
row of a group to one task.  Here the rows are range-sorted by (g, v desc)
across all partitions instead; a small table of per-partition row counts
for each group (partitions x groups rows) gives every partition the number
of rows of its group that sort before it, and each row's position is that
offset plus its position inside the partition.  The sorted rows are written
once and read back, so the positions cannot change if a stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def running_totals(df: DataFrame, group: list[str], order: list[Column], value: str) -> DataFrame:
    """``df`` with position (1, 2, ... in its ``group`` under ``order``) and total, the sum of ``value``
    up to each row.  A group is cut where the sorted rows are cut; each slice is added up by
    itself and starts from the sum of those before it, so no task needs a whole group."""
    rows = materialize(df.orderBy(*group, *order).withColumn("_pid", F.spark_partition_id())
                       .withColumn("_idx", F.monotonically_increasing_id()), "sorted")
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(*group, "_pid").agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    starts = slices.select(*group, "_pid", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("_sum", "_n")))
    own = Window.partitionBy(*group, "_pid").orderBy("_idx")
    return (rows.withColumn("position", F.row_number().over(own))
            .withColumn("total", F.sum(value).over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .join(starts, [*group, "_pid"]).withColumn("position", F.col("position") + F.col("_n_before"))
            .withColumn("total", F.col("total") + F.col("_sum_before")).drop("_pid", "_idx", "_sum_before", "_n_before"))


def positions_in_groups(df: DataFrame, group: str, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name`` = 1-based position of each row within its ``group``
    under ``order`` (ties broken by that order only, like ``row_number``)."""
    sorted_rows = materialize(df.orderBy(F.col(group), *order)
                              .withColumn("_pid", F.spark_partition_id())
                              .withColumn("_idx", F.monotonically_increasing_id()
                                          .bitwiseAND(F.lit((1 << _ROW_BITS) - 1))), "ranked")
    counts = sorted_rows.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"),
                                                    F.min("_idx").alias("_first"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # offsets has at most (sort partitions x groups) rows, whatever the data size.
    joined = sorted_rows.join(F.broadcast(offsets.select("_pid", group, "_offset", "_first")),
                              ["_pid", group])
    pos = F.col("_offset") + F.col("_idx") - F.col("_first") + 1
    return joined.withColumn(name, pos).drop("_pid", "_idx", "_offset", "_first")
