"""Dealing rows into shards that can be added to later.

Jump consistent hashing walks from shard to shard with draws that depend only
on the row's key, and stops at the last jump within the number of shards.  No
table of ring positions is kept, every shard gets a near-equal share of the
keys, and one more shard takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlens.session import materialize

SHARDS = 8
#: Draws of a walk.  A walk over 2**31 shards takes 22 jumps on average; one over n shards, n at most.
MOST_JUMPS = 200
SLICES = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a key of any type; NULL is a key too."""
    draw = lambda at: (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(float(1 << 53))
    state = lambda at, to: F.struct(at.cast("long").alias("at"), to.cast("long").alias("to"))
    jump = lambda s, _: F.when(s["to"] < shards, state(s["to"], F.floor((s["to"] + 1) / draw(s["to"])))).otherwise(s)
    steps = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(steps, state(F.lit(-1), F.lit(0)), jump, lambda s: s["at"].cast("int"))


def number_rows(rows: DataFrame, group: str, spread: list[str], name: str = "slot") -> DataFrame:
    """``rows`` with gapless numbers from 0 within each ``group`` (not NULL).

    A group is cut into slices by a hash of the ``spread`` columns; slices are
    numbered apart and moved up by the sizes of those before, so that no task
    holds a whole group.
    """
    cut = rows.withColumn("__slice", F.pmod(F.xxhash64(*spread), F.lit(SLICES)))
    before = Window.partitionBy(group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(group, "__slice").count()
              .select(group, "__slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start")))
    own = Window.partitionBy(group, "__slice").orderBy(*spread)
    return (cut.withColumn("__row", F.row_number().over(own)).join(starts, [group, "__slice"])
            .withColumn(name, F.col("__start") + F.col("__row") - 1).drop("__slice", "__start", "__row"))


def write_shards(rows: DataFrame, key: str, path: str, shards: int = SHARDS) -> None:
    """Write ``rows`` as Parquet with one folder ``shard=N`` per shard; fails if ``path`` exists."""
    rows.withColumn("shard", jump_shard(F.col(key), shards)).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and place in it, and its shard if there were one more.

    size: UTF-8 bytes of the text (NULL: none) plus 1, room for a separator.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    text, key = F.coalesce("text", F.lit("")), F.col("doc_id")
    placed = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), jump_shard(key, SHARDS).alias("shard"),
        jump_shard(key, SHARDS + 1).alias("grown_shard")), "shards")
    return (number_rows(placed, "shard", ["doc_id", "text_crc32", "size"])
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
