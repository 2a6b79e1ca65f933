"""Mixing sources of documents to target weights.

The mix is as large as the corpus.  Each source gets a share by its weight,
but at most ``most`` times its own size; what that leaves over is shared among
the others by weight.  A source held at that bound is taken whole, ``most``
times, however small it is.  The rest of the mix is dealt out to the other
sources in blocks of equal token counts: Sainte-Lague apportionment gives them
to the sources with the highest quotients target / (2 * blocks + 1), which
keeps whole quotas as near to the targets as whole numbers can be.  The mix is
read in shards, and blocks are won shard after shard, so every shard has quotas
of its own and nearly the same mix.  A seeded hash cuts each of these sources into
blocks of that size, and it repeats its blocks in turn until its quotas are filled,
so a rerun takes the same documents into the same shards.

Only tables with a few hundred rows per source are sorted or numbered;
documents are summed map-side and joined to those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlens.llm.tokens import WORD
from donorlens.session import materialize

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCKS_PER_SOURCE, SHARDS = 400, 8
ADDED = ["size", "source_size", "target", "copies", "shards"]


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target, held) from (source, source_size).

    Sources in code-point order, NULL last, take ``weights`` in turn.  In order
    of room per weight, a source is held at ``most`` times its size when an even
    share of what is left would exceed that; ``held`` marks these.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_room = everything.orderBy("room", "number")
    total, weight, cap = F.sum("source_size").over(everything), F.col("weight"), F.col("cap")
    held_before = F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    turn = F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1
    return (sizes.withColumn("number", F.row_number().over(by_name))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
            .withColumn("cap", most * F.col("source_size")).withColumn("room", cap / weight)
            .withColumn("share", (total - held_before) / weight_left)
            .withColumn("free", F.col("share") < F.col("room"))
            .withColumn("level", F.max(F.when(F.col("free"), F.col("share"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("free"), F.col("level") * weight).otherwise(cap).cast("double").alias("target"),
                    (~F.col("free")).alias("held")))


def block_quotas(targets: DataFrame, blocks_per_source: int = BLOCKS_PER_SOURCE, shards: int = SHARDS) -> DataFrame:
    """``targets`` with block_size (tokens), shard_quotas, the source's blocks in each shard of the
    mix, and quota, their sum.

    A source can win at most fair * (1 + sources / (2 * blocks)) + 1/2 blocks,
    where fair is its exact share, so only that many quotients are ranked.
    """
    everything = Window.partitionBy(F.lit(0))
    fair = F.col("target") / F.col("block_size")
    sized = (targets.withColumn("blocks", F.count(F.lit(1)).over(everything) * blocks_per_source)
             .withColumn("block_size", F.greatest(F.sum("target").over(everything) / F.col("blocks"), F.lit(1e-9))))
    seats = F.sequence(F.lit(0), F.ceil(fair * (1 + 0.5 / blocks_per_source) + 0.5).cast("int"))
    ranked = everything.orderBy((F.col("target") / (2 * F.col("seat") + 1)).desc(), F.col("source").asc_nulls_last())
    return (sized.withColumn("seat", F.explode(seats)).withColumn("place", F.row_number().over(ranked))
            .withColumn("shard", F.floor((F.col("place") - 1) * shards / F.col("blocks")))
            .groupBy("source", "source_size", "target", "block_size")
            .agg(F.count_if(F.col("shard") < shards).alias("quota"),
                 F.array(*(F.count_if(F.col("shard") == i) for i in range(shards))).alias("shard_quotas")))


def mix_sources(docs: DataFrame, weights=WEIGHTS, most: int = MOST_REPEATS, seed: int = 0, shards: int = SHARDS) -> DataFrame:
    """``docs`` (doc_id, text, source and any others) with size (words of the text),
    source_size, target (its source's, in words), copies (times the mix takes
    it, 0 to ``most``) and shards (the shard of each copy); these replace columns of
    the same names.

    NULL is a source like any other.  Documents without words are taken as often
    as the block that they fall into.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.drop(*ADDED).withColumn("size", size)
    known = materialize(sized.select("doc_id", F.col("source").alias("__source"), "size"), "sizes")
    sizes = known.groupBy("__source").agg(F.sum("size").alias("source_size")).withColumnRenamed("__source", "source")
    targets = source_targets(sizes, weights, most)
    whole = targets.where("held").drop("held")
    quotas = materialize(block_quotas(targets.where("not held"), shards=shards).unionByName(whole, allowMissingColumns=True)
                         .withColumnRenamed("source", "__source"), "quotas")
    # A block of a source, by a seeded hash; as many as make them block_size on average.
    # Sources that are taken whole have no block_size and no quota, and are one block.
    own_blocks = F.greatest(F.round(F.col("source_size") / F.col("block_size")), F.lit(1)).cast("long")
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), own_blocks)
    same_source = lambda left, right: left["source"].eqNullSafe(right["__source"])
    numbered = known.withColumnRenamed("__source", "source")
    blocks = (numbered.join(quotas, same_source(numbered, quotas)).withColumn("block", block)
              .withColumn("own_blocks", own_blocks)
              .groupBy("__source", "source_size", "target", "block_size", "quota", "shard_quotas", "own_blocks", "block")
              .agg(F.sum("size").alias("tokens")))
    wanted = F.least(F.col("quota") * F.col("block_size"), most * F.col("source_size"))
    passes = F.floor(wanted / F.greatest("source_size", F.lit(1)))
    before = F.coalesce(F.sum("tokens").over(
        Window.partitionBy("__source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last_pass = before + F.col("tokens") / 2 < wanted - passes * F.col("source_size")
    copies = F.when(F.col("quota").isNull(), most).otherwise(passes + last_pass.cast("int")).cast("int")
    # The blocks of all passes in turn fill the first shard's quota, then the second's, and so on.
    place = lambda i: F.least(i * F.col("own_blocks") + F.col("block"), F.col("quota") - 1)
    filled = lambda at: F.aggregate("shard_quotas", F.struct(F.lit(0).alias("shard"), F.lit(0).cast("long").alias("sum")), lambda s, q: F.struct(
        (s["shard"] + (s["sum"] + q <= at).cast("int")).alias("shard"), (s["sum"] + q).alias("sum")))["shard"]
    each_copy = lambda shard: F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), shard)).otherwise(
        F.array().cast("array<int>"))
    chosen = materialize(blocks.withColumn("copies", copies)
                         .withColumn("shards", F.when(F.col("quota").isNotNull(), each_copy(lambda i: filled(place(i)))))
                         .select("__source", "block", "source_size", "target", "block_size", "copies", "shards"), "blocks")
    per_source = quotas.select("__source", own_blocks.alias("__blocks"))
    placed = sized.join(per_source, same_source(sized, per_source)).drop("__source")
    placed = placed.withColumn("__block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("__blocks")))
    anywhere = each_copy(lambda i: F.pmod(F.xxhash64("doc_id", i), F.lit(shards)).cast("int"))  # sources taken whole
    return (placed.join(chosen, same_source(placed, chosen) & (placed["__block"] == chosen["block"]))
            .select(*(placed[c] for c in sized.columns), "source_size", "target", "copies",
                    F.coalesce("shards", anywhere).alias("shards")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"))
