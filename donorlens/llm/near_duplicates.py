"""Near-duplicate documents: every pair of shingle sets above a Jaccard similarity.

A document is the set of its shingles, runs of ``words`` words.  Two sets at
least ``percent`` / 100 alike differ in at most d shingles, where d follows
from their sizes.

1. Parity sketch: a hash deals the shingles of a set into more than d blocks,
   and each block is the XOR of its shingles' hashes.  Every shingle that only
   one of two sets has changes one block at most, so the number of blocks that
   differ (the Hamming distance of the sketches) never exceeds the number of
   shingles that differ, and some block of a similar pair is equal.
2. Pigeonhole join: d depends on size, so sets are sketched for their own band
   of sizes and for the next larger one; documents meet on equal blocks.
3. Verification: the documents of an equal block are first compared with the
   one among them that shares most blocks, the likely original.  What that
   leaves in different groups is then compared pair by pair, so that no link
   is lost, while a large group of copies costs a comparison per copy.

Blocks with fewer than two shingles are equal too often to be of use, and are
left out.  Where a set has so many of them that a similar set might share no
other block, it is sketched again with another hash.  A pair is found with the
first hash that leaves either of its sets enough blocks.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlens.llm.exchange import CANDIDATE, shared_keys
from donorlens.llm.tokens import LOWER, distinct, find_words, mix, series, text_blocks
from donorlens.operators.components import linked_components
from donorlens.session import materialize

SPARE = 0.25  # share of blocks beyond those that may differ, for blocks that are left out
SHORT = series(4, 1)[0]
TURNS = 10  # hashes to try; after the last one, all blocks count
TURN_SEEDS = series(7, TURNS)
PAIRS_AT_ONCE = 200
SHINGLES_A_BLOCK, COLUMNS = 150_000, 4096
BLOCKS_A_STRIP = 8  # a task compares two strips at a time


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.  A text with fewer words than
    a shingle has its whole sequence as the only one; one without words has none."""
    found = find_words(data, offsets, LOWER)
    first, hashes = found.grams(words)
    cuts = np.searchsorted(first, found.per_text)
    sets = [distinct(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    counts = np.diff(found.per_text)
    for i in np.flatnonzero((counts > 0) & (counts < words)):
        own = found.hashes[found.per_text[i]:found.per_text[i + 1]]
        factors = series(5, len(own))
        sets[i] = mix((own * factors).sum(keepdims=True) + SHORT * np.full(1, len(own), np.uint64))
    return sets


class Bands:
    """Size bands such that similar sets lie in the same or in adjacent bands."""

    def __init__(self, percent: int):
        self.percent, self.edges = percent, [1]
        while self.edges[-1] < 1 << 40:
            self.edges.append(max(self.edges[-1] + 1, -(-self.edges[-1] * 100 // percent)))

    def of(self, size: int) -> int:
        return int(np.searchsorted(self.edges, size, side="right")) - 1

    @cache
    def sketch(self, band: int) -> tuple[int, np.ndarray]:
        """(d, inner bounds of the blocks) for sets up to the band's largest size."""
        largest = self.edges[band + 1] - 1
        d = 2 * largest * (100 - self.percent) // (100 + self.percent)
        blocks = d + 2 + int(SPARE * (d + 1)) if d else 1
        return d, np.arange(1, blocks, dtype=np.uint64) * np.uint64((1 << 64) // blocks if d else 0)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """The sketch blocks of a set, as keys that differ between bands, hashes and places."""
        own = self.of(len(shingles))
        return np.concatenate([self._blocks(shingles, band) for band in (own, own + 1)])

    def _blocks(self, shingles: np.ndarray, band: int) -> np.ndarray:
        d, bounds = self.sketch(band)
        size, percent = len(shingles), self.percent
        partner = min(self.edges[band + 1] - 1, size * 100 // percent)  # the largest similar set of the band
        own = (size + partner) * (100 - percent) // (100 + percent)  # shingles in which the two can differ
        out = []
        for turn in range(TURNS):
            hashed = np.sort(mix(shingles + TURN_SEEDS[turn])) if turn else shingles
            parity = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(mix(hashed))])
            cuts = np.concatenate([[0], np.searchsorted(hashed, bounds), [len(hashed)]])
            block = parity[cuts[1:]] ^ parity[cuts[:-1]]
            place = np.arange(len(block), dtype=np.uint64) + np.uint64((band * TURNS + turn) << 40)
            useful = np.diff(cuts) > (1 if d else 0)
            enough = useful.sum() > own
            if not enough and turn == TURNS - 1:
                useful[:] = True
            out.append(mix(block ^ mix(place))[useful] & CANDIDATE)
            if enough:
                break
        return np.concatenate(out)


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) of document ids that are similar enough."""
    texts = docs.select("doc_id", "text")
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, PAIRS_AT_ONCE) for i in range(0, whole.num_rows, PAIRS_AT_ONCE)):
                sides = [[s for *_, data, offsets in text_blocks(batch.column(c))
                          for s in shingle_sets(data, offsets, words)] for c in ("text_a", "text_b")]
                same = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sides)]
                alike = [100 * n >= percent * (len(x) + len(y) - n) > 0 for n, x, y in zip(same, *sides)]
                yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        compare, "a long, b long")


def _compare_blocks(x: tuple, y: tuple, percent: int) -> np.ndarray:
    """Pairs of different groups that some documents of two packed blocks link."""
    (groups_x, sizes_x, owners_x, hashes_x), (groups_y, sizes_y, owners_y, hashes_y) = x, y
    common = np.intersect1d(hashes_x, hashes_y)
    same = np.zeros((len(sizes_x), len(sizes_y)), np.float32)
    for start in range(0, len(common), COLUMNS):
        columns = common[start:start + COLUMNS]
        sides = []
        for owners, hashes, n in ((owners_x, hashes_x, len(sizes_x)), (owners_y, hashes_y, len(sizes_y))):
            at = np.minimum(np.searchsorted(columns, hashes), len(columns) - 1)
            hit = columns[at] == hashes
            side = np.zeros((n, len(columns)), np.float32)
            side[owners[hit], at[hit]] = 1
            sides.append(side)
        same += sides[0] @ sides[1].T
    alike = 100 * same >= percent * (sizes_x[:, None] + sizes_y - same.astype(float))
    i, j = np.nonzero(alike & (groups_x[:, None] != groups_y))
    return np.unique(np.stack([groups_x[i], groups_y[j]], 1), axis=0)


def _facing_strips(blocks: DataFrame, percent: int) -> DataFrame:
    """(hood, x, y, block, low, high, packed): the ``blocks`` of every two strips x <= y of a hood that can hold
    similar sets.  Blocks are in order of size, so a strip only faces those that follow it closely."""
    strip = F.floor(F.col("block") / BLOCKS_A_STRIP)
    strips = blocks.groupBy("hood", strip.alias("strip")).agg(F.min("low").alias("low"), F.max("high").alias("high"))
    x, y = (strips.select("hood", F.col("strip").alias(c), F.col("low").alias(f"low_{c}"), F.col("high").alias(f"high_{c}"))
            for c in "xy")
    facing = (x.join(y, "hood").where((F.col("x") <= F.col("y")) & (100 * F.col("high_x") >= percent * F.col("low_y")))
              .select("hood", "x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("strip")))
    return blocks.withColumn("strip", strip).join(facing, ["hood", "strip"]).drop("strip")


def _links_between(open_: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): all links between different groups among the documents of each key,
    as pairs of groups.  ``open_`` has key, doc_id and component."""
    lowest = open_.groupBy("key").agg(F.min("doc_id").alias("b"))
    hoods = linked_components(open_.join(lowest, "key").select(F.col("doc_id").alias("a"), "b"))
    sizes = sets.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    so_far = Window.partitionBy("hood").orderBy("n_shingles", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    members = (open_.select("doc_id", F.col("component").alias("own")).distinct()
               .join(hoods.select(F.col("node").alias("doc_id"), F.col("component").alias("hood")), "doc_id")
               .join(sizes, "doc_id")
               .withColumn("block", F.floor(F.sum("n_shingles").over(so_far) / SHINGLES_A_BLOCK)))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        sets = [s for *_, data, offsets in text_blocks(pa.array(part["text"], pa.large_string()))
                for s in shingle_sets(data, offsets, words)]
        sizes = np.array([len(s) for s in sets])
        packed = part["own"].to_numpy(), sizes, np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
        return pd.DataFrame({"hood": part["hood"].iloc[:1], "block": part["block"].iloc[:1], "low": [sizes.min()],
                             "high": [sizes.max()], "packed": [pickle.dumps(packed)]})

    def compare(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("block")
        strip, sides = part["block"] // BLOCKS_A_STRIP, [*map(pickle.loads, part["packed"])]
        at_x, at_y = (np.flatnonzero(strip == n) for n in key[1:])
        low, high = part["low"].to_numpy(), part["high"].to_numpy()
        found = [_compare_blocks(sides[i], sides[j], percent) for i in at_x for j in at_y
                 if i <= j and 100 * high[i] >= percent * low[j]]
        return pd.DataFrame(np.concatenate([np.zeros((0, 2), np.int64), *found]), columns=["a", "b"]).drop_duplicates()

    blocks = materialize(members.join(docs.select("doc_id", "text"), "doc_id").groupBy("hood", "block").applyInPandas(
        pack, "hood long, block long, low long, high long, packed binary"), "blocks")
    return _facing_strips(blocks, percent).groupBy("hood", "x", "y").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that the document reaches over links,
    itself included.  A-Z count as a-z.  Documents without words link with
    nothing.  Rows that repeat a doc_id are one document; rows without one are
    returned with a NULL component.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    bands = Bands(percent)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for *_, data, offsets in text_blocks(batch.column("text"))
                    for s in shingle_sets(data, offsets, words)]
            whole = [(len(s), *mix(np.array([np.bitwise_xor.reduce(s), s.sum()], np.uint64)).view(np.int64).tolist())
                     for s in sets]
            columns = [pa.array(c, pa.int64()) for c in (zip(*whole) if whole else ([], [], []))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "x", "y"])

    def sketch(data, offsets):
        seen, keys, owner = set(), [], []
        for i, shingles in enumerate(shingle_sets(data, offsets, words)):
            whole = shingles.tobytes() if len(shingles) < 8 else shingles[:8].tobytes() + shingles.sum().tobytes()
            if len(shingles) and whole not in seen:  # equal sets are linked without a sketch
                seen.add(whole)
                keys.append(bands.keys(shingles))
                owner.append(np.full(len(keys[-1]), i))
        if not keys:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)
        keys = np.concatenate(keys)
        return keys, np.concatenate(owner), np.ones(len(keys), bool)

    sets = materialize(docs.mapInArrow(measure, "doc_id long, n_shingles long, x long, y long"), "sets")
    equal = (sets.where("n_shingles > 0").groupBy("x", "y", "n_shingles").agg(F.min("doc_id").alias("b"))
             .join(sets, ["x", "y", "n_shingles"]).select(F.col("doc_id").alias("a"), "b").where("a <> b"))
    equal = materialize(equal, "equal")

    # One document stands for all with its set.
    met = (shared_keys(docs, sketch).join(equal.withColumnRenamed("a", "doc_id"), "doc_id", "left")
           .select("key", F.coalesce("b", "doc_id").alias("doc_id"), "holders").groupBy("key", "doc_id")
           .agg(F.max("holders").alias("holders")))
    met = materialize(met, "met")
    weight = met.groupBy("doc_id").agg(F.sum("holders").alias("weight"))
    centre = (met.join(weight, "doc_id").groupBy("key")
              .agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("id"))).alias("top"))
              .select("key", (-F.col("top.id")).alias("centre")))
    pair = [F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")]
    first = materialize(met.join(centre, "key").where("doc_id <> centre").select(*pair).distinct(), "pairs")
    links = equal.union(materialize(_verified(first, docs, words, percent), "links"))
    groups = linked_components(links)

    grouped = met.select("key", "doc_id").join(groups, met["doc_id"] == groups["node"], "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    apart = (grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.count(F.lit(1)).alias("n")).where("low <> high and n > 2").select("key"))
    open_ = materialize(grouped.join(apart, "key"), "open")
    more = materialize(_links_between(open_, sets, docs, words, percent), "links")
    if more.limit(1).count():
        groups = linked_components(links.union(more))
    return (sets.join(groups, sets["doc_id"] == groups["node"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their distinct 4-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=4, percent=85)
