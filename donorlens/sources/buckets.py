"""Tables kept in hash buckets of a key, so that a merge touches only the buckets of its rows.

The leading bits of a key's hash choose its bucket.  A merge reads the buckets that
the new rows fall into, writes these anew and commits a new list of buckets, in which
all others still point to the files they had.  A bucket that has grown over its size
is split by one more bit at a time, so buckets stay near one size however large the
table gets.  Rows of one key can't be told apart by more bits; a bucket that they
overfill is written by several tasks.

Lists, tags and reading go through ``TableStore``: a version of a keyed table holds the
list and the buckets written with it, and counts from the moment it is complete.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from donorlens.sources.storage import TableStore

FINEST = 16  # bits of the hash that can tell buckets apart
BUCKET_ROWS = 1_000_000
TASK_ROWS = 250_000  # rows that one task sorts and writes

#: combine(stored rows of the touched buckets or None, new rows) -> the rows these buckets hold from now on
Combine = Callable[[DataFrame | None, DataFrame], DataFrame]
#: settle(rows, columns): what becomes of the rows of each key.  Rows of one key are equal in ``columns``
#: and already in one task, so windows and groups by these and the key move no rows.
Settle = Callable[[DataFrame, list[str]], DataFrame]


class Bucket(NamedTuple):
    """All keys whose hash begins with the ``depth`` bits of ``prefix``; ``path`` is None while there are none."""

    depth: int
    prefix: int
    path: str | None
    rows: int

    def holds(self, cell: int) -> bool:
        return cell >> (FINEST - self.depth) == self.prefix


def split(bucket: Bucket, incoming: dict[int, int], bucket_rows: int) -> list[Bucket]:
    """The buckets that take the place of one that gets ``incoming`` rows by cell, with
    the rows they are likely to hold.  A bucket is halved while it is too large and no
    single cell has most of it; stored rows count as evenly spread."""
    rows = bucket.rows + sum(incoming.values())
    if rows <= bucket_rows or bucket.depth == FINEST or 2 * max(incoming.values(), default=0) > rows:
        return [Bucket(bucket.depth, bucket.prefix, None, rows)]
    halves = [Bucket(bucket.depth + 1, 2 * bucket.prefix + i, None, bucket.rows // 2) for i in (0, 1)]
    return [b for half in halves
            for b in split(half, {c: n for c, n in incoming.items() if half.holds(c)}, bucket_rows)]


def replace_rows(*keys: str) -> Combine:
    """New rows replace the stored ones with their key."""
    def combine(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
        if stored is None:
            return rows
        return stored.join(rows.select(*keys).distinct(), list(keys), "left_anti").select(stored.columns).unionByName(rows)
    return combine


def append_rows(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
    return rows if stored is None else stored.unionByName(rows)


class KeyedTable:
    def __init__(self, store: TableStore, name: str, *keys: str | Column, bucket_rows: int = BUCKET_ROWS):
        self.store, self.name, self.keys, self.bucket_rows = store, name, keys, bucket_rows

    def _cell(self) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*self.keys), 64 - FINEST).cast("int")

    def buckets(self) -> list[Bucket]:
        """All buckets of the current version; their number grows with the table's rows / ``bucket_rows``."""
        listed = self.store.bucket_list(self.name)
        return [Bucket(r.depth, r.prefix, r.path, r.rows) for r in listed] or [Bucket(0, 0, None, 0)]

    def _touched(self, rows: DataFrame) -> tuple[dict[Bucket, dict[int, int]], list[Bucket]]:
        """Buckets that ``rows`` fall into, with how many fall into each cell, and the other buckets."""
        cells = rows.groupBy(self._cell().alias("cell")).count().collect()  # 2 ** FINEST numbers at most
        buckets = sorted(self.buckets(), key=lambda b: b.prefix << (FINEST - b.depth))
        incoming, at = {}, 0
        for cell, count in sorted((r["cell"], r["count"]) for r in cells):
            while not buckets[at].holds(cell):
                at += 1
            incoming.setdefault(buckets[at], {})[cell] = count
        return incoming, [b for b in buckets if b not in incoming]

    def _stored(self, buckets) -> DataFrame | None:
        return self.store.read_buckets(self.name, [b.path for b in buckets if b.path]) if self.store.exists(self.name) else None

    def read_for(self, rows: DataFrame) -> DataFrame | None:
        """All stored rows of the buckets that the keys of ``rows`` fall into; None if nothing was ever stored."""
        return self._stored(self._touched(rows)[0])

    def merge(self, rows: DataFrame, combine: Combine, tag: str, settle: Settle | None = None) -> None:
        """Put ``rows`` into the table as a version tagged ``tag``; a tag that is there already is skipped.

        ``rows`` is read twice, so it must give the same rows again.  With ``settle``, what ``combine``
        gives is settled key by key on its way to the buckets."""
        store = self.store
        if store.has_tag(self.name, tag):
            return
        incoming, kept = self._touched(rows)
        merged = combine(self._stored(incoming), rows)
        fresh = [new for old, cells in incoming.items() for new in split(old, cells, self.bucket_rows)]
        version = f"v{time.time_ns():020d}-{tag}"
        folder = f"{store.root}/{self.name}/{version}"
        written, schema = self._write(merged, fresh, f"{folder}/data", settle)
        kept += [b._replace(path=f"{version}/data/__bucket={i}" if written.get(i) else None, rows=written.get(i, 0))
                 for i, b in enumerate(fresh)]
        store.commit_buckets(folder, kept, json.dumps(schema.jsonValue()))

    def _write(self, merged: DataFrame, fresh: list[Bucket], folder: str,
               settle: Settle | None) -> tuple[dict[int, int], StructType]:
        """Write each bucket's rows to a folder of its own; return how many there are, and their columns.

        A task gets a slice of one bucket, so what it sorts does not grow with the table."""
        settled, settle = settle is not None, settle or (lambda rows, columns: rows)
        if not fresh:
            return {}, settle(merged, []).schema
        spark, deepest = merged.sparkSession, max(b.depth for b in fresh)
        slices = [1 + b.rows // min(TASK_ROWS, self.bucket_rows) for b in fresh]
        starts = [0, *accumulate(slices)]
        if len(fresh) == 1:
            placed = merged.select("*", F.lit(0).alias("__bucket"), F.lit(0).alias("__start"), F.lit(slices[0]).alias("__slices"))
        else:
            directory = spark.createDataFrame(
                [((b.prefix << (deepest - b.depth)) + i, number, starts[number], slices[number]) for number, b in enumerate(fresh)
                 for i in range(1 << (deepest - b.depth))], "__slot int, __bucket int, __start int, __slices int")
            placed = (merged.withColumn("__slot", F.shiftright(self._cell(), FINEST - deepest))
                      .join(F.broadcast(directory), "__slot").drop("__slot"))  # 2 ** FINEST rows at most
        told_apart = self.keys if settled else [c for c, kind in merged.dtypes if not kind.startswith("map")]
        task = (F.col("__start") + F.pmod(F.xxhash64(*told_apart), "__slices")).cast("int")
        placed = placed.withColumn("__task", task).drop("__start", "__slices")
        rows = settle(placed.repartition(starts[-1], "__task"), ["__bucket", "__task"]).drop("__task")
        rows.write.partitionBy("__bucket").parquet(folder)
        schema = rows.drop("__bucket").schema
        if not self.store.folders(folder):
            return {}, schema
        counts = spark.read.parquet(folder).groupBy("__bucket").count().collect()  # a row for each bucket
        return {r["__bucket"]: r["count"] for r in counts}, schema
