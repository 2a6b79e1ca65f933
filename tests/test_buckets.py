"""Keyed tables in hash buckets: what a merge reads and writes, splits, and replays."""

import pytest
from pyspark.sql import functions as F

from donorlens.sources import buckets
from donorlens.sources.buckets import FINEST, Bucket, KeyedTable, append_rows, replace_rows, split
from donorlens.sources.storage import TableStore


def table(spark, folder, rows=100):
    return KeyedTable(TableStore(spark, folder), "t", "id", bucket_rows=rows)


def numbers(spark, a, b, value):
    return spark.range(a, b).withColumn("value", F.lit(value))


def test_a_merge_of_one_key_writes_one_bucket_and_reads_no_other(spark, scratch):
    t = table(spark, scratch)
    t.merge(numbers(spark, 0, 1000, "old"), replace_rows("id"), "first")
    before = {(b.depth, b.prefix): b.path for b in t.buckets()}
    assert len(before) > 8 and sum(b.rows for b in t.buckets()) == 1000
    read = []
    t.merge(numbers(spark, 7, 8, "new"), lambda stored, rows: read.append(stored) or replace_rows("id")(stored, rows), "second")
    changed = [b for b in t.buckets() if before[b.depth, b.prefix] != b.path]
    assert len(changed) == 1 and len({f.rsplit("/", 1)[0] for f in read[0].inputFiles()}) == 1
    got = {r.id: r.value for r in t.store.read("t").collect()}
    assert got == {i: "new" if i == 7 else "old" for i in range(1000)}


def test_buckets_split_as_the_table_grows_and_hold_every_key_once(spark, scratch):
    t = table(spark, scratch)
    sizes = []
    for i in range(4):
        t.merge(numbers(spark, 100 * 3 ** i, 100 * 3 ** (i + 1), str(i)), append_rows, f"b{i}")
        sizes.append(len(t.buckets()))
        assert sum(2.0 ** -b.depth for b in t.buckets()) == 1
    assert sizes == sorted(sizes) and sizes[-1] > sizes[0]
    assert sorted(r.id for r in t.store.read("t").collect()) == list(range(100, 8100))
    assert {r.id for r in t.read_for(numbers(spark, 200, 201, "")).collect()} >= {200}


def test_replays_change_nothing_and_odd_rows_are_kept(spark, scratch):
    t = table(spark, scratch)
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, None)], "id long, value string")
    t.merge(rows, append_rows, "x")
    t.merge(rows, append_rows, "x")
    assert t.store.read("t").count() == 4 and len(t.store.versions("t")) == 1
    t.merge(rows.where("false"), append_rows, "nothing")
    assert t.store.read("t").count() == 4
    t.merge(rows, lambda stored, new: stored.where("false"), "emptied")
    assert t.store.read("t").count() == 0 and t.store.read("t").columns == ["id", "value"]


def test_a_key_that_fills_its_bucket_is_written_by_several_tasks(spark, scratch):
    t = table(spark, scratch)
    rows = spark.range(3000).select(F.lit(5).cast("long").alias("id"), F.col("id").alias("value"))
    t.merge(rows, append_rows, "hot")
    assert len(t.store.read("t").inputFiles()) > 4 and t.store.read("t").count() == 3000


def test_a_failed_merge_leaves_the_table_as_it_was(spark, scratch):
    t = table(spark, scratch)
    t.merge(numbers(spark, 0, 5, "kept"), append_rows, "good")
    with pytest.raises(Exception):
        t.merge(numbers(spark, 5, 9, "lost"), lambda s, r: r.withColumn("value", F.raise_error(F.lit("stopped"))), "bad")
    assert t.store.read("t").count() == 5 and not t.store.has_tag("t", "bad")


def test_split_keeps_the_range_of_the_bucket():
    cells = {c: 10 for c in range(0b11 << FINEST - 2, 1 << FINEST, 1 << FINEST - 6)}
    assert split(Bucket(2, 3, "x", 90), {3 << FINEST - 2: 10}, 100) == [Bucket(2, 3, None, 100)]
    assert [b.prefix for b in split(Bucket(2, 3, "x", 100), cells, 100)] == [12, 13, 14, 15]
    assert len(split(Bucket(2, 3, "x", 100), {3 << FINEST - 2: 1000}, 100)) == 1


def test_versions_that_nothing_refers_to_are_listed(spark, scratch):
    t = table(spark, scratch)
    for i in range(4):
        t.merge(numbers(spark, 0, 10, str(i)), replace_rows("id"), f"v{i}")
    assert len(t.store.replaced_versions("t")) == 2
    assert t.store.read("t").count() == 10


def test_a_large_bucket_is_written_by_tasks_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(buckets, "TASK_ROWS", 100)
    t = table(spark, scratch, 10_000)
    t.merge(numbers(spark, 0, 3000, "x"), replace_rows("id"), "first")
    sizes = [r["count"] for r in t.store.read("t").groupBy(F.input_file_name()).count().collect()]
    assert len(t.buckets()) == 1 and sum(sizes) == 3000 and max(sizes) <= 1000
