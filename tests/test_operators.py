"""Reusable operators checked against direct computations."""

from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from donorlens.functions.money import cents, from_cents, sum_money, total_money
from donorlens.operators.latest import first_per_key
from donorlens.operators.ranking import positions_in_groups
from donorlens.session import checkpoint_root, materialize


def test_positions_match_row_number(spark):
    df = spark.range(5000).select((F.col("id") % 7).alias("g"), ((F.col("id") * 7919) % 101).alias("v"),
                                  F.col("id"))
    order = [F.col("v").desc(), F.col("id")]
    got = {(r.g, r.id): r.position for r in positions_in_groups(df, "g", order).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {(r.g, r.id): r.p for r in df.select("g", "id", F.row_number().over(w).alias("p")).collect()}
    assert got == want


def test_materialize_round_trips_under_the_checkpoint_folder(spark):
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    out = materialize(df, "unit")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, df.collect()))
    assert any(checkpoint_root(spark).rstrip("/") in f for f in out.inputFiles())


def test_cents_are_exact(spark):
    values = ["0.29", "-0.01", "1.10", "9999999999999999.99", None]
    df = spark.createDataFrame([(Decimal(v) if v else None,) for v in values], "a decimal(18,2)")
    back = [r[0] for r in df.select(from_cents(cents(F.col("a")))).collect()]
    assert back == [Decimal(v) if v else None for v in values]
    row = df.agg(sum_money(F.col("a")).alias("s"), total_money(F.col("a")).alias("t")).first()
    assert row.s == row.t == sum(Decimal(v) for v in values if v)
    empty = df.where("a is null").agg(sum_money(F.col("a")).alias("s"), total_money(F.col("a")).alias("t")).first()
    assert empty.s is None and empty.t == Decimal("0.00")


def test_first_per_key_orders_nulls_last(spark):
    df = spark.createDataFrame([("k", None, 1), ("k", "2019", 2), ("k", "2020", 3), ("j", None, 4)],
                               "key string, year string, id long")
    got = {r.key: r.id for r in first_per_key(df, "key", [F.col("year").desc_nulls_last()]).collect()}
    assert got == {"k": 3, "j": 4}
