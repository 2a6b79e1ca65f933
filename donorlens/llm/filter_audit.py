"""How quality filters interact: what each removes, repeats and loses in every order.

Each filter is a stored table of the ids that fail it.  Documents pass these tables one
after another: a left-semi join finds those that a filter fails, a left-anti join those
that it lets through.  After the last table every document is known by the set of filters
that it fails, and documents of one part with the same set are only counted from there on.

What a filter does at some step depends on which filters ran before it, not on their
order.  So the counts are taken once for each set of earlier filters, and every order of
the filters reads its steps from them.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlens.llm.tokens import WORD
from donorlens.session import materialize

COUNTS = ["kept", "removed", "redundant", "unique_fails"]


def failure_sets(docs: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """``docs`` with fails: one bit for each table of ``failing`` (doc_id) that has the document."""
    docs = docs.withColumn("fails", F.lit(0))
    for bit, ids in enumerate(failing.values()):
        ids = ids.select("doc_id")
        caught = docs.join(ids, "doc_id", "left_semi").withColumn("fails", F.col("fails") + (1 << bit))
        docs = materialize(caught.unionByName(docs.join(ids, "doc_id", "left_anti")), "failures")
    return docs


def audit(docs: DataFrame, failing: dict[str, DataFrame], marks: list[str]) -> DataFrame:
    """A row for each part, order of the filters and step, with counts of documents of that part.

    ``docs`` has doc_id, part and a boolean column for each of ``marks``; ``failing`` maps a
    filter's letter to the table of the doc_ids that fail it.  kept: left after this step;
    removed: by it; redundant: fail its filter, but were removed earlier; unique_fails: fail its
    filter alone; ``<mark>_lost``: removed here and marked; shapley: removed by its filter over
    all orders.  Rows without a doc_id are left out; rows that share one fail together.
    """
    sets = (failure_sets(docs.where("doc_id is not null").select("doc_id", "part", *marks), failing)
            .groupBy("part", "fails").agg(F.count(F.lit(1)).alias("n"), *(F.count_if(F.col(m)).alias(m) for m in marks)))
    bits = {letter: 1 << i for i, letter in enumerate(failing)}
    steps = [("".join(order), i + 1, sum(bits[x] for x in order[:i]), bits[letter])
             for order in permutations(failing) for i, letter in enumerate(order)]
    cases = sorted({(before, own) for *_, before, own in steps})
    fails, before, own = F.col("fails"), F.col("before"), F.col("own")
    earlier, here = fails.bitwiseAND(before) != 0, fails.bitwiseAND(own) != 0
    total = lambda which, what="n": F.coalesce(F.sum(F.when(which, F.col(what))), F.lit(0))
    counted = (sets.withColumn("case", F.explode(F.array(*(F.struct(F.lit(b).alias("before"), F.lit(o).alias("own"))
                                                           for b, o in cases))))
               .select("*", "case.*").groupBy("part", "before", "own")
               .agg(total(~earlier & ~here).alias("kept"), total(~earlier & here).alias("removed"),
                    total(earlier & here).alias("redundant"), total(fails == own).alias("unique_fails"),
                    *(total(~earlier & here, m).alias(f"{m}_lost") for m in marks)))
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, own int")
    return (counted.join(F.broadcast(orders), ["before", "own"])  # a row for each order and step, whatever the data
            .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own")))
            .select("part", "filter_order", "step", *COUNTS, *(f"{m}_lost" for m in marks), "shapley"))


def text_failures(docs: DataFrame) -> dict[str, DataFrame]:
    """The ids that fail each of five filters, as tables stored together.

    A: under 50 words; B: under 65% of the words are distinct; C: over 5% of the characters are
    capitals A-Z; D: holds one of # $ % & * |; E: a document with a smaller id has the same text.
    """
    text = F.coalesce("text", F.lit(""))
    measured = (docs.where("doc_id is not null").select("doc_id", text.alias("text"))
                .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
                .select("doc_id", "text", F.size("words").alias("n"), F.size(F.array_distinct("words")).alias("different")))
    rules = {"A": F.col("n") < 50, "B": 100 * F.col("different") < 65 * F.col("n"),
             "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 5 * F.length("text"), "D": F.col("text").rlike("[#$%&*|]")}
    failed = materialize(measured.select("doc_id", F.sha2("text", 256).alias("digest"), *(c.alias(k) for k, c in rules.items())),
                         "measured")
    first = failed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    tables = {k: failed.where(k) for k in rules} | {"E": failed.join(first, "doc_id", "left_anti")}
    return {k: materialize(t.select("doc_id").distinct(), f"fails-{k}") for k, t in tables.items()}


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five text filters over every document, by source, with the good and the toxic documents lost."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    labels = (spark.read.parquet(f"{tables_dir}/labels.parquet").groupBy("doc_id")
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    parts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part")).join(labels, "doc_id", "left")
    return audit(parts, text_failures(docs), ["good", "toxic"])
