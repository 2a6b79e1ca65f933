"""From raw documents to token ids for training, in five steps.

Each step takes and returns the columns of ``documents`` (doc_id, text, lang,
source, n_chars) for everything that the step before it kept; the last one
returns the tokens.  Steps are written as Parquet in between, so a step that
fails or loses executors starts again from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm import bpe, learning, mixing, near_duplicates, substrings, toxicity
from donorlens.session import materialize

USED = ["doc_id", "text", "source", "n_chars"]


def with_other_columns(step: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """``step`` over ``docs``, whose other columns are out of the way of those that it adds meanwhile."""
    held = [c if c in USED else f"__column_{i}" for i, c in enumerate(docs.columns)]
    return step(docs.toDF(*held)).select(held).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that a model of the labelled ones finds toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = toxicity.train(docs, labels.where(~learning.held_out(F.col("doc_id"))))
    return with_other_columns(lambda d: toxicity.score(d, model).where(F.col("score") < toxicity.THRESHOLD), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that is at least 80% alike
    in shingles of five words.  Rows that share a doc_id stay or go together."""
    groups = near_duplicates.near_duplicates(docs, words=5, percent=80)
    return docs.join(groups.where("component_id < doc_id").select("doc_id").distinct(), "doc_id", "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document has.  A document that
    has nothing of its own stays with an empty text."""
    kept = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return with_other_columns(lambda d: substrings.drop_repeats(d).select(*(
        kept.get(c, F.col(c)).alias(c) for c in d.columns)), docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the mix of its source asks for, none to three times."""
    return with_other_columns(lambda d: mixing.mix_sources(d).withColumn("copy", F.explode("shards")), docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text."""
    return bpe.encode_texts(docs).select("doc_id", "source", F.size("tokens").cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All steps over the whole ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, step in STAGES:
        docs = materialize(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
