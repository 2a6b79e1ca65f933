"""Exact duplicates among texts, through an extendible-hash index on shared files.

Texts are equal when they are the same without white space.  The index maps the
64-bit hash of such a squeezed text to the number of documents that have it.  It is a
keyed table (see ``sources.buckets``): every bucket is a range of hashes, owned by the
task that writes it, and a bucket that grows too large is split by one more bit.

Most hashes belong to one document, and a bit for each hash that does not tells the
readers which texts to send.  Those are compared: documents are one group if the squeezed
texts are equal byte by byte, and different texts under one hash stay apart.  Copies are
counted where they are read, before anything is shuffled, so a text that a third of all
documents have is one row for each task.  A digest of the text hands each group's result
back to its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.session import materialize, run_folder
from donorlens.sources.buckets import KeyedTable
from donorlens.sources.storage import TableStore

SPACE = r"[\x20\x09-\x0D]+"
#: Bits that mark shared hashes.  Hashes that fall on one bit share it, so in a corpus with more
#: copies than bits more texts are sent than have copies, and the result stays the same.
FILTER_BITS = 1 << 26


def squeezed(text: Column) -> Column:
    """The text without white space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, "")


def count_documents(stored: DataFrame | None, added: DataFrame) -> DataFrame:
    """Index rows (key, documents) of some buckets after more documents arrived."""
    both = added if stored is None else stored.unionByName(added)
    return both.groupBy("key").agg(F.sum("documents").alias("documents"))


def only_marked(texts: DataFrame, shared: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose key falls on the bit of a ``shared`` key: all that have one, and few others."""
    word, bit = F.pmod(F.shiftright("key", 6), F.lit(FILTER_BITS // 64)), F.col("key").bitwiseAND(63).cast("int")
    words = (shared.select(word.alias("word"), bit.alias("bit")).groupBy("word")
             .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    return (texts.withColumn("word", word).join(F.broadcast(words), "word")  # FILTER_BITS / 64 rows at most
            .where(F.getbit("bits", bit) == 1).drop("word", "bits"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs`` (doc_id, text).

    Of equal texts, the row with the most characters before squeezing stays, then the one
    with the smallest doc_id.  Rows that share a doc_id are counted apart and stay or go
    together.  Rows without a doc_id are counted too, and stay only where nothing else has
    their text.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.length("text"), F.lit(0)).alias("length"),
                        squeezed(F.col("text")).alias("body")).withColumn("key", F.xxhash64("body"))
    entries = materialize(texts.select("doc_id", "key", F.sha2("body", 256).alias("text_sha256")), "entries")

    index = KeyedTable(TableStore(spark, run_folder(spark, "exact_duplicates")), "keys", "key")
    index.merge(materialize(entries.groupBy("key").agg(F.count(F.lit(1)).alias("documents")), "keys"), count_documents, "all")
    shared = index.store.read("keys").where("documents > 1").select("key")

    best = F.max(F.struct(F.col("doc_id").isNotNull(), "length", (-F.col("doc_id")).alias("id")))
    groups = (only_marked(texts, shared).groupBy("key", "body").agg(best.alias("best"), F.count(F.lit(1)).alias("copies"))
              .select("key", F.sha2("body", 256).alias("text_sha256"), (-F.col("best.id")).alias("first"), "copies"))
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("first"))
    return (entries.join(materialize(groups, "groups"), ["key", "text_sha256"], "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                    keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each exact text stays, for every document."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
