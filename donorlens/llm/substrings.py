"""Removing passages that an earlier document already has.

Texts are compared as words.  A passage is a run of at least ``window`` words;
it repeats when the same run starts in a document with a smaller id.

1. Anchors: every text is cut into non-overlapping blocks of ``(window + 1) // 2``
   words, short enough that any repeated window holds one whole block of its
   reference.  The hashes of these blocks are the index, and the rolling
   windows of the same length of every text probe it.
2. Extension: around each hit, all full windows that contain it are compared
   exactly by hash; the smallest document that has a window keeps it.
   Overlapping repeated windows join into maximal repeats.

Only the hashes move in bulk (see ``exchange``); texts meet their own hits by
document id.  Rows with a NULL doc_id are returned unchanged and are no
reference for others; NULL or empty texts have no words.  Rows that share a
doc_id count as one document and are each cleaned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from donorlens.llm.exchange import CANDIDATE, shared_keys
from donorlens.llm.tokens import Words, find_words, text_blocks

WINDOW = 13


def covered(size: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``size`` positions lie in a run of ``length`` from one of ``starts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, size), -1)
    return np.cumsum(change)[:size] > 0


def _own_hits(words: Words, first: np.ndarray, hashes: np.ndarray, hits: pa.Array) -> np.ndarray:
    """Which windows have their hash among the hits listed for their own text."""
    listed = hits.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    owner = np.repeat(np.arange(len(hits)), hits.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    texts = words.text[first]
    # One combined key for (text, hash); the text's factor keeps equal hashes of different texts apart.
    own = lambda text, h: h ^ (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return np.isin(own(texts, hashes), own(owner, listed))


def _with_hits(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """All of ``docs`` with the listed keys of each document, or NULL, as __hits.
    Both uses join the same frame in the same way, so its texts are shuffled once."""
    listed = hits.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set("key").alias("__hits"))
    return docs.join(listed, docs["doc_id"] == F.col("__id"), "left").drop("__id")


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, key): hashes of the windows of each document that also start in a
    document with a smaller doc_id.  ``docs`` has doc_id and text."""
    block = (window + 1) // 2

    def anchors(data, offsets):
        words = find_words(data, offsets)
        first, hashes = words.grams(block)
        text = words.text[first]
        return hashes & CANDIDATE, text, (first - words.per_text[text]) % block == 0

    def extended(data, offsets, hits):
        words = find_words(data, offsets)
        first, hashes = words.grams(block)
        hit = first[_own_hits(words, first, hashes & CANDIDATE, hits)]
        near = covered(len(words.hashes), np.maximum(hit - (window - block), 0), window - block + 1)
        first, hashes = words.grams(window)
        near = near[first]
        return hashes[near], words.text[first[near]], np.ones(near.sum(), bool)

    hits = shared_keys(docs.select("doc_id", "text"), anchors)
    return shared_keys(_with_hits(docs, hits).select("doc_id", "text", "__hits"), extended,
                       later_only=True).select("doc_id", "key")


def _kept(words: Words, gone: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The texts without the words that are ``gone`` and the white space after each."""
    following = np.append(words.starts[1:], len(words.data))
    last = words.per_text[1:][np.diff(words.per_text) > 0] - 1
    following[last] = offsets[1:][np.diff(words.per_text) > 0]
    change = np.zeros(len(words.data) + 1, np.int64)
    np.add.at(change, words.starts[gone], 1)
    np.add.at(change, following[gone], -1)
    stays = np.cumsum(change)[:-1] == 0
    at = np.concatenate([[0], np.cumsum(stays)])[offsets]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                 [None, pa.py_buffer(at.astype(np.int64)),
                                  pa.py_buffer(words.data[stays].tobytes())]).cast(pa.string())


def _spans(words: Words, gone: np.ndarray) -> list[list[list[int]]]:
    """[start, end) of every maximal run of gone words, counted within its text."""
    spans = [[] for _ in range(len(words.per_text) - 1)]
    edge = np.flatnonzero(gone & np.concatenate([[True], ~gone[:-1] | (words.text[1:] != words.text[:-1])])
                          ) if len(gone) else []
    stop = np.flatnonzero(gone & np.concatenate([~gone[1:] | (words.text[1:] != words.text[:-1]), [True]])
                          ) if len(gone) else []
    for a, b in zip(edge, stop):
        text = words.text[a]
        spans[text].append([int(a - words.per_text[text]), int(b + 1 - words.per_text[text])])
    return spans


def drop_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text and any others) with four columns about its repeats;
    they replace columns of the same names.

    kept_text: the text without its repeated words and the white space after
    them; n_words and n_removed: counts; spans: [start, end) of each maximal
    repeat, in words.
    """
    made = StructType.fromDDL("kept_text string, n_words long, n_removed long, spans array<array<int>>")
    docs = docs.drop(*made.names)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_blocks(batch.column("text")):
                part = batch.slice(a, b - a)
                words = find_words(data, offsets)
                first, hashes = words.grams(window)
                gone = covered(len(words.hashes),
                               first[_own_hits(words, first, hashes, part.column("__hits"))], window)
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.per_text])
                kept = pc.if_else(pc.is_null(part.column("text")), None, _kept(words, gone, offsets))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in part.schema.names if c != "__hits"), kept,
                     pa.array(np.diff(words.per_text)), pa.array(removed),
                     pa.array(_spans(words, gone), pa.list_(pa.list_(pa.int32())))],
                    [*(c for c in part.schema.names if c != "__hits"), *made.names])

    return _with_hits(docs, repeated_windows(docs, window)).mapInArrow(
        clean, StructType(docs.schema.fields + made.fields))


def cleaned_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word count, removed words and a digest of the words it keeps."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return drop_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
