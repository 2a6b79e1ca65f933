"""Byte-level BPE: texts to token ids and back, with a given table of ranks.

A text is cut by a split pattern, and each piece is merged for itself: as long
as two neighbouring tokens make a token of the table, the leftmost pair of the
lowest rank becomes one.  Pieces recur, so the distinct new ones of a block of
texts are merged together, as rows of a matrix for each bucket of lengths:
every round merges one pair in every row and closes the gap, and finished rows
leave the matrix.  A hash table gives the rank of a pair.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from donorlens.llm.tokens import text_blocks

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How this vocabulary's texts are cut into pieces: endings, words, numbers, signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int32(2**31 - 1)
#: Rounds and columns both grow with the width, so pieces without a split for over 512 bytes are merged one by one.
WIDTHS = (2, 4, 8, 16, 32, 64, 128, 256, 512)
PIECES_KEPT = 250_000
TABLE_BITS = 20


class Ranks:
    """Token bytes by id, and a hash table from pairs of ids to the id they merge into."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {(ranks[t[:i]] << 32) + ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        keys, values = np.array([*pairs], np.int64), np.array([*pairs.values()], np.int32)
        self.bits = max(TABLE_BITS, int(np.log2(max(1, len(keys)))) + 2)
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_PAIR, np.int32)
        slots = self._slots(keys)
        while len(keys):  # those that find their slot taken try the next one
            free = np.flatnonzero(self.keys[slots] == -1)
            free = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[free]], self.values[slots[free]] = keys[free], values[free]
            rest = np.ones(len(keys), bool)
            rest[free] = False
            keys, values, slots = keys[rest], values[rest], (slots[rest] + 1) & (len(self.keys) - 1)

    @classmethod
    def read(cls, path: str) -> Ranks:
        """From a file with a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, or NO_PAIR; also for padding, -1."""
        keys = ((left.astype(np.int64) << 32) + right).ravel()
        keys[(left.ravel() < 0) | (right.ravel() < 0)] = -2
        slots = self._slots(keys)
        found = np.where(self.keys[slots] == keys, self.values[slots], NO_PAIR)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            there = self.keys[slots[open_]]
            hit = there == keys[open_]
            found[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (there != -1)]
        return found.reshape(left.shape)


def _merge_rows(ids: np.ndarray, table: Ranks) -> np.ndarray:
    """Merge every row of a matrix of token ids, padded with -1 at the right."""
    result, rows = np.full_like(ids, -1), np.arange(len(ids))
    ranks, columns = table.merged(ids[:, :-1], ids[:, 1:]), np.arange(ids.shape[1])
    while len(rows):
        at = ranks.argmin(1)
        best = ranks[np.arange(len(rows)), at]
        live = best != NO_PAIR
        result[rows[~live]] = ids[~live]
        rows, ids, ranks, at, best = rows[live], ids[live], ranks[live], at[live], best[live]
        every = np.arange(len(rows))
        ids[every, at] = best
        gap = columns + (columns > at[:, None])
        ids = np.take_along_axis(np.pad(ids, ((0, 0), (0, 1)), constant_values=-1), gap, 1)
        ranks = np.take_along_axis(np.pad(ranks, ((0, 0), (0, 1)), constant_values=NO_PAIR), gap[:, :-1], 1)
        last = ranks.shape[1] - 1
        right = np.minimum(at, last)
        ranks[every, right] = table.merged(ids[every, right], ids[every, right + 1])
        before = np.maximum(at - 1, 0)
        ranks[every, before] = table.merged(ids[every, before], ids[every, before + 1])
    return result


def _merge_long(piece: bytes, table: Ranks) -> list[int]:
    """The same merges for one long piece, with a heap of pairs: n log n steps."""
    ids, n = table.byte_ids[np.frombuffer(piece, np.uint8)].tolist(), len(piece)
    after, before, tokens = list(range(1, n + 1)), list(range(-1, n - 1)), table.tokens
    rank = lambda i: table.ranks.get(tokens[ids[i]] + tokens[ids[after[i]]]) if after[i] < n else None
    heap = [(r, i) for i in range(n) if (r := rank(i)) is not None]
    heapq.heapify(heap)
    while heap:
        best, i = heapq.heappop(heap)
        if ids[i] < 0 or rank(i) != best:
            continue
        gone = after[i]
        ids[i], ids[gone], after[i] = best, -1, after[gone]
        if after[i] < n:
            before[after[i]] = i
        for j in (before[i], i):
            if j >= 0 and (r := rank(j)) is not None:
                heapq.heappush(heap, (r, j))
    return [i for i in ids if i >= 0]


def encode_pieces(pieces: list[str], table: Ranks) -> dict[str, tuple[int, ...]]:
    """Token ids of each of the distinct ``pieces``."""
    raw = [p.encode() for p in pieces]
    lengths = np.array([len(b) for b in raw])
    found = {}
    for low, width in zip((0, *WIDTHS), WIDTHS):
        rows = np.flatnonzero((lengths > low) & (lengths <= width))
        if len(rows):
            data = np.frombuffer(b"".join(raw[i].ljust(width, b"\0") for i in rows), np.uint8).reshape(-1, width)
            ids = np.where(np.arange(width) < lengths[rows, None], table.byte_ids[data], np.int32(-1))
            merged = _merge_rows(ids, table)
            for i, own, n in zip(rows, merged.tolist(), (merged >= 0).sum(1).tolist()):
                found[pieces[i]] = tuple(own[:n])
    for i in np.flatnonzero(lengths > WIDTHS[-1]):
        found[pieces[i]] = tuple(_merge_long(raw[i], table))
    return found


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode_texts(docs: DataFrame, ranks_path: str | None = None, pattern: str = PATTERN) -> DataFrame:
    """``docs`` (text and any others) with tokens, the ids of the whole text; it
    replaces a column of that name.  A NULL text reads as empty and has no tokens."""
    table = docs.sparkSession.sparkContext.broadcast(Ranks.read(ranks_path or default_ranks_path()))
    docs = docs.drop("tokens")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, known = regex.compile(pattern).findall, {}
        for batch in batches:
            for a, b, *_ in text_blocks(batch.column("text")):
                part = batch.slice(a, b - a)
                texts = [split(t or "") for t in part.column("text").to_pylist()]
                if len(known) > PIECES_KEPT:
                    known.clear()
                known |= encode_pieces([*set(chain.from_iterable(texts)).difference(known)], table.value)
                ids = [np.fromiter(chain.from_iterable(map(known.__getitem__, t)), np.int32) for t in texts]
                at = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*part.columns, tokens], [*part.schema.names, "tokens"])

    return docs.mapInArrow(encode, StructType([*docs.schema, StructField("tokens", ArrayType(IntegerType()))]))


def decode_tokens(rows: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``rows`` (tokens and any others) with decoded, the bytes that the tokens stand
    for; it replaces a column of that name.  NULL tokens give no bytes."""
    table = Ranks.read(ranks_path or default_ranks_path()).tokens
    table = rows.sparkSession.sparkContext.broadcast(table)
    rows = rows.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = table.value.__getitem__
        for batch in batches:
            lists = batch.column("tokens")
            decoded = (b"".join(map(token, lists[i].values.to_numpy().tolist())) if lists[i].is_valid else b""
                       for i in range(len(lists)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    return rows.mapInArrow(decode, StructType([*rows.schema, StructField("decoded", BinaryType())]))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts, and digests of the ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    tokens = encode_texts(docs).select("doc_id", "tokens")
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return decode_tokens(tokens).select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                                        F.sha2(ids, 256).alias("ids_sha256"),
                                        F.sha2("decoded", 256).alias("decoded_sha256"))
