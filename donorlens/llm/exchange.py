"""Which keys of a document also occur in other documents?

Comparing every window of every text needs a shuffle of as many keys as the
corpus has words.  Here a map task sorts the keys of some texts, cuts them by
range into buckets and sends one row per bucket with the keys and document
ids as packed bytes, most significant bytes together so that they compress;
that moves about 5 bytes a key instead of a whole row.  Keys that only find
candidates can be cut to their ``CANDIDATE`` bits, which leaves one chance hit
in 2**48 comparisons.

A key that several documents of one map task hold is known to be shared
there.  Only its smallest document goes to the key's bucket; the others are
dealt out by document id, so a passage in a third of all documents does not
gather in one bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from donorlens.llm.tokens import mix, text_blocks

#: (keys, index of each key's text in the block, whether it can be the reference of a match)
Keys = tuple[np.ndarray, np.ndarray, np.ndarray]
PACKED = "bucket int, keys binary, ids binary, flags binary"
PACKED_TYPES = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
REFERENCE, SHARED = np.uint8(1), np.uint8(2)
KEYS_A_SLICE = 1 << 20
CANDIDATE = ~np.uint64(0xFFFF)


def squeeze(data: bytes) -> bytes:
    return np.int64(len(data)).tobytes() + pa.compress(data, codec="zstd", asbytes=True)


def unsqueeze(data: bytes) -> bytes:
    return pa.decompress(data[8:], int(np.frombuffer(data, np.int64, 1)[0]), codec="zstd", asbytes=True)


def pack(values: np.ndarray) -> bytes:
    """64-bit values as eight planes of bytes, compressed."""
    return squeeze(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(data: bytes, kind=np.uint64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(unsqueeze(data), np.uint8).reshape(8, -1).T).view(kind).ravel()


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]))
    return first, np.diff(np.append(first, len(values)))


def bucket_count(docs: DataFrame) -> int:
    """Four buckets for each shuffle partition, which the session sizes to its data."""
    return 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _batch(bucket, keys, ids, flags) -> Iterator[pa.RecordBatch]:
    """One row for each run of ``bucket``."""
    rows = [(int(bucket[a]), pack(keys[a:a + n]), pack(ids[a:a + n]), squeeze(flags[a:a + n].tobytes()))
            for a, n in zip(*runs(bucket))]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), PACKED_TYPES)],
                                         [c.split()[0] for c in PACKED.split(", ")])


def _send(keys: np.ndarray, ids: np.ndarray, flags: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    width = np.uint64((1 << 64) // buckets + 1)
    order = np.argsort(keys, kind="stable")
    keys, ids, flags = keys[order], ids[order], flags[order]
    first, length = runs(keys)
    if not len(first):
        return
    low, high = np.minimum.reduceat(ids, first), np.maximum.reduceat(ids, first)
    shared = low != high
    yield from _batch((keys[first] // width).astype(np.int32), keys[first], low,
                      np.bitwise_or.reduceat(flags, first) | (SHARED * shared))
    others = np.repeat(shared, length) & (ids != np.repeat(low, length))
    keys, ids, flags = keys[others], ids[others], flags[others]
    bucket = -1 - (mix(ids.view(np.uint64)) // width).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    yield from _batch(bucket[order], keys[order], ids[order], flags[order])


def shared_keys(docs: DataFrame, keys_of: Callable[..., Keys], later_only: bool = False) -> DataFrame:
    """(doc_id, key, holders): the keys that at least two documents hold, one of
    them as a reference; with ``later_only``, without the smallest such document.

    ``docs`` has doc_id (rows without one are left out), text and any columns that ``keys_of`` takes
    besides; rows that repeat a doc_id count as one document.  ``holders``
    grows with the number of documents that hold the key, without being exact.
    """
    buckets = bucket_count(docs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            batch = batch.filter(batch.column("doc_id").is_valid())
            ids = batch.column("doc_id").cast("int64").to_numpy(zero_copy_only=False)
            rest = [batch.column(c) for c in batch.schema.names if c not in ("doc_id", "text")]
            for a, b, data, offsets in text_blocks(batch.column("text")):
                keys, text, reference = keys_of(data, offsets, *(c.slice(a, b - a) for c in rest))
                held.append((keys, ids[a:b][text], REFERENCE * reference))
                size += len(keys)
                if size >= KEYS_A_SLICE:
                    yield from _send(*map(np.concatenate, zip(*held)), buckets)
                    held, size = [], 0
        if held:
            yield from _send(*map(np.concatenate, zip(*held)), buckets)

    def meet(part: pd.DataFrame) -> pd.DataFrame:
        keys, ids = np.concatenate([*map(unpack, part["keys"])]), np.concatenate(
            [unpack(x, np.int64) for x in part["ids"]])
        length = np.ones(len(keys), np.int64) + 1
        if part["bucket"].iloc[0] >= 0:
            flags = np.frombuffer(b"".join(map(unsqueeze, part["flags"])), np.uint8)
            order = np.argsort(keys, kind="stable")
            keys, ids, flags = keys[order], ids[order], flags[order]
            first, length = runs(keys)
            low, high = np.minimum.reduceat(ids, first), np.maximum.reduceat(ids, first)
            flags = np.bitwise_or.reduceat(flags, first)
            keep = np.repeat((flags >= SHARED) | (low != high) & (flags > 0), length)
            if later_only:
                keep &= ids != np.repeat(low, length)
            keys, ids, length = keys[keep], ids[keep], np.repeat(length, length)[keep]
        return pd.DataFrame({"doc_id": ids, "key": keys.view(np.int64), "holders": length})

    sent = docs.mapInArrow(send, PACKED)
    return sent.groupBy("bucket").applyInPandas(meet, "doc_id long, key long, holders long")
