"""Documents ranked for each item of a benchmark by the terms they share with it.

A term is a run of letters and digits, without regard to the case of A-Z.  Rare terms
weigh more, repeats of a term count ever less, and long documents need more of them.

1. One pass over the documents notes how often each has the items' terms.
2. These notes give the statistics of the whole corpus, and with them the weights.
3. For every item, a block of documents is grouped by presence mask: one bit for each of
   the item's terms.  All documents of a mask share an upper bound of their score, the sum
   of what its terms can add at most.  Masks are scored by falling bound until the bound
   of the next one is below the last place of the ranking so far.

Items travel in blocks of at most ``BLOCK_TERMS`` terms, each of which is matched with all
documents.  A task keeps one short ranking for each item, and these are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlens.llm.tokens import LOWER, SIGNS, distinct, find_words, text_blocks
from donorlens.session import materialize

BEST = 50
BLOCK_TERMS = 200_000
DOCS_AT_ONCE, NOTES_AT_ONCE, SCORED_AT_ONCE = 50_000, 5_000_000, 512
NOTES = "doc_id long, length long, terms binary, counts binary"


def item_blocks(items: DataFrame) -> Iterator[dict[int, np.ndarray]]:
    """Item ids with their distinct terms as sorted hashes, in blocks."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("item_id")
            for a, b, data, offsets in text_blocks(batch.column("text")):
                words = find_words(data, offsets, LOWER, SIGNS)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(a + words.text)), pa.array(words.hashes.view(np.int64))],
                                                 ["item_id", "term"])

    terms = items.where("item_id is not null").select("item_id", "text").mapInArrow(
        read, f"item_id {dict(items.dtypes)['item_id']}, term long").distinct()
    block, size = {}, 0
    for row in terms.orderBy("item_id", "term").toLocalIterator():
        if size >= BLOCK_TERMS and row.item_id not in block:
            yield {item: np.sort(np.array(own).view(np.uint64)) for item, own in block.items()}
            block, size = {}, 0
        block.setdefault(row.item_id, []).append(row.term)
        size += 1
    if block:
        yield {item: np.sort(np.array(own).view(np.uint64)) for item, own in block.items()}


def note_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, length, terms, counts) of every document with a term: its number of terms, and
    places in the ``vocabulary`` with how often the document has them, as packed 32-bit numbers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_blocks(batch.column("text")):
                words = find_words(data, offsets, LOWER, SIGNS)
                place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                hit = vocabulary[place] == words.hashes
                found, counts = np.unique(words.text[hit] * len(vocabulary) + place[hit], return_counts=True)
                cuts = np.searchsorted(found, np.arange(b - a + 1) * len(vocabulary))
                packed = [pa.array([x[i:j].astype(np.int32).tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())
                          for x in (found % len(vocabulary), counts)]
                length = np.diff(words.per_text)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array(length), *packed],
                                                 ["doc_id", "length", "terms", "counts"]).filter(pa.array(length > 0))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, NOTES)


def holders(notes: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "docs"])

    total = np.zeros(terms, np.int64)
    for row in notes.select("terms").mapInArrow(count, "term long, docs long").groupBy("term").agg(
            F.sum("docs").alias("docs")).collect():  # a row for each term of the block at most
        total[row.term] = row.docs
    return total


@dataclass
class Block:
    """Notes of some documents by term: where each term's documents start, and what it adds to them."""

    ids: np.ndarray
    starts: np.ndarray
    docs: np.ndarray
    added: np.ndarray


def read_block(rows: pa.Table, terms: int, docs: int, words: int) -> Block:
    ids, length = (rows.column(c).to_numpy() for c in ("doc_id", "length"))
    held, counts = (rows.column(c).to_pylist() for c in ("terms", "counts"))
    doc = np.repeat(np.arange(len(ids)), [len(t) // 4 for t in held])
    term, count = (np.frombuffer(b"".join(x), np.int32).astype(np.int64) for x in (held, counts))
    size = 50 + 50 * length * docs // words  # 100 is a document half of whose size is the average's
    order = np.argsort(term, kind="stable")
    return Block(ids, np.searchsorted(term[order], np.arange(terms + 1)), doc[order],
                 (1_000_000_000 * count // (1000 * count + 20 * size[doc]))[order])


def best_of_block(block: Block, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray, found: np.ndarray, best: int):
    """The ranking (``scores``, ``found`` ids) of an item with this block's documents added."""
    parts = [slice(block.starts[t], block.starts[t + 1]) for t in terms]
    masks = np.zeros((len(block.ids), -(-len(terms) // 64)), np.uint64)
    for i, part in enumerate(parts):
        masks[block.docs[part], i // 64] |= np.uint64(1 << i % 64)
    some = np.flatnonzero(masks.any(1))
    if not len(some):
        return scores, found
    kinds, kind = np.unique(masks[some, 0] if masks.shape[1] == 1 else masks[some].view(f"V{8 * masks.shape[1]}").ravel(),
                            return_inverse=True)
    bits = np.unpackbits(kinds.view(np.uint8).reshape(len(kinds), -1), axis=1, bitorder="little")[:, :len(terms)]
    most = np.array([block.added[p].max(initial=0) for p in parts]) * weights
    bound = bits.astype(np.int64) @ most
    order = np.argsort(-bound[kind], kind="stable")
    some, bound = some[order], bound[kind][order]
    at = 0
    while at < len(some) and bound[at] > 0 and (len(scores) < best or bound[at] >= scores[-1]):
        docs = np.sort(some[at:at + SCORED_AT_ONCE])
        at += SCORED_AT_ONCE
        score = np.zeros(len(docs), np.int64)
        for part, weight in zip(parts, weights):
            held = block.docs[part]
            if len(held):
                place = np.minimum(np.searchsorted(held, docs), len(held) - 1)
                score += np.where(held[place] == docs, weight * block.added[part][place], 0)
        scores, found = np.concatenate([scores, score[score > 0]]), np.concatenate([found, block.ids[docs][score > 0]])
        top = np.lexsort((found, -scores))[:best]
        scores, found = scores[top], found[top]
    return scores, found


def rank_block(notes: DataFrame, items: dict[int, np.ndarray], vocabulary: np.ndarray, kind: str, best: int) -> DataFrame:
    """(item_id, doc_id, score): the best documents of every task for each of ``items``."""
    docs, words = notes.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = holders(notes, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    wanted = {item: np.searchsorted(vocabulary, terms) for item, terms in items.items()}

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in wanted}

        def add(rows: list[pa.RecordBatch]) -> None:
            block = read_block(pa.Table.from_batches(rows), len(vocabulary), docs, words)
            for item, terms in wanted.items():
                ranking[item] = best_of_block(block, terms, weights[terms], *ranking[item], best)

        waiting, size, notes_size = [], 0, 0
        for batch in batches:
            waiting.append(batch)
            size, notes_size = size + batch.num_rows, notes_size + batch.column("terms").nbytes // 4
            if size >= DOCS_AT_ONCE or notes_size >= NOTES_AT_ONCE:
                add(waiting)
                waiting, size, notes_size = [], 0, 0
        if waiting:
            add(waiting)
        for item, (scores, found) in ranking.items():
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(found), schema), pa.array(found), pa.array(scores)],
                                             ["item_id", "doc_id", "score"])

    schema = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}[kind]
    return notes.where("doc_id is not null").mapInArrow(rank, f"item_id {kind}, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` highest-scoring rows of ``docs`` (doc_id, text)
    for each of ``items`` (item_id, text), equal scores by doc_id.

    Rows of one item_id are one item.  Items without terms, documents without a term of the item
    and rows without an id are not ranked; documents without an id still count in the statistics.
    """
    kind = dict(items.dtypes)["item_id"]
    ranked = docs.sparkSession.createDataFrame([], f"item_id {kind}, doc_id long, score long")
    for block in item_blocks(items):
        vocabulary = distinct(np.concatenate([*block.values()]))
        notes = materialize(note_terms(docs, vocabulary), "notes")
        ranked = ranked.union(materialize(rank_block(notes, block, vocabulary, kind, best), "ranked"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("item_id", "rank", "doc_id", "score"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents nearest to each benchmark item by their terms."""
    return ranked_search(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")))
