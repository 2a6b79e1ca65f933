"""What the text classifiers share: labelled samples, sparse rows and scoring.

A model is trained in one task, on at most ``sample`` labelled documents that
are picked by a hash of their id.  It comes back as one row whose size is
bounded by the hash space of its terms, and is then broadcast to score every
document where it lies.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from donorlens.llm.tokens import distinct, text_blocks

SAMPLE = 20_000
FOLDS = 5
EVIDENCE, ENOUGH_LABELS = 5.0, 4_000  # standard errors, asked of a term where so many texts are labelled


@dataclass
class Terms:
    """Distinct term numbers of several texts, one after another; ``at`` has the offsets."""

    terms: np.ndarray
    at: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` (one per term, or a row of them) over each text."""
        total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, 0)])
        return total[self.at[1:]] - total[self.at[:-1]]

    def take(self, rows: np.ndarray) -> Terms:
        lengths = np.diff(self.at)[rows]
        at = np.concatenate([[0], np.cumsum(lengths)])
        return Terms(self.terms[np.repeat(self.at[rows] - at[:-1], lengths) + np.arange(at[-1])], at)

    def only(self, wanted: np.ndarray) -> tuple[Terms, np.ndarray]:
        """The terms that ``wanted`` marks, numbered anew, and their old numbers."""
        keep, numbers = wanted[self.terms], np.cumsum(wanted, dtype=np.int32) - np.int32(1)
        return (Terms(numbers[self.terms[keep]], np.concatenate([[0], np.cumsum(keep)])[self.at]),
                np.flatnonzero(wanted))

    def evidence(self, labels: np.ndarray, bits: int) -> np.ndarray:
        """By how many standard errors each term's texts are labelled 1 more often than all."""
        count = np.bincount(self.terms, minlength=1 << bits)
        ones = np.bincount(self.take(np.flatnonzero(labels == 1)).terms, minlength=1 << bits)
        share = labels.mean()
        return (ones - count * share) / np.sqrt(np.maximum(count * share * (1 - share), 1e-9))


def evidence_bound(texts: int) -> float:
    """The standard errors by which a term must tell the classes apart.  Small samples
    hold fewer terms that pass by chance and give true ones less room, so they ask for less."""
    return EVIDENCE * min(1.0, (texts / ENOUGH_LABELS) ** 0.15)


#: terms_of(bytes, offsets) of a block of texts
TermsOf = Callable[[np.ndarray, np.ndarray], Terms]


def distinct_terms(text: np.ndarray, hashes: np.ndarray, texts: int, bits: int) -> Terms:
    """Terms from the hashes found in each text."""
    own = distinct(text.astype(np.uint64) << np.uint64(bits) | hashes >> np.uint64(64 - bits))
    at = np.searchsorted(own, np.arange(texts + 1, dtype=np.uint64) << np.uint64(bits))
    return Terms((own & np.uint64((1 << bits) - 1)).astype(np.int64), at)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: one in five, by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def train(docs: DataFrame, labels: DataFrame, terms_of: TermsOf, fit: Callable, sample: int = SAMPLE):
    """``fit(terms, labels)`` over a sample of the labelled documents, in one task.

    ``labels`` has doc_id and label (0 or 1); rows with a NULL are left out.
    With no labelled document the model is None.
    """
    picked = (labels.where("doc_id is not null and label is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_blocks(batch.column("text")):
                found = terms_of(data, offsets)
                rows = [found.terms[i:j].astype(np.int32).tobytes() for i, j in zip(found.at[:-1], found.at[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), batch.column("label").slice(
                    a, b - a), pa.array(rows, pa.binary())], ["doc_id", "label", "terms"])

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "terms"])
        at = np.cumsum([0, *(len(t) // 4 for t in rows["terms"])])
        terms = Terms(np.frombuffer(b"".join(rows["terms"]), np.int32), at)
        return pd.DataFrame({"model": [pickle.dumps(fit(terms, rows["label"].to_numpy(float)))]})

    wanted = picked.select(F.col("doc_id").cast("long").alias("id"), F.col("label").cast("int"))
    model = (docs.join(F.broadcast(wanted), F.col("doc_id") == F.col("id"))  # at most ``sample`` short rows
             .select(F.col("id").alias("doc_id"), "label", "text")
             .mapInArrow(read, "doc_id long, label int, terms binary")
             .groupBy().applyInPandas(learn, "model binary").first())
    return pickle.loads(model.model) if model else None


def score(docs: DataFrame, model, terms_of: TermsOf, predict: Callable[..., np.ndarray], name: str = "score") -> DataFrame:
    """``docs`` (text and any others) with the model's score, from 0 to 1, of the whole
    text; it replaces a column of that name.  Without a model every score is 0."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_blocks(batch.column("text")):
                part = batch.slice(a, b - a)
                scores = predict(sent.value, terms_of(data, offsets)) if sent.value is not None else np.zeros(b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())],
                                                 [*part.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(name, DoubleType())]))


def unless_unknown(scores: np.ndarray, found: Terms, known: np.ndarray, share: float) -> np.ndarray:
    """``scores``, but the labelled texts' ``share`` for a text without any term that the model knows."""
    return np.where(found.sums(known[found.terms].astype(np.int64)) > 0, scores, share)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
