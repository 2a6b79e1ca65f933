"""Quality scores from a logistic regression over hashed word n-grams.

The model is trained with follow-the-regularised-leader updates, which keep
most weights at exactly zero; a score is the sum of a text's weights, one for
each distinct n-gram.  Texts are read as runs of letters and digits and runs of
signs.  A run equal to the one before it is read as a repeat mark, and a run in
capitals as a capitals mark, so that the n-grams see these habits whatever the
words are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm import learning
from donorlens.llm.learning import Terms, logistic
from donorlens.llm.tokens import BLANKS, SAME, SIGNS, Words, find_words, series

BITS, GRAMS = 20, (1, 2)
ALPHA, BETA, SPARSE, SMALL = 0.3, 1.0, 0.5, 1.0  # step size and its delay; pulls to zero and to small weights
PASSES, BATCH = 10, 64
THRESHOLD = 0.3
REPEATED, CAPITALS = series(6, 2)
UPPER, LOWERED = (SAME >= ord("A")) & (SAME <= ord("Z")), (SAME >= ord("a")) & (SAME <= ord("z"))


@dataclass
class Regression:
    bias: float
    weights: np.ndarray
    share: float  # of good texts among the labelled ones


def read_runs(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of letters and digits and runs of signs in the order of the text, with marks."""
    words, signs = find_words(data, offsets, blanks=SIGNS), find_words(data, offsets, blanks=~SIGNS | BLANKS)
    count = lambda kind: np.diff(np.concatenate([[0], np.cumsum(kind[data])])[
        np.column_stack([words.starts, words.ends])], axis=1).ravel()
    own = words.hashes.copy()
    own[(count(UPPER) > 1) & (count(LOWERED) == 0)] = CAPITALS
    order = np.argsort(np.concatenate([words.starts, signs.starts]), kind="stable")
    joined = lambda a, b: np.concatenate([a, b])[order]
    plain, hashes, text = (joined(words.hashes, signs.hashes), joined(own, signs.hashes), joined(words.text, signs.text))
    hashes[1:][(plain[1:] == plain[:-1]) & (text[1:] == text[:-1])] = REPEATED
    return Words(data, joined(words.starts, signs.starts), joined(words.ends, signs.ends), text, hashes,
                 words.per_text + signs.per_text)


def terms_of(data: np.ndarray, offsets: np.ndarray) -> Terms:
    runs = read_runs(data, offsets)
    grams = [runs.grams(k) for k in GRAMS]
    return learning.distinct_terms(np.concatenate([runs.text[first] for first, _ in grams]),
                                   np.concatenate([hashes for _, hashes in grams]), len(offsets) - 1, BITS)


def predict(model: Regression, found: Terms) -> np.ndarray:
    scores = logistic(model.bias + found.sums(model.weights[found.terms]))
    return learning.unless_unknown(scores, found, model.weights != 0, model.share)


def fit(found: Terms, labels: np.ndarray) -> Regression:
    """Follow the regularised leader in small batches, over the n-grams that occur
    in good texts more or less often than chance explains."""
    found, used = found.only(np.abs(found.evidence(labels, BITS)) >= learning.evidence_bound(len(labels)))
    random = np.random.default_rng(0)
    lead, squares = np.zeros(len(used)), np.zeros(len(used))
    bias, bias_squares = 0.0, 0.0
    leader = lambda z, n: np.where(np.abs(z) > SPARSE, (np.sign(z) * SPARSE - z) / ((BETA + np.sqrt(n)) / ALPHA + SMALL), 0)
    for _ in range(PASSES):
        order = random.permutation(len(labels))
        for start in range(0, len(order), BATCH):
            rows = order[start:start + BATCH]
            part = found.take(rows)
            terms, place = np.unique(part.terms, return_inverse=True)
            weights = leader(lead[terms], squares[terms])
            error = logistic(bias + part.sums(weights[place])) - labels[rows]
            slope = np.bincount(place, np.repeat(error, np.diff(part.at)), len(terms))
            grown = squares[terms] + slope ** 2
            lead[terms] += slope - (np.sqrt(grown) - np.sqrt(squares[terms])) / ALPHA * weights
            squares[terms] = grown
            bias_squares += error.sum() ** 2
            bias -= ALPHA * error.sum() / (BETA + np.sqrt(bias_squares))
    model = Regression(bias, np.zeros(1 << BITS, np.float32), float(labels.mean()))
    model.weights[used] = leader(lead, squares)
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = learning.SAMPLE) -> Regression | None:
    """A model of ``labels`` (doc_id, quality 0 or 1) over ``docs`` (doc_id, text)."""
    return learning.train(docs, labels.select("doc_id", F.col("quality").alias("label")), terms_of, fit, sample)


def score(docs: DataFrame, model: Regression | None, name: str = "score") -> DataFrame:
    """``docs`` with the quality of each whole text, 0 to 1; see ``learning.score``."""
    return learning.score(docs, model, terms_of, predict, name)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, from a model that never saw the held-out labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train(docs, labels.where(~learning.held_out(F.col("doc_id"))))
    return score(docs, model).select("doc_id", learning.held_out(F.col("doc_id")).alias("held_out"), "score",
                                     (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
