"""Toxicity scores from a factorization machine over hashed terms.

A score is the logistic of a bias, a weight for each distinct term of the text,
and a product of factors for each pair of terms; pairs let the model tell an
insult beside the mention of a group from either alone, which no sum of
weights can.  The terms are words and the beginnings of words, without regard
to the case of A-Z, which also covers inflected and compound forms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm import learning
from donorlens.llm.learning import Terms, logistic
from donorlens.llm.tokens import BYTE_VALUES, LOWER, SIGNS, find_words, mix

BITS = 20
FACTORS, PASSES, BATCH, RATE = 4, 10, 64, 0.3
PAIR_TEXTS, PAIR_SHARE = 100, 0.03  # labelled texts that hold a term; of a small sample, this share and 5
START = 1e-2  # first sum of squared slopes, so that rare terms begin with small steps
PREFIX = 4
THRESHOLD = 0.5


@dataclass
class Machine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    share: float  # of toxic texts among the labelled ones


def terms_of(data: np.ndarray, offsets: np.ndarray) -> Terms:
    words = find_words(data, offsets, LOWER, SIGNS)
    long = np.flatnonzero(words.ends - words.starts >= PREFIX)
    begin = np.zeros(len(long), np.uint64)
    for i in range(PREFIX):
        begin = mix(begin + BYTE_VALUES[LOWER[data[words.starts[long] + i]]])
    return learning.distinct_terms(np.concatenate([words.text, words.text[long]]),
                                   np.concatenate([words.hashes, begin]), len(offsets) - 1, BITS)


def predict(model: Machine, found: Terms) -> np.ndarray:
    v = model.factors[found.terms]
    pairs = ((found.sums(v) ** 2) - found.sums(v ** 2)).sum(1) / 2
    scores = logistic(model.bias + found.sums(model.weights[found.terms]) + pairs)
    return learning.unless_unknown(scores, found, model.factors.any(1), model.share)


def fit(found: Terms, labels: np.ndarray) -> Machine:
    """Adaptive gradient steps on the log loss.  Both classes weigh the same.

    Terms that occur in toxic texts more or less often than chance explains have a
    weight and factors.  Other terms that are not rare have factors only: they may be
    harmless alone and toxic beside another."""
    telling = np.abs(found.evidence(labels, BITS)) >= learning.evidence_bound(len(labels))
    common = np.bincount(found.terms, minlength=1 << BITS) >= min(PAIR_TEXTS, 5 + PAIR_SHARE * len(labels))
    found, used = found.only(telling | common)
    telling = telling[used]
    random = np.random.default_rng(0)
    weights, factors = np.zeros(len(used)), random.normal(0, 0.01, (len(used), FACTORS))
    squares, factor_squares = np.full(len(used), START), np.full((len(used), FACTORS), START)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    bias = 0.0
    for _ in range(PASSES):
        order = random.permutation(len(labels))
        for start in range(0, len(order), BATCH):
            rows = order[start:start + BATCH]
            part = found.take(rows)
            v = factors[part.terms]
            total = part.sums(v)
            score = bias + part.sums(weights[part.terms]) + ((total ** 2) - part.sums(v ** 2)).sum(1) / 2
            error = (logistic(score) - labels[rows]) * importance[rows] / len(rows)
            each = np.repeat(error, np.diff(part.at))
            bias -= RATE * error.sum()
            slope = np.bincount(part.terms, each, len(used))
            squares += slope ** 2
            weights -= RATE * telling * slope / np.sqrt(squares)
            pull = each[:, None] * (np.repeat(total, np.diff(part.at), 0) - v)
            for f in range(FACTORS):
                slope = np.bincount(part.terms, pull[:, f], len(used)) + 1e-4 * factors[:, f]
                factor_squares[:, f] += slope ** 2
                factors[:, f] -= 0.1 * RATE * slope / np.sqrt(factor_squares[:, f])
    full = Machine(bias, np.zeros(1 << BITS, np.float32), np.zeros((1 << BITS, FACTORS), np.float32),
                   float(labels.mean()))
    full.weights[used], full.factors[used] = weights, factors
    return full


def train(docs: DataFrame, labels: DataFrame, sample: int = learning.SAMPLE) -> Machine | None:
    """A model of ``labels`` (doc_id, toxic 0 or 1) over ``docs`` (doc_id, text)."""
    return learning.train(docs, labels.select("doc_id", F.col("toxic").alias("label")), terms_of, fit, sample)


def score(docs: DataFrame, model: Machine | None, name: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text, 0 to 1; see ``learning.score``."""
    return learning.score(docs, model, terms_of, predict, name)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, from a model that never saw the held-out labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train(docs, labels.where(~learning.held_out(F.col("doc_id"))))
    return score(docs, model).select("doc_id", learning.held_out(F.col("doc_id")).alias("held_out"), "score",
                                     (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
