import random
import zlib

import pytest

from donorlens.llm import quality, toxicity
from tests.conftest import data_dir


@pytest.mark.parametrize("model, label, least", [(toxicity, "toxic", 0.97), (quality, "quality", 0.98)])
def test_held_out_accuracy(spark, model, label, least):
    folder = data_dir("sf0.1")
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    got = model.scored_documents(spark, folder).collect()
    assert len(got) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= model.THRESHOLD) for r in got)
    tested = [r.predicted == labels[r.doc_id] for r in got if r.held_out and r.doc_id in labels]
    print(label, sum(tested) / len(tested), len(tested))
    assert len(tested) > 500 and sum(tested) / len(tested) >= least


def test_few_labels(spark):
    folder = data_dir("sf0.001")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    got = {r.doc_id: r.predicted for r in toxicity.scored_documents(spark, folder).collect()}
    assert sum(got[i] for i, toxic in labels.items() if not toxic) <= 0.1 * len(labels)
    assert sum(got.values()) < 0.3 * len(got)
    docs = spark.createDataFrame([(i, "fine words" if i % 4 else "vile words") for i in range(40)], "doc_id long, text string")
    for model, label in ((toxicity, "toxic"), (quality, "quality")):
        fitted = model.train(docs, docs.selectExpr("doc_id", f"int(doc_id % 4 = 0) as {label}"))
        unknown = model.score(spark.createDataFrame([("",), ("something else",)], "text string"), fitted).collect()
        assert [r.score for r in unknown] == [0.25, 0.25]


def test_pairs_of_terms_are_learned(spark):
    """Made-up texts that are toxic only where an insult meets the mention of a group."""
    pick, rows, labels = random.Random(4), [], []
    for i in range(3000):
        insult, group = pick.random() < 0.5, pick.random() < 0.5
        words = [f"{pick.choice('abcdefgh')}{pick.randint(0, 30)}" for _ in range(8)]
        rows.append((i, " ".join(words + ["rotten"] * insult + ["martians"] * group)))
        labels.append((i, int(insult and group)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    asked = spark.createDataFrame([("rotten",), ("martians",), ("rotten martians",)], "text string")
    one, other, both = (r.score for r in toxicity.score(asked, model).collect())
    assert one < 0.5 and other < 0.5 < both


def test_pairs_with_a_term_that_is_harmless_alone(spark):
    """Made-up texts: as many are toxic with the mention of a group as without it, but one
    insult is toxic only beside it."""
    pick, rows, labels = random.Random(5), [], []
    for i in range(3000):
        group, insult = i % 2 == 0, pick.random() < 0.3
        other = not group and pick.random() < 0.3
        words = [f"{pick.choice('abcdefgh')}{pick.randint(0, 30)}" for _ in range(8)]
        rows.append((i, " ".join(words + ["rotten"] * insult + ["martians"] * group + ["vile"] * other)))
        labels.append((i, int(insult and group or other)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    asked = spark.createDataFrame([("rotten",), ("martians",), ("rotten martians",)], "text string")
    one, other, both = (r.score for r in toxicity.score(asked, model).collect())
    assert one < 0.5 and other < 0.5 < both


def test_odd_rows_and_no_labels(spark):
    for model, label in ((toxicity, "toxic"), (quality, "quality")):
        assert model.scored_documents(spark, data_dir("odd")).where("score is null").count() == 0
        docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "a b", 3)], "doc_id long, text string, score int")
        none = model.train(docs, spark.createDataFrame([(1, None)], f"doc_id long, {label} int"))
        assert none is None and [r.score for r in model.score(docs, none).collect()] == [0, 0, 0]
        assert model.score(docs.where("false"), none).count() == 0
