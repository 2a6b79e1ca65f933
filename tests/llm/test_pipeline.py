import corpus_pipeline
from tests.conftest import data_dir


def test_steps_keep_the_columns_and_do_their_work(spark):
    folder = data_dir("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, labels = docs.columns, spark.read.parquet(f"{folder}/labels.parquet").collect()
    toxic, harmless = ({r.doc_id for r in labels if r.toxic == x} for x in (1, 0))
    kept = []
    for name, step in corpus_pipeline.STAGES:
        docs = step(spark, docs, folder)
        if name != "tokens":
            assert docs.columns == columns
        docs = corpus_pipeline.materialize(docs, "test")
        kept.append([r.doc_id for r in docs.select("doc_id").collect()])
    clean, single, cut, mixed, tokens = kept
    assert len(toxic & set(clean)) < 0.2 * len(toxic) and len(harmless - set(clean)) < 0.01 * len(harmless)
    assert len(single) < len(clean) and sorted(cut) == sorted(single) and sorted(tokens) == sorted(mixed)
    assert max(map(mixed.count, set(mixed))) <= 3


def test_small_corpora_survive_and_columns_keep_their_values(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clashing = ["size", "target", "copies", "score", "toxic", "from", "n_words", "spans", "kept_text"]
    docs = docs.selectExpr("*", *(f"concat(doc_id, '{c}') as `{c}`" for c in clashing))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    clean = {r.doc_id for r in labels.where("toxic = 0").collect()}
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(step(spark, docs, folder), "test")
        rows = docs.collect()
        assert rows and all(r[c] == f"{r.doc_id}{c}" for r in rows for c in clashing)
        if name == "toxicity":
            assert len(clean - {r.doc_id for r in rows}) <= 0.1 * len(clean)


def test_pipeline_over_odd_and_empty_tables(spark, scratch):
    assert corpus_pipeline.run(spark, data_dir("odd")).where("tokens is null").count() == 0
    for table in ("documents", "labels"):
        spark.read.parquet(f"{data_dir('odd')}/{table}.parquet").where("false").write.parquet(f"{scratch}/{table}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
