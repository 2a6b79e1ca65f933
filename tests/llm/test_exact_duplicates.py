import hashlib
import re
from collections import defaultdict

from donorlens.llm.exact_duplicates import duplicate_documents, exact_duplicates, only_marked
from tests.conftest import data_dir


def expected(rows):
    """(doc_id, keep_id, group_size, kept, digest) of (doc_id, text) rows, worked out one by one."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id is None, -len(text or ""), doc_id))
    out = []
    for text, members in groups.items():
        keep = min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(doc_id, keep, len(members), doc_id == keep, digest) for *_, doc_id in members]
    return sorted(out, key=str)


def test_equals_a_plain_grouping(spark):
    for folder in ("sf0.001", "odd"):
        docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text").collect()
        assert sorted(map(tuple, duplicate_documents(spark, data_dir(folder)).collect()), key=str) == expected(docs)


def test_odd_rows(spark):
    """Made-up rows: NULLs, white space of every kind, ties, repeated and missing ids, a very long text."""
    long = "word " * 200_000
    rows = [(1, "a b"), (2, "a  b"), (3, "ab"), (4, "a b"), (5, None), (6, ""), (7, " \t\n\x0b\f\r"), (8, "x"), (8, "x"),
            (None, "x"), (None, "alone"), (9, long), (10, long + " "), (11, "ä \U0001f600"), (12, "ä\U0001f600 ")]
    docs = spark.createDataFrame([(*r, "?") for r in rows], "doc_id long, text string, copies string")
    assert sorted(map(tuple, exact_duplicates(docs).collect()), key=str) == expected(rows)
    assert exact_duplicates(docs.where("false")).count() == 0


def test_only_texts_that_may_have_copies_are_sent(spark):
    texts = spark.range(-5000, 5000).selectExpr("xxhash64(id) as key", "id")
    shared = texts.where("id % 100 = 0").select("key")
    sent = {r.id for r in only_marked(texts, shared).collect()}
    assert set(range(-5000, 5000, 100)) <= sent and len(sent) < 110
    assert only_marked(texts, shared.where("false")).count() == 0
