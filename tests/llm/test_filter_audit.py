import re
from collections import Counter
from itertools import permutations

from donorlens.llm.filter_audit import audit, audited_filters
from tests.conftest import data_dir


def failed(rows):
    """{doc_id: letters of the filters that its text fails}, worked out one by one."""
    first = {}
    for doc_id, text in sorted(rows):
        first.setdefault(text, doc_id)
    out = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out[doc_id] = {letter for letter, fails in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < doc_id}.items() if fails}
    return out


def expected(parts, fails, good, toxic, letters="ABCDE"):
    """Every order applied step by step to every document."""
    out, shapley = {}, Counter()
    for part in set(parts.values()):
        ids = [i for i, p in parts.items() if p == part]
        for order in map("".join, permutations(letters)):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                here = {i for i in left if letter in fails[i]}
                gone = {i for i in ids if letter in fails[i]} - here
                left -= here
                shapley[part, letter] += len(here)
                out[part, order, step] = [len(left), len(here), len(gone), sum(fails[i] == {letter} for i in ids),
                                          len(here & good), len(here & toxic)]
    return {(*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_equals_every_order_applied_step_by_step(spark):
    for folder in ("sf0.001", "odd"):
        docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").collect()
        labels = spark.read.parquet(f"{data_dir(folder)}/labels.parquet").collect()
        got = audited_filters(spark, data_dir(folder)).collect()
        want = expected({r.doc_id: r.source or "" for r in docs}, failed([(r.doc_id, r.text or "") for r in docs]),
                        {r.doc_id for r in labels if r.quality == 1}, {r.doc_id for r in labels if r.toxic == 1})
        assert len(got) == len(want) and set(map(tuple, got)) == want


def test_odd_rows(spark):
    """Made-up ids: one without an id, one that occurs twice, a part without failures, an empty filter."""
    docs = spark.createDataFrame([(1, "a", True), (2, "a", None), (2, "a", False), (3, "b", True), (None, "a", True)],
                                 "doc_id long, part string, good boolean")
    ids = lambda *x: spark.createDataFrame([(i,) for i in x], "doc_id long")
    got = {(r.part, r.filter_order, r.step): r for r in audit(docs, {"X": ids(1, 2), "Y": ids()}, ["good"]).collect()}
    assert len(got) == 2 * 2 * 2
    assert (got["a", "XY", 1].removed, got["a", "XY", 1].good_lost, got["a", "YX", 2].removed) == (3, 1, 3)
    assert got["b", "XY", 2].kept == 1 and got["a", "YX", 1].removed == 0 and got["a", "XY", 1].shapley == 6
    assert audit(docs.where("false"), {"X": ids(1)}, ["good"]).count() == 0
