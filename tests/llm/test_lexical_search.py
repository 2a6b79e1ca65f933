import math
import random
import re
from collections import Counter

from donorlens.llm import lexical_search
from donorlens.llm.lexical_search import best_documents, ranked_search
from tests.conftest import data_dir

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, best):
    """Every document scored for every item."""
    found = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    found = [(doc_id, t) for doc_id, t in found if t]
    n, total, held = len(found), sum(t.total() for _, t in found), Counter(x for _, t in found for x in t)
    out = []
    for item, text in items:
        scores = []
        for doc_id, own in found:
            m = 50 + 50 * own.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * m))
                        for t in set(terms(text)) if own[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_equals_scoring_every_document(spark):
    for folder in ("sf0.001", "odd"):
        docs, items = (spark.read.parquet(f"{data_dir(folder)}/{t}.parquet") for t in ("documents", "benchmark"))
        assert rows(best_documents(spark, data_dir(folder))) == expected(
            docs.select("doc_id", "text").collect(), items.select("item_id", "text").where("item_id is not null").collect(), 50)


def test_small_blocks_many_terms_and_ties(spark, monkeypatch):
    """Made-up texts over few words, so that scores tie; items with over 64 terms; blocks of a few rows."""
    for name, size in {"BLOCK_TERMS": 100, "DOCS_AT_ONCE": 7, "SCORED_AT_ONCE": 3}.items():
        monkeypatch.setattr(lexical_search, name, size)
    pick = random.Random(1)
    docs = [(i, " ".join(f"W{pick.randint(0, 120)}" for _ in range(pick.choice([0, 1, 3, 40])))) for i in range(150)]
    docs += [(200 + i, docs[3][1]) for i in range(5)] + [(None, "w1 w2"), (300, None), (301, "w5 " * 100_000), (302, "Ä -- ä")]
    items = [(i, " ".join(f"w{pick.randint(0, 150)}" for _ in range(n))) for i, n in enumerate([1, 3, 90, 150, 5])]
    items += [(7, "..."), (8, None), (9, "ä")]
    got = ranked_search(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int"),
                        spark.createDataFrame(items, "item_id int, text string"), best=6)
    assert rows(got) == expected(docs, items, 6)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search(docs.where("false"), items).count() == 0 == ranked_search(docs, items.where("false")).count()
