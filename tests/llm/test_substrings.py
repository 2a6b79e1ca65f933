import random
import re

from donorlens.llm import substrings
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_brute_force(rows, window):
    first = {}
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    kept = {}
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        gone = {j for i in range(len(words) - window + 1) if first[tuple(words[i:i + window])] < doc_id
                for j in range(i, i + window)}
        kept[doc_id] = [w for i, w in enumerate(words) if i not in gone]
    return kept


def test_repeats_match_brute_force(spark):
    pick = random.Random(3)
    pool = [[pick.choice("abcdefghij") * pick.randint(1, 3) for _ in range(40)] for _ in range(6)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(pick.randint(0, 4)):
            passage, a = pick.choice(pool), pick.randint(0, 20)
            words += passage[a:a + pick.randint(3, 20)] + [str(pick.random()) for _ in range(pick.randint(0, 4))]
        rows.append((i * 7 % 120, pick.choice([" ", "\n", "\t "]).join(words)))
    rows += [(-5, None), (500, ""), (501, " \n "), (502, "é " * 30), (503, "é " * 20)]
    got = substrings.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    want = by_brute_force(rows, 5)
    assert len(got) == len(rows)
    for r in got:
        words = WORD.findall(r.kept_text or "")
        assert words == want[r.doc_id]
        assert r.n_words - r.n_removed == len(words)
        assert sum(b - a for a, b in r.spans) == r.n_removed


def test_rows_without_id_extra_columns_and_empty_tables(spark):
    same = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, same, 1), (2, same, 2), (3, same, 3), (3, same, 4)],
                                 "doc_id long, text string, n_words long")
    got = {(r.doc_id, r.kept_text) for r in substrings.drop_repeats(docs).collect()}
    assert got == {(None, same), (2, same), (3, "")}
    assert substrings.drop_repeats(docs.where("false")).count() == 0


def test_whole_table_matches_brute_force(spark):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").collect()]
    want = by_brute_force(rows, 13)
    got = substrings.cleaned_digests(spark, data_dir("sf0.001")).collect()
    assert {r.doc_id: r.n_words - r.n_removed for r in got} == {k: len(v) for k, v in want.items()}
