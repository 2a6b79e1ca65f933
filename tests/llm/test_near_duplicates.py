import random
import re

import numpy as np

from donorlens.llm import near_duplicates
from donorlens.llm.near_duplicates import Bands
from tests.conftest import data_dir


def by_brute_force(rows, k, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()
    component = {d: d for d in sets}
    ids = sorted(sets)
    holders = {}
    for d in ids:
        for s in sets[d]:
            holders.setdefault(s, []).append(d)

    def find(d):
        while component[d] != d:
            d = component[d]
        return d

    for a in ids:
        for b in {b for s in sets[a] for b in holders[s] if b > a}:
            same = len(sets[a] & sets[b])
            if 100 * same >= percent * (len(sets[a]) + len(sets[b]) - same):
                x, y = sorted((find(a), find(b)))
                component[y] = x
    return {d: (len(sets[d]), find(d)) for d in ids}


def check(spark, rows, k, percent):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = near_duplicates.near_duplicates(docs, k, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == by_brute_force(rows, k, percent)
    assert len(got) == len(rows)


def test_groups_match_brute_force(spark):
    """Copies with few and with many changed words, around the limit, in chains and stars."""
    pick = random.Random(5)
    rows = [(1000, None), (1001, ""), (1002, "  "), (1003, "One"), (1004, "one"), (1005, "one two"), (1006, "ONE Two")]
    for group in range(12):
        base = [f"w{pick.randint(0, 400)}" for _ in range(pick.choice([5, 12, 40, 150, 400]))]
        copy = base
        for _ in range(pick.choice([2, 5, 14])):
            copy = list(pick.choice([base, base, copy]))
            for _ in range(pick.randint(0, max(1, len(base) // 40))):
                copy[pick.randrange(len(copy))] = f"x{pick.random()}"
            rows.append((pick.randrange(10**6) * 1000 + len(rows), " ".join(copy)))
    check(spark, rows, 4, 85)


def test_whole_table_matches_brute_force(spark):
    for folder in ("sf0.001", "odd"):
        docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text")
        want = by_brute_force([tuple(r) for r in docs.collect()], 4, 85)
        got = near_duplicates.document_groups(spark, data_dir(folder)).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e")], "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [(0, 1, 0), (4, 1, 4), (4, 1, 4)]
    assert near_duplicates.near_duplicates(docs.where("false")).count() == 0


def test_similar_sets_always_share_a_block():
    pick = np.random.default_rng(1)
    for percent in (80, 85, 95):
        bands = Bands(percent)
        for size in [1, 2, 3, 5, 6, 7, 11, 13, 20, 33, 60, 100, 250, 700] * 4:
            whole = np.unique(pick.integers(0, 2**64, size, dtype=np.uint64))
            cut = int(len(whole) * (100 - percent) / 100)  # the smaller set is just similar enough
            part = np.sort(pick.permutation(whole)[cut:])
            assert len(np.intersect1d(bands.keys(whole), bands.keys(part)))
            drop = int(len(whole) * (100 - percent) / (100 + percent))  # the same number changed on both sides
            changed = np.sort(np.concatenate([pick.permutation(whole)[drop:],
                                              pick.integers(0, 2**64, drop, dtype=np.uint64)]))
            assert len(np.intersect1d(bands.keys(whole), bands.keys(changed)))


def test_no_task_holds_a_whole_neighbourhood(spark):
    """Blocks of a large neighbourhood meet two strips at a time, every two of like sizes once."""
    rows = [(1, i, 100 + 2 * i, 101 + 2 * i, b"") for i in range(100)] + [(2, 0, 5, 9, b"")]
    blocks = spark.createDataFrame(rows, "hood long, block long, low long, high long, packed binary")
    tasks = {}
    for r in near_duplicates._facing_strips(blocks, 80).collect():
        tasks.setdefault((r.hood, r.x, r.y), []).append(r.block)
    strip = near_duplicates.BLOCKS_A_STRIP
    assert max(map(len, tasks.values())) <= 2 * strip and all(len(set(t)) == len(t) for t in tasks.values())
    for i, j in ((i, j) for i in range(100) for j in range(i, 100) if 100 * (101 + 2 * i) >= 80 * (100 + 2 * j)):
        assert {i, j} <= set(tasks[1, i // strip, j // strip])
    assert tasks[2, 0, 0] == [0] and (1, 0, 12) not in tasks


def test_neighbourhoods_of_many_blocks_match_brute_force(spark, monkeypatch):
    """Made-up texts that share a common passage, and are compared in blocks of a few texts."""
    monkeypatch.setattr(near_duplicates, "SHINGLES_A_BLOCK", 120)
    pick = random.Random(3)
    common, rows = [f"c{i}" for i in range(30)], []
    for i in range(60):
        own = [f"w{pick.randint(0, 10**6)}" for _ in range(pick.randint(8, 20))]
        rows += [(3 * i, " ".join(common + own)), (3 * i + 1, " ".join([*common, *own[:-2], "x"]))]
    check(spark, rows, 4, 85)
