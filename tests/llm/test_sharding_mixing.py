import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from donorlens.llm import mixing, sharding
from tests.conftest import data_dir


def test_jump_hash_moves_rows_only_into_the_new_shard(spark):
    shards = [sharding.jump_shard(F.col("id"), n).alias(f"s{n}") for n in range(1, 12)]
    rows = spark.range(20000).select(*shards).collect()
    for r in rows:
        for n in range(1, 11):
            assert r[n] == r[n - 1] or r[n] == n
    counts = Counter(r.s8 for r in rows)
    assert sorted(counts) == list(range(8)) and max(counts.values()) < 1.1 * min(counts.values())
    assert spark.range(1).select(sharding.jump_shard(F.lit(None).cast("long"), 5)).first()[0] in range(5)


def test_jump_hash_equals_a_plain_walk(spark):
    """The published walk: from shard to shard by draws of the key, until it leaves the range."""
    rows = spark.range(300).select("id", sharding.jump_shard(F.col("id"), 8).alias("shard"), F.transform(
        F.sequence(F.lit(0), F.lit(8)), lambda i: (F.shiftrightunsigned(F.xxhash64("id", i.cast("long")), 11) + 1)
        / F.lit(float(1 << 53))).alias("draws")).collect()
    for r in rows:
        at, to = -1, 0
        while to < 8:
            at, to = to, int((to + 1) / r.draws[to])
        assert r.shard == at


def test_sharded_documents(spark):
    for folder in ("sf0.001", "odd"):
        texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir(folder)}/documents.parquet").collect()}
        slots = defaultdict(list)
        got = sharding.shard_documents(spark, data_dir(folder)).collect()
        assert len(got) == len(texts)
        for r in got:
            text = texts[r.doc_id].encode()
            assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_slots_of_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, 7)] * 50 + [(1, None)] * 3 + [(0, 2)], "shard int, doc_id long")
    got = sharding.number_rows(rows, "shard", ["doc_id"]).collect()
    assert sorted(r.slot for r in got if r.shard == 1) == list(range(53))
    assert sharding.number_rows(rows.where("false"), "shard", ["doc_id"]).count() == 0


def targets_by_hand(sizes, weights=(5, 2, 1), most=3):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    held = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in held)
        free = sum(weight[s] for s in names if s not in held)
        over = {s for s in names if s not in held and left * weight[s] / free > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in held else left * weight[s] / free for s in names}
        held |= over


def test_targets_share_the_excess_of_small_sources(spark):
    for sizes in ({"a": 10, "b": 500, "c": 2000, None: 90, "é": 1}, {"a": 5}, {"a": 0, "b": 3}):
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
        want = targets_by_hand(sizes)
        assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 for s in want)


def test_quotas_are_the_highest_quotients(spark):
    targets = {"a": 700.0, "b": 200.0, "c": 99.0, "d": 1.0}
    rows = spark.createDataFrame([(s, 10, t) for s, t in targets.items()], "source string, source_size long, target double")
    won = Counter()
    for _ in range(40):
        won[max(targets, key=lambda s: targets[s] / (2 * won[s] + 1))] += 1
    assert {r.source: r.quota for r in mixing.block_quotas(rows, 10).collect()} == {s: won[s] for s in targets}


def test_mixed_documents(spark):
    for folder in ("sf0.01", "odd"):
        got = mixing.mixed_documents(spark, data_dir(folder)).collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mixed_documents(spark, data_dir(folder)).collect()))
        docs = {r.doc_id: r for r in spark.read.parquet(f"{data_dir(folder)}/documents.parquet").collect()}
        assert len(got) == len(docs)
        taken, longest = Counter(), Counter()
        for r in got:
            source = docs[r.doc_id].source
            taken[source, r.target, r.source_size] += r.taken
            longest[source] = max(longest[source], r.size)
            assert r.taken <= 3 * r.size
        for (source, target, size), words in taken.items():
            assert abs(words - target) <= max(0.01 * target, longest[source]), (source, words, target)
        assert abs(sum(t for _, t, _ in taken) - sum(r.size for r in got)) < 1


def test_mixing_without_rows_and_with_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", None, 9), (1, "a b", None, 9), (2, None, "x", 9)],
                                 "doc_id long, text string, source string, size int")
    got = mixing.mix_sources(docs).collect()
    assert sorted((r.doc_id, r.size) for r in got) == [(1, 2), (1, 2), (2, 0)]
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_every_shard_has_nearly_the_same_mix(spark):
    targets = {"a": 700.0, "b": 200.0, "c": 99.0, "d": 1.0}
    rows = spark.createDataFrame([(s, 10, t) for s, t in targets.items()], "source string, source_size long, target double")
    for r in mixing.block_quotas(rows, 100, shards=4).collect():
        assert sum(r.shard_quotas) == r.quota and all(abs(n - targets[r.source] / 10) <= 2 for n in r.shard_quotas)
    docs = spark.createDataFrame([(i, "word " * 10, "ab"[i % 4 == 0], 7) for i in range(8000)],
                                 "doc_id long, text string, source string, own_blocks int").withColumn("from", F.lit("kept"))
    got = mixing.mix_sources(docs).collect()
    taken = Counter((shard, r.source) for r in got for shard in r.shards)
    assert all(len(r.shards) == r.copies for r in got) and {r["from"] for r in got} == {"kept"} and got[0].own_blocks == 7
    for source in "ab":
        counts = [taken[i, source] for i in range(mixing.SHARDS)]
        assert min(counts) > 0.8 * max(counts)


def test_small_sources_are_taken_whole(spark):
    """Sources far below a block, of a few blocks, without a name and without words, beside a large one."""
    small = [(1000, "one", "b"), (1001, "one two", None), (1002, "", "empty")]
    small += [(2000 + i, "one", "c") for i in range(14)]
    docs = spark.createDataFrame([(i, "word " * 100, "a") for i in range(100)] + small,
                                 "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    assert {r.doc_id: r.copies for r in got if r.source != "a"} == {doc_id: 3 for doc_id, *_ in small}
    large = [r for r in got if r.source == "a"]
    assert len(large) == 100 and abs(sum(r.copies * r.size for r in large) - large[0].target) <= 100
