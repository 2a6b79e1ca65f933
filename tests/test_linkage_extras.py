"""Entity resolution, fuzzy linkage, approximate reports and the propensity model,
checked against brute-force or exact computations."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from donorlens.functions.keys import RECIPES, donor_key
from donorlens.operators import components
from donorlens.operators.latest import current_lines
from donorlens.plans import approx, builds, linkage, model
from donorlens.session import dealt_by
from donorlens.sources.tables import Tables
from tests.conftest import data_dir
from tests.rows import filing, filings, voter, voters


def union_find_entities(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cid, *_ in rows:
        parent[cid] = cid
    by_key = defaultdict(list)
    for cid, *keys in rows:
        for recipe, k in zip(RECIPES, keys):
            if k is not None:
                by_key[(recipe, k)].append(cid)
    for ids in by_key.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for cid in parent:
        groups[find(cid)].append(cid)
    return {cid: min(g) for g in groups.values() for cid in g}


def test_entity_resolution_matches_union_find(spark):
    cur = current_lines(Tables(spark, data_dir("sf0.001")).filings)
    rows = cur.select("contribution_id", *[donor_key(r) for r in RECIPES]).collect()
    want = union_find_entities([tuple(r) for r in rows])
    got = {r.contribution_id: r.entity_id for r in linkage.donor_entity_resolution(cur).collect()}
    assert got == want


def test_components_of_a_long_chain_settle_in_few_passes(spark, monkeypatch):
    """A chain of 2,000 items whose two smallest ids sit at opposite ends."""
    n, passes = 2000, []
    write = components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, label: (passes.append(label), write(df, label))[1])
    chain = [0, *range(2, n), 1]
    links = spark.createDataFrame(list(zip(chain, chain[1:])), "a long, b long")
    got = {r.node: r.component for r in components.linked_components(links).collect()}
    assert got == dict.fromkeys(range(n), 0)
    assert passes.count("picks") < 30


def test_components_ignore_loops_repeats_and_nulls(spark):
    links = spark.createDataFrame([(5, 5), (7, 8), (8, 7), (8, 9), (9, 8), (None, 7), (3, None)], "a long, b long")
    got = {r.node: r.component for r in components.linked_components(links).collect()}
    assert got == {7: 7, 8: 7, 9: 7}
    assert components.linked_components(links.where("a > 100")).count() == 0


def test_fuzzy_linkage_tolerates_nicknames_abbreviations_typos(spark):
    # Made-up people for the test.
    donors = filings(spark, [
        filing(contribution_id=1, donor_first_name="BOB", donor_last_name="SMITHE",
               donor_original_address="12 OAK STREET", donor_zip="43004-1234"),
        filing(contribution_id=2, donor_first_name="Kathy", donor_last_name="Jones Jr",
               donor_original_address="7 elm avenue", donor_city="columbus"),
        filing(contribution_id=3, donor_first_name="ZED", donor_last_name="QUINTO",
               donor_original_address="900 PINE RD", donor_zip="44000"),
    ])
    vs = voters(spark, [
        voter(SOS_VOTERID="OH1", FIRST_NAME="ROBERT", LAST_NAME="SMITH", RESIDENTIAL_ADDRESS1="12 OAK ST"),
        voter(SOS_VOTERID="OH2", FIRST_NAME="KATHERINE", LAST_NAME="JONES", RESIDENTIAL_ADDRESS1="7 ELM AVE"),
        voter(SOS_VOTERID="OH3", FIRST_NAME="MARY", LAST_NAME="SMITH", RESIDENTIAL_ADDRESS1="12 OAK ST"),
    ])
    ids = builds.latest_attributes(donors.withColumn("donor_id", donor_key()))
    got = {r.donor_id[:3]: r.SOS_VOTERID for r in linkage.fuzzy_donor_voter_linkage(ids, vs).collect()}
    assert got == {"BOB": "OH1", "Kat": "OH2"}


def lower_quantile(values, p):
    values = sorted(values)
    need = math.ceil(p * len(values))
    return values[max(need, 1) - 1]


def test_approx_reports_within_bounds(spark):
    cur = current_lines(Tables(spark, data_dir("sf0.01")).filings)
    exact = {r.committee_name: r for r in cur.groupBy("committee_name").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct(donor_key()).alias("donors")).collect()}
    for r in approx.approx_distinct_donors_per_committee(cur).collect():
        e = exact[r.committee_name]
        assert r.lines == e.lines
        bound = 0.05 * e.donors if e.donors >= 1000 else 50
        assert abs(r.donors_estimate - e.donors) <= bound
    amounts = defaultdict(list)
    for r in cur.where("contribution_amount > 0").select("candidate_office", "contribution_amount").collect():
        amounts[r[0]].append(float(r[1]))
    for r in approx.approx_gift_quantiles_by_office(cur).collect():
        vals = amounts[r.candidate_office]
        assert r.gifts == len(vals) and r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert lower_quantile(vals, max(q - 0.01, 0)) <= got <= lower_quantile(vals, min(q + 0.01, 1))


def test_top_occupations_cover_frequent_texts(spark):
    from donorlens.plans.occupations import approx_top_occupations
    cur = current_lines(Tables(spark, data_dir("sf0.01")).filings)
    texts = Counter(t.strip().upper() for (t,) in cur.select("donor_occupation").collect()
                    if t is not None and t.strip())
    n = sum(texts.values())
    got = {r.occupation: r.lines_estimate for r in approx_top_occupations(cur).collect()}
    assert len(got) <= 100
    for text, count in texts.items():
        if count > 0.005 * n:
            assert text in got
    for text, est in got.items():
        assert abs(est - texts[text]) <= 0.001 * n and texts[text] >= 0.001 * n


def test_propensity_model_beats_chance_on_holdout(spark):
    t = Tables(spark, data_dir("sf0.01"))
    table = builds.targeting_model_input(builds.voterfiles(t.voters),
                                         builds.donors(builds.donor_profile(t.filings), t.rules))
    scores, auc = model.donor_propensity_model(table)
    assert scores.count() == table.count()
    assert scores.where("score < 0 or score > 1").count() == 0
    assert auc > 0.55


def test_fuzzy_blocking_against_all_pairs(spark):
    """Blocked linkage against scoring every donor-voter pair of the smallest tables."""
    t = Tables(spark, data_dir("sf0.001"))
    ids = builds.latest_attributes(t.filings.withColumn("donor_id", donor_key()))
    blocked = {r.donor_id: (r.SOS_VOTERID, r.score)
               for r in linkage.fuzzy_donor_voter_linkage(ids, t.voters).collect()}
    d, v = linkage.fuzzy_identities(ids, t.voters)
    brute = {r.donor_id: (r.SOS_VOTERID, r.score)
             for r in linkage.best_links(d.crossJoin(v)).collect()}
    assert set(blocked) <= set(brute)
    same = sum(1 for k, got in blocked.items() if got == brute[k])
    assert same == len(blocked)
    assert len(blocked) >= 0.9 * len(brute), (len(blocked), len(brute))


def test_top_occupations_list_every_common_text(spark):
    from donorlens.plans.occupations import approx_top_occupations
    lines = [(f" job {i}",) for i in range(199) for _ in range(100)] + [(f"rare {i}",) for i in range(50)]
    got = approx_top_occupations(spark.createDataFrame(lines, "donor_occupation string")).collect()
    assert {r.occupation: r.lines_estimate for r in got} == {f"JOB {i}": 100 for i in range(199)}


def test_rows_are_dealt_over_more_tasks_as_they_grow(spark):
    assert [dealt_by(spark.range(n), "id", rows=100).rdd.getNumPartitions() for n in (0, 99, 1000)] == [1, 1, 11]
