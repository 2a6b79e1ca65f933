"""Prospects of committees: whole lists, no look ahead, and donors of like committees first."""

from pyspark.sql import functions as F

from donorlens import jobs
from donorlens.plans import prospects
from donorlens.plans.giving import with_key_and_cycle
from tests.conftest import data_dir
from tests.rows import filing, filings


def test_lists_are_whole_and_do_not_look_ahead(spark):
    current = jobs.current_filings(spark, data_dir("odd"))
    rows = (with_key_and_cycle(current).where("donor_id is not null and contribution_amount > 0 and cycle is not null")
            .select("committee_name", "donor_id", "cycle").collect())
    known = {(r[0], r[1]) for r in rows if r.cycle <= 2018}
    later = {(r[0], r[1]) for r in rows if r.cycle == 2020}
    donors, givers, lists = {d for _, d in known}, {}, {}
    for committee, donor in known:
        givers.setdefault(committee, set()).add(donor)
    got = prospects.committee_donor_prospects(current, listed=20).collect()
    for r in sorted(got, key=lambda r: r.standing):
        lists.setdefault(r.committee_name, []).append(r)
    assert lists.keys() == givers.keys()
    for committee, mine in lists.items():
        others = donors - givers[committee]
        assert [r.standing for r in mine] == list(range(1, min(len(others), 20) + 1))
        assert len({r.donor_id for r in mine} & others) == len(mine)
        assert all(a.score >= b.score for a, b in zip(mine, mine[1:]))
        assert all(r.gave_next == ((committee, r.donor_id) in later) for r in mine)
    early = prospects.committee_donor_prospects(current.where("report_year < '2019'"), listed=20).drop("gave_next")
    assert {tuple(r) for r in early.collect()} == {tuple(r)[:4] for r in got}


def test_most_active_others(spark):
    donors = spark.range(1, 301).select(F.col("id").cast("string").alias("donor_id"), F.col("id").alias("place"))
    given = {"A": list(range(1, 200)), "B": [2, 3, 7, 300], "C": list(range(1, 299))}
    givers = spark.createDataFrame([(c, p, i) for c, places in given.items() for i, p in enumerate(places, 1)],
                                   "committee_name string, place long, position long")
    got = {}
    for r in prospects.most_active_others(donors, givers, 5).collect():
        got.setdefault(r.committee_name, set()).add(int(r.donor_id))
    assert got == {"A": {200, 201, 202, 203, 204}, "B": {1, 4, 5, 6, 8}, "C": {299, 300}}


def test_donors_of_like_committees_come_first(spark):
    """Made-up gifts: two camps of donors, each of whom gives to one more committee of their own camp in every cycle;
    the donors of the second camp give twice each time, and so are more active.  There are enough new givers to learn from."""
    rows = [filing(donor_last_name=f"{camp}{donor:03}", committee_name=f"{camp}{(donor + step) % 8}", report_year=str(2010 + 2 * step))
            for camp in (0, 1) for donor in range(400) for step in range(6) for _ in range(camp + 1)]
    lines = filings(spark, [{**r, "contribution_id": i} for i, r in enumerate(rows)])
    got = prospects.committee_donor_prospects(lines).collect()
    assert len(got) == 1600 and all(r.committee_name[0] == r.donor_id[3] for r in got if r.standing <= 20)


def test_current_lines_are_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def watched(name):
        seen.add(1)
        return name

    lines = filings(spark, [filing(contribution_id=i, donor_last_name=f"L{i % 7}", committee_name=f"C{i % 3}",
                                   report_year=str(2012 + i % 9)) for i in range(60)])
    prospects.committee_donor_prospects(lines.withColumn("committee_name", watched("committee_name"))).collect()
    assert seen.value == 60
