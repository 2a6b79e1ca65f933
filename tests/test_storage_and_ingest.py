"""Versioned table store, ingestion with quarantine, keyed merges, incremental refresh."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from donorlens import compare
from donorlens.plans import builds, refresh
from donorlens.sources import ingest, schemas
from donorlens.sources.storage import TableStore
from donorlens.sources.tables import Tables
from tests.conftest import data_dir
from tests.rows import filing, filings, rules, voter, voters


def test_store_round_trip_and_versions(spark, scratch):
    store = TableStore(spark, scratch)
    assert not store.exists("t")
    store.write("t", spark.range(3), "a")
    store.write("t", spark.range(5), "b")
    assert store.read("t").count() == 5
    assert store.has_tag("t", "a") and store.tag_of("t") == "b"
    changed = spark.range(2).withColumn("extra", F.lit("x"))
    store.write("t", changed, "c")
    assert store.read("t").columns == ["id", "extra"]


def test_failed_write_leaves_previous_version(spark, scratch):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    store = TableStore(spark, scratch)
    store.write("t", spark.range(4), "good")
    bad = spark.range(4).select((F.lit(1) / (F.col("id") - F.col("id"))).cast("int").alias("id"))
    with pytest.raises(Exception):
        store.write("t", bad, "bad")
    assert store.read("t").count() == 4 and store.tag_of("t") == "good"


def test_replace_in_place_reads_old_version(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("donors", spark.range(3), "v1")
    store.write("donors", store.read("donors").withColumn("id", F.col("id") + 10), "v2")
    assert sorted(r.id for r in store.read("donors").collect()) == [10, 11, 12]


def test_ingest_filings_quarantine(spark, scratch):
    # Made-up filing lines for the test, one per reject reason (full-width digits included).
    rows = [filing(contribution_id=1), filing(contribution_id=None),
            filing(contribution_id=3, filed_at=None), filing(contribution_id=4, report_year="20x1"),
            filing(contribution_id=5, report_year=None), filing(contribution_id=6, report_year="２０２０")]
    path = os.path.join(scratch, "in.parquet")
    filings(spark, rows).write.parquet(path)
    store = TableStore(spark, os.path.join(scratch, "store"))
    out = ingest.ingest(spark, path, "raw_contributions", store)
    assert sorted(r.contribution_id for r in out.collect()) == [1, 5]
    reasons = sorted(r.reject_reason for r in store.read("raw_contributions_quarantine").collect())
    assert reasons == ["bad_report_year", "bad_report_year", "null_contribution_id", "null_filed_at"]
    again = ingest.ingest(spark, path, "raw_contributions", store)
    assert again.count() == 2 and len(store.versions("raw_contributions")) == 1


def test_ingest_voters_and_sheet(spark, scratch):
    vrows = [voter(SOS_VOTERID="OH1"), voter(SOS_VOTERID="OH1", FIRST_NAME="X"),
             voter(SOS_VOTERID=None), voter(SOS_VOTERID="OH2")]
    ok, bad = ingest.check_voter_file(voters(spark, vrows))
    assert [r.SOS_VOTERID for r in ok.collect()] == ["OH2"]
    assert sorted(r.reject_reason for r in bad.collect()) == ["null_voter_id", "repeated_voter_id",
                                                             "repeated_voter_id"]
    sheet = os.path.join(scratch, "sheet.csv")
    # A made-up election sheet export for the test, with one row per reject reason.
    with open(sheet, "w") as fh:
        fh.write("election_id,seat,district,year,running_years,notes\n"
                 "E1,HOUSE,1,2018,2017 2018,x\nE2,HOUSE,,2018,2017 2018,\n"
                 "E3,GOVERNOR,,1890,1889 1890,\nE4,,,2018,,\nE1,SENATE,2,2018,2018,\n"
                 "E5,GOVERNOR,,2018,2017 2018,\n")
    df = ingest.read_delivery(spark, sheet, schemas.ELECTIONS, "csv")
    ok, bad = ingest.check_election_sheet(df)
    assert [r.election_id for r in ok.collect()] == ["E5"]
    assert sorted((r.election_id, r.reject_reason) for r in bad.collect()) == [
        ("E1", "repeated_election_id"), ("E1", "repeated_election_id"), ("E2", "missing_district"),
        ("E3", "year_out_of_range"), ("E4", "null_seat")]


def test_filing_merges_ignore_order_split_and_replay(spark, scratch):
    t = Tables(spark, data_dir("odd")).filings
    want = compare.spark_rows(refresh.merge_filings(None, t))
    early = t.where(F.col("filed_at") < F.lit(dt.datetime(2012, 1, 1)))
    late = t.where(F.col("filed_at") >= F.lit(dt.datetime(2012, 1, 1)))
    store = TableStore(spark, scratch)
    deliveries = [("late", late), ("early", early), ("late", late)]
    got = refresh.apply_deliveries(store, "current", deliveries, refresh.merge_filings)
    assert compare.spark_rows(got) == want
    assert len(store.versions("current")) == 2


def test_voter_merge_keeps_absent_voters(spark, scratch):
    first = voters(spark, [voter(SOS_VOTERID="OH1", AGE=30), voter(SOS_VOTERID="OH2")])
    second = voters(spark, [voter(SOS_VOTERID="OH1", AGE=31), voter(SOS_VOTERID="OH3")])
    store = TableStore(spark, scratch)
    out = refresh.apply_deliveries(store, "voters", [("d1", first), ("d2", second), ("d2", second)],
                                   refresh.merge_voters)
    assert sorted((r.SOS_VOTERID, r.AGE) for r in out.collect()) == [("OH1", 31), ("OH2", 41), ("OH3", 41)]


def test_incremental_refresh_equals_full_build(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    year = F.year("filed_at")
    batches = [("a", t.filings.where(year < 2008)), ("b", t.filings.where(year >= 2008))]
    refresher = refresh.DonorRefresher(TableStore(spark, scratch), t.rules)
    for batch_id, batch in batches:
        out = refresher.apply(batch_id, batch)
    full = builds.donors(builds.donor_profile(t.filings), t.rules)
    assert compare.spark_rows(out) == compare.spark_rows(full)


def test_incremental_refresh_only_touches_batch_keys(spark, scratch):
    r = rules(spark, [(1, "NURSE", "Medical")])
    store = TableStore(spark, scratch)
    refresher = refresh.DonorRefresher(store, r)
    refresher.apply("1", filings(spark, [filing(contribution_id=1),
                                         filing(contribution_id=2, donor_first_name="BOB")]))
    first = {x.donor_id: x for x in store.read("donors").collect()}
    refresher.apply("2", filings(spark, [filing(contribution_id=3, donor_first_name="BOB",
                                                contribution_amount=7)]))
    second = {x.donor_id: x for x in store.read("donors").collect()}
    assert second["ALIWALK43004C12"] == first["ALIWALK43004C12"]
    assert second["BOBWALK43004C12"].total_dollars_all_time > first["BOBWALK43004C12"].total_dollars_all_time


def test_incremental_refresh_counts_refiled_gifts_once_and_keeps_the_latest_identity(spark, scratch):
    r = rules(spark, [(1, "NURSE", "Medical")])
    early, late = dt.datetime(2018, 6, 1), dt.datetime(2019, 6, 1)
    batches = [
        [filing(contribution_id=5, report_year="2018 B", donor_occupation="NURSE", filed_at=early), filing(contribution_id=6, filed_at=early)],
        [filing(contribution_id=5, report_year="2018 A", donor_occupation="CLERK", filed_at=late),
         filing(contribution_id=7, report_year=None, filed_at=late)],
        [filing(contribution_id=5, report_year="2017 A", filed_at=late), filing(contribution_id=5, report_year="2018 B", filed_at=late)]]
    refresher, received = refresh.DonorRefresher(TableStore(spark, scratch), r), []
    for number, batch in enumerate(batches):
        received += batch
        for _ in range(2):  # a batch that comes again changes nothing
            out = refresher.apply(str(number), filings(spark, batch))
        full = builds.donors(builds.donor_profile(filings(spark, received)), r)
        assert compare.spark_rows(out) == compare.spark_rows(full)


def test_a_new_batch_does_not_rewrite_what_is_kept_of_earlier_lines(spark, scratch):
    refresher = refresh.DonorRefresher(TableStore(spark, scratch), rules(spark, [(1, "NURSE", "Medical")]))
    refresher.apply("1", filings(spark, [filing(contribution_id=i) for i in range(50)]))
    refresher.apply("2", filings(spark, [filing(contribution_id=99)]))
    parts = refresher.store.part_paths(refresher.LINES)
    assert sorted(spark.read.parquet(p).count() for p in parts) == [1, 50]


def test_refresh_all_tables_resumes(spark, scratch):
    root = data_dir("sf0.001")
    store = TableStore(spark, scratch)
    first = {r.table_name: r.row_count for r in refresh.refresh_all_tables(spark, root, store, "run1").collect()}
    assert list(first) == refresh.BUILD_ORDER
    versions = {n: store.versions(n) for n in refresh.BUILD_ORDER}
    again = {r.table_name: r.row_count for r in refresh.refresh_all_tables(spark, root, store, "run1").collect()}
    assert again == first and versions == {n: store.versions(n) for n in refresh.BUILD_ORDER}
    t = Tables(spark, root)
    assert first["build_donors"] == builds.donors(builds.donor_profile(t.filings), t.rules).count()
