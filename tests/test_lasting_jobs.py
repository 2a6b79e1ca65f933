"""Jobs run again over the same and over new input, stopped runs, and folder tables."""

import os
import shutil
import time

import duckdb
import pytest
from pyspark.sql import functions as F

from donorlens import jobs
from donorlens.functions.rules import Rule, first_match_label, first_rules
from donorlens.plans import occupations, quality
from donorlens.session import job_folder
from donorlens.sources import ingest, schemas
from donorlens.sources.storage import TableStore
from donorlens.sources.tables import PARQUET_TABLES
from tests.conftest import data_dir

STREAMS = [jobs.stream_ingest_filings, jobs.stream_late_filing_alerts, jobs.stream_committee_daily_receipts,
           jobs.stream_new_donor_alerts, jobs.stream_donor_running_totals]


@pytest.fixture
def tables(spark, scratch):
    """The tables with the filings as a folder of part files."""
    for name in PARQUET_TABLES:
        if name != "contribution_filings":
            shutil.copy(f"{data_dir('sf0.001')}/{name}.parquet", scratch)
    (spark.read.parquet(f"{data_dir('sf0.001')}/contribution_filings.parquet").repartition(3)
     .write.parquet(f"{scratch}/contribution_filings.parquet"))
    return scratch


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job", STREAMS, ids=lambda f: f.__name__)
def test_streams_read_folder_tables_and_do_not_repeat_after_a_restart(spark, tables, job):
    first = rows(job(spark, tables))
    assert first and first == rows(job(spark, tables))
    assert len(first) == job(spark, data_dir("sf0.001")).count()


@pytest.mark.parametrize("job", STREAMS, ids=lambda f: f.__name__)
def test_streams_notice_a_file_that_is_replaced(spark, scratch, job):
    whole = f"{data_dir('sf0.001')}/contribution_filings.parquet"
    duckdb.sql(f"copy (from '{whole}' where contribution_id % 2 = 0) to '{scratch}/contribution_filings.parquet'")
    half = rows(job(spark, scratch))
    shutil.copy(whole, f"{scratch}/contribution_filings.parquet")
    assert len(half) < len(rows(job(spark, scratch))) == job(spark, data_dir("sf0.001")).count()


def test_reports_leave_the_warehouse_alone(spark, tables):
    for report in (jobs.giving_by_voter_party, jobs.giving_by_age_band, jobs.overlapping_running_years):
        report(spark, tables).collect()
    assert not TableStore(spark, job_folder(spark, "warehouse", tables)).folders(job_folder(spark, "warehouse", tables))


def test_builds_store_their_table_and_keep_the_old_one_if_a_write_fails(spark, tables):
    built = rows(jobs.build_donors(spark, tables))
    store = TableStore(spark, job_folder(spark, "warehouse", tables))
    assert rows(store.read("donors")) == built
    with pytest.raises(Exception):
        store.write("donors", store.read("donors").withColumn("x", F.raise_error(F.lit("stopped"))))
    assert rows(store.read("donors")) == built


def test_a_stopped_donors_build_leaves_the_old_table(spark, tables, monkeypatch):
    built = rows(jobs.build_donors(spark, tables))
    monkeypatch.setattr(jobs.builds, "donors", lambda *_: spark.range(3).select(F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception):
        jobs.build_donors(spark, tables)
    assert rows(TableStore(spark, job_folder(spark, "warehouse", tables)).read("donors")) == built


def test_tags_are_compared_whole_and_new_deliveries_replace_old_ones(spark, tables, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.write("t", spark.range(1), "delivery-1")
    assert store.has_tag("t", "delivery-1") and not store.has_tag("t", "1")
    sheets = [f"{scratch}/sheet{i}" for i in range(2)]
    calendar = spark.read.parquet(f"{tables}/election_calendar.parquet")
    calendar.limit(10).write.parquet(sheets[0])
    calendar.limit(20).write.parquet(sheets[1])
    sizes = [ingest.ingest(spark, sheets[i], "raw_elections", store).count() for i in (0, 1, 0)]
    assert sizes[0] == sizes[2] < sizes[1]


def test_csv_columns_are_found_by_name_and_unfit_values_set_aside(spark, scratch):
    """A made-up sheet with columns out of order, one more column and a bad district."""
    path = os.path.join(scratch, "sheet.csv")
    with open(path, "w") as sheet:
        sheet.write("year,district,seat,note,election_id,running_years\n2018,7,HOUSE,ok,HD-7,2017 2018\n"
                    "2018,seven,HOUSE,bad,HD-8,2017 2018\n")
    store = TableStore(spark, os.path.join(scratch, "store"))
    got = ingest.ingest(spark, path, "raw_elections", store, "csv").collect()
    assert [(r.election_id, r.year, r.district, r.note) for r in got] == [("HD-7", 2018, 7, "ok")]
    bad = store.read("raw_elections_quarantine").collect()
    assert [(r.election_id, r.unparsed, r.reject_reason) for r in bad] == [("HD-8", "district=seven", "unparsed_value")]
    assert "unparsed" in ingest.read_delivery(spark, path, schemas.ELECTIONS, "csv").columns


def test_thousands_of_rules(spark):
    rules = [Rule(i, f"^JOB{i}\\b'?$", f"job's {i}") for i in range(6000)]
    df = spark.createDataFrame([("JOB5999'",), ("JOB3",), ("none",)], "t string")
    start = time.time()
    assert [r[0] for r in df.select(first_match_label(F.col("t"), rules)).collect()] == ["job's 5999", "job's 3", "UNK"]
    assert time.time() - start < 30
    table = spark.createDataFrame([(r.rule_no, r.token, r.career) for r in rules], "rule_no long, token string, career string")
    assert {r.t: r.rule_no for r in first_rules(df, table, "t").collect()} == {"JOB5999'": 5999, "JOB3": 3}


def test_reports_in_another_time_zone_and_with_a_floor(spark):
    current = jobs.current_filings(spark, data_dir("sf0.001"))
    want = rows(quality.late_filings_report(current))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows(quality.late_filings_report(current)) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    text = F.upper(F.trim("donor_occupation"))
    n = current.where(text.isNotNull() & (text != "")).count()
    got = occupations.approx_top_occupations(current).collect()
    assert got and min(r.lines_estimate for r in got) >= 0.001 * n
