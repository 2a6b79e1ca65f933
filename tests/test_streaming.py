"""Streaming jobs over filing files that land one after another, with a restart."""

import os

import duckdb
import pytest

from donorlens import compare
from donorlens.sources.storage import TableStore
from donorlens.streaming import filings as streaming
from tests.conftest import data_dir

# Arrival order: older filings, newer filings, then late copies of some older lines.
PARTS = [
    "year(filed_at) < 2010",
    "year(filed_at) >= 2010",
    "year(filed_at) < 2006 and contribution_id % 3 = 0",
]


def land(folder: str, upto: int) -> None:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    src = os.path.join(data_dir("sf0.001"), "contribution_filings.parquet")
    for i, cond in enumerate(PARTS[:upto], start=1):
        target = os.path.join(folder, f"contribution_filings_{i}.parquet")
        if not os.path.exists(target):
            con.execute(f"copy (select * from read_parquet('{src}') where {cond}) to '{target}'")


def oracle(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"create view contribution_filings as select * from "
                f"read_parquet('{folder}/contribution_filings_*.parquet')")
    return compare.duckdb_rows(con, sql)


@pytest.fixture
def landing(scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    return folder


def run_twice(spark, landing, start):
    """Run over the first two files, stop, land the third, and run again."""
    land(landing, 2)
    start(streaming.filings_stream(spark, landing, max_files_per_trigger=1))
    land(landing, 3)
    start(streaming.filings_stream(spark, landing, max_files_per_trigger=1))


def test_ingest_drops_repeats_across_restarts(spark, landing, scratch):
    sink, ckpt = os.path.join(scratch, "raw"), os.path.join(scratch, "ckpt")
    run_twice(spark, landing, lambda s: streaming.ingest_filings(s, sink, ckpt))
    got = compare.spark_rows(spark.read.parquet(sink))
    assert got == oracle(landing, streaming.STREAM_INGEST_FILINGS_SQL)


def test_late_alerts_once(spark, landing, scratch):
    sink, ckpt = os.path.join(scratch, "alerts"), os.path.join(scratch, "ckpt")
    run_twice(spark, landing, lambda s: streaming.late_filing_alerts(s, sink, ckpt))
    got = compare.spark_rows(spark.read.parquet(sink))
    assert got == oracle(landing, streaming.STREAM_LATE_FILING_ALERTS_SQL)


def test_daily_receipts(spark, landing, scratch):
    store, ckpt = TableStore(spark, os.path.join(scratch, "t")), os.path.join(scratch, "ckpt")
    run_twice(spark, landing, lambda s: streaming.committee_daily_receipts(s, store, ckpt))
    got = compare.spark_rows(store.read("committee_daily_receipts"))
    assert got == oracle(landing, streaming.STREAM_COMMITTEE_DAILY_RECEIPTS_SQL)


def test_new_donor_alerts_once_per_key(spark, landing, scratch):
    store, ckpt = TableStore(spark, os.path.join(scratch, "t")), os.path.join(scratch, "ckpt")
    run_twice(spark, landing, lambda s: streaming.new_donor_alerts(s, store, ckpt))
    got = compare.spark_rows(store.read("new_donors"))
    assert got == oracle(landing, streaming.STREAM_NEW_DONOR_ALERTS_SQL)
    alerts = store.read_parts("new_donor_alerts")
    assert alerts.count() == alerts.select("donor_id").distinct().count() == len(got)


def test_running_totals_follow_amendments(spark, landing, scratch):
    store, ckpt = TableStore(spark, os.path.join(scratch, "t")), os.path.join(scratch, "ckpt")
    run_twice(spark, landing, lambda s: streaming.donor_running_totals(s, store, ckpt))
    got = compare.spark_rows(store.read("donor_totals"))
    assert got == oracle(landing, streaming.STREAM_DONOR_RUNNING_TOTALS_SQL)


def test_replayed_batch_changes_nothing(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "contribution_filings.parquet"))
    totals = streaming.RunningTotals(TableStore(spark, scratch))
    totals.apply(src, 0)
    first = compare.spark_rows(totals.store.read("donor_totals"))
    totals.store.spark.catalog.clearCache()
    totals.apply(src, 0)
    assert compare.spark_rows(totals.store.read("donor_totals")) == first
    assert len(totals.store.versions("donor_totals")) == 1
