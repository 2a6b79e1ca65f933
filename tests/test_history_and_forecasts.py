"""Versions of filings, what was known before a cycle, forecasts and limits."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from donorlens import compare, jobs
from donorlens.operators.latest import current_lines
from donorlens.operators.ranking import running_totals
from donorlens.plans import forecasts, history, outreach, refresh
from donorlens.sources import buckets
from donorlens.sources.buckets import KeyedTable
from donorlens.sources.storage import TableStore
from donorlens.sources.tables import Tables
from tests.conftest import data_dir
from tests.rows import filing, filings, voter, voters


def test_history_does_not_depend_on_batches(spark, scratch):
    lines = Tables(spark, data_dir("odd")).filings
    part = F.pmod(F.xxhash64("contribution_id", "filed_at"), F.lit(3))
    batches = [(str(i), lines.where(part == i)) for i in (2, 0, 1)]
    got = refresh.apply_deliveries(TableStore(spark, scratch), "h", [*batches, batches[0]], history.merge_versions)
    assert compare.spark_rows(got) == compare.spark_rows(history.merge_versions(None, lines))
    moment = F.lit(dt.datetime(2014, 3, 1))
    known = history.known_at(got, moment).select(lines.columns)
    assert compare.spark_rows(known) == compare.spark_rows(current_lines(lines.where(F.col("filed_at") <= moment)))


def test_later_filings_change_only_the_label(spark):
    t = Tables(spark, data_dir("sf0.001"))
    early = t.filings.where("filed_at < '2015-01-01'")
    facts = lambda lines: compare.spark_rows(history.cycle_model_data(t.voters, lines).where("cycle <= 2016").drop("gave"))
    assert facts(early) == facts(t.filings)


def test_cycle_facts_by_hand(spark):
    """Made-up gifts: one amended after the cycle began, one amended before, and a minor's first cycle."""
    day = lambda *d: dt.datetime(*d)
    rows = [filing(contribution_id=1, filed_at=day(2008, 5, 1), report_year="2008"),
            filing(contribution_id=1, filed_at=day(2011, 1, 1), report_year="2008", contribution_amount=99),
            filing(contribution_id=2, filed_at=day(2010, 12, 31), report_year="2012", contribution_amount=5)]
    people = [voter(DATE_OF_BIRTH=dt.date(1996, 3, 1), GENERAL_2010_11_02="X", PRIMARY_2011_05_03="R")]
    got = {r.cycle: r for r in history.cycle_model_data(voters(spark, people), filings(spark, rows)).collect()}
    assert len(got) == 10
    before, after = got[2012], got[2014]
    assert (before.gifts_before, float(before.dollars_before), before.generals_before, before.primaries_before) == (2, 15, 1, 0)
    assert (before.age_at_start, before.gave, got[2008].gifts_before, got[2008].gave) == (15, 1, 0, 1)
    assert (after.gifts_before, float(after.dollars_before), after.primaries_before, after.gave) == (2, 104, 1, 0)


def test_forecasts_are_near_and_do_not_look_ahead(spark):
    current = jobs.current_filings(spark, data_dir("sf0.1"))
    errors = forecasts.forecast_errors(forecasts.donor_giving_forecast(current)).collect()
    assert sum(r.forecast_error for r in errors) <= 1.1 * sum(r.same_again_error for r in errors)
    small = jobs.current_filings(spark, data_dir("sf0.001"))
    known = lambda lines: {(r.zip, r.cycle): r.forecast for r in forecasts.donor_giving_forecast(lines).where("cycle <= 2010").collect()}
    cut, whole = known(small.where("report_year < '2011'")), known(small)
    assert cut.keys() <= whole.keys() and all(abs(whole[k] - x) < 1e-6 for k, x in cut.items())
    assert forecasts.donor_giving_forecast(small.where("false")).count() == 0


def test_nowcasts_are_near_and_do_not_look_ahead(spark):
    lines = Tables(spark, data_dir("sf0.1")).filings
    errors = forecasts.nowcast_errors(forecasts.receipts_nowcast(lines)).collect()
    assert sum(r.estimate_error for r in errors) <= 0.6 * sum(r.reported_error for r in errors)
    small = Tables(spark, data_dir("sf0.001")).filings
    known = lambda df: {(r.as_of, r.month): r.estimate for r in forecasts.receipts_nowcast(df).where("as_of < '2012-01-01'").collect()}
    cut, whole = known(small.where("filed_at < '2012-01-01'")), known(small)
    assert cut.keys() == whole.keys() and all(abs(whole[k] - x) < 1e-6 for k, x in cut.items())
    assert forecasts.receipts_nowcast(small.where("false")).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_receipts_as_they_were_known(spark, tables):
    root = data_dir(tables)
    got = jobs.receipts_nowcast(spark, root)
    assert got.where("estimate is null or isnan(estimate)").count() == 0
    want = compare.duckdb_rows(compare.duckdb_connection(root), forecasts.RECEIPTS_SO_FAR_SQL)
    assert not compare.diff(compare.spark_rows(got.drop("estimate")), want)


def test_a_donor_with_most_lines_is_added_up_in_slices(spark):
    rows = spark.range(20_000).select(F.lit("a").alias("g"), F.col("id"), (F.col("id") % 7 - 3).alias("v"))
    got = running_totals(rows.repartition(8).union(spark.createDataFrame([("b", 1, 5)], rows.schema)), ["g"], [F.col("id")], "v")
    seen = {(r.g, r.id): (r.position, r.total) for r in got.collect()}
    total = 0
    for i in range(20_000):
        total += i % 7 - 3
        assert seen["a", i] == (i + 1, total)
    assert seen["b", 1] == (1, 5)


def test_months_without_gifts_and_tied_candidates(spark):
    """Made-up contribution rows of one election."""
    rows = [("E", "A", dt.date(2018, 1, 5), 10), ("E", "B", dt.date(2018, 3, 1), 10), ("E", "C", dt.date(2018, 3, 1), -2),
            ("E", "A", dt.date(2018, 4, 1), None), ("E", None, dt.date(2019, 1, 1), 5)]
    df = spark.createDataFrame(rows, "election_id string, candidate_id string, contribution_date date, contribution_amount int")
    got = {(r.month.month, r.candidate_id): (float(r.month_dollars), float(r.total_dollars), r.standing)
           for r in forecasts.race_fundraising_pace(df.withColumn("contribution_amount", F.col("contribution_amount").cast("decimal(18,2)"))).collect()}
    assert len(got) == 12 and got[2, "A"] == (0, 10, 1) and got[2, "B"] == (0, 0, 2)
    assert [got[3, c][2] for c in "ABC"] == [1, 1, 3] and got[4, "C"] == (0, -2, 3)


def test_voter_scores_rank_and_are_calibrated(spark):
    people = Tables(spark, data_dir("sf0.1")).voters
    scores, ranking = outreach.likely_voter_scores(people)
    held = scores.where("held_out").join(outreach.voter_features(people).selectExpr("SOS_VOTERID", "f_GENERAL + f_PRIMARY as n"), "SOS_VOTERID").toPandas()
    ranks = held["n"].rank()
    voted = held["voted"] == 1
    plain = (ranks[voted].sum() - voted.sum() * (voted.sum() + 1) / 2) / (voted.sum() * (~voted).sum())
    assert ranking >= plain - 0.02 and abs(held["score"].mean() - held["voted"].mean()) <= 0.05
    assert scores.count() == people.count() and 0.1 < len(held) / people.count() < 0.5
    alone, none = outreach.likely_voter_scores(voters(spark, [voter(), voter(SOS_VOTERID="OH2", DATE_OF_BIRTH=None)]))
    assert none is None and all(0 <= r.score <= 1 for r in alone.collect())


@pytest.mark.parametrize("merge", [history.merge_versions, refresh.merge_filings])
def test_a_merge_moves_each_line_once(spark, scratch, monkeypatch, merge):
    """Lines go to their bucket and are settled there, without another shuffle by contribution."""
    lines = filings(spark, [filing(contribution_id=i % 7, filed_at=dt.datetime(2018, 1, 1 + i % 20)) for i in range(40)])
    monkeypatch.setattr(buckets, "TASK_ROWS", 10)
    key, combine, settle = refresh.IN_BUCKETS[merge]
    plans = []

    def settled(rows, within):
        out = settle(rows, within)
        plans.append(out._jdf.queryExecution().executedPlan().toString())
        return out

    KeyedTable(TableStore(spark, scratch), "t", key).merge(lines, combine, "a", settled)
    assert plans[0].count("Exchange hashpartitioning") == 1
