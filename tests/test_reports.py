"""Reports over a few rows, against values worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from donorlens.plans import giving, linkage, quality
from tests.rows import filing, filings, voter, voters


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def zip_county(spark):
    return spark.createDataFrame([(43004, "OH", "FRANKLIN", 39049), (43004, "OH", "LICKING", 39089),
                                  (43005, "OH", "KNOX", 39083)],
                                 "zip bigint, state string, COUNTYNAME string, STCOUNTYFP bigint")


def committee_lines(spark):
    day = dict(contribution_date=dt.date(2018, 1, 1))
    return filings(spark, [
        filing(contribution_id=1, contribution_amount=100, filed_at=dt.datetime(2018, 6, 30, 12), **day),  # 180 days
        filing(contribution_id=2, contribution_amount=200, filed_at=dt.datetime(2018, 7, 1, 12), **day),  # 181 days
        filing(contribution_id=3, contribution_amount=-50),
        filing(contribution_id=4, contribution_amount=None),
        filing(contribution_id=5, contribution_amount="200.01", committee_name="COMMITTEE 2"),
    ])


def test_refunds_and_null_amounts(spark):
    got = {r.committee_name: r for r in giving.refunds_by_committee(committee_lines(spark)).collect()}
    one, two = got["COMMITTEE 1"], got["COMMITTEE 2"]
    assert (one.refund_lines, one.refund_dollars, one.gross_dollars) == (1, D(-50), D(300))
    assert abs(one.refund_share - 50 / 300) < 1e-4
    assert (two.refund_lines, two.refund_dollars, two.gross_dollars, two.refund_share) == (0, D(0), D("200.01"), 0)


def test_small_gifts_end_at_200_dollars(spark):
    got = rows(giving.small_dollar_share(committee_lines(spark)),
               "committee_name", "small_gifts", "small_dollars", "small_share")
    assert got == {("COMMITTEE 1", 2, D(300), 1.0), ("COMMITTEE 2", 0, D(0), 0.0)}


def test_late_means_more_than_180_days(spark):
    got = rows(quality.late_filings_report(committee_lines(spark)),
               "committee_name", "late_lines", "late_dollars", "max_lag_days", "total_lines")
    assert got == {("COMMITTEE 1", 1, D(200), 181, 4)}


def test_ties_at_the_rank_limit_all_stay(spark):
    given = {"ANN": 30, "BEA": 20, "CAL": 20, "DOT": 10}
    lines = filings(spark, [filing(contribution_id=i, donor_first_name=name, contribution_amount=dollars)
                            for i, (name, dollars) in enumerate(given.items())])
    top = giving.top_donors_per_cycle(lines, top=2).collect()
    assert sorted((r.donor_id[:3], r.dollars, r.rank) for r in top) == [
        ("ANN", D(30), 1), ("BEA", D(20), 2), ("CAL", D(20), 2)]


def test_a_zip_in_two_counties_counts_in_both(spark):
    lines = filings(spark, [filing(contribution_id=1), filing(contribution_id=2, donor_zip="43005"),
                            filing(contribution_id=3, donor_zip="99999"), filing(contribution_id=4, donor_zip=None)])
    got = rows(giving.giving_by_county_cycle(lines, zip_county(spark)), "COUNTYNAME", "cycle", "dollars", "gifts")
    assert got == {("FRANKLIN", 2018, D(10), 1), ("LICKING", 2018, D(10), 1), ("KNOX", 2018, D(10), 1),
                   (None, 2018, D(20), 2)}
    unclear = quality.zip_county_ambiguity(zip_county(spark), lines).collect()
    assert [(r.zip, r.counties, r.county_codes, r.lines, r.dollars) for r in unclear] == [
        (43004, 2, [39049, 39089], 1, D(10))]


def test_trailing_receipts_cover_365_days(spark):
    days = [dt.date(2018, 1, 31), dt.date(2018, 2, 1), dt.date(2019, 1, 5)]  # 366, 365 and 27 days up to 31 January
    lines = filings(spark, [filing(contribution_id=i, contribution_amount=2**i, contribution_date=day)
                            for i, day in enumerate(days)])
    got = {r.month: r for r in giving.committee_rolling_receipts(lines).collect()}
    assert len(got) == 13
    assert got[dt.date(2019, 1, 1)].trailing_dollars == D(6)
    assert got[dt.date(2018, 12, 1)].trailing_dollars == D(3)
    assert got[dt.date(2018, 3, 1)].month_lines == 0


def test_household_adds_up_its_keys(spark):
    people = voters(spark, [voter(), voter(SOS_VOTERID="OH0000000002", FIRST_NAME="BRUNO"),
                            voter(SOS_VOTERID="OH0000000003", FIRST_NAME="ALICIA")])  # same key as ALICE
    lines = filings(spark, [filing(contribution_id=1), filing(contribution_id=2, contribution_amount=-3),
                            filing(contribution_id=3, donor_first_name="BRUNO", contribution_amount=5)])
    got = rows(linkage.household_giving(lines, people), "voters", "voter_keys", "dollars")
    assert got == {(3, 2, D(12))}
    shared = linkage.shared_voter_keys(people).collect()
    assert [(r.voter_count, r.voter_ids) for r in shared] == [(2, ["OH0000000001", "OH0000000003"])]


def test_changed_amount_of_refiled_lines(spark):
    later = dict(filed_at=dt.datetime(2018, 9, 1))
    lines = filings(spark, [filing(contribution_id=1), filing(contribution_id=1), filing(contribution_id=2),
                            filing(contribution_id=2, contribution_amount=11, **later), filing(contribution_id=3)])
    got = rows(quality.duplicate_filings_report(lines), "contribution_id", "lines", "filings", "versions",
               "amount_changed")
    assert got == {(1, 2, 1, 1, False), (2, 2, 2, 2, True)}
