"""Voter-file history reports: long-form vote history and turnout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions.elections import dated_columns
from donorlens.plans.giving import ratio
from donorlens.sources.schemas import GENERAL_ELECTION_DATES, PRIMARY_ELECTION_DATES

VOTING_AGE_MONTHS = 18 * 12


def vote_history_long(voters: DataFrame) -> DataFrame:
    """One row per voter and election column with a value: type, date, ballot."""
    cols = dated_columns(voters.columns)
    entries = F.array(*[F.struct(F.lit(kind).alias("election_type"),
                                 F.lit(iso).cast("date").alias("election_date"),
                                 F.col(c).cast("string").alias("ballot"))
                        for c, kind, iso in cols])
    voted = F.filter(entries, lambda e: e["ballot"].isNotNull())
    return (voters.select("SOS_VOTERID", F.explode(voted).alias("_e"))
            .select("SOS_VOTERID", "_e.election_type", "_e.election_date", "_e.ballot"))


VOTE_HISTORY_LONG_SQL = " union all ".join(
    f"select SOS_VOTERID, '{k}' as election_type, date '{d.replace('_', '-')}' as election_date, "
    f"{k}_{d} as ballot from voter_registrations where {k}_{d} is not null"
    for k, dates in (("GENERAL", GENERAL_ELECTION_DATES), ("PRIMARY", PRIMARY_ELECTION_DATES))
    for d in dates)


def voter_turnout_by_election(voters: DataFrame) -> DataFrame:
    """Per election column and party: voters of voting age at the election, voters
    with a recorded ballot, and turnout.  Counted per party in one pass, then
    unpivoted, so voters are never multiplied by elections."""
    cols = dated_columns(voters.columns)
    dob = F.col("DATE_OF_BIRTH")
    aggs = []
    for c, kind, iso in cols:
        eligible = dob.isNotNull() & (F.add_months(dob, VOTING_AGE_MONTHS) <= F.lit(iso).cast("date"))
        aggs += [F.count(F.when(eligible, 1)).alias(f"e_{c}"), F.count(c).alias(f"v_{c}")]
    per = voters.groupBy("PARTY_AFFILIATION").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(kind).alias("election_type"), F.lit(iso).cast("date").alias("election_date"),
                 F.col(f"e_{c}").alias("eligible"), F.col(f"v_{c}").alias("voted"))
        for c, kind, iso in cols]))
    out = per.select("PARTY_AFFILIATION", stacked.alias("_e"))
    return out.select("_e.election_type", "_e.election_date", "PARTY_AFFILIATION",
                      "_e.eligible", "_e.voted",
                      ratio(F.col("_e.voted"), F.col("_e.eligible")).alias("turnout"))


VOTER_TURNOUT_BY_ELECTION_SQL = " union all ".join(
    f"select '{k}' as election_type, date '{d.replace('_', '-')}' as election_date, PARTY_AFFILIATION, "
    f"count(*) filter (where DATE_OF_BIRTH is not null and DATE_OF_BIRTH + interval 18 year <= date '{d.replace('_', '-')}') as eligible, "
    f"count({k}_{d}) as voted, "
    f"case when count(*) filter (where DATE_OF_BIRTH is not null and DATE_OF_BIRTH + interval 18 year <= date '{d.replace('_', '-')}') > 0 "
    f"then count({k}_{d})::double / count(*) filter (where DATE_OF_BIRTH is not null and DATE_OF_BIRTH + interval 18 year <= date '{d.replace('_', '-')}')::double end as turnout "
    f"from voter_registrations group by PARTY_AFFILIATION"
    for k, dates in (("GENERAL", GENERAL_ELECTION_DATES), ("PRIMARY", PRIMARY_ELECTION_DATES))
    for d in dates)
