"""Filings as they were known at any moment: versions with periods of validity, and the
training table that only knows what was filed before each election cycle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.cycles import CYCLES
from donorlens.functions.elections import dated_columns
from donorlens.functions.keys import donor_key
from donorlens.functions.money import MONEY, sum_money
from donorlens.operators.latest import current_lines, distinct_lines
from donorlens.plans import builds
from donorlens.plans.giving import POSITIVE_CYCLES_SQL, positive_donor_cycles
from donorlens.sources.schemas import VOTERS

HISTORY = "contribution_history"
MODEL_CYCLES = CYCLES[1:]


def filed_lines(stored: DataFrame | None, lines: DataFrame) -> DataFrame:
    """The lines behind the versions in ``stored``, and more ``lines``."""
    return lines if stored is None else stored.drop("version", "valid_to", "is_current").unionByName(lines)


def number_versions(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Each version once, with version (1, 2, ... by filed_at), valid_to (when the next was filed) and
    is_current.  Lines of one contribution are equal in the columns ``within``."""
    by_time = Window.partitionBy(*within, "contribution_id").orderBy("filed_at")
    return (distinct_lines(lines, within).withColumn("version", F.row_number().over(by_time))
            .withColumn("valid_to", F.lead("filed_at").over(by_time)).withColumn("is_current", F.col("valid_to").isNull()))


def merge_versions(stored: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Versions of the contributions in ``stored`` with more ``lines``, which may have been filed
    before, between or after those."""
    return number_versions(filed_lines(stored, lines))


def known_at(history: DataFrame, moment) -> DataFrame:
    """The versions that were current at ``moment``."""
    return history.where((F.col("filed_at") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


VERSIONS_SQL = """versions as (
  select *, row_number() over w as version, lead(filed_at) over w as valid_to from (select distinct * from contribution_filings)
  window w as (partition by contribution_id order by filed_at))"""
CONTRIBUTION_HISTORY_SQL = f"with {VERSIONS_SQL} select *, valid_to is null as is_current from versions"


def cycle_model_data(voters: DataFrame, filings: DataFrame) -> DataFrame:
    """Per voter key and cycle from 2002 on: gifts, votes and age as known on 1 January of the
    cycle's first year, and whether the key then gave in the cycle."""
    start = lambda cycle: F.make_timestamp(cycle - 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    every_cycle = F.explode(F.array(*map(F.lit, MODEL_CYCLES)))

    # A version counts in the cycles that start while it is the latest one filed.
    known = (merge_versions(None, filings.select("contribution_id", "filed_at", "contribution_amount", "contribution_date",
                                                 donor_key().alias("donor_id")))
             .where("donor_id is not null and contribution_amount > 0").withColumn("cycle", every_cycle)
             .where((F.col("filed_at") < start(F.col("cycle")))
                    & (F.col("valid_to").isNull() | (F.col("valid_to") >= start(F.col("cycle")))))
             .groupBy("donor_id", "cycle").agg(F.count(F.lit(1)).alias("gifts_before"),
                                               sum_money(F.col("contribution_amount")).alias("dollars_before"),
                                               F.max("contribution_date").alias("last_gift_date")))
    gave = positive_donor_cycles(current_lines(filings)).select("donor_id", "cycle", F.lit(1).alias("gave"))

    votes = {kind: [(c, int(day[:4])) for c, k, day in dated_columns(voters.columns) if k == kind] for kind in ("GENERAL", "PRIMARY")}
    earlier = lambda kind: sum((F.when((year < F.col("cycle") - 1) & F.col(c).isNotNull(), 1).otherwise(0)
                                for c, year in votes[kind]), F.lit(0)).cast("int")
    born = F.when(F.col("DATE_OF_BIRTH") >= F.lit(builds.AGE_REPAIR_CUTOFF), F.year("DATE_OF_BIRTH"))
    keys = builds.one_voter_per_key(builds.voterfiles(voters)).withColumn("cycle", every_cycle).select(
        "donor_id", "cycle", earlier("GENERAL").alias("generals_before"), earlier("PRIMARY").alias("primaries_before"),
        (F.col("cycle") - 1 - born).cast("int").alias("age_at_start"))
    return (keys.join(known, ["donor_id", "cycle"], "left").join(gave, ["donor_id", "cycle"], "left")
            .select("donor_id", "cycle", F.coalesce("gifts_before", F.lit(0)).cast("long").alias("gifts_before"),
                    F.coalesce("dollars_before", F.lit(0)).cast(MONEY).alias("dollars_before"), "last_gift_date",
                    "generals_before", "primaries_before", "age_at_start", F.coalesce("gave", F.lit(0)).alias("gave")))


def _votes_before_sql(kind: str) -> str:
    return " + ".join(f"(case when {day[:4]} < c.c - 1 and {name} is not null then 1 else 0 end)"
                      for name, k, day in dated_columns(VOTERS.fieldNames()) if k == kind)


# Reference SQL (DuckDB): the facts of each cycle looked up on their own.
CYCLE_MODEL_DATA_SQL = f"""
with {POSITIVE_CYCLES_SQL},
cycles as (select unnest({MODEL_CYCLES}) as c),
{builds._kept_voters_sql("1")},
lines as (select distinct contribution_id, filed_at, contribution_amount, contribution_date, {builds.KEY_SQL} as k from contribution_filings),
latest as (select c, contribution_id, arg_max(lines, filed_at) as l from lines, cycles
           where filed_at < make_timestamp(c - 1, 1, 1, 0, 0, 0) group by 1, 2),
known as (select c, l.k as k, count(*) as n, sum(l.contribution_amount) as d, max(l.contribution_date) as last from latest
          where l.k is not null and l.contribution_amount > 0 group by 1, 2)
select v.donor_id, c.c, coalesce(n, 0), coalesce(d, 0), last, {_votes_before_sql("GENERAL")}, {_votes_before_sql("PRIMARY")},
       case when DATE_OF_BIRTH >= date '1901-12-31' then c.c - 1 - year(DATE_OF_BIRTH) end, case when kc.donor_id is null then 0 else 1 end
from kept v cross join cycles c left join known on known.c = c.c and known.k = v.donor_id
left join kc on kc.donor_id = v.donor_id and kc.cycle = c.c
"""
