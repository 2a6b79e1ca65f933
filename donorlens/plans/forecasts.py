"""Fundraising over time: the pace of each race, what recent months will come to, and what each ZIP code may give next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.cycles import CYCLES, line_cycle
from donorlens.functions.dates import utc_date
from donorlens.functions.money import cents, from_cents
from donorlens.operators.latest import distinct_lines
from donorlens.plans.giving import CURRENT_ONLY, current_contributions_sql, cycle_dimension
from donorlens.session import materialize

#: Weights of the last cycle against the mean of all cycles so far, tried in every forecast.
LAST_WEIGHTS = (1.0, 0.75, 0.5, 0.25, 0.0)

RECENT_MONTHS = 12  # months that are still watched
LONGEST_DELAY = 60  # months after which a month counts as complete


def race_fundraising_pace(current_contributions: DataFrame) -> DataFrame:
    """Every candidate's receipts by month, running total and standing in each election, from the
    election's first month with gifts to its last, without gaps."""
    lines = current_contributions.where("candidate_id is not null and election_id is not null and contribution_date is not null")
    months = materialize(lines.groupBy("election_id", "candidate_id", F.trunc("contribution_date", "month").alias("month"))
                         .agg(F.coalesce(F.sum(cents(F.col("contribution_amount"))), F.lit(0)).alias("cents")), "months")
    calendar = (months.groupBy("election_id").agg(F.min("month").alias("first"), F.max("month").alias("last"))
                .select("election_id", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")))
    every = months.select("election_id", "candidate_id").distinct().join(calendar, "election_id")
    so_far = Window.partitionBy("election_id", "candidate_id").orderBy("month")
    total = every.join(months, ["election_id", "candidate_id", "month"], "left").withColumn(
        "cents", F.coalesce("cents", F.lit(0))).withColumn("total", F.sum("cents").over(so_far))
    return total.select("election_id", "candidate_id", "month", from_cents(F.col("cents")).alias("month_dollars"),
                        from_cents(F.col("total")).alias("total_dollars"),
                        F.rank().over(Window.partitionBy("election_id", "month").orderBy(F.desc("total"))).alias("standing"))


RACE_FUNDRAISING_PACE_SQL = f"""
with {CURRENT_ONLY},
c as ({current_contributions_sql()}),
m as (select election_id, candidate_id, date_trunc('month', contribution_date)::date as month, coalesce(sum(contribution_amount), 0) as d
      from c where candidate_id is not null and election_id is not null and contribution_date is not null group by all),
cal as (select election_id, unnest(generate_series(min(month), max(month), interval 1 month))::date as month from m group by 1),
e as (select distinct m.election_id, candidate_id, cal.month from m join cal on m.election_id = cal.election_id),
t as (select e.*, coalesce(d, 0) as d, sum(coalesce(d, 0)) over (partition by e.election_id, e.candidate_id order by e.month) as total
      from e left join m on e.election_id = m.election_id and e.candidate_id = m.candidate_id and e.month = m.month)
select *, rank() over (partition by election_id, month order by total desc) from t
"""


def zip_cycles(current: DataFrame) -> DataFrame:
    """(zip, cycle, cents) for every ZIP code with lines and every cycle, 0 where it has none."""
    given = (current.select(F.substring("donor_zip", 1, 5).alias("zip"), line_cycle().alias("cycle"),
                            cents(F.col("contribution_amount")).alias("cents"))
             .where("zip is not null and cycle is not null").groupBy("zip", "cycle").agg(F.sum("cents").alias("cents")))
    given = materialize(given, "zips")
    every = given.select("zip").distinct().withColumn("cycle", F.explode(F.array(*(F.lit(c) for c in CYCLES))))
    return every.join(given, ["zip", "cycle"], "left").withColumn("cents", F.coalesce("cents", F.lit(0)))


def donor_giving_forecast(current: DataFrame) -> DataFrame:
    """Dollars of each ZIP code and cycle, of the next cycle, and a forecast of those.

    A ZIP code's last cycle swings, and its long mean lags behind, so a forecast weighs the two;
    it may also follow how all ZIP codes together changed since the cycle before.  In each cycle,
    the rule that would have been nearest over all ZIP codes and earlier cycles is used.  Nothing
    in a forecast comes from later cycles.
    """
    past = Window.partitionBy("zip").orderBy("cycle")
    rows = materialize(zip_cycles(current).withColumn("mean", F.avg("cents").over(past))
                       .withColumn("next", F.lead("cents").over(past)), "history")
    by_cycle = Window.partitionBy(F.lit(1)).orderBy("cycle")  # eleven rows
    before = F.lag("all").over(by_cycle)
    trend = (rows.groupBy("cycle").agg(F.sum("cents").alias("all"))
             .select("cycle", F.when((before > 0) & (F.col("all") > 0), F.col("all") / before).otherwise(1.0).alias("trend")))
    blend = [w * F.col("cents") + (1 - w) * F.col("mean") for w in LAST_WEIGHTS]
    tried = materialize(rows.join(F.broadcast(trend), "cycle").withColumn(
        "tried", F.array(*blend, *(b * F.greatest(F.lit(0.5), F.least(F.lit(2.0), "trend")) for b in blend))), "tried")
    errors = (tried.where("next is not null").select("cycle", F.posexplode(F.transform("tried", lambda t: F.abs(t - F.col("next")))))
              .groupBy("cycle", "pos").agg(F.sum("col").alias("error")))
    known = Window.partitionBy("pos").orderBy("cycle").rowsBetween(Window.unboundedPreceding, -1)
    best = (errors.unionByName(cycle_dimension(current, CYCLES[-1:]).withColumn("pos", F.explode(F.sequence(
                F.lit(0), F.lit(2 * len(LAST_WEIGHTS) - 1)))).withColumn("error", F.lit(0.0)))
            .withColumn("so_far", F.coalesce(F.sum("error").over(known), F.lit(0.0)))
            .groupBy("cycle").agg(F.min(F.struct("so_far", "pos"))["pos"].alias("rule")))
    dollars = lambda c: from_cents(F.col(c))
    return (tried.join(F.broadcast(best), "cycle")  # a row for each cycle
            .select("zip", "cycle", dollars("cents").alias("dollars"), dollars("next").alias("next_dollars"),
                    (F.element_at("tried", F.col("rule") + 1) / 100).cast("double").alias("forecast")))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Per cycle, the summed error of the forecasts and of expecting the same dollars again."""
    miss = lambda c: F.sum(F.abs(F.col(c).cast("double") - F.col("next_dollars").cast("double")))
    return (forecast.where("next_dollars is not null").groupBy("cycle")
            .agg(miss("forecast").alias("forecast_error"), miss("dollars").alias("same_again_error")))


def filing_ledger(filings: DataFrame) -> DataFrame:
    """(month, filed, cents): what the filings of month ``filed`` changed in the receipts of ``month``.

    Months are counted from year 0.  A line's first version adds its amount to its month; each later
    version takes away the one before and adds its own.  The sums are small however many lines there are."""
    number = lambda day: F.year(day) * 12 + F.month(day) - 1
    versions = distinct_lines(filings).select(
        "contribution_id", "filed_at", number(utc_date("filed_at")).alias("filed"),
        F.struct(number("contribution_date").alias("month"), cents(F.col("contribution_amount")).alias("cents")).alias("now"))
    before = F.lag("now").over(Window.partitionBy("contribution_id").orderBy("filed_at"))
    taken = F.struct(F.col("before.month").alias("month"), (-F.col("before.cents")).alias("cents"))
    return (versions.withColumn("before", before).select("filed", F.inline(F.array("now", taken)))
            .groupBy("month", "filed").agg(F.coalesce(F.sum("cents"), F.lit(0)).alias("cents")))


def reported_shares(ledger: DataFrame, months: DataFrame) -> DataFrame:
    """(as_of, age, share): which share of a month's receipts is filed ``age`` months later, as far as
    the filings up to ``as_of`` tell.

    For each delay it takes the mean over all months that are old enough.  Months before the first
    filing are left out, for their early filings are unknown."""
    first = months.agg(F.min("as_of").alias("first"))  # one row
    delay = F.greatest(F.lit(0), F.col("filed") - F.col("month")).alias("age")
    changes = (ledger.join(F.broadcast(first), F.col("month") >= F.col("first"))
               .groupBy(delay, F.greatest("filed", "month").alias("as_of")).agg(F.sum("cents").alias("cents")))
    grid = months.join(F.broadcast(first)).withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(LONGEST_DELAY))))
    so_far = Window.partitionBy("age").orderBy("as_of")
    means = (grid.where("as_of - age >= first").join(changes, ["as_of", "age"], "left")
             .withColumn("mean", F.sum(F.coalesce("cents", F.lit(0))).over(so_far) / (F.col("as_of") - F.col("age") - F.col("first") + 1)))
    ages = Window.partitionBy("as_of").orderBy("age")
    whole = F.sum("mean").over(Window.partitionBy("as_of"))
    share = F.when(whole > 0, F.sum("mean").over(ages) / whole).otherwise(1.0)
    return means.select("as_of", "age", F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)).alias("share"))


def receipts_nowcast(filings: DataFrame) -> DataFrame:
    """At the end of every month, the receipts filed for it and the eleven months before, and an
    estimate of what they will be once everything is filed.

    What is still to come is the missing share of a full month.  A full month is first taken to be
    like the watched months together, and then corrected by what the month itself has so far, the
    more so the more complete it is.  An estimate uses no filing after its date."""
    ledger = materialize(filing_ledger(filings), "ledger")
    months = materialize(ledger.agg(F.min("filed").alias("a"), F.max("filed").alias("b")).where("a is not null")
                         .select(F.explode(F.sequence("a", "b")).alias("as_of")), "months")
    watched = (months.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(RECENT_MONTHS - 1))))
               .withColumn("month", F.col("as_of") - F.col("age")))
    rows = (watched.join(ledger, "month", "left").groupBy("as_of", "age", "month")
            .agg(F.coalesce(F.sum(F.when(F.col("filed") <= F.col("as_of"), F.col("cents"))), F.lit(0)).alias("reported"),
                 F.coalesce(F.sum("cents"), F.lit(0)).alias("reported_now"))
            .join(reported_shares(ledger, months), ["as_of", "age"], "left"))
    together = Window.partitionBy("as_of")
    known = F.when(F.col("share").isNotNull(), F.col("reported"))
    level = F.coalesce(F.sum(known).over(together) / F.nullif(F.sum("share").over(together), F.lit(0.0)), F.lit(0.0))
    missing = 1 - F.coalesce("share", F.lit(1.0))
    estimate = F.col("reported") + missing * (F.col("reported") + missing * level)
    day = lambda month: F.make_date((F.col(month) / 12).cast("int"), F.col(month) % 12 + 1, F.lit(1))
    return rows.select(F.last_day(day("as_of")).alias("as_of"), day("month").alias("month"), from_cents(F.col("reported")).alias("reported"),
                       from_cents(F.col("reported_now")).alias("reported_now"), (estimate / 100).cast("double").alias("estimate"))


def nowcast_errors(nowcast: DataFrame, complete_after: int = 24) -> DataFrame:
    """By the age of a month in months, the summed error of the estimates and of what was filed so far,
    over dates that lie ``complete_after`` months or more before the last."""
    miss = lambda c: F.sum(F.abs(F.col(c).cast("double") - F.col("reported_now").cast("double")))
    last = nowcast.agg(F.add_months(F.max("as_of"), -complete_after).alias("last"))  # one row
    return (nowcast.join(F.broadcast(last), F.col("as_of") <= F.col("last"))
            .groupBy(F.floor(F.months_between("as_of", "month")).cast("int").alias("age"))
            .agg(miss("estimate").alias("estimate_error"), miss("reported").alias("reported_error")))


RECEIPTS_SO_FAR_SQL = """
with f as (select distinct contribution_id, filed_at at time zone 'UTC' as filed_at, contribution_date, contribution_amount from contribution_filings),
a as (select unnest(generate_series(date_trunc('month', min(filed_at)), date_trunc('month', max(filed_at)), interval 1 month)) as a from f),
k as (select a, f.* from a join f on filed_at < a + interval 1 month
      qualify row_number() over (partition by a, contribution_id order by filed_at desc) = 1),
n as (select * from f qualify row_number() over (partition by contribution_id order by filed_at desc) = 1),
r as (select a, date_trunc('month', contribution_date) as m, sum(contribution_amount) as s from k group by all),
w as (select date_trunc('month', contribution_date) as m, sum(contribution_amount) as s from n group by all),
g as (select a, (a - to_months(i::int))::date as m from a, range(12) t(i))
select last_day(g.a), g.m, coalesce(r.s, 0), coalesce(w.s, 0)
from g left join r on r.a = g.a and r.m = g.m left join w on w.m = g.m
"""
