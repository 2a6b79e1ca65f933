"""Giving reports over donors, committees, candidacies and election cycles.

Most reports read the *current lines*: per contribution_id the line with
the greatest filed_at, so repeats collapse and amendments replace their
earlier versions.  Donor keys are the standard match key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.cycles import CYCLES, line_cycle
from donorlens.functions.keys import donor_key
from donorlens.functions.money import cents, from_cents, sum_money, total_money
from donorlens.operators.ranking import positions_in_groups
from donorlens.operators.giving import MONEY, category_breakdown, keyed_lines
from donorlens.plans import builds
from donorlens.session import materialize

SMALL_GIFT_LIMIT = 200


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def amount() -> Column:
    return F.col("contribution_amount")


def money_sum(col: Column) -> Column:
    """Sum of money as decimal(28,2), 0 when there is nothing to add."""
    return total_money(col)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def with_key_and_cycle(lines: DataFrame) -> DataFrame:
    return lines.withColumn("donor_id", donor_key()).withColumn("cycle", line_cycle())


def cycle_dimension(spark_df: DataFrame, cycles=CYCLES) -> DataFrame:
    """A one-column frame of the given cycles, built beside ``spark_df``'s session."""
    return spark_df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c).cast("int") for c in cycles])).alias("cycle"))


# ------------------------------------------------------- per-donor tables
def donor_category_breakdown(filings: DataFrame) -> DataFrame:
    """Lifetime and bucketed giving per donor key (all lines, NULL key included)."""
    return category_breakdown(filings)


def donor_latest_attributes(filings: DataFrame) -> DataFrame:
    """Name, occupation and address from each key's latest line."""
    return builds.latest_attributes(keyed_lines(filings))


DONOR_CATEGORY_BREAKDOWN_SQL = builds.DONOR_CATEGORY_BREAKDOWN_SQL

DONOR_LATEST_ATTRIBUTES_SQL = f"""
select * exclude (rn) from (
  select {builds.KEY_SQL} as donor_id, donor_first_name, donor_last_name, donor_occupation,
         donor_city, donor_state, donor_zip, donor_zip4, donor_original_address, address_number,
         street_name_pre_directional, street_name, street_name_post_type as street_name_type,
         street_name_post_directional, occupancy_type, occupancy_identifer, usps_box_id,
         row_number() over (partition by {builds.KEY_SQL}
                            order by report_year desc nulls last, contribution_id desc,
                                     filed_at desc) as rn
  from contribution_filings where {builds.KEY_SQL} is not null) where rn = 1
"""


def donor_cycle_pivot(filings: DataFrame) -> DataFrame:
    """Dollars and gift counts of the eleven cycles as 22 columns per non-NULL key."""
    lines = keyed_lines(filings).where(F.col("donor_id").isNotNull())
    per_id = lines.groupBy("donor_id", "_cycle", "_year", "contribution_id").agg(
        F.sum("_cents").alias("_d"))
    aggs = []
    for c in CYCLES:
        hit = F.col("_cycle") == c
        aggs.append(from_cents(F.sum(F.when(hit, F.col("_d")))).alias(f"dollars_donated_{c}_cycle"))
        aggs.append(F.sum(F.when(hit, F.lit(1))).cast("bigint").alias(f"donations_made_{c}_cycle"))
    return per_id.groupBy("donor_id").agg(*aggs)


DONOR_CYCLE_PIVOT_SQL = f"""
with k as (select {builds.KEY_SQL} as donor_id, contribution_id, contribution_amount,
                  try_cast(substring(report_year, 1, 4) as integer) as yr
           from contribution_filings where {builds.KEY_SQL} is not null),
y as (select donor_id, yr, sum(contribution_amount) as d, count(distinct contribution_id) as n
      from k group by 1, 2),
c as (select donor_id, case when yr = 2000 then 2000 when yr between 2001 and 2020 then yr + yr % 2 end as cycle,
             sum(d) as d, sum(n) as n from y group by 1, 2)
select donor_id,
       {", ".join(f"max(d) filter (where cycle = {c}) as dollars_donated_{c}_cycle, max(n) filter (where cycle = {c}) as donations_made_{c}_cycle" for c in CYCLES)}
from c group by 1
"""


CURRENT_SQL = """
current as (select * exclude (rn) from (
  select *, row_number() over (partition by contribution_id order by filed_at desc) as rn
  from contribution_filings) where rn = 1),
cur as (select *, """ + builds.KEY_SQL + """ as donor_id,
               case when try_cast(substring(report_year, 1, 4) as integer) = 2000 then 2000
                    when try_cast(substring(report_year, 1, 4) as integer) between 2001 and 2020
                    then try_cast(substring(report_year, 1, 4) as integer)
                         + try_cast(substring(report_year, 1, 4) as integer) % 2 end as cycle
        from current)"""


def donor_cycle_history_long(current: DataFrame) -> DataFrame:
    """Per non-NULL key and cycle: dollars, gifts and positive gifts."""
    lines = with_key_and_cycle(current).where(
        F.col("donor_id").isNotNull() & F.col("cycle").isNotNull())
    return lines.groupBy("donor_id", "cycle").agg(
        sum_money(amount()).alias("dollars"), F.count(F.lit(1)).alias("gifts"),
        F.count(F.when(amount() > 0, 1)).alias("positive_gifts"))


DONOR_CYCLE_HISTORY_LONG_SQL = f"""
with {CURRENT_SQL}
select donor_id, cycle, sum(contribution_amount) as dollars, count(*) as gifts,
       count(*) filter (where contribution_amount > 0) as positive_gifts
from cur where donor_id is not null and cycle is not null group by 1, 2
"""


# ------------------------------------------------------------ cycle views
def giving_by_cycle_party(current: DataFrame) -> DataFrame:
    lines = with_key_and_cycle(current).where(F.col("cycle").isNotNull())
    return lines.groupBy("cycle", "candidate_party").agg(
        money_sum(amount()).alias("dollars"), F.count(F.lit(1)).alias("gifts"),
        F.countDistinct("donor_id").alias("donors"))


GIVING_BY_CYCLE_PARTY_SQL = f"""
with {CURRENT_SQL}
select cycle, candidate_party, coalesce(sum(contribution_amount), 0) as dollars,
       count(*) as gifts, count(distinct donor_id) as donors
from cur where cycle is not null group by 1, 2
"""


def giving_by_county_cycle(current: DataFrame, zip_county: DataFrame) -> DataFrame:
    """Giving per donor county and cycle; a ZIP in two counties counts in both,
    lines with no county form a NULL group."""
    lines = with_key_and_cycle(current).where(F.col("cycle").isNotNull())
    counties = (zip_county.select(
        F.col("zip").cast("string").alias("_zip"), "STCOUNTYFP", "COUNTYNAME"))
    joined = lines.join(counties, lines.donor_zip == counties._zip, "left")
    return joined.groupBy("STCOUNTYFP", "COUNTYNAME", "cycle").agg(
        money_sum(amount()).alias("dollars"), F.count(F.lit(1)).alias("gifts"),
        F.countDistinct("donor_id").alias("donors"))


GIVING_BY_COUNTY_CYCLE_SQL = f"""
with {CURRENT_SQL}
select z.STCOUNTYFP, z.COUNTYNAME, cycle, coalesce(sum(contribution_amount), 0) as dollars,
       count(*) as gifts, count(distinct donor_id) as donors
from cur left join zip_county z on cur.donor_zip = cast(z.zip as varchar)
where cycle is not null group by 1, 2, 3
"""


def top_donors_per_cycle(current: DataFrame, top: int = 100) -> DataFrame:
    """Per cycle, donor keys ranked by dollars (rank = 1 + keys with more); ranks
    up to ``top`` kept, so boundary ties may add rows."""
    lines = with_key_and_cycle(current).where(
        F.col("donor_id").isNotNull() & F.col("cycle").isNotNull())
    sums = (lines.groupBy("cycle", "donor_id").agg(sum_money(amount()).alias("dollars"))
            .where(F.col("dollars").isNotNull()))
    w = Window.partitionBy("cycle").orderBy(F.col("dollars").desc())
    return (sums.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)
            .select("cycle", "donor_id", "dollars", F.col("rank").cast("int")))


TOP_DONORS_PER_CYCLE_SQL = f"""
with {CURRENT_SQL},
s as (select cycle, donor_id, sum(contribution_amount) as dollars from cur
      where donor_id is not null and cycle is not null group by 1, 2 having sum(contribution_amount) is not null)
select * from (select cycle, donor_id, dollars,
                      cast(rank() over (partition by cycle order by dollars desc) as integer) as rank
               from s) where rank <= 100
"""


def top_committees(current: DataFrame, top: int = 50) -> DataFrame:
    lines = current.withColumn("donor_id", donor_key())
    sums = (lines.groupBy("committee_name")
            .agg(sum_money(amount()).alias("dollars"), F.count(F.lit(1)).alias("gifts"),
                 F.countDistinct("donor_id").alias("donors"))
            .where(F.col("dollars").isNotNull()))
    w = Window.orderBy(F.col("dollars").desc())
    return (sums.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)
            .select("committee_name", "dollars", "gifts", "donors", F.col("rank").cast("int")))


TOP_COMMITTEES_SQL = f"""
with {CURRENT_SQL},
s as (select committee_name, sum(contribution_amount) as dollars, count(*) as gifts,
             count(distinct donor_id) as donors
      from cur group by 1 having sum(contribution_amount) is not null)
select * from (select *, cast(rank() over (order by dollars desc) as integer) as rank from s)
where rank <= 50
"""


# -------------------------------------------------- candidacies, elections
def candidate_receipts(current_contributions: DataFrame) -> DataFrame:
    """Receipts per candidacy and election from the contribution fact rows."""
    rows = current_contributions.where(
        F.col("candidate_id").isNotNull() & F.col("election_id").isNotNull())
    return rows.groupBy("candidate_id", "election_id").agg(
        sum_money(amount()).alias("dollars"), F.count(F.lit(1)).alias("gifts"),
        F.countDistinct("donor_id").alias("donors"),
        ratio(F.sum(cents(amount())), F.count(amount()) * 100).alias("avg_gift"))


def current_contributions_sql() -> str:
    return builds.CONTRIBUTIONS_SQL.replace(
        "from contribution_filings f", "from current f").replace(
        "from contribution_filings)", "from current)")


CURRENT_ONLY = """current as (select * exclude (rn) from (
  select *, row_number() over (partition by contribution_id order by filed_at desc) as rn
  from contribution_filings) where rn = 1)"""

CURRENT_FILINGS_SQL = f"""
with {CURRENT_ONLY}
select * from current
"""

CANDIDATE_RECEIPTS_SQL = f"""
with {CURRENT_ONLY},
c as ({current_contributions_sql()})
select candidate_id, election_id, sum(contribution_amount) as dollars, count(*) as gifts,
       count(distinct donor_id) as donors, avg(contribution_amount)::double as avg_gift
from c where candidate_id is not null and election_id is not null group by 1, 2
"""


def election_fundraising_summary(current_contributions: DataFrame, calendar: DataFrame) -> DataFrame:
    per = (current_contributions.where(F.col("election_id").isNotNull())
           .groupBy("election_id")
           .agg(F.countDistinct("candidate_id").alias("candidates"),
                sum_money(amount()).alias("dollars"), F.count(F.lit(1)).alias("gifts"),
                F.countDistinct("donor_id").alias("donors")))
    out = calendar.select("election_id", "seat", "year").join(per, "election_id", "left")
    return out.select("election_id", "seat", "year",
                      F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
                      F.coalesce("dollars", zero()).cast(MONEY).alias("dollars"),
                      F.coalesce("gifts", F.lit(0)).cast("bigint").alias("gifts"),
                      F.coalesce("donors", F.lit(0)).cast("bigint").alias("donors"))


ELECTION_FUNDRAISING_SUMMARY_SQL = f"""
with {CURRENT_ONLY},
c as ({current_contributions_sql()}),
p as (select election_id, count(distinct candidate_id) as candidates,
             sum(contribution_amount) as dollars, count(*) as gifts,
             count(distinct donor_id) as donors
      from c where election_id is not null group by 1)
select e.election_id, e.seat, e.year, coalesce(candidates, 0) as candidates,
       coalesce(dollars, 0) as dollars, coalesce(gifts, 0) as gifts, coalesce(donors, 0) as donors
from election_calendar e left join p on e.election_id = p.election_id
"""


# ---------------------------------------------------------------- committees
def refunds_by_committee(current: DataFrame) -> DataFrame:
    refunds = F.when(amount() < 0, amount())
    gross = F.when(amount() > 0, amount())
    out = current.groupBy("committee_name").agg(
        F.count(refunds).alias("refund_lines"), money_sum(refunds).alias("refund_dollars"),
        money_sum(gross).alias("gross_dollars"))
    return out.withColumn("refund_share", ratio(-F.col("refund_dollars"), F.col("gross_dollars")))


REFUNDS_BY_COMMITTEE_SQL = f"""
with {CURRENT_ONLY}
select committee_name, count(*) filter (where contribution_amount < 0) as refund_lines,
       coalesce(sum(contribution_amount) filter (where contribution_amount < 0), 0) as refund_dollars,
       coalesce(sum(contribution_amount) filter (where contribution_amount > 0), 0) as gross_dollars,
       case when coalesce(sum(contribution_amount) filter (where contribution_amount > 0), 0) <> 0
            then -coalesce(sum(contribution_amount) filter (where contribution_amount < 0), 0)::double
                 / sum(contribution_amount) filter (where contribution_amount > 0)::double end as refund_share
from current group by 1
"""


def small_dollar_share(current: DataFrame, limit: int = SMALL_GIFT_LIMIT) -> DataFrame:
    small = F.when((amount() > 0) & (amount() <= limit), amount())
    positive = F.when(amount() > 0, amount())
    out = (current.groupBy("committee_name")
           .agg(F.count(small).alias("small_gifts"), money_sum(small).alias("small_dollars"),
                sum_money(positive).alias("positive_dollars"))
           .where(F.col("positive_dollars").isNotNull()))
    return out.withColumn("small_share", ratio(F.col("small_dollars"), F.col("positive_dollars")))


SMALL_DOLLAR_SHARE_SQL = f"""
with {CURRENT_ONLY}
select committee_name,
       count(*) filter (where contribution_amount > 0 and contribution_amount <= 200) as small_gifts,
       coalesce(sum(contribution_amount) filter (where contribution_amount > 0 and contribution_amount <= 200), 0) as small_dollars,
       sum(contribution_amount) filter (where contribution_amount > 0) as positive_dollars,
       coalesce(sum(contribution_amount) filter (where contribution_amount > 0 and contribution_amount <= 200), 0)::double
         / sum(contribution_amount) filter (where contribution_amount > 0)::double as small_share
from current group by 1 having count(*) filter (where contribution_amount > 0) > 0
"""


def cross_party_donors(current: DataFrame) -> DataFrame:
    lines = current.withColumn("donor_id", donor_key()).where(F.col("donor_id").isNotNull())
    rep = F.when((amount() > 0) & (F.col("candidate_party") == "REPUBLICAN"), amount())
    dem = F.when((amount() > 0) & (F.col("candidate_party") == "DEMOCRAT"), amount())
    out = (lines.groupBy("donor_id")
           .agg(sum_money(rep).alias("republican_dollars"),
                sum_money(dem).alias("democrat_dollars"))
           .where((F.col("republican_dollars") > 0) & (F.col("democrat_dollars") > 0)))
    return out.withColumn("republican_share", ratio(
        F.col("republican_dollars"), F.col("republican_dollars") + F.col("democrat_dollars")))


CROSS_PARTY_DONORS_SQL = f"""
with {CURRENT_SQL},
s as (select donor_id,
             sum(contribution_amount) filter (where contribution_amount > 0 and candidate_party = 'REPUBLICAN') as r,
             sum(contribution_amount) filter (where contribution_amount > 0 and candidate_party = 'DEMOCRAT') as d
      from cur where donor_id is not null group by 1)
select donor_id, r as republican_dollars, d as democrat_dollars, r::double / (r + d)::double as republican_share
from s where r > 0 and d > 0
"""


# ------------------------------------------------------ donor dynamics
def positive_donor_cycles(current: DataFrame) -> DataFrame:
    """(donor_id, cycle, dollars) for keys with positive gifts in a cycle."""
    lines = with_key_and_cycle(current).where(
        F.col("donor_id").isNotNull() & F.col("cycle").isNotNull() & (amount() > 0))
    return lines.groupBy("donor_id", "cycle").agg(sum_money(amount()).alias("dollars"))


def new_donors_per_cycle(current: DataFrame) -> DataFrame:
    kc = positive_donor_cycles(current)
    first = F.min("cycle").over(Window.partitionBy("donor_id"))
    marked = kc.withColumn("_first", first)
    is_new = F.col("cycle") == F.col("_first")
    per = marked.groupBy("cycle").agg(
        F.count(F.when(is_new, 1)).alias("new_donors"),
        money_sum(F.when(is_new, F.col("dollars"))).alias("new_donor_dollars"),
        F.count(F.lit(1)).alias("all_donors"))
    out = cycle_dimension(current).join(per, "cycle", "left")
    return out.select("cycle", F.coalesce("new_donors", F.lit(0)).cast("bigint").alias("new_donors"),
                      F.coalesce("new_donor_dollars", zero()).cast(MONEY).alias("new_donor_dollars"),
                      F.coalesce("all_donors", F.lit(0)).cast("bigint").alias("all_donors"))


POSITIVE_CYCLES_SQL = f"""{CURRENT_SQL},
kc as (select donor_id, cycle, sum(contribution_amount) as dollars from cur
       where donor_id is not null and cycle is not null and contribution_amount > 0 group by 1, 2)"""

CYCLE_LIST_SQL = "select unnest([" + ", ".join(str(c) for c in CYCLES) + "]) as cycle"

NEW_DONORS_PER_CYCLE_SQL = f"""
with {POSITIVE_CYCLES_SQL},
f as (select donor_id, min(cycle) as fc from kc group by 1),
p as (select kc.cycle, count(*) filter (where kc.cycle = f.fc) as new_donors,
             coalesce(sum(dollars) filter (where kc.cycle = f.fc), 0) as new_donor_dollars,
             count(*) as all_donors
      from kc join f on kc.donor_id = f.donor_id group by 1)
select c.cycle, coalesce(new_donors, 0) as new_donors, coalesce(new_donor_dollars, 0) as new_donor_dollars,
       coalesce(all_donors, 0) as all_donors
from ({CYCLE_LIST_SQL}) c left join p on c.cycle = p.cycle
"""


def donor_retention_by_cycle(current: DataFrame) -> DataFrame:
    kc = positive_donor_cycles(current)
    per_key = kc.groupBy("donor_id").agg(F.collect_set("cycle").alias("_cycles"))
    rows = (per_key.select("_cycles", F.explode("_cycles").alias("cycle"))
            .withColumn("_kept", F.array_contains(F.col("_cycles"), F.col("cycle") + 2)))
    per = rows.groupBy("cycle").agg(F.count(F.lit(1)).alias("donors"),
                                    F.count(F.when(F.col("_kept"), 1)).alias("retained"))
    out = cycle_dimension(current, CYCLES[:-1]).join(per, "cycle", "left")
    donors_col = F.coalesce("donors", F.lit(0)).cast("bigint")
    retained = F.coalesce("retained", F.lit(0)).cast("bigint")
    return out.select("cycle", donors_col.alias("donors"), retained.alias("retained"),
                      ratio(retained, donors_col).alias("retention_rate"))


DONOR_RETENTION_BY_CYCLE_SQL = f"""
with {POSITIVE_CYCLES_SQL},
p as (select a.cycle, count(*) as donors, count(b.donor_id) as retained
      from kc a left join kc b on a.donor_id = b.donor_id and b.cycle = a.cycle + 2 group by 1)
select c.cycle, coalesce(donors, 0) as donors, coalesce(retained, 0) as retained,
       case when coalesce(donors, 0) > 0 then retained::double / donors::double end as retention_rate
from ({CYCLE_LIST_SQL}) c left join p on c.cycle = p.cycle where c.cycle <= 2018
"""


def donor_concentration(current: DataFrame, top_fraction_den: int = 100) -> DataFrame:
    """Per cycle, the share of positive dollars given by the top 1% of donor keys
    (rounded up).  Positions inside each cycle come from a distributed sort, so
    no task holds a whole cycle's donors."""
    kc = positive_donor_cycles(current)
    ranked = positions_in_groups(kc, "cycle", [F.col("dollars").desc(), F.col("donor_id")], "_pos")
    sizes = ranked.groupBy("cycle").agg(F.count(F.lit(1)).alias("donors"), F.sum("dollars").alias("_all"))
    top_n = F.ceil(F.col("donors") / F.lit(top_fraction_den))
    # sizes has one row per cycle (eleven at most).
    top = (ranked.join(F.broadcast(sizes.select("cycle", "donors")), "cycle")
           .where(F.col("_pos") <= top_n).groupBy("cycle").agg(F.sum("dollars").alias("_top")))
    out = sizes.join(top, "cycle", "left")
    return out.select("cycle", F.col("donors").cast("bigint"), top_n.cast("bigint").alias("top_n"),
                      ratio(F.col("_top"), F.col("_all")).alias("top_share"))


DONOR_CONCENTRATION_SQL = f"""
with {POSITIVE_CYCLES_SQL},
r as (select *, row_number() over (partition by cycle order by dollars desc) as pos,
             count(*) over (partition by cycle) as n from kc)
select cycle, max(n) as donors, cast(ceil(max(n) / 100.0) as bigint) as top_n,
       (sum(dollars) filter (where pos <= ceil(n / 100.0)))::double / sum(dollars)::double as top_share
from r group by 1
"""


# ---------------------------------------------------------- rolling window
def committee_rolling_receipts(current: DataFrame, trailing_days: int = 365) -> DataFrame:
    """Per committee and month (first to last month, gaps filled): the month's
    lines and dollars, and dollars dated in the trailing ``trailing_days`` days
    ending on the month's last day.  Works on daily totals, so a committee
    contributes at most one row per day to each window."""
    dated = current.where(F.col("contribution_date").isNotNull())
    # Daily totals feed three branches; they are small (committee x day), so they
    # are materialized once instead of rescanning the filings for each branch.
    daily = materialize(dated.groupBy("committee_name", "contribution_date").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(cents(amount())).alias("_dollars")), "daily")
    day_no = F.datediff(F.col("_day"), F.lit("1970-01-01"))
    span = daily.groupBy("committee_name").agg(
        F.trunc(F.min("contribution_date"), "month").alias("_first"),
        F.trunc(F.max("contribution_date"), "month").alias("_last"))
    months = span.select("committee_name", F.explode(
        F.sequence("_first", "_last", F.expr("interval 1 month"))).alias("month"))
    probes = months.select("committee_name", F.last_day("month").alias("_day"),
                           F.lit(None).cast("bigint").alias("_lines"),
                           F.lit(None).cast(daily.schema["_dollars"].dataType).alias("_dollars"),
                           F.lit(True).alias("_probe"))
    days = daily.select("committee_name", F.col("contribution_date").alias("_day"), "_lines",
                        "_dollars", F.lit(False).alias("_probe"))
    w = (Window.partitionBy("committee_name").orderBy(day_no)
         .rangeBetween(-(trailing_days - 1), 0))
    trailing = (days.unionByName(probes)
                .withColumn("_trailing", F.sum("_dollars").over(w))
                .where("_probe")
                .select("committee_name", F.trunc("_day", "month").alias("month"), "_trailing"))
    monthly = daily.groupBy("committee_name", F.trunc("contribution_date", "month").alias("month")) \
        .agg(F.sum("_lines").alias("month_lines"), F.sum("_dollars").alias("_month_dollars"))
    out = trailing.join(monthly, ["committee_name", "month"], "left")
    return out.select("committee_name", "month",
                      F.coalesce("month_lines", F.lit(0)).cast("bigint").alias("month_lines"),
                      F.coalesce(from_cents(F.col("_month_dollars")), zero()).alias("month_dollars"),
                      F.coalesce(from_cents(F.col("_trailing")), zero()).alias("trailing_dollars"))


COMMITTEE_ROLLING_RECEIPTS_SQL = f"""
with {CURRENT_ONLY},
d as (select * from current where contribution_date is not null),
span as (select committee_name, date_trunc('month', min(contribution_date))::date as f,
                date_trunc('month', max(contribution_date))::date as l from d group by 1),
m as (select committee_name, unnest(generate_series(f, l, interval 1 month))::date as month from span)
select m.committee_name, m.month,
       (select count(*) from d where d.committee_name = m.committee_name
          and date_trunc('month', d.contribution_date) = m.month) as month_lines,
       coalesce((select sum(contribution_amount) from d where d.committee_name = m.committee_name
          and date_trunc('month', d.contribution_date) = m.month), 0) as month_dollars,
       coalesce((select sum(contribution_amount) from d where d.committee_name = m.committee_name
          and d.contribution_date between last_day(m.month) - 364 and last_day(m.month)), 0) as trailing_dollars
from m
"""
