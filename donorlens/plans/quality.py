"""Data-quality reports on the raw filings, the voter file and the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions.dates import utc_date
from donorlens.functions.cycles import report_year_text
from donorlens.functions.money import MONEY, cents, from_cents
from donorlens.functions.keys import candidate_key, donor_key, normalized_district, voter_key
from donorlens.operators.giving import keyed_lines
from donorlens.plans import builds
from donorlens.plans.giving import amount, money_sum
from donorlens.plans.linkage import VOTER_PARTS_SQL, _sql_key

LATE_DAYS = 180
AGE_REPAIR_CUTOFF = dt.date(1901, 12, 31)
SNAPSHOT_DATE = dt.date(2021, 7, 17)

CURRENT_ONLY = """current as (select * exclude (rn) from (
  select *, row_number() over (partition by contribution_id order by filed_at desc) as rn
  from contribution_filings) where rn = 1)"""


def _checks_frame(counts: DataFrame, names) -> DataFrame:
    """Turn a one-row frame of per-check counts into (check, failing) rows."""
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("failing"))
                                  for n in names]))
    return counts.select(stacked.alias("_c")).select("_c.check", "_c.failing")


def validate_contribution_filings(filings: DataFrame) -> DataFrame:
    """One row per check with the number of failing lines (zeros kept).

    One scan: line checks are counted per (contribution_id, filed_at) -- which
    also counts the copies of a line, since the table promises lines equal in
    those two columns are copies -- then per contribution_id (ids filed at two
    or more times), then over the table."""
    text_year = report_year_text()
    line_checks = [
        ("null_amount", amount().isNull()),
        ("nonpositive_amount", amount() <= 0),
        ("null_date", F.col("contribution_date").isNull()),
        ("bad_report_year", F.col("report_year").isNull() | ~F.col("report_year").rlike("^[0-9]{4}")),
        ("year_mismatch", F.year("contribution_date").cast("string") != text_year),
        ("null_key", donor_key().isNull()),
        ("out_of_state", F.col("donor_state") != "OH"),
    ]
    names = [n for n, _ in line_checks]
    per_line = filings.groupBy("contribution_id", "filed_at").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(F.when(c, 1)).alias(n) for n, c in line_checks])
    per_id = per_line.groupBy("contribution_id").agg(
        F.count(F.lit(1)).alias("_filings"), F.sum("_n").alias("_lines"),
        *[F.sum(n).alias(n) for n in names])
    totals = per_id.agg(
        *[F.sum(n).alias(n) for n in names],
        (F.sum("_lines") - F.sum("_filings")).alias("repeated_line"),
        F.sum(F.when(F.col("_filings") >= 2, F.col("_lines"))).alias("amended_id"))
    return _checks_frame(totals.fillna(0), names + ["repeated_line", "amended_id"])


VALIDATE_CONTRIBUTION_FILINGS_SQL = f"""
with f as (select * from contribution_filings),
per_id as (select contribution_id, count(distinct filed_at) as nf, count(*) as nl from f group by 1)
select 'null_amount' as "check", count(*) filter (where contribution_amount is null) as failing from f
union all select 'nonpositive_amount', count(*) filter (where contribution_amount <= 0) from f
union all select 'null_date', count(*) filter (where contribution_date is null) from f
union all select 'bad_report_year', count(*) filter (where report_year is null or not regexp_matches(report_year, '^[0-9]{{4}}')) from f
union all select 'year_mismatch', count(*) filter (where cast(year(contribution_date) as varchar) <> substring(report_year, 1, 4)) from f
union all select 'null_key', count(*) filter (where ({builds.KEY_SQL}) is null) from f
union all select 'out_of_state', count(*) filter (where donor_state <> 'OH') from f
union all select 'repeated_line', (select count(*) from f) - (select count(*) from (select distinct * from f))
union all select 'amended_id', coalesce((select sum(nl) from per_id where nf >= 2), 0)
"""

def voter_data_issues(voters: DataFrame, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """One row per voter-file check with the number of failing voters, in one scan:
    row checks are counted per match key, then summed with the shared-key count."""
    dob, age = F.col("DATE_OF_BIRTH"), F.col("AGE")
    completed = (F.year(F.lit(as_of)) - F.year(dob)
                 - F.when((F.month(dob) > as_of.month)
                          | ((F.month(dob) == as_of.month) & (F.dayofmonth(dob) > as_of.day)), 1)
                 .otherwise(0))
    row_checks = [
        ("placeholder_birth_date", dob < F.lit(AGE_REPAIR_CUTOFF)),
        ("null_birth_date", dob.isNull()),
        ("null_address", F.col("RESIDENTIAL_ADDRESS1").isNull()),
        ("age_mismatch", age != completed),
    ]
    per_key = voters.groupBy(voter_key().alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(F.when(c, 1)).alias(n) for n, c in row_checks])
    totals = per_key.agg(
        *[F.sum(n).alias(n) for n, _ in row_checks[:2]],
        F.sum(F.when(F.col("_k").isNull(), F.col("_n"))).alias("null_key"),
        F.sum(F.when(F.col("_k").isNotNull() & (F.col("_n") >= 2), F.col("_n"))).alias("shared_key"),
        *[F.sum(n).alias(n) for n, _ in row_checks[2:]])
    return _checks_frame(totals.fillna(0), ["placeholder_birth_date", "null_birth_date", "null_key",
                                            "shared_key", "null_address", "age_mismatch"])


VOTER_DATA_ISSUES_SQL = f"""
with v as (select *, {_sql_key(VOTER_PARTS_SQL, 'standard')} as k from voter_registrations),
pk as (select k, count(*) as n from v where k is not null group by 1)
select 'placeholder_birth_date' as "check", count(*) filter (where DATE_OF_BIRTH < date '1901-12-31') as failing from v
union all select 'null_birth_date', count(*) filter (where DATE_OF_BIRTH is null) from v
union all select 'null_key', count(*) filter (where k is null) from v
union all select 'shared_key', coalesce((select sum(n) from pk where n >= 2), 0)
union all select 'null_address', count(*) filter (where RESIDENTIAL_ADDRESS1 is null) from v
union all select 'age_mismatch', count(*) filter (where AGE <> date_sub('year', DATE_OF_BIRTH, date '2021-07-17')) from v
"""


def duplicate_filings_report(filings: DataFrame) -> DataFrame:
    """Contribution ids filed more than once: lines, filings, distinct versions,
    first and last filing, and whether the amount changed."""
    # Lines equal in (contribution_id, filed_at) are copies, so a version is one filing.
    versions = filings.groupBy("contribution_id", "filed_at").agg(
        F.count(F.lit(1)).alias("_n"), F.first("contribution_amount").alias("contribution_amount"))
    per = versions.groupBy("contribution_id").agg(
        F.sum("_n").alias("lines"), F.count("filed_at").alias("filings"),
        F.count(F.lit(1)).alias("versions"), F.min("filed_at").alias("first_filed"),
        F.max("filed_at").alias("last_filed"),
        F.min("contribution_amount").alias("_least"), F.max("contribution_amount").alias("_most"),
        F.max(F.col("contribution_amount").isNull().cast("int")).alias("_has_null"))
    changed = F.coalesce((F.col("_least") != F.col("_most")) | (F.col("_has_null") == 1), F.lit(False))
    changed = changed & F.col("_least").isNotNull()
    return (per.where(F.col("lines") >= 2)
            .select("contribution_id", F.col("lines").cast("bigint"), "filings", "versions",
                    "first_filed", "last_filed", changed.alias("amount_changed")))


DUPLICATE_FILINGS_REPORT_SQL = """
with v as (select distinct * from contribution_filings),
l as (select contribution_id, count(*) as lines from contribution_filings group by 1 having count(*) >= 2)
select v.contribution_id, l.lines, count(distinct filed_at) as filings, count(*) as versions,
       min(filed_at) as first_filed, max(filed_at) as last_filed,
       count(distinct coalesce(cast(contribution_amount as varchar), '<null>')) >= 2 as amount_changed
from v join l on v.contribution_id = l.contribution_id group by v.contribution_id, l.lines
"""


def late_filings_report(current: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per committee with late lines (filed more than ``late_days`` days after the
    gift): late lines and dollars, the longest lag and all dated lines."""
    dated = current.where(F.col("contribution_date").isNotNull()).withColumn(
        "_lag", F.datediff(utc_date("filed_at"), F.col("contribution_date")))
    late = F.col("_lag") > late_days
    out = dated.groupBy("committee_name").agg(
        F.count(F.when(late, 1)).alias("late_lines"),
        money_sum(F.when(late, amount())).alias("late_dollars"),
        F.max(F.when(late, F.col("_lag"))).cast("bigint").alias("max_lag_days"),
        F.count(F.lit(1)).alias("total_lines"))
    return out.where(F.col("late_lines") > 0)


LATE_FILINGS_REPORT_SQL = f"""
with {CURRENT_ONLY},
d as (select *, date_diff('day', contribution_date, cast(filed_at as date)) as lag from current
      where contribution_date is not null)
select committee_name, count(*) filter (where lag > 180) as late_lines,
       coalesce(sum(contribution_amount) filter (where lag > 180), 0) as late_dollars,
       max(lag) as max_lag_days, count(*) as total_lines
from d group by 1 having count(*) filter (where lag > 180) > 0
"""


def zip_county_ambiguity(zip_county: DataFrame, filings: DataFrame) -> DataFrame:
    """ZIPs listed under two or more counties, with the filed lines and dollars the
    extract would multiply."""
    multi = (zip_county.groupBy("zip").agg(
        F.count(F.lit(1)).alias("counties"), F.array_sort(F.collect_list("STCOUNTYFP")).alias("county_codes"))
        .where(F.col("counties") >= 2))
    zips = (multi.select(F.col("zip").cast("string").alias("donor_zip"), "zip"))
    per = (filings.join(zips, "donor_zip")
           .groupBy("zip").agg(F.count(F.lit(1)).alias("lines"), F.sum(cents(amount())).alias("_d")))
    out = multi.join(per, "zip", "left")
    return out.select("zip", "counties", "county_codes",
                      F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                      F.coalesce(from_cents(F.col("_d")), F.lit(0).cast(MONEY)).alias("dollars"))


ZIP_COUNTY_AMBIGUITY_SQL = """
with m as (select zip, count(*) as counties, list_sort(list(STCOUNTYFP)) as county_codes
           from zip_county group by 1 having count(*) >= 2)
select m.zip, m.counties, m.county_codes, count(f.donor_zip) as lines,
       coalesce(sum(f.contribution_amount), 0) as dollars
from m left join contribution_filings f on f.donor_zip = cast(m.zip as varchar)
group by 1, 2, 3
"""


def overlapping_running_years(elections_df: DataFrame) -> DataFrame:
    """Running years listed under two or more elections of one seat and district."""
    years = (elections_df.select("seat", "district", "election_id",
                                 F.explode("running_years").alias("running_year"))
             .where(F.col("running_year") != ""))
    per = years.groupBy("seat", "district", "running_year").agg(
        F.array_sort(F.collect_set("election_id")).alias("elections"))
    return per.where(F.size("elections") >= 2)


OVERLAPPING_RUNNING_YEARS_SQL = """
with y as (select seat, district, election_id, unnest(coalesce(string_split(running_years, ' '), []::varchar[])) as running_year
           from election_calendar)
select seat, district, running_year, list_sort(list(distinct election_id)) as elections
from y where running_year <> '' group by 1, 2, 3 having count(distinct election_id) >= 2
"""


def candidates_without_election(filings: DataFrame, elections_df: DataFrame) -> DataFrame:
    """Candidacies no calendar election accepts, with their lines and dollars."""
    keys = ["committee_name", "candidate_first_name", "candidate_last_name", "candidate_party",
            "candidate_office", "office_district", "donation_year"]
    lines = filings.select(*keys[:5], normalized_district().alias("office_district"),
                           report_year_text().alias("donation_year"), "contribution_amount")
    per = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), money_sum(amount()).alias("dollars"))
    assigned = builds.elections_candidates(filings, elections_df).select(*keys).distinct()
    cond = [per[k].eqNullSafe(assigned[k]) for k in keys]
    return per.join(assigned, cond, "left_anti")


CANDIDATES_WITHOUT_ELECTION_SQL = f"""
with c as (select committee_name, candidate_first_name, candidate_last_name, candidate_party, candidate_office,
                  case when office_district = 'NA' then '' else office_district end as office_district,
                  substring(report_year, 1, 4) as donation_year, count(*) as lines,
                  coalesce(sum(contribution_amount), 0) as dollars
           from contribution_filings group by 1, 2, 3, 4, 5, 6, 7),
ec as ({builds.ELECTIONS_CANDIDATES_SQL})
select * from c where not exists (
  select 1 from ec where ec.committee_name is not distinct from c.committee_name
    and ec.candidate_first_name is not distinct from c.candidate_first_name
    and ec.candidate_last_name is not distinct from c.candidate_last_name
    and ec.candidate_party is not distinct from c.candidate_party
    and ec.candidate_office is not distinct from c.candidate_office
    and ec.office_district is not distinct from c.office_district
    and ec.donation_year is not distinct from c.donation_year)
"""


def contributions_without_candidate(filings: DataFrame, elections_df: DataFrame) -> DataFrame:
    """Per committee and office of the filed lines: contribution fact rows with no
    election, their dollars, and all fact rows of the group."""
    ec = builds.elections_candidates(filings, elections_df)
    facts = builds.contributions(filings, ec, carry=["committee_name", "candidate_office"])
    missing = F.col("election_id").isNull()
    out = facts.groupBy("committee_name", "candidate_office").agg(
        F.count(F.when(missing, 1)).alias("unassigned"),
        money_sum(F.when(missing, amount())).alias("unassigned_dollars"),
        F.count(F.lit(1)).alias("total"))
    return out.where(F.col("unassigned") > 0)


CONTRIBUTIONS_WITHOUT_CANDIDATE_SQL = f"""
with ec as ({builds.ELECTIONS_CANDIDATES_SQL}),
c as (select f.committee_name, f.candidate_office, ec.election_id, f.contribution_amount
      from contribution_filings f left join ec
        on f.candidate_first_name = ec.candidate_first_name
       and f.candidate_last_name = ec.candidate_last_name
       and f.candidate_party = ec.candidate_party
       and f.candidate_office = ec.candidate_office
       and f.committee_name = ec.committee_name
       and (case when f.office_district = 'NA' then '' else f.office_district end) = ec.office_district
       and substring(f.report_year, 1, 4) = ec.donation_year)
select committee_name, candidate_office, count(*) filter (where election_id is null) as unassigned,
       coalesce(sum(contribution_amount) filter (where election_id is null), 0) as unassigned_dollars,
       count(*) as total
from c group by 1, 2 having count(*) filter (where election_id is null) > 0
"""


def candidate_key_collisions(filings: DataFrame) -> DataFrame:
    """Candidate ids shared by two or more (first, last, party) triples."""
    keyed = filings.withColumn("candidate_id", candidate_key()).where(F.col("candidate_id").isNotNull())
    per = keyed.groupBy("candidate_id").agg(
        F.countDistinct("candidate_first_name", "candidate_last_name", "candidate_party").alias("people"),
        F.count(F.lit(1)).alias("lines"))
    return per.where(F.col("people") >= 2)


CANDIDATE_KEY_COLLISIONS_SQL = """
with k as (select *, substring(candidate_first_name, 1, 2) || substring(candidate_last_name, 1, 1)
                     || right(candidate_last_name, 1) || substring(candidate_party, 1, 1) as candidate_id
           from contribution_filings)
select candidate_id, count(distinct (candidate_first_name, candidate_last_name, candidate_party)) as people,
       count(*) as lines
from k where candidate_id is not null group by 1
having count(distinct (candidate_first_name, candidate_last_name, candidate_party)) >= 2
"""


def extract_dollar_reconciliation(filings: DataFrame, current: DataFrame, elections_candidates: DataFrame,
                                  zip_county: DataFrame) -> DataFrame:
    """Per year, the steps that lead from the dollars given to those of the dashboard extract.

    The extract repeats a line for each election it fits, each party and office its candidacy is
    listed with, and each county of its donor's ZIP code.  Lines are summed up to what these
    lookups depend on and then counted as often as the lookups would repeat them."""
    total = lambda: F.coalesce(F.sum("cents"), F.lit(0)).alias("cents")
    paid = cents(amount()).alias("cents")
    step = lambda name, df: df.groupBy("year").agg(total()).withColumn("step", F.lit(name))
    lines = (builds.contributions(filings, elections_candidates)
             .select(F.col("contribution_year").alias("year"), "donor_id", "election_id", "candidate_id", paid)
             .groupBy("year", "donor_id", "election_id", "candidate_id").agg(total()))
    listed = (elections_candidates.select("election_id", "candidate_id", "candidate_party", "candidate_office").distinct()
              .groupBy("election_id", "candidate_id").agg(F.count(F.lit(1)).alias("listings")))
    counties = zip_county.groupBy(F.col("zip").cast("string").alias("donor_zip")).agg(F.count(F.lit(1)).alias("counties"))
    homes = builds.latest_attributes(keyed_lines(filings)).select("donor_id", "donor_zip").join(counties, "donor_zip")
    repeated = (lines.join(listed, ["election_id", "candidate_id"], "left").join(homes, "donor_id", "left")
                .withColumn("cents", F.col("cents") * F.coalesce("listings", F.lit(1)) * F.coalesce("counties", F.lit(1))))
    year = report_year_text().alias("year")
    steps = (step("given", current.select(year, paid)).unionByName(step("filed", filings.select(year, paid)))
             .unionByName(step("elections", lines)).unionByName(step("extract", repeated)))
    of = lambda name: F.coalesce(F.sum(F.when(F.col("step") == name, F.col("cents"))), F.lit(0))
    given, filed, elections, extract = map(of, ("given", "filed", "elections", "extract"))
    return steps.groupBy("year").agg(
        from_cents(given).alias("given_dollars"), from_cents(filed - given).alias("refiled_dollars"),
        from_cents(elections - filed).alias("election_dollars"), from_cents(extract - elections).alias("lookup_dollars"),
        from_cents(extract).alias("extract_dollars"))


EXTRACT_DOLLAR_RECONCILIATION_SQL = f"""
with cur as (select * from contribution_filings qualify row_number() over (partition by contribution_id order by filed_at desc) = 1),
s as (select substring(report_year, 1, 4) as y, sum(contribution_amount) as f, 0 as g, 0 as c, 0 as e from contribution_filings group by 1
      union all select substring(report_year, 1, 4), 0, sum(contribution_amount), 0, 0 from cur group by 1
      union all select contribution_year, 0, 0, sum(contribution_amount), 0 from ({builds.CONTRIBUTIONS_SQL}) group by 1
      union all select contribution_year, 0, 0, 0, sum(contribution_amount) from ({builds.CONTRIBUTION_EXTRACT_SQL}) group by 1),
t as (select y, coalesce(sum(f), 0) as f, coalesce(sum(g), 0) as g, coalesce(sum(c), 0) as c, coalesce(sum(e), 0) as e from s group by 1)
select y, g, f - g, c - f, e - c, e from t
"""
