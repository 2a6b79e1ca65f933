"""Building-block queries: one relational operation each, run over the raw tables
the way the builds use it.  They document the engine's primitives and give each
one a reference-SQL check; the builds compose the same operations.

Every function takes (spark, tables folder) and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.cycles import report_year, report_year_text
from donorlens.functions.elections import history_value
from donorlens.functions.keys import candidate_key, donor_key, normalized_district, voter_key
from donorlens.functions.money import MONEY, sum_money, total_money
from donorlens.functions.rules import NO_OCCUPATION, matching_rules
from donorlens.operators.giving import category_breakdown
from donorlens.plans import builds
from donorlens.session import run_folder
from donorlens.sources.storage import TableStore
from donorlens.sources.tables import Tables

KEY_SQL = builds.KEY_SQL
VKEY_SQL = ("substring(FIRST_NAME, 1, 3) || substring(LAST_NAME, 1, 4) || RESIDENTIAL_ZIP"
            " || substring(RESIDENTIAL_CITY, 1, 1) || substring(RESIDENTIAL_ADDRESS1, 1, 2)")
RETIRED_PATTERN = "RETIR"


# ------------------------------------------------ scans, sources and sinks
def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read the filings with their declared schema."""
    return Tables(spark, root).filings


TABLE_SCAN_SQL = "select * from contribution_filings"


def create_or_replace_table(spark: SparkSession, root: str) -> DataFrame:
    """Store the elections table twice under one name; the second replaces the first."""
    store = TableStore(spark, run_folder(spark, "create_or_replace_table"))
    store.write("elections", builds.elections(Tables(spark, root).calendar), "first")
    store.write("elections", builds.elections(Tables(spark, root).calendar), "second")
    return store.read("elections")


CREATE_OR_REPLACE_TABLE_SQL = builds.ELECTIONS_SQL


def replace_table_in_place(spark: SparkSession, root: str) -> DataFrame:
    """Store the donor profile as ``donors``, then replace ``donors`` with a query
    that reads it (keyed rows plus the profession)."""
    t = Tables(spark, root)
    store = TableStore(spark, run_folder(spark, "replace_table_in_place"))
    store.write("donors", builds.donor_profile(t.filings), "profile")
    store.write("donors", builds.donors(store.read("donors"), t.rule_list), "labelled")
    return store.read("donors")


REPLACE_TABLE_IN_PLACE_SQL = builds.DONORS_SQL


def dataframe_write_back(spark: SparkSession, root: str) -> DataFrame:
    """Write the donors-with-careers frame over the stored donors table, replacing
    its rows and schema."""
    t = Tables(spark, root)
    store = TableStore(spark, run_folder(spark, "dataframe_write_back"))
    donors = builds.donors(builds.donor_profile(t.filings), t.rule_list)
    store.write("donors", donors, "donors")
    store.write("donors", builds.donor_careers(store.read("donors"), t.rule_list), "careers")
    return store.read("donors")


DATAFRAME_WRITE_BACK_SQL = builds.DONOR_CAREERS_SQL


def delete_where(spark: SparkSession, root: str) -> DataFrame:
    """Remove voters whose match key is NULL (rows where the predicate is NULL stay)."""
    voters = Tables(spark, root).voters
    return voters.where(~F.coalesce(voter_key().isNull(), F.lit(False)))


DELETE_WHERE_SQL = f"select * from voter_registrations where ({VKEY_SQL}) is not null"


def update_where(spark: SparkSession, root: str) -> DataFrame:
    """Set AGE to 49 where the birth date is a placeholder before 1901-12-31."""
    voters = Tables(spark, root).voters
    cond = F.col("DATE_OF_BIRTH") < F.lit(dt.date(1901, 12, 31))
    return voters.withColumn("AGE", F.when(cond, F.lit(49).cast("bigint")).otherwise(F.col("AGE")))


UPDATE_WHERE_SQL = ("select * replace (case when DATE_OF_BIRTH < date '1901-12-31' then 49 "
                    "else AGE end as AGE) from voter_registrations")


def add_column(spark: SparkSession, root: str) -> DataFrame:
    """Append an int ``donor_status`` column of NULLs to the voter rows."""
    return Tables(spark, root).voters.withColumn("donor_status", F.lit(None).cast("int"))


ADD_COLUMN_SQL = "select *, cast(null as integer) as donor_status from voter_registrations"


# --------------------------------------------- projections and filters
def project_rename(spark: SparkSession, root: str) -> DataFrame:
    """Pick and rename the voter identity columns of the model tables."""
    pairs = builds.VOTER_IDENTITY + builds.VOTER_DETAILS
    return Tables(spark, root).voters.select("SOS_VOTERID", *[F.col(a).alias(b) for a, b in pairs])


PROJECT_RENAME_SQL = ("select SOS_VOTERID, FIRST_NAME as voter_first_name, LAST_NAME as voter_last_name, "
                      "AGE as voter_age, PARTY_AFFILIATION as voter_party_affiliation, "
                      "RESIDENTIAL_CITY as voter_city, RESIDENTIAL_STATE as voter_state, "
                      "RESIDENTIAL_ZIP as voter_zip from voter_registrations")


def project_star_extend(spark: SparkSession, root: str) -> DataFrame:
    """Every filing column plus the donor key."""
    return Tables(spark, root).filings.withColumn("donor_id", donor_key())


PROJECT_STAR_EXTEND_SQL = f"select *, {KEY_SQL} as donor_id from contribution_filings"


def filter_equals(spark: SparkSession, root: str) -> DataFrame:
    """In-state lines: donor_state exactly 'OH'."""
    return Tables(spark, root).filings.where(F.col("donor_state") == "OH")


FILTER_EQUALS_SQL = "select * from contribution_filings where donor_state = 'OH'"


def filter_compare(spark: SparkSession, root: str) -> DataFrame:
    """Lines with a positive amount."""
    return Tables(spark, root).filings.where(F.col("contribution_amount") > 0)


FILTER_COMPARE_SQL = "select * from contribution_filings where contribution_amount > 0"


def filter_in_list(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the 2020 cycle: report years 2019 and 2020."""
    return Tables(spark, root).filings.where(report_year_text().isin("2019", "2020"))


FILTER_IN_LIST_SQL = "select * from contribution_filings where substring(report_year, 1, 4) in ('2019', '2020')"


def filter_not_in(spark: SparkSession, root: str) -> DataFrame:
    """Lines to other parties; a NULL party does not qualify."""
    return Tables(spark, root).filings.where(~F.col("candidate_party").isin("REPUBLICAN", "DEMOCRAT"))


FILTER_NOT_IN_SQL = ("select * from contribution_filings "
                     "where candidate_party not in ('REPUBLICAN', 'DEMOCRAT')")


def filter_null_logic(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose amount is NULL or zero (the zero-label rule)."""
    amount = F.col("contribution_amount")
    return Tables(spark, root).filings.where(amount.isNull() | (amount == 0))


FILTER_NULL_LOGIC_SQL = ("select * from contribution_filings "
                         "where contribution_amount is null or contribution_amount = 0")


def filter_regex(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose occupation contains a match of a regular expression."""
    return Tables(spark, root).filings.where(F.col("donor_occupation").rlike(RETIRED_PATTERN))


FILTER_REGEX_SQL = f"select * from contribution_filings where regexp_matches(donor_occupation, '{RETIRED_PATTERN}')"


def cte_subquery(spark: SparkSession, root: str) -> DataFrame:
    """A named intermediate used twice: yearly totals per key, and each key's best year."""
    f = Tables(spark, root).filings
    yearly = (f.where(donor_key().isNotNull())
              .groupBy(donor_key().alias("donor_id"), report_year().alias("year"))
              .agg(sum_money(F.col("contribution_amount")).alias("dollars")))
    best = yearly.groupBy("donor_id").agg(F.max("dollars").alias("dollars"))
    return yearly.join(best, ["donor_id", "dollars"])


CTE_SUBQUERY_SQL = f"""
with yearly as (select {KEY_SQL} as donor_id,
                       try_cast(substring(report_year, 1, 4) as integer) as year,
                       sum(contribution_amount) as dollars
                from contribution_filings where {KEY_SQL} is not null group by 1, 2)
select y.donor_id, y.dollars, y.year from yearly y
join (select donor_id, max(dollars) as dollars from yearly group by 1) b
  on y.donor_id = b.donor_id and y.dollars = b.dollars
"""


# ------------------------------------------------------------------ joins
def join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Profile rows joined to their profession label on the donor key (inner)."""
    t = Tables(spark, root)
    profile = builds.donor_profile(t.filings)
    labels = builds.donor_professions(profile, t.rule_list).select("donor_id", "token")
    return profile.join(labels, "donor_id").select("donor_id", "donor_occupation", "token")


JOIN_INNER_SQL = builds.DONOR_PROFESSIONS_SQL + " where p.donor_id is not null"


def join_unnest(spark: SparkSession, root: str) -> DataFrame:
    """A row per election and running year; none for an empty array."""
    return builds.election_years(builds.elections(Tables(spark, root).calendar)).select(
        "election_id", "seat", "election_year", F.col("_running_year").alias("running_year"))


JOIN_UNNEST_SQL = ("select election_id, seat, year as election_year, unnest(coalesce("
                   "string_split(running_years, ' '), []::varchar[])) as running_year from election_calendar")


def join_zip_county(spark: SparkSession, root: str) -> DataFrame:
    """Lines with state, county name and code by ZIP text; a ZIP in two counties doubles."""
    t = Tables(spark, root)
    z = (t.zip_county.select(F.col("zip").cast("string").alias("_zip"), "state",
                                            "COUNTYNAME", "STCOUNTYFP"))
    lines = t.filings.select("contribution_id", "filed_at", "donor_zip")
    return lines.join(z, lines.donor_zip == z._zip, "left").drop("_zip")


JOIN_ZIP_COUNTY_SQL = ("select f.contribution_id, f.filed_at, f.donor_zip, z.state, z.COUNTYNAME, z.STCOUNTYFP "
                       "from contribution_filings f left join zip_county z on f.donor_zip = cast(z.zip as varchar)")


def join_semi(spark: SparkSession, root: str) -> DataFrame:
    """Distinct in-state qa donor keys that exist among voter keys."""
    t = Tables(spark, root)
    d = (t.filings.where(F.col("donor_state") == "OH").select(donor_key("qa").alias("key"))
         .where(F.col("key").isNotNull()).distinct())
    v = t.voters.select(voter_key("qa").alias("key"))
    return d.join(v, "key", "left_semi")


JOIN_SEMI_SQL = """
select distinct substring(donor_first_name, 1, 3) || substring(donor_last_name, 1, 4) || donor_zip
       || substring(donor_city, 1, 2) || substring(donor_original_address, 1, 2) as key
from contribution_filings f where donor_state = 'OH' and exists (
  select 1 from voter_registrations v where substring(FIRST_NAME, 1, 3) || substring(LAST_NAME, 1, 4)
    || RESIDENTIAL_ZIP || substring(RESIDENTIAL_CITY, 1, 2) || substring(RESIDENTIAL_ADDRESS1, 1, 2)
    = substring(f.donor_first_name, 1, 3) || substring(f.donor_last_name, 1, 4) || f.donor_zip
      || substring(f.donor_city, 1, 2) || substring(f.donor_original_address, 1, 2))
"""


def join_regex_theta(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct occupation paired with every rule whose token it contains."""
    t = Tables(spark, root)
    return matching_rules(t.filings, t.rules)


JOIN_REGEX_THETA_SQL = """
select o.donor_occupation, r.rule_no, r.career
from (select distinct donor_occupation from contribution_filings where donor_occupation is not null) o
join career_rules r on regexp_matches(o.donor_occupation, r.token)
"""


def join_distinct_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Contributions with party and office from the distinct candidacy dimension."""
    t = Tables(spark, root)
    ec = builds.elections_candidates(t.filings, builds.elections(t.calendar))
    dim = ec.select("election_id", "candidate_id", "candidate_party", "candidate_office").distinct()
    return builds.contributions(t.filings, ec).join(dim, ["election_id", "candidate_id"], "left")


JOIN_DISTINCT_DIMENSION_SQL = f"""
with ec as ({builds.ELECTIONS_CANDIDATES_SQL}), c as ({builds.CONTRIBUTIONS_SQL})
select c.election_id, c.candidate_id, c.contribution_id, c.donor_id, c.contribution_amount,
       c.contribution_date, c.contribution_year, d.candidate_party, d.candidate_office
from c left join (select distinct election_id, candidate_id, candidate_party, candidate_office from ec) d
  on c.election_id = d.election_id and c.candidate_id = d.candidate_id
"""


def join_aggregated(spark: SparkSession, root: str) -> DataFrame:
    """Contributions with the earliest birth date among the voters of their key."""
    t = Tables(spark, root)
    ec = builds.elections_candidates(t.filings, builds.elections(t.calendar))
    born = builds.voterfiles(t.voters).groupBy("donor_id").agg(F.min("DATE_OF_BIRTH").alias("birth"))
    return builds.contributions(t.filings, ec).select("contribution_id", "donor_id").join(born, "donor_id", "left")


JOIN_AGGREGATED_SQL = f"""
with c as ({builds.CONTRIBUTIONS_SQL}),
b as (select donor_id, min(DATE_OF_BIRTH) as birth from ({builds.VOTERFILES_SQL}) group by 1)
select c.donor_id, c.contribution_id, b.birth from c left join b on c.donor_id = b.donor_id
"""


# ----------------------------------------------------------- aggregates
def agg_count_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per donor key: count of non-NULL amounts and their sum, 0 when none."""
    f = Tables(spark, root).filings
    amount = F.col("contribution_amount")
    return f.groupBy(donor_key().alias("donor_id")).agg(
        F.count(amount).alias("gifts"), total_money(amount).alias("dollars"))


AGG_COUNT_SUM_SQL = (f"select {KEY_SQL} as donor_id, count(contribution_amount) as gifts, "
                     "coalesce(sum(contribution_amount), 0) as dollars from contribution_filings group by 1")


def agg_by_year_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Per donor key and report year: dollars and distinct contribution ids."""
    f = Tables(spark, root).filings
    return f.groupBy(donor_key().alias("donor_id"), report_year().alias("year")).agg(
        sum_money(F.col("contribution_amount")).alias("dollars"),
        F.countDistinct("contribution_id").alias("donations"))


AGG_BY_YEAR_DISTINCT_SQL = (f"select {KEY_SQL} as donor_id, try_cast(substring(report_year, 1, 4) as integer) as year, "
                            "sum(contribution_amount) as dollars, count(distinct contribution_id) as donations "
                            "from contribution_filings group by 1, 2")


def agg_max(spark: SparkSession, root: str) -> DataFrame:
    """Per donor key, the greatest state, ZIP and occupation text (may come from different lines)."""
    f = Tables(spark, root).filings
    return f.groupBy(donor_key().alias("donor_id")).agg(
        F.max("donor_state").alias("donor_state"), F.max("donor_zip").alias("donor_zip"),
        F.max("donor_occupation").alias("donor_occupation"))


AGG_MAX_SQL = (f"select {KEY_SQL} as donor_id, max(donor_state), max(donor_zip), max(donor_occupation) "
               "from contribution_filings group by 1")


def agg_min(spark: SparkSession, root: str) -> DataFrame:
    """Per voter key, the earliest birth date."""
    return builds.voterfiles(Tables(spark, root).voters).groupBy("donor_id").agg(
        F.min("DATE_OF_BIRTH").alias("birth"))


AGG_MIN_SQL = f"select donor_id, min(DATE_OF_BIRTH) as birth from ({builds.VOTERFILES_SQL}) group by 1"


def agg_count_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct standard donor keys."""
    return Tables(spark, root).filings.agg(F.countDistinct(donor_key()).alias("donor_keys"))


AGG_COUNT_DISTINCT_SQL = f"select count(distinct {KEY_SQL}) as donor_keys from contribution_filings"


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """In-state lines appended to all other lines by column name, duplicates kept."""
    f = Tables(spark, root).filings
    in_state = F.coalesce(F.col("donor_state") == "OH", F.lit(False))
    return f.where(in_state).unionByName(f.where(~in_state))


UNION_ALL_SQL = "select * from contribution_filings"


# ------------------------------------------------------- scalar functions
def _line_values(spark, root, *cols) -> DataFrame:
    return Tables(spark, root).filings.select("contribution_id", "filed_at", *cols)


def str_left(spark: SparkSession, root: str) -> DataFrame:
    """First three characters of the donor's first name."""
    return _line_values(spark, root, F.substring("donor_first_name", 1, 3).alias("value"))


STR_LEFT_SQL = "select contribution_id, filed_at, substring(donor_first_name, 1, 3) from contribution_filings"


def str_right(spark: SparkSession, root: str) -> DataFrame:
    """Last character of the candidate's last name."""
    return _line_values(spark, root, F.right(F.col("candidate_last_name"), F.lit(1)).alias("value"))


STR_RIGHT_SQL = "select contribution_id, filed_at, right(candidate_last_name, 1) from contribution_filings"


def str_concat(spark: SparkSession, root: str) -> DataFrame:
    """First and last name joined; NULL if either is NULL."""
    return _line_values(spark, root, F.concat("donor_first_name", "donor_last_name").alias("value"))


STR_CONCAT_SQL = "select contribution_id, filed_at, donor_first_name || donor_last_name from contribution_filings"


def regex_contains(spark: SparkSession, root: str) -> DataFrame:
    """Whether the occupation contains a regex match; NULL for a NULL occupation."""
    return _line_values(spark, root, F.col("donor_occupation").rlike(RETIRED_PATTERN).alias("value"))


REGEX_CONTAINS_SQL = (f"select contribution_id, filed_at, regexp_matches(donor_occupation, '{RETIRED_PATTERN}') "
                      "from contribution_filings")


def str_split(spark: SparkSession, root: str) -> DataFrame:
    """Running years split at every single space, empty pieces kept (NULL stays NULL)."""
    return Tables(spark, root).calendar.select("election_id", F.split("running_years", " ").alias("value"))


STR_SPLIT_SQL = "select election_id, string_split(running_years, ' ') from election_calendar"


def array_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """The split running years with NULL turned into an empty array."""
    return builds.elections(Tables(spark, root).calendar).select("election_id", "running_years")


ARRAY_REBUILD_SQL = ("select election_id, coalesce(string_split(running_years, ' '), []::varchar[]) "
                     "from election_calendar")


def cast_to_string(spark: SparkSession, root: str) -> DataFrame:
    """District number as text for the candidacy join."""
    return Tables(spark, root).calendar.select("election_id", F.col("district").cast("string").alias("value"))


CAST_TO_STRING_SQL = "select election_id, cast(district as varchar) from election_calendar"


def cast_year_numeric(spark: SparkSession, root: str) -> DataFrame:
    """The report year (first four characters) as a number; NULL when not a year."""
    return _line_values(spark, root, report_year().alias("value"))


CAST_YEAR_NUMERIC_SQL = ("select contribution_id, filed_at, try_cast(substring(report_year, 1, 4) as integer) "
                         "from contribution_filings")


def case_when(spark: SparkSession, root: str) -> DataFrame:
    """District 'NA' read as ''; other values unchanged."""
    return _line_values(spark, root, normalized_district().alias("value"))


CASE_WHEN_SQL = ("select contribution_id, filed_at, case when office_district = 'NA' then '' "
                 "else office_district end from contribution_filings")


def if_null(spark: SparkSession, root: str) -> DataFrame:
    """Amount with NULL replaced by 0."""
    return _line_values(spark, root, F.coalesce(F.col("contribution_amount"), F.lit(0)).cast(MONEY).alias("value"))


IF_NULL_SQL = "select contribution_id, filed_at, coalesce(contribution_amount, 0) from contribution_filings"


def fill_missing(spark: SparkSession, root: str) -> DataFrame:
    """Occupation with NULL replaced by 'No Occupation Listed'."""
    lines = _line_values(spark, root, "donor_occupation")
    return lines.fillna({"donor_occupation": NO_OCCUPATION})


FILL_MISSING_SQL = ("select contribution_id, filed_at, coalesce(donor_occupation, 'No Occupation Listed') "
                    "from contribution_filings")


def date_diff_years(spark: SparkSession, root: str) -> DataFrame:
    """Calendar years from birth to 2021-07-17 (year boundaries, not birthdays)."""
    voters = Tables(spark, root).voters
    return voters.select("SOS_VOTERID", (F.lit(2021) - F.year("DATE_OF_BIRTH")).alias("value"))


DATE_DIFF_YEARS_SQL = "select SOS_VOTERID, 2021 - year(DATE_OF_BIRTH) from voter_registrations"


def current_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar years from birth to today (UTC)."""
    voters = Tables(spark, root).voters
    return voters.select("SOS_VOTERID", (F.year(F.current_date()) - F.year("DATE_OF_BIRTH")).alias("value"))


CURRENT_DATE_SQL = "select SOS_VOTERID, year(current_date) - year(DATE_OF_BIRTH) from voter_registrations"


def arith_subtract(spark: SparkSession, root: str) -> DataFrame:
    """Residual dollars and gifts: lifetime minus the seven named offices."""
    return residual_bucket(spark, root)


# -------------------------------------------------------- domain operators
def candidate_key_query(spark: SparkSession, root: str) -> DataFrame:
    """The five-character candidate id of every line."""
    return _line_values(spark, root, candidate_key().alias("candidate_id"))


CANDIDATE_KEY_SQL = ("select contribution_id, filed_at, substring(candidate_first_name, 1, 2) || "
                     "substring(candidate_last_name, 1, 1) || right(candidate_last_name, 1) || "
                     "substring(candidate_party, 1, 1) from contribution_filings")


def residual_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Per donor key, dollars and gifts outside the seven named offices."""
    return category_breakdown(Tables(spark, root).filings).select(
        "donor_id", "other_dollars", "other_donations")


RESIDUAL_BUCKET_SQL = f"select donor_id, other_dollars, other_donations from ({builds.DONOR_CATEGORY_BREAKDOWN_SQL})"
ARITH_SUBTRACT_SQL = RESIDUAL_BUCKET_SQL


def repair_sentinel_age(spark: SparkSession, root: str) -> DataFrame:
    """Voter ages after the placeholder-birth-date repair."""
    return builds.voterfiles(Tables(spark, root).voters).select("SOS_VOTERID", "AGE")


REPAIR_SENTINEL_AGE_SQL = f"select SOS_VOTERID, AGE from ({builds.VOTERFILES_SQL})"


def donor_label(spark: SparkSession, root: str) -> DataFrame:
    """The donor label of every donor key from its lifetime dollars."""
    t = Tables(spark, root)
    donors = builds.donors(builds.donor_profile(t.filings), t.rule_list)
    return donors.select("donor_id", builds.donor_status().alias("donor_status"))


DONOR_LABEL_SQL = (f"select donor_id, cast(case when total_dollars_all_time > 0 then 1 "
                   f"when total_dollars_all_time is null or total_dollars_all_time = 0 then 0 end as integer) "
                   f"from ({builds.DONORS_SQL})")


def vote_history(spark: SparkSession, root: str) -> DataFrame:
    """Per voter, the general-election value of each year 2000-2020 (earliest November date)."""
    voters = Tables(spark, root).voters
    return voters.select("SOS_VOTERID", F.array(*[history_value(voters.columns, "GENERAL", y, 11)
                                                  for y in builds.HISTORY_YEARS]).alias("voted"))


VOTE_HISTORY_SQL = ("select SOS_VOTERID, [" + ", ".join(
    builds._GENERAL_BY_YEAR[y] for y in builds.HISTORY_YEARS) + "] from voter_registrations")


def one_row_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The voter kept for each match key (last name, first name, birth date, id)."""
    kept = builds.one_voter_per_key(builds.voterfiles(Tables(spark, root).voters))
    return kept.select("donor_id", "SOS_VOTERID")


ONE_ROW_PER_KEY_SQL = f"""
select donor_id, SOS_VOTERID from (
  select donor_id, SOS_VOTERID, row_number() over (partition by donor_id order by LAST_NAME asc nulls last,
         FIRST_NAME asc nulls last, DATE_OF_BIRTH asc nulls last, SOS_VOTERID asc nulls last) as rn
  from ({builds.VOTERFILES_SQL})) where rn = 1
"""
