"""The table builds: elections, candidacies, contributions, voter file, donors,
model tables and the dashboard extract.

Lineage::

    election_calendar                      -> elections
    contribution_filings + elections       -> elections_candidates -> candidates
    contribution_filings + elections_cand. -> contributions
    voter_registrations                    -> voterfiles
    contribution_filings                   -> donor_profile -> donor_professions
    donor_profile + career_rules           -> donors -> donor_careers
    voterfiles + donors                    -> targeting_model_data, targeting_model_input
    contributions + donors + careers + elections_candidates + voterfiles + zip_county
                                           -> contribution_extract
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions.cycles import CYCLES, report_year_text
from donorlens.functions.elections import history_value
from donorlens.functions.keys import candidate_key, donor_key, normalized_district, voter_key
from donorlens.functions.rules import NO_OCCUPATION, all_matches, as_rules, first_match_label
from donorlens.operators.giving import (BUCKET_COLUMNS, keyed_lines, null_cycles,
                                        per_contribution, per_donor)
from donorlens.operators.latest import first_of_few, first_per_key

AGE_REPAIR_CUTOFF = dt.date(1901, 12, 31)
AGE_REPAIR_VALUE = 49
SNAPSHOT_DATE = dt.date(2021, 7, 17)
HISTORY_YEARS = list(range(2000, 2021))
PRIMARY_YEARS = [2000, 2002] + list(range(2004, 2021))

CANDIDACY_COLUMNS = ["committee_name", "candidate_first_name", "candidate_last_name",
                     "candidate_party", "candidate_office", "office_district"]

IDENTITY_COLUMNS = [
    "donor_first_name", "donor_last_name", "donor_occupation", "donor_city", "donor_state",
    "donor_zip", "donor_zip4", "donor_original_address", "address_number",
    "street_name_pre_directional", "street_name", "street_name_type",
    "street_name_post_directional", "occupancy_type", "occupancy_identifer", "usps_box_id",
]
PROFILE_COLUMNS = ["donor_id"] + IDENTITY_COLUMNS + ["cycles"] + BUCKET_COLUMNS
DONOR_COLUMNS = (["donor_id", "donor_first_name", "donor_last_name", "donor_occupation",
                  "donor_profession"] + IDENTITY_COLUMNS[3:] + ["cycles"] + BUCKET_COLUMNS)


# ---------------------------------------------------------------- elections
def elections(calendar: DataFrame) -> DataFrame:
    """One row per calendar row; running_years split at every single space into an
    array (empty pieces kept, NULL -> empty array)."""
    years = F.coalesce(F.split(F.col("running_years"), " "), F.array().cast("array<string>"))
    return calendar.select("seat", "district", "year", "election_id",
                           years.alias("running_years"))


ELECTIONS_SQL = """
select seat, district, year, election_id,
       coalesce(string_split(running_years, ' '), []::varchar[]) as running_years
from election_calendar
"""


def election_years(elections_df: DataFrame) -> DataFrame:
    """One row per election and running year, with the district as join text
    (NULL district reads as '')."""
    return elections_df.select(
        "election_id", "seat", F.col("year").alias("election_year"),
        F.coalesce(F.col("district").cast("string"), F.lit("")).alias("_district"),
        F.explode("running_years").alias("_running_year"))


def candidacies(filings: DataFrame) -> DataFrame:
    """Distinct candidacies: candidate, committee, seat, normalized district and
    donation year (the report year text)."""
    return (filings.select("candidate_first_name", "committee_name", "candidate_last_name",
                           "candidate_party", "candidate_office",
                           normalized_district().alias("office_district"),
                           report_year_text().alias("donation_year"))
            .distinct())


def elections_candidates(filings: DataFrame, elections_df: DataFrame) -> DataFrame:
    """Candidacies assigned to every election whose seat, district and running years
    they fit; candidacies without an election are dropped."""
    cands = candidacies(filings)
    years = (election_years(elections_df))
    joined = cands.join(
        years,
        (cands.donation_year == years._running_year)
        & (cands.candidate_office == years.seat)
        & (cands.office_district == years._district),
        "inner")
    return joined.select(candidate_key().alias("candidate_id"), "election_id",
                         "committee_name", "candidate_first_name", "candidate_last_name",
                         "candidate_party", "candidate_office", "office_district",
                         "donation_year", "election_year")


ELECTIONS_CANDIDATES_SQL = """
with cand as (
  select distinct candidate_first_name, committee_name, candidate_last_name, candidate_party,
         candidate_office,
         case when office_district = 'NA' then '' else office_district end as office_district,
         substring(report_year, 1, 4) as donation_year
  from contribution_filings),
ey as (
  select election_id, seat, year, coalesce(cast(district as varchar), '') as d,
         unnest(coalesce(string_split(running_years, ' '), []::varchar[])) as ry
  from election_calendar)
select substring(c.candidate_first_name, 1, 2) || substring(c.candidate_last_name, 1, 1)
         || right(c.candidate_last_name, 1) || substring(c.candidate_party, 1, 1) as candidate_id,
       ey.election_id, c.committee_name, c.candidate_first_name, c.candidate_last_name,
       c.candidate_party, c.candidate_office, c.office_district, c.donation_year,
       ey.year as election_year
from cand c join ey on c.donation_year = ey.ry and c.candidate_office = ey.seat
                   and c.office_district = ey.d
"""


def candidates(elections_candidates_df: DataFrame) -> DataFrame:
    """Distinct candidacies per seat and election year."""
    return elections_candidates_df.select(
        "candidate_id", *CANDIDACY_COLUMNS, "election_year").distinct()


CANDIDATES_SQL = f"""
select distinct candidate_id, committee_name, candidate_first_name, candidate_last_name,
       candidate_party, candidate_office, office_district, election_year
from ({ELECTIONS_CANDIDATES_SQL}) ec
"""


# ------------------------------------------------------------ contributions
def contributions(filings: DataFrame, elections_candidates_df: DataFrame,
                  recipe: str = "standard", normalize_district: bool = True,
                  carry: list[str] | None = None) -> DataFrame:
    """Every filed line with its donor key, candidate and election.  A line fitting
    two elections appears twice; a line fitting none keeps NULL ids.  ``carry``
    names line columns to keep after the standard seven.

    Candidacies grow with committees and years, not with lines, so every task gets all of
    them.  Sorting lines by candidacy instead would put a whole campaign into one task."""
    carry = list(carry or [])
    district = normalized_district() if normalize_district else F.col("office_district")
    lines = filings.select(
        "contribution_id", donor_key(recipe).alias("donor_id"), "contribution_amount",
        "contribution_date", report_year_text().alias("contribution_year"),
        *[F.col(c).alias(f"_l_{c}") for c in CANDIDACY_COLUMNS[:-1]],
        district.alias("_l_office_district"),
        *[F.col(c).alias(f"_carry_{c}") for c in carry])
    ec = elections_candidates_df.select("candidate_id", "election_id", "donation_year",
                                        *CANDIDACY_COLUMNS)
    cond = [lines[f"_l_{c}"] == ec[c] for c in CANDIDACY_COLUMNS]
    cond.append(lines["contribution_year"] == ec["donation_year"])
    return lines.join(F.broadcast(ec), cond, "left").select(
        "contribution_id", "donor_id", "candidate_id", "election_id", "contribution_amount",
        "contribution_date", "contribution_year", *[F.col(f"_carry_{c}").alias(c) for c in carry])


CONTRIBUTIONS_SQL = f"""
with ec as ({ELECTIONS_CANDIDATES_SQL})
select f.contribution_id,
       substring(f.donor_first_name, 1, 3) || substring(f.donor_last_name, 1, 4) || f.donor_zip
         || substring(f.donor_city, 1, 1) || substring(f.donor_original_address, 1, 2) as donor_id,
       ec.candidate_id, ec.election_id, f.contribution_amount, f.contribution_date,
       substring(f.report_year, 1, 4) as contribution_year
from contribution_filings f left join ec
  on f.candidate_first_name = ec.candidate_first_name
 and f.candidate_last_name = ec.candidate_last_name
 and f.candidate_party = ec.candidate_party
 and f.candidate_office = ec.candidate_office
 and f.committee_name = ec.committee_name
 and (case when f.office_district = 'NA' then '' else f.office_district end) = ec.office_district
 and substring(f.report_year, 1, 4) = ec.donation_year
"""


# -------------------------------------------------------------- voter file
def voterfiles(voters: DataFrame, recipe: str = "standard",
               cutoff: dt.date = AGE_REPAIR_CUTOFF, repaired_age: int = AGE_REPAIR_VALUE) -> DataFrame:
    """Voters with their match key; keyless voters dropped; AGE set to
    ``repaired_age`` where the birth date is a placeholder before ``cutoff``."""
    age = (F.when(F.col("DATE_OF_BIRTH") < F.lit(cutoff), F.lit(repaired_age).cast("bigint"))
           .otherwise(F.col("AGE")))
    return (voters.withColumn("AGE", age)
            .withColumn("donor_id", voter_key(recipe))
            .where(F.col("donor_id").isNotNull()))


VOTERFILES_SQL = """
select * replace (case when DATE_OF_BIRTH < date '1901-12-31' then 49 else AGE end as AGE),
       substring(FIRST_NAME, 1, 3) || substring(LAST_NAME, 1, 4) || RESIDENTIAL_ZIP
         || substring(RESIDENTIAL_CITY, 1, 1) || substring(RESIDENTIAL_ADDRESS1, 1, 2) as donor_id
from voter_registrations
where (substring(FIRST_NAME, 1, 3) || substring(LAST_NAME, 1, 4) || RESIDENTIAL_ZIP
         || substring(RESIDENTIAL_CITY, 1, 1) || substring(RESIDENTIAL_ADDRESS1, 1, 2)) is not null
"""


# ------------------------------------------------------------------ donors
def latest_attributes(lines: DataFrame) -> DataFrame:
    """Per non-NULL key, name, occupation and address from its latest line: greatest
    report_year (NULLs last), then contribution_id, then filed_at."""
    keyed = lines.where(F.col("donor_id").isNotNull()).select(
        "donor_id", *[c for c in IDENTITY_COLUMNS if c != "street_name_type"],
        F.col("street_name_post_type").alias("street_name_type"),
        "report_year", "contribution_id", "filed_at")
    latest = first_per_key(keyed, "donor_id", [F.col("report_year").desc_nulls_last(),
                                               F.col("contribution_id").desc_nulls_last(),
                                               F.col("filed_at").desc_nulls_last()])
    return latest.select("donor_id", *IDENTITY_COLUMNS)


def donor_profile(filings: DataFrame, recipe: str = "standard") -> DataFrame:
    """One row per donor key plus one for the NULL key: latest identity, giving per
    cycle and lifetime totals by party and office.  The NULL-key row keeps its
    totals but has NULL identity and cycle values."""
    lines = keyed_lines(filings, recipe)
    totals = per_donor(per_contribution(lines))
    profile = totals.join(latest_attributes(lines), "donor_id", "left")
    cycles = F.when(F.col("donor_id").isNull(), null_cycles()).otherwise(F.col("cycles"))
    return profile.withColumn("cycles", cycles).select(*PROFILE_COLUMNS)


def _bucket_sql() -> str:
    parts = []
    conds = [("republican", "candidate_party = 'REPUBLICAN'"),
             ("democrat", "candidate_party = 'DEMOCRAT'")]
    out = ["count(contribution_amount) as total_donations_made_all_time",
           "coalesce(sum(contribution_amount), 0) as total_dollars_all_time"]
    for name, cond in conds:
        out.append(f"count(*) filter (where contribution_amount > 0 and {cond}) as {name}_donations")
        out.append(f"coalesce(sum(contribution_amount) filter (where contribution_amount > 0 and {cond}), 0) as {name}_dollars")
    other = "candidate_party not in ('REPUBLICAN', 'DEMOCRAT')"
    out.append(f"coalesce(sum(contribution_amount) filter (where contribution_amount > 0 and {other}), 0) as other_party_dollars")
    out.append(f"count(*) filter (where contribution_amount > 0 and {other}) as other_party_donations")
    offices = [("house", "HOUSE"), ("senate", "SENATE"), ("treasurer", "TREASURER"),
               ("secretary_of_state", "SECRETARY_OF_STATE"), ("governor", "GOVERNOR"),
               ("auditor", "AUDITOR"), ("attorney_general", "ATTORNEY_GENERAL"),
               ("undeclared", "UNDECLARED_DONATIONS")]
    for name, value in offices:
        cond = f"contribution_amount > 0 and candidate_office = '{value}'"
        out.append(f"count(*) filter (where {cond}) as {name}_donations")
        out.append(f"coalesce(sum(contribution_amount) filter (where {cond}), 0) as {name}_dollars")
    named = [n for n, _ in offices if n != "undeclared"]
    out.append("coalesce(sum(contribution_amount), 0) - " + " - ".join(
        f"coalesce(sum(contribution_amount) filter (where contribution_amount > 0 and candidate_office = '{v}'), 0)"
        for n, v in offices if n in named) + " as other_dollars")
    out.append("count(contribution_amount) - " + " - ".join(
        f"count(*) filter (where contribution_amount > 0 and candidate_office = '{v}')"
        for n, v in offices if n in named) + " as other_donations")
    parts.append(",\n       ".join(out))
    return parts[0]


KEY_SQL = ("substring(donor_first_name, 1, 3) || substring(donor_last_name, 1, 4) || donor_zip"
           " || substring(donor_city, 1, 1) || substring(donor_original_address, 1, 2)")

DONOR_CATEGORY_BREAKDOWN_SQL = f"""
select {KEY_SQL} as donor_id,
       {_bucket_sql()}
from contribution_filings
group by 1
"""

_CYCLE_LIST_SQL = ", ".join(
    f"{{'cycle': {c}, 'dollars_donated': max(dollars) filter (where cycle = {c}), "
    f"'donations_made': max(donations) filter (where cycle = {c})}}" for c in CYCLES)

DONOR_PROFILE_SQL = f"""
with k as (select *, {KEY_SQL} as donor_id,
                  try_cast(substring(report_year, 1, 4) as integer) as yr
           from contribution_filings),
buckets as ({DONOR_CATEGORY_BREAKDOWN_SQL}),
by_year as (
  select donor_id, yr, sum(contribution_amount) as dollars,
         count(distinct contribution_id) as donations
  from k where donor_id is not null group by 1, 2),
by_cycle as (
  select donor_id, case when yr = 2000 then 2000
                        when yr between 2001 and 2020 then yr + yr % 2 end as cycle,
         sum(dollars) as dollars, sum(donations) as donations
  from by_year group by 1, 2),
cycles as (
  select donor_id, [{_CYCLE_LIST_SQL}] as cycles from by_cycle group by 1),
latest as (
  select * from (
    select donor_id, donor_first_name, donor_last_name, donor_occupation, donor_city,
           donor_state, donor_zip, donor_zip4, donor_original_address, address_number,
           street_name_pre_directional, street_name, street_name_post_type as street_name_type,
           street_name_post_directional, occupancy_type, occupancy_identifer, usps_box_id,
           row_number() over (partition by donor_id order by report_year desc nulls last,
                              contribution_id desc, filed_at desc) as rn
    from k where donor_id is not null) where rn = 1)
select b.donor_id, l.donor_first_name, l.donor_last_name, l.donor_occupation, l.donor_city,
       l.donor_state, l.donor_zip, l.donor_zip4, l.donor_original_address, l.address_number,
       l.street_name_pre_directional, l.street_name, l.street_name_type,
       l.street_name_post_directional, l.occupancy_type, l.occupancy_identifer, l.usps_box_id,
       coalesce(c.cycles, [{", ".join(f"{{'cycle': {c}, 'dollars_donated': null, 'donations_made': null}}" for c in CYCLES)}]) as cycles,
       b.* exclude (donor_id)
from buckets b left join latest l on b.donor_id = l.donor_id
left join cycles c on b.donor_id = c.donor_id
"""


def donor_professions(profile: DataFrame, rules) -> DataFrame:
    """Per profile row (NULL key included): the occupation and its first-match label
    (``token``), 'UNK' when NULL or unmatched."""
    return profile.select("donor_id", "donor_occupation",
                          first_match_label(F.col("donor_occupation"), rules).alias("token"))


FIRST_MATCH_SQL = """
select o.donor_occupation, coalesce(m.career, 'UNK') as label, m.rule_no
from occ o left join (
  select donor_occupation, arg_min(career, rule_no) as career, min(rule_no) as rule_no
  from occ join career_rules r on regexp_matches(occ.donor_occupation, r.token)
  group by 1) m on o.donor_occupation = m.donor_occupation
"""

DONOR_PROFESSIONS_SQL = f"""
with p as ({DONOR_PROFILE_SQL}),
occ as (select distinct donor_occupation from p where donor_occupation is not null),
fm as ({FIRST_MATCH_SQL})
select p.donor_id, p.donor_occupation, coalesce(fm.label, 'UNK') as token
from p left join fm on p.donor_occupation = fm.donor_occupation
"""


def donors(profile: DataFrame, rules) -> DataFrame:
    """Keyed donor profiles with their profession label after the occupation."""
    rules = as_rules(rules)
    return (profile.where(F.col("donor_id").isNotNull())
            .withColumn("donor_profession", first_match_label(F.col("donor_occupation"), rules))
            .select(*DONOR_COLUMNS))


DONORS_SQL = f"""
with p as ({DONOR_PROFILE_SQL}),
occ as (select distinct donor_occupation from p where donor_occupation is not null),
fm as ({FIRST_MATCH_SQL})
select p.donor_id, p.donor_first_name, p.donor_last_name, p.donor_occupation,
       coalesce(fm.label, 'UNK') as donor_profession,
       p.* exclude (donor_id, donor_first_name, donor_last_name, donor_occupation)
from p left join fm on p.donor_occupation = fm.donor_occupation
where p.donor_id is not null
"""


def donor_careers(donors_df: DataFrame, rules) -> DataFrame:
    """A row per donor and matching career rule; NULL occupations read as
    'No Occupation Listed' (and are written so); unmatched donors drop out."""
    filled = donors_df.withColumn(
        "donor_occupation", F.coalesce(F.col("donor_occupation"), F.lit(NO_OCCUPATION)))
    return (filled.withColumn("_match", F.explode(all_matches(F.col("donor_occupation"), rules)))
            .withColumn("career", F.col("_match.career")).drop("_match"))


DONOR_CAREERS_SQL = f"""
with d as (select * replace (coalesce(donor_occupation, 'No Occupation Listed') as donor_occupation)
           from ({DONORS_SQL}))
select d.*, r.career from d join career_rules r on regexp_matches(d.donor_occupation, r.token)
"""


# ------------------------------------------------------------ model tables
VOTER_IDENTITY = [("FIRST_NAME", "voter_first_name"), ("LAST_NAME", "voter_last_name")]
VOTER_DETAILS = [("AGE", "voter_age"), ("PARTY_AFFILIATION", "voter_party_affiliation"),
                 ("RESIDENTIAL_CITY", "voter_city"), ("RESIDENTIAL_STATE", "voter_state"),
                 ("RESIDENTIAL_ZIP", "voter_zip")]
MODEL_GIVING = ["cycles", "total_donations_made_all_time", "total_dollars_all_time"] + [
    c for c in BUCKET_COLUMNS[2:] if not c.startswith("other_party")]


def one_voter_per_key(voterfiles_df: DataFrame) -> DataFrame:
    """The voter kept for each key: first by last name, first name, birth date and
    voter id, ascending with NULLs last."""
    order = [F.col(c).asc_nulls_last() for c in
             ("LAST_NAME", "FIRST_NAME", "DATE_OF_BIRTH", "SOS_VOTERID")]
    return first_of_few(voterfiles_df, "donor_id", order)


def donor_status(total: str = "total_dollars_all_time"):
    """1 for positive lifetime dollars, 0 for zero or none, NULL for a net refund."""
    t = F.col(total)
    return F.when(t > 0, 1).when(t.isNull() | (t == 0), 0).cast("int")


def _model_base(voterfiles_df: DataFrame, donors_df: DataFrame, extra, giving) -> DataFrame:
    kept = one_voter_per_key(voterfiles_df)
    cols = voterfiles_df.columns
    voters = kept.select("donor_id", *[F.col(a).alias(b) for a, b in VOTER_IDENTITY + VOTER_DETAILS],
                         *extra(cols))
    d = donors_df.select("donor_id", "donor_occupation", "donor_profession", *giving)
    return voters.join(d, "donor_id", "left")


def targeting_model_data(voterfiles_df: DataFrame, donors_df: DataFrame) -> DataFrame:
    """One voter per key with giving features, general-election history
    (``voted``, 2000-2020) and the donor label."""
    def extra(cols):
        return [F.array(*[history_value(cols, "GENERAL", y, 11) for y in HISTORY_YEARS]).alias("voted")]
    base = _model_base(voterfiles_df, donors_df, extra, MODEL_GIVING)
    return base.select("donor_id", "voter_first_name", "voter_last_name", "donor_occupation",
                       "donor_profession", *[b for _, b in VOTER_DETAILS], *MODEL_GIVING,
                       "voted", donor_status().alias("donor_status"))


def targeting_model_input(voterfiles_df: DataFrame, donors_df: DataFrame) -> DataFrame:
    """One voter per key with lifetime dollars, general and primary history and the
    donor label."""
    def extra(cols):
        return ([history_value(cols, "GENERAL", y, 11).alias(f"GENERAL_{y}") for y in HISTORY_YEARS]
                + [history_value(cols, "PRIMARY", y).alias(f"PRIMARY_{y}") for y in PRIMARY_YEARS])
    base = _model_base(voterfiles_df, donors_df, extra, ["total_dollars_all_time"])
    return base.select("donor_id", "voter_first_name", "voter_last_name", "donor_occupation",
                       "donor_profession", *[b for _, b in VOTER_DETAILS], "total_dollars_all_time",
                       *[f"GENERAL_{y}" for y in HISTORY_YEARS],
                       *[f"PRIMARY_{y}" for y in PRIMARY_YEARS],
                       donor_status().alias("donor_status"))


def _kept_voters_sql(select_list: str) -> str:
    return f"""
kept as (
  select * from (
    select *, row_number() over (partition by donor_id order by LAST_NAME asc nulls last,
             FIRST_NAME asc nulls last, DATE_OF_BIRTH asc nulls last, SOS_VOTERID asc nulls last) as rn
    from ({VOTERFILES_SQL})) where rn = 1),
kv as (select donor_id, FIRST_NAME as voter_first_name, LAST_NAME as voter_last_name,
              AGE as voter_age, PARTY_AFFILIATION as voter_party_affiliation,
              RESIDENTIAL_CITY as voter_city, RESIDENTIAL_STATE as voter_state,
              RESIDENTIAL_ZIP as voter_zip, {select_list} from kept)"""


_GENERAL_BY_YEAR = {}
for _date in ["2000_11_07", "2001_11_06", "2002_11_05", "2003_11_04", "2004_11_02", "2005_11_08",
              "2006_11_07", "2007_11_06", "2008_11_04", "2008_11_18", "2009_11_03", "2010_11_02",
              "2011_11_08", "2012_11_06", "2013_11_05", "2014_11_04", "2015_11_03", "2016_11_08",
              "2017_11_07", "2018_11_06", "2019_11_05", "2020_11_03"]:
    _GENERAL_BY_YEAR.setdefault(int(_date[:4]), f"GENERAL_{_date}")
_PRIMARY_BY_YEAR = {int(d[:4]): f"PRIMARY_{d}" for d in [
    "2000_03_07", "2002_05_07", "2004_03_02", "2005_05_03", "2006_05_02", "2007_05_08",
    "2008_03_04", "2009_05_05", "2010_05_04", "2011_05_03", "2012_03_06", "2013_05_07",
    "2014_05_06", "2015_05_05", "2016_03_15", "2017_05_02", "2018_05_08", "2019_05_07",
    "2020_04_28"]}

_MODEL_GIVING_SQL = ", ".join("d." + c for c in MODEL_GIVING)

TARGETING_MODEL_DATA_SQL = f"""
with d as ({DONORS_SQL}),
{_kept_voters_sql("[" + ", ".join(_GENERAL_BY_YEAR[y] for y in HISTORY_YEARS) + "] as voted")}
select kv.donor_id, voter_first_name, voter_last_name, d.donor_occupation, d.donor_profession,
       voter_age, voter_party_affiliation, voter_city, voter_state, voter_zip,
       {_MODEL_GIVING_SQL}, voted,
       cast(case when d.total_dollars_all_time > 0 then 1
                 when d.total_dollars_all_time is null or d.total_dollars_all_time = 0 then 0 end as integer) as donor_status
from kv left join d on kv.donor_id = d.donor_id
"""

TARGETING_MODEL_INPUT_SQL = f"""
with d as ({DONORS_SQL}),
{_kept_voters_sql(", ".join([f"{_GENERAL_BY_YEAR[y]} as GENERAL_{y}" for y in HISTORY_YEARS] + [f"{_PRIMARY_BY_YEAR[y]} as PRIMARY_{y}" for y in PRIMARY_YEARS]))}
select kv.donor_id, voter_first_name, voter_last_name, d.donor_occupation, d.donor_profession,
       voter_age, voter_party_affiliation, voter_city, voter_state, voter_zip,
       d.total_dollars_all_time,
       {", ".join(f"GENERAL_{y}" for y in HISTORY_YEARS)},
       {", ".join(f"PRIMARY_{y}" for y in PRIMARY_YEARS)},
       cast(case when d.total_dollars_all_time > 0 then 1
                 when d.total_dollars_all_time is null or d.total_dollars_all_time = 0 then 0 end as integer) as donor_status
from kv left join d on kv.donor_id = d.donor_id
"""


# ----------------------------------------------------------------- extract
def contribution_extract(contributions_df: DataFrame, donors_df: DataFrame,
                         careers_df: DataFrame | None, elections_candidates_df: DataFrame,
                         voterfiles_df: DataFrame, zip_county: DataFrame,
                         as_of: dt.date | None = SNAPSHOT_DATE, career_col: str = "career",
                         rules=None) -> DataFrame:
    """Each contribution with donor state, ZIP, career (greatest label) and age
    (calendar years to ``as_of``, today when None, from the earliest birth date
    on the key),
    candidate party and office, and county.  A ZIP under two counties doubles the
    row, and so does a candidacy listed with two parties or offices.

    With ``careers_df`` None the career is taken from ``rules`` on each donor's
    occupation directly (the greatest label among its matching rules), which
    equals the careers-table maximum and reads the donors only once."""
    if careers_df is None:
        text = F.coalesce(F.col("donor_occupation"), F.lit(NO_OCCUPATION))
        labels = F.transform(all_matches(text, as_rules(rules)), lambda m: m["career"])
        donor_info = donors_df.select("donor_id", "donor_state", "donor_zip",
                                      F.array_max(labels).alias("donor_career"))
    else:
        career = careers_df.groupBy("donor_id").agg(F.max(career_col).alias("donor_career"))
        donor_info = (donors_df.select("donor_id", "donor_state", "donor_zip")
                      .join(career, "donor_id", "left"))
    born = voterfiles_df.groupBy("donor_id").agg(F.min("DATE_OF_BIRTH").alias("_born"))
    cand = (elections_candidates_df
            .select("election_id", "candidate_id", "candidate_party", "candidate_office").distinct())
    counties = (zip_county.select(
        F.col("zip").cast("string").alias("_zip_text"), F.col("zip").alias("fip_zip"),
        F.col("state").alias("fip_state"), F.col("COUNTYNAME").alias("fip_countyname"),
        F.col("STCOUNTYFP").alias("fip_stcountyfp")))
    out = (contributions_df
           .join(donor_info.join(born, "donor_id", "full"), "donor_id", "left")
           .join(cand, ["election_id", "candidate_id"], "left"))
    out = out.join(counties, out.donor_zip == counties._zip_text, "left")
    end_year = F.year(F.current_date()) if as_of is None else F.lit(as_of.year)
    age = (end_year - F.year("_born")).cast("bigint")
    return out.select("contribution_id", "donor_id", "donor_state", "donor_zip", "donor_career",
                      age.alias("donor_age"), "contribution_amount", "contribution_year",
                      "candidate_party", "candidate_office", "fip_zip", "fip_state",
                      "fip_countyname", "fip_stcountyfp")


CONTRIBUTION_EXTRACT_SQL = f"""
with c as ({CONTRIBUTIONS_SQL}),
d as ({DONORS_SQL}),
car as (select donor_id, max(career) as donor_career from ({DONOR_CAREERS_SQL}) group by 1),
born as (select donor_id, min(DATE_OF_BIRTH) as b from ({VOTERFILES_SQL}) group by 1),
cand as (select distinct election_id, candidate_id, candidate_party, candidate_office
         from ({ELECTIONS_CANDIDATES_SQL}))
select c.contribution_id, c.donor_id, d.donor_state, d.donor_zip, car.donor_career,
       2021 - year(born.b) as donor_age, c.contribution_amount, c.contribution_year,
       cand.candidate_party, cand.candidate_office,
       z.zip as fip_zip, z.state as fip_state, z.COUNTYNAME as fip_countyname,
       z.STCOUNTYFP as fip_stcountyfp
from c left join d on c.donor_id = d.donor_id
left join car on c.donor_id = car.donor_id
left join born on c.donor_id = born.donor_id
left join cand on c.election_id = cand.election_id and c.candidate_id = cand.candidate_id
left join zip_county z on d.donor_zip = cast(z.zip as varchar)
"""
