"""Declared schemas of the raw tables the jobs read.

Readers enforce these column types; columns beyond them pass through.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, DT, TS = T.StringType(), T.LongType(), T.DecimalType(18, 2), T.DateType(), T.TimestampType()

CONTRIBUTION_COLUMNS = [
    ("contribution_id", L), ("contribution_amount", D), ("contribution_date", DT),
    ("report_year", S), ("donor_first_name", S), ("donor_last_name", S), ("donor_zip", S),
    ("donor_zip4", S), ("donor_city", S), ("donor_state", S), ("donor_original_address", S),
    ("donor_occupation", S), ("address_number", S), ("street_name_pre_directional", S),
    ("street_name", S), ("street_name_post_type", S), ("street_name_post_directional", S),
    ("occupancy_type", S), ("occupancy_identifer", S), ("usps_box_id", S),
    ("candidate_first_name", S), ("candidate_last_name", S), ("candidate_party", S),
    ("candidate_office", S), ("office_district", S), ("committee_name", S), ("filed_at", TS),
]

# Election dates of the voter file's history columns, as they appear in its column names.
GENERAL_ELECTION_DATES = [
    "2000_11_07", "2001_11_06", "2002_11_05", "2003_11_04", "2004_11_02", "2005_11_08",
    "2006_11_07", "2007_11_06", "2008_11_04", "2008_11_18", "2009_11_03", "2010_11_02",
    "2011_11_08", "2012_11_06", "2013_11_05", "2014_11_04", "2015_11_03", "2016_11_08",
    "2017_11_07", "2018_11_06", "2019_11_05", "2020_11_03",
]
PRIMARY_ELECTION_DATES = [
    "2000_03_07", "2002_05_07", "2004_03_02", "2005_05_03", "2006_05_02", "2007_05_08",
    "2008_03_04", "2009_05_05", "2010_05_04", "2011_05_03", "2012_03_06", "2013_05_07",
    "2014_05_06", "2015_05_05", "2016_03_15", "2017_05_02", "2018_05_08", "2019_05_07",
    "2020_04_28",
]

VOTER_COLUMNS = [
    ("SOS_VOTERID", S), ("FIRST_NAME", S), ("LAST_NAME", S), ("DATE_OF_BIRTH", DT), ("AGE", L),
    ("PARTY_AFFILIATION", S), ("RESIDENTIAL_ADDRESS1", S), ("RESIDENTIAL_CITY", S),
    ("RESIDENTIAL_STATE", S), ("RESIDENTIAL_ZIP", S),
] + [(f"GENERAL_{d}", S) for d in GENERAL_ELECTION_DATES] + [
    (f"PRIMARY_{d}", S) for d in PRIMARY_ELECTION_DATES]

ELECTION_COLUMNS = [
    ("election_id", S), ("seat", S), ("district", L), ("year", L), ("running_years", S),
]

ZIP_COUNTY_COLUMNS = [("zip", L), ("state", S), ("COUNTYNAME", S), ("STCOUNTYFP", L)]

CAREER_RULE_COLUMNS = [("rule_no", L), ("token", S), ("career", S)]


def struct_of(columns) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])


CONTRIBUTIONS = struct_of(CONTRIBUTION_COLUMNS)
VOTERS = struct_of(VOTER_COLUMNS)
ELECTIONS = struct_of(ELECTION_COLUMNS)
ZIP_COUNTY = struct_of(ZIP_COUNTY_COLUMNS)
CAREER_RULES = struct_of(CAREER_RULE_COLUMNS)

TABLE_SCHEMAS = {
    "contribution_filings": CONTRIBUTIONS,
    "voter_registrations": VOTERS,
    "election_calendar": ELECTIONS,
    "zip_county": ZIP_COUNTY,
    "career_rules": CAREER_RULES,
}
