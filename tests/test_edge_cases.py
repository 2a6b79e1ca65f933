"""Hand-built edge cases for keys, cycles, buckets, labels and the builds."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from donorlens.functions.keys import candidate_key, donor_key, match_key
from donorlens.functions.rules import default_profession_rules, first_match_label
from donorlens.plans import builds
from tests.rows import calendar, filing, filings, rules, voter, voters

CAREERS = [(1, "ATTORNEY", "Legal"), (2, "LAW", "Legal"), (3, "TEACHER", "Education"),
           (4, "PROF", "Education"), (5, "PROFESSOR", "Education"), (6, "^RETIR", "Retired"),
           (7, "BANK.*ER", "Finance"), (8, "No Occupation Listed", "No Occupation Listed")]


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_match_key_recipes(spark):
    df = spark.createDataFrame([("ALICE", "WALKER", "43004", "COLUMBUS", "12 OAK ST"),
                                ("JO", "LI", "43004", "LIMA", "5 ELM ST"),
                                ("JOSÉ", "NUÑEZ ", "43004", "LIMA", "5 ELM ST"),
                                ("ANA", None, "43004", "LIMA", "5 ELM ST")],
                               "f string, l string, z string, c string, a string")
    parts = ("f", "l", "z", "c", "a")
    out = df.select(*[match_key(parts, r).alias(r) for r in ("standard", "qa", "initial")]).collect()
    assert tuple(out[0]) == ("ALIWALK43004C12", "ALIWALK43004CO12", "AWALKER43004COLU12")
    assert out[1]["standard"] == "JOLI43004L5 "
    assert out[2]["standard"] == "JOSNUÑE43004L5 "
    assert out[2]["initial"] == "JNUÑEZ 43004LIMA5 "
    assert out[3]["standard"] is None


def test_candidate_key_can_collide(spark):
    df = spark.createDataFrame([("MARA", "STONE", "DEMOCRAT"), ("MAX", "SHORE", "DEMOCRAT"),
                                ("MAX", None, "DEMOCRAT")], "f string, l string, p string")
    out = [r[0] for r in df.select(candidate_key("f", "l", "p")).collect()]
    assert out == ["MASED", "MASED", None]


def test_default_rules_first_match(spark):
    texts = ["ARCHITECT", "REAL ESTATE", "RETIRED TEACHER", "MANAGER", "PLUMBER", "attorney", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(first_match_label(F.col("t"), default_profession_rules())).collect()]
    assert got == ["Technology", "Government", "Education", "No Occupation Listed",
                   "Industrial/Manufacturing", "UNK", "UNK"]


def test_profile_cycles_buckets_and_null_key(spark):
    rows = [
        filing(contribution_id=1, report_year="1999", contribution_amount=10),
        filing(contribution_id=2, report_year="2000", contribution_amount=10),
        filing(contribution_id=3, report_year="2001", contribution_amount=10),
        filing(contribution_id=4, report_year="2021", contribution_amount=10),
        # one id filed twice in 2019 counts once there; a NULL amount in 2020 counts as a gift
        filing(contribution_id=5, report_year="2019", contribution_amount=5),
        filing(contribution_id=5, report_year="2019", contribution_amount=5),
        filing(contribution_id=6, report_year="2020", contribution_amount=None),
        # residual bucket: house, a house refund and an undeclared gift
        filing(contribution_id=7, report_year="1998", contribution_amount=100),
        filing(contribution_id=8, report_year="1998", contribution_amount=-30),
        filing(contribution_id=9, report_year="1998", contribution_amount=20,
               candidate_office="UNDECLARED_DONATIONS", candidate_party=None),
        # two lines without ZIP make the NULL key
        filing(contribution_id=10, donor_zip=None, contribution_amount=3),
        filing(contribution_id=11, donor_zip=None, contribution_amount=4),
    ]
    profile = builds.donor_profile(filings(spark, rows))
    alice = one(profile.where(F.col("donor_id") == "ALIWALK43004C12"))
    cycles = {c["cycle"]: (c["dollars_donated"], c["donations_made"]) for c in alice["cycles"]}
    assert [c["cycle"] for c in alice["cycles"]] == list(range(2000, 2021, 2))
    assert cycles[2000] == (Decimal("10.00"), 1)
    assert cycles[2002] == (Decimal("10.00"), 1)
    assert cycles[2020] == (Decimal("10.00"), 2)
    assert cycles[2004] == (None, None)
    assert alice["total_dollars_all_time"] == Decimal("140.00")
    assert alice["total_donations_made_all_time"] == 9
    assert alice["undeclared_dollars"] == Decimal("20.00")
    assert alice["democrat_dollars"] == Decimal("150.00")
    assert alice["house_dollars"] == Decimal("150.00")
    assert alice["house_donations"] == 7
    assert alice["other_dollars"] == Decimal("-10.00")
    assert alice["other_donations"] == 2
    null_row = one(profile.where(F.col("donor_id").isNull()))
    assert null_row["total_dollars_all_time"] == Decimal("7.00")
    assert null_row["donor_first_name"] is None
    assert all(c["dollars_donated"] is None for c in null_row["cycles"])
    donors = builds.donors(profile, rules(spark, CAREERS))
    assert donors.where(F.col("donor_id").isNull()).count() == 0


def test_latest_line_wins_and_keeps_its_nulls(spark):
    rows = [filing(contribution_id=1, report_year="2018", donor_occupation="NURSE"),
            filing(contribution_id=2, report_year="2020", donor_occupation=None),
            filing(contribution_id=3, report_year=None, donor_occupation="CHEF")]
    profile = builds.donor_profile(filings(spark, rows))
    row = one(builds.donors(profile, rules(spark, CAREERS)))
    assert row["donor_occupation"] is None and row["donor_profession"] == "UNK"
    tie = [filing(contribution_id=1, report_year="2020", donor_city="COLUMBUS"),
           filing(contribution_id=2, report_year="2020", donor_city="CLEVELAND",
                  donor_occupation="TEACHER")]
    lines = filings(spark, tie)
    latest = one(builds.latest_attributes(lines.withColumn("donor_id", donor_key())
                                          .withColumn("donor_id", F.lit("K"))))
    assert latest["donor_occupation"] == "TEACHER"


def test_donor_careers_repeat_per_rule_and_fill(spark):
    rows = [filing(contribution_id=1, donor_first_name="ANN", donor_occupation="LAW PROFESSOR"),
            filing(contribution_id=2, donor_first_name="BEA", donor_occupation="CHEF"),
            filing(contribution_id=3, donor_first_name="CAL", donor_occupation=None)]
    r = rules(spark, CAREERS)
    donors = builds.donors(builds.donor_profile(filings(spark, rows)), r)
    careers = builds.donor_careers(donors, r).select("donor_first_name", "donor_occupation", "career")
    got = sorted(tuple(x) for x in careers.collect())
    assert got == [("ANN", "LAW PROFESSOR", "Education"), ("ANN", "LAW PROFESSOR", "Education"),
                   ("ANN", "LAW PROFESSOR", "Legal"),
                   ("CAL", "No Occupation Listed", "No Occupation Listed")]


def test_elections_split_and_candidate_assignment(spark):
    cal = calendar(spark, [
        {"election_id": "E1", "seat": "GOVERNOR", "district": None, "year": 2018, "running_years": "2017 2018"},
        {"election_id": "E2", "seat": "HOUSE", "district": 1, "year": 2018, "running_years": "2017  2018"},
        {"election_id": "E3", "seat": "HOUSE", "district": 1, "year": 2019, "running_years": "2018 2019 "},
        {"election_id": "E4", "seat": "SENATE", "district": 2, "year": 2018, "running_years": ""},
        {"election_id": "E5", "seat": "SENATE", "district": 3, "year": 2018, "running_years": None},
    ])
    el = {r["election_id"]: r["running_years"] for r in builds.elections(cal).collect()}
    assert el["E2"] == ["2017", "", "2018"] and el["E3"] == ["2018", "2019", ""]
    assert el["E4"] == [""] and el["E5"] == []
    rows = [filing(contribution_id=1, candidate_office="GOVERNOR", office_district="NA"),
            filing(contribution_id=2, candidate_office="HOUSE", office_district="1"),
            filing(contribution_id=3, candidate_office="HOUSE", office_district="01")]
    f = filings(spark, rows)
    ec = builds.elections_candidates(f, builds.elections(cal))
    facts = builds.contributions(f, ec)
    got = sorted((r["contribution_id"], r["election_id"]) for r in facts.collect())
    assert got == [(1, "E1"), (2, "E2"), (2, "E3"), (3, None)]
    literal = builds.contributions(f, ec, normalize_district=False)
    assert {r["election_id"] for r in literal.where("contribution_id = 1").collect()} == {None}


def test_voterfiles_age_repair_and_keys(spark):
    rows = [voter(SOS_VOTERID="OH1", DATE_OF_BIRTH=dt.date(1901, 12, 30), AGE=119),
            voter(SOS_VOTERID="OH2", DATE_OF_BIRTH=dt.date(1901, 12, 31), AGE=119),
            voter(SOS_VOTERID="OH3", DATE_OF_BIRTH=None, AGE=30),
            voter(SOS_VOTERID="OH4", RESIDENTIAL_ADDRESS1=None)]
    out = {r["SOS_VOTERID"]: r for r in builds.voterfiles(voters(spark, rows)).collect()}
    assert set(out) == {"OH1", "OH2", "OH3"}
    assert out["OH1"]["AGE"] == 49 and out["OH2"]["AGE"] == 119 and out["OH3"]["AGE"] == 30
    assert out["OH1"]["DATE_OF_BIRTH"] == dt.date(1901, 12, 30)


def test_model_tables_pick_voter_label_and_history(spark):
    vrows = [voter(SOS_VOTERID="OH2", FIRST_NAME="ALICIA", GENERAL_2008_11_04=None,
                   GENERAL_2008_11_18="X"),
             voter(SOS_VOTERID="OH1", FIRST_NAME="ALICE", GENERAL_2008_11_04=None,
                   GENERAL_2008_11_18="X", PRIMARY_2008_03_04="D"),
             voter(SOS_VOTERID="OH3", FIRST_NAME="BOB", LAST_NAME="ZED")]
    vf = builds.voterfiles(voters(spark, vrows))
    frows = [filing(contribution_id=1, contribution_amount=5),
             filing(contribution_id=2, donor_first_name="BOB", donor_last_name="ZED",
                    contribution_amount=-5)]
    donors = builds.donors(builds.donor_profile(filings(spark, frows)), rules(spark, CAREERS))
    data = {r["donor_id"]: r for r in builds.targeting_model_data(vf, donors).collect()}
    alice = data["ALIWALK43004C12"]
    assert alice["voter_first_name"] == "ALICE" and alice["donor_status"] == 1
    assert alice["voted"][8] is None and len(alice["voted"]) == 21
    assert data["BOBZED43004C12"]["donor_status"] is None
    inp = {r["donor_id"]: r for r in builds.targeting_model_input(vf, donors).collect()}
    assert inp["ALIWALK43004C12"]["PRIMARY_2008"] == "D"
    assert inp["ALIWALK43004C12"]["GENERAL_2008"] is None


def test_donor_status_values(spark):
    df = spark.createDataFrame([(Decimal("5"),), (Decimal("0"),), (None,), (Decimal("-5"),)],
                               "total_dollars_all_time decimal(28,2)")
    assert [r[0] for r in df.select(builds.donor_status()).collect()] == [1, 0, 0, None]


def test_extract_counties_double_and_leading_zero_zip(spark, scratch):
    zc = spark.createDataFrame([(43004, "OH", "A", 39001), (43004, "OH", "B", 39003),
                                (2134, "MA", "C", 25025)],
                               "zip bigint, state string, COUNTYNAME string, STCOUNTYFP bigint")
    frows = [filing(contribution_id=1), filing(contribution_id=2, donor_first_name="ZOE",
                                               donor_zip="02134")]
    f = filings(spark, frows)
    cal = calendar(spark, [{"election_id": "E2", "seat": "HOUSE", "district": 1, "year": 2018,
                            "running_years": "2017 2018"}])
    r = rules(spark, CAREERS)
    ec = builds.elections_candidates(f, builds.elections(cal))
    donors = builds.donors(builds.donor_profile(f), r)
    vf = builds.voterfiles(voters(spark, [voter(DATE_OF_BIRTH=dt.date(1980, 12, 31))]))
    out = builds.contribution_extract(builds.contributions(f, ec), donors,
                                      builds.donor_careers(donors, r), ec, vf, zc).collect()
    one_rows = [x for x in out if x["contribution_id"] == 1]
    assert sorted(x["fip_countyname"] for x in one_rows) == ["A", "B"]
    assert all(x["donor_age"] == 41 for x in one_rows)
    zoe = [x for x in out if x["contribution_id"] == 2]
    assert len(zoe) == 1 and zoe[0]["fip_countyname"] is None


def test_fact_table_with_initial_key_leaves_extract_donor_columns_empty(spark):
    f = filings(spark, [filing(contribution_id=1)])
    cal = calendar(spark, [{"election_id": "E2", "seat": "HOUSE", "district": 1, "year": 2018,
                            "running_years": "2017 2018"}])
    r = rules(spark, CAREERS)
    ec = builds.elections_candidates(f, builds.elections(cal))
    donors = builds.donors(builds.donor_profile(f), r)
    vf = builds.voterfiles(voters(spark, [voter()]))
    zc = spark.createDataFrame([(43004, "OH", "A", 39001)],
                               "zip bigint, state string, COUNTYNAME string, STCOUNTYFP bigint")
    facts = builds.contributions(f, ec, recipe="initial")
    row = one(builds.contribution_extract(facts, donors, builds.donor_careers(donors, r), ec, vf, zc))
    assert row["donor_id"] == "AWALKER43004COLU12"
    assert (row["donor_state"], row["donor_zip"], row["donor_career"], row["donor_age"],
            row["fip_countyname"]) == (None, None, None, None, None)


def test_extract_career_is_greatest_label(spark):
    f = filings(spark, [filing(contribution_id=1, donor_occupation="LAW PROFESSOR")])
    cal = calendar(spark, [{"election_id": "E2", "seat": "HOUSE", "district": 1, "year": 2018,
                            "running_years": "2017 2018"}])
    r = rules(spark, CAREERS)
    ec = builds.elections_candidates(f, builds.elections(cal))
    donors = builds.donors(builds.donor_profile(f), r)
    vf = builds.voterfiles(voters(spark, [voter()]))
    zc = spark.createDataFrame([(1, "OH", "A", 39001)],
                               "zip bigint, state string, COUNTYNAME string, STCOUNTYFP bigint")
    facts = builds.contributions(f, ec)
    via_table = one(builds.contribution_extract(facts, donors, builds.donor_careers(donors, r), ec, vf, zc))
    via_rules = one(builds.contribution_extract(facts, donors, None, ec, vf, zc, rules=r))
    assert via_table["donor_career"] == via_rules["donor_career"] == "Legal"


def test_recipes_disagree_on_city_prefix(spark):
    from donorlens.plans import linkage
    f = filings(spark, [filing(donor_city="CANTON")])
    v = voters(spark, [voter(RESIDENTIAL_CITY="CLEVELAND")])
    rates = {r.recipe: r.matched_keys for r in linkage.match_rate_by_recipe(f, v).collect()}
    assert rates == {"standard": 1, "qa": 0, "initial": 0}
