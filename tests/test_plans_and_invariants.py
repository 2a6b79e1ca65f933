"""Invariants between tables, and checks on the physical plans Spark chooses."""

import re

import pytest
from pyspark.sql import functions as F

from donorlens import compare, jobs
from donorlens.plans import builds, linkage
from donorlens.sources.tables import Tables
from tests.conftest import data_dir
from tests.rows import voter, voters

SLOW_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                  "PythonUDF")

PLANNED = ["build_contribution_extract", "build_targeting_model_data", "build_targeting_model_input",
           "build_donor_careers", "giving_by_county_cycle", "giving_by_profession", "top_donors_per_cycle",
           "match_rate_by_recipe", "career_rule_coverage", "household_giving", "giving_by_voter_party",
           "classify_occupations_all_matches", "voter_turnout_by_election", "committee_rolling_receipts"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_pairwise_operators(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [op for op in SLOW_OPERATORS if op in text], text


def test_filters_and_columns_reach_the_scan(spark):
    t = Tables(spark, data_dir("sf0.001"))
    text = plan_text(linkage.qa_donor_keys(t.filings))
    assert "EqualTo(donor_state,OH)" in text
    scanned = re.search(r"FileScan parquet [^\[]*\[([^\]]*)\]", text).group(1)
    assert "donor_state" in scanned
    assert "donor_occupation" not in scanned and "candidate_party" not in scanned


def test_donor_build_has_at_most_two_joins(spark):
    t = Tables(spark, data_dir("sf0.001"))
    text = plan_text(builds.donors(builds.donor_profile(t.filings), t.rules))
    assert len(re.findall(r"Join ", text)) <= 2


def test_picking_one_voter_per_key_sorts_the_voter_file_once(spark):
    base = [voter(SOS_VOTERID="3", LAST_NAME="WALKERS"), voter(SOS_VOTERID="2"), voter(SOS_VOTERID="1"),
            voter(SOS_VOTERID="1"), voter(SOS_VOTERID="4", DATE_OF_BIRTH=None), voter(SOS_VOTERID="5", FIRST_NAME="BOB")]
    kept = builds.one_voter_per_key(builds.voterfiles(voters(spark, base)))
    assert sorted(r.SOS_VOTERID for r in kept.collect()) == ["1", "5"]
    assert len(re.findall(r"\bSort \[", plan_text(kept).split("Initial Plan")[-1])) == 1


def test_table_invariants(spark):
    t = Tables(spark, data_dir("odd"))
    profile = builds.donor_profile(t.filings)
    donors = builds.donors(profile, t.rules)
    vf = builds.voterfiles(t.voters)
    for df in (donors, builds.targeting_model_data(vf, donors), builds.targeting_model_input(vf, donors)):
        row = df.agg(F.count("donor_id").alias("n"), F.countDistinct("donor_id").alias("d"),
                     F.count(F.lit(1)).alias("rows")).first()
        assert row.n == row.d == row.rows
    assert (builds.targeting_model_data(vf, donors).count()
            == vf.select("donor_id").distinct().count())
    total = t.filings.agg(F.sum("contribution_amount")).first()[0]
    assert profile.agg(F.sum("total_dollars_all_time")).first()[0] == total
    matched = linkage.qa_matched_keys(t.filings, t.voters).first()[0]
    assert matched <= linkage.qa_voter_keys(t.voters).first()[0]
    assert matched <= linkage.qa_donor_keys(t.filings).first()[0]


def test_results_do_not_depend_on_partitioning(spark):
    t = Tables(spark, data_dir("odd"))
    base = compare.spark_rows(builds.donors(builds.donor_profile(t.filings), t.rules))
    shuffled = t.filings.repartition(5, "committee_name").sortWithinPartitions(F.rand(7))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = compare.spark_rows(builds.donors(builds.donor_profile(shuffled), t.rules))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert again == base


def test_lines_are_not_sorted_by_candidacy(spark):
    """All lines of a campaign share a candidacy, so such a sort would need memory for all of them in one task."""
    t = Tables(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        candidacies = builds.elections_candidates(t.filings, builds.elections(t.calendar)).localCheckpoint()
        text = plan_text(builds.contributions(t.filings, candidacies))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in text and "Sort" not in text
