"""Runnable jobs: each takes a session and the folder holding the raw tables
(``<folder>/<table>.parquet``) and returns the job's result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.operators.latest import current_lines
from donorlens.plans import (approx, builds, committees, entities, forecasts, gift_checks, giving, history, linkage, model,
                             occupations, outreach, prospects, publishing, quality, refresh, voters)
from donorlens.session import job_folder, materialize
from donorlens.sources import ingest
from donorlens.sources.storage import TableStore, files_tag, is_file
from donorlens.sources.tables import Tables
from donorlens.streaming import filings as streaming


def _donors(t: Tables) -> DataFrame:
    return builds.donors(builds.donor_profile(t.filings), t.rule_list)


def _elections_candidates(t: Tables) -> DataFrame:
    return builds.elections_candidates(t.filings, builds.elections(t.calendar))


def _stored(spark: SparkSession, root: str, table: str, df: DataFrame) -> DataFrame:
    """Replace ``table`` in the warehouse of these inputs and return what is stored.
    Readers keep the old version until the new one is complete."""
    store = _store(spark, "warehouse", root)
    store.write(table, df, "build")
    return store.read(table)


def build_elections(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "elections", builds.elections(Tables(spark, root).calendar))


def build_elections_candidates(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "elections_candidates", _elections_candidates(Tables(spark, root)))


def build_candidates(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "candidates", builds.candidates(_elections_candidates(Tables(spark, root))))


def build_contributions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _stored(spark, root, "contributions", builds.contributions(t.filings, _elections_candidates(t)))


def build_voterfiles(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "voterfiles", builds.voterfiles(Tables(spark, root).voters))


def build_donor_profile(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "donor_profile", builds.donor_profile(Tables(spark, root).filings))


def build_donor_professions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _stored(spark, root, "donor_professions", builds.donor_professions(builds.donor_profile(t.filings), t.rule_list))


def build_donors(spark: SparkSession, root: str) -> DataFrame:
    """Put the donor profile in place as the coming version of ``donors``, then replace the table
    with a query that reads it: keyed rows with their profession.  Readers see the old table
    until that is complete."""
    t, store = Tables(spark, root), _store(spark, "warehouse", root)
    store.write("donors", builds.donors(store.stage("donors", builds.donor_profile(t.filings)), t.rule_list), "build")
    return store.read("donors")


def build_donor_careers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _stored(spark, root, "donor_careers", builds.donor_careers(_donors(t), t.rule_list))


def build_targeting_model_data(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _stored(spark, root, "targeting_model_data", builds.targeting_model_data(builds.voterfiles(t.voters), _donors(t)))


def build_targeting_model_input(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _stored(spark, root, "targeting_model_input", builds.targeting_model_input(builds.voterfiles(t.voters), _donors(t)))


def build_contribution_extract(spark: SparkSession, root: str) -> DataFrame:
    """The extract from raw tables.  The candidacy assignments feed two joins with
    different columns, so they are materialized once (written and read back) rather than
    recomputed; the donors are read once, with careers taken from the rules."""
    t = Tables(spark, root)
    ec = materialize(_elections_candidates(t), "elections_candidates")
    return _stored(spark, root, "contribution_extract", builds.contribution_extract(
        builds.contributions(t.filings, ec), _donors(t), None,
        ec, builds.voterfiles(t.voters), t.zip_county, rules=t.rule_list))


# ------------------------------------------------------------ current lines
def current_filings(spark: SparkSession, root: str) -> DataFrame:
    """Current state of the filings (latest filing per contribution_id), unstored."""
    return current_lines(Tables(spark, root).filings)


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_lines(Tables(spark, root).filings)


def _current_contributions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    cur = current_lines(t.filings)
    return builds.contributions(cur, builds.elections_candidates(cur, builds.elections(t.calendar)))


# ------------------------------------------------------------------ giving
def donor_category_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return giving.donor_category_breakdown(Tables(spark, root).filings)


def donor_latest_attributes(spark: SparkSession, root: str) -> DataFrame:
    return giving.donor_latest_attributes(Tables(spark, root).filings)


def donor_cycle_pivot(spark: SparkSession, root: str) -> DataFrame:
    return giving.donor_cycle_pivot(Tables(spark, root).filings)


def donor_cycle_history_long(spark: SparkSession, root: str) -> DataFrame:
    return giving.donor_cycle_history_long(_current(spark, root))


def giving_by_cycle_party(spark: SparkSession, root: str) -> DataFrame:
    return giving.giving_by_cycle_party(_current(spark, root))


def giving_by_county_cycle(spark: SparkSession, root: str) -> DataFrame:
    return giving.giving_by_county_cycle(_current(spark, root), Tables(spark, root).zip_county)


def top_donors_per_cycle(spark: SparkSession, root: str) -> DataFrame:
    return giving.top_donors_per_cycle(_current(spark, root))


def top_committees(spark: SparkSession, root: str) -> DataFrame:
    return giving.top_committees(_current(spark, root))


def candidate_receipts(spark: SparkSession, root: str) -> DataFrame:
    return giving.candidate_receipts(_current_contributions(spark, root))


def election_fundraising_summary(spark: SparkSession, root: str) -> DataFrame:
    return giving.election_fundraising_summary(_current_contributions(spark, root),
                                               Tables(spark, root).calendar)


def refunds_by_committee(spark: SparkSession, root: str) -> DataFrame:
    return giving.refunds_by_committee(_current(spark, root))


def small_dollar_share(spark: SparkSession, root: str) -> DataFrame:
    return giving.small_dollar_share(_current(spark, root))


def cross_party_donors(spark: SparkSession, root: str) -> DataFrame:
    return giving.cross_party_donors(_current(spark, root))


def new_donors_per_cycle(spark: SparkSession, root: str) -> DataFrame:
    return giving.new_donors_per_cycle(_current(spark, root))


def donor_retention_by_cycle(spark: SparkSession, root: str) -> DataFrame:
    return giving.donor_retention_by_cycle(_current(spark, root))


def donor_concentration(spark: SparkSession, root: str) -> DataFrame:
    return giving.donor_concentration(_current(spark, root))


def committee_rolling_receipts(spark: SparkSession, root: str) -> DataFrame:
    return giving.committee_rolling_receipts(_current(spark, root))


# ----------------------------------------------------------------- linkage
def donor_match_keys(spark: SparkSession, root: str) -> DataFrame:
    return linkage.donor_match_keys(Tables(spark, root).filings)


def voter_match_keys(spark: SparkSession, root: str) -> DataFrame:
    return linkage.voter_match_keys(Tables(spark, root).voters)


def match_rate_by_recipe(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return linkage.match_rate_by_recipe(t.filings, t.voters)


def qa_matched_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return linkage.qa_matched_keys(t.filings, t.voters)


def qa_voter_keys(spark: SparkSession, root: str) -> DataFrame:
    return linkage.qa_voter_keys(Tables(spark, root).voters)


def qa_donor_keys(spark: SparkSession, root: str) -> DataFrame:
    return linkage.qa_donor_keys(Tables(spark, root).filings)


def match_rate_by_county(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return linkage.match_rate_by_county(t.filings, t.voters, t.zip_county)


def shared_voter_keys(spark: SparkSession, root: str) -> DataFrame:
    return linkage.shared_voter_keys(Tables(spark, root).voters)


def unmatched_donors(spark: SparkSession, root: str) -> DataFrame:
    return linkage.unmatched_donors(_current(spark, root), Tables(spark, root).voters)


def donor_key_fragmentation(spark: SparkSession, root: str) -> DataFrame:
    return linkage.donor_key_fragmentation(_current(spark, root))


def giving_by_voter_party(spark: SparkSession, root: str) -> DataFrame:
    return linkage.giving_by_voter_party(_current(spark, root), builds.voterfiles(Tables(spark, root).voters))


def giving_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    return linkage.giving_by_age_band(_current(spark, root), builds.voterfiles(Tables(spark, root).voters))


def household_giving(spark: SparkSession, root: str) -> DataFrame:
    return linkage.household_giving(_current(spark, root), Tables(spark, root).voters)


def donor_turnout_comparison(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return linkage.donor_turnout_comparison(t.filings, t.voters)


def zip_giving_per_voter(spark: SparkSession, root: str) -> DataFrame:
    return linkage.zip_giving_per_voter(_current(spark, root), Tables(spark, root).voters)


# ------------------------------------------------------------- occupations
def classify_occupations_first_match(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return occupations.classify_occupations_first_match(t.filings, t.rules)


def classify_occupations_all_matches(spark: SparkSession, root: str) -> DataFrame:
    return occupations.classify_occupations_all_matches(_current(spark, root), Tables(spark, root).rule_list)


def career_rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    return occupations.career_rule_coverage(_current(spark, root), Tables(spark, root).rules)


def unclassified_occupations(spark: SparkSession, root: str) -> DataFrame:
    return occupations.unclassified_occupations(_current(spark, root), Tables(spark, root).rules)


def suggest_occupation_careers(spark: SparkSession, root: str) -> DataFrame:
    return occupations.suggest_occupation_careers(_current(spark, root), Tables(spark, root).rules)


def giving_by_profession(spark: SparkSession, root: str) -> DataFrame:
    return occupations.giving_by_profession(_current(spark, root), Tables(spark, root).rules)


def approx_top_occupations(spark: SparkSession, root: str) -> DataFrame:
    return occupations.approx_top_occupations(_current(spark, root))


# ----------------------------------------------------------------- quality
def validate_contribution_filings(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_contribution_filings(Tables(spark, root).filings)


def voter_data_issues(spark: SparkSession, root: str) -> DataFrame:
    return quality.voter_data_issues(Tables(spark, root).voters)


def duplicate_filings_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_filings_report(Tables(spark, root).filings)


def late_filings_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_filings_report(_current(spark, root))


def zip_county_ambiguity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.zip_county_ambiguity(t.zip_county, t.filings)


def overlapping_running_years(spark: SparkSession, root: str) -> DataFrame:
    return quality.overlapping_running_years(builds.elections(Tables(spark, root).calendar))


def candidates_without_election(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.candidates_without_election(t.filings, builds.elections(t.calendar))


def contributions_without_candidate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.contributions_without_candidate(t.filings, builds.elections(t.calendar))


def candidate_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    return quality.candidate_key_collisions(Tables(spark, root).filings)


def extract_dollar_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.extract_dollar_reconciliation(t.filings, current_lines(t.filings),
                                                 materialize(_elections_candidates(t), "elections_candidates"), t.zip_county)


# ------------------------------------------------------------------ voters
def vote_history_long(spark: SparkSession, root: str) -> DataFrame:
    return voters.vote_history_long(Tables(spark, root).voters)


def voter_turnout_by_election(spark: SparkSession, root: str) -> DataFrame:
    return voters.voter_turnout_by_election(Tables(spark, root).voters)


# ------------------------------------------------------------------ approx
def approx_distinct_donors_per_committee(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_donors_per_committee(_current(spark, root))


def approx_gift_quantiles_by_office(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_gift_quantiles_by_office(_current(spark, root))


# ----------------------------------------------------- stored, restartable
def _store(spark: SparkSession, job: str, root: str) -> TableStore:
    return TableStore(spark, job_folder(spark, job, root))


def ingest_contribution_filings(spark: SparkSession, root: str) -> DataFrame:
    """Load the filings delivery into the raw table (quarantine beside it)."""
    return ingest.ingest(spark, f"{root}/contribution_filings.parquet", "raw_contributions",
                         _store(spark, "ingest_contribution_filings", root))


def ingest_voter_file(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest(spark, f"{root}/voter_registrations.parquet", "raw_voters",
                         _store(spark, "ingest_voter_file", root))


def ingest_election_sheet(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest(spark, f"{root}/election_calendar.parquet", "raw_elections",
                         _store(spark, "ingest_election_sheet", root))


def upsert_voter_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Merge the voter file, as one delivery, into the current-voter table."""
    store = _store(spark, "upsert_voter_registrations", root)
    return refresh.apply_deliveries(store, refresh.CURRENT_VOTERS,
                                    [(files_tag(spark, f"{root}/voter_registrations.parquet"), Tables(spark, root).voters)], refresh.merge_voters)


def refresh_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every table from the raw tables into one store; a rerun
    finishes what a stopped run left."""
    return refresh.refresh_all_tables(spark, root, _store(spark, "refresh_all_tables", root))


# --------------------------------------------------------------- streaming
def _stream_run(spark: SparkSession, job: str, root: str):
    """Where the stream over the filings in ``root`` keeps its state.  A folder of filings only
    gains files, so its state lasts.  A single file can only change by being replaced, which
    a stream would not notice; each state of it is a stream of its own."""
    table = f"{root.rstrip('/')}/contribution_filings.parquet"
    folder = job_folder(spark, job, f"{root.rstrip('/')}/{files_tag(spark, table)}" if is_file(spark, table) else root)
    return folder, TableStore(spark, f"{folder}/tables"), f"{folder}/checkpoint"


def stream_ingest_filings(spark: SparkSession, root: str) -> DataFrame:
    """Stream the filing files under ``root`` into a raw table, dropping repeats."""
    folder, _, ckpt = _stream_run(spark, "stream_ingest_filings", root)
    streaming.ingest_filings(streaming.filings_stream(spark, root), f"{folder}/raw", ckpt)
    return spark.read.parquet(f"{folder}/raw")


def stream_late_filing_alerts(spark: SparkSession, root: str) -> DataFrame:
    folder, _, ckpt = _stream_run(spark, "stream_late_filing_alerts", root)
    streaming.late_filing_alerts(streaming.filings_stream(spark, root), f"{folder}/alerts", ckpt)
    return spark.read.parquet(f"{folder}/alerts")


def stream_committee_daily_receipts(spark: SparkSession, root: str) -> DataFrame:
    _, store, ckpt = _stream_run(spark, "stream_committee_daily_receipts", root)
    streaming.committee_daily_receipts(streaming.filings_stream(spark, root), store, ckpt)
    return store.read("committee_daily_receipts")


def stream_new_donor_alerts(spark: SparkSession, root: str) -> DataFrame:
    _, store, ckpt = _stream_run(spark, "stream_new_donor_alerts", root)
    streaming.new_donor_alerts(streaming.filings_stream(spark, root), store, ckpt)
    return store.read("new_donors")


def stream_donor_running_totals(spark: SparkSession, root: str) -> DataFrame:
    _, store, ckpt = _stream_run(spark, "stream_donor_running_totals", root)
    streaming.donor_running_totals(streaming.filings_stream(spark, root), store, ckpt)
    return store.read("donor_totals")


# ------------------------------------------------------- linkage and model
def donor_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    return linkage.donor_entity_resolution(_current(spark, root))


def donor_entity_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return entities.donor_entity_crosswalk(Tables(spark, root).filings)


def fuzzy_donor_voter_linkage(spark: SparkSession, root: str) -> DataFrame:
    """Best voter per donor key (latest identity of the key) by fuzzy similarity."""
    donors_df = giving.donor_latest_attributes(Tables(spark, root).filings)
    return linkage.fuzzy_donor_voter_linkage(donors_df, Tables(spark, root).voters)


def donor_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on the model input table and write one score per voter key; the area under
    the ROC curve of the held-out keys goes to the table donor_propensity_holdout."""
    scores, auc = model.donor_propensity_model(build_targeting_model_input(spark, root))
    store = _store(spark, "donor_propensity_model", root)
    store.write("donor_propensity_scores", scores, "scores")
    store.write("donor_propensity_holdout", spark.createDataFrame([(float(auc),)], "auc double"), "auc")
    return store.read("donor_propensity_scores")


def upsert_contribution_filings(spark: SparkSession, root: str) -> DataFrame:
    """Merge the filings, as one delivery, into the current-state table."""
    store = _store(spark, "upsert_contribution_filings", root)
    return refresh.apply_deliveries(store, refresh.CURRENT_FILINGS,
                                    [(files_tag(spark, f"{root}/contribution_filings.parquet"), Tables(spark, root).filings)],
                                    refresh.merge_filings)


# -------------------------------------------------------------- committees
def committee_donor_overlap(spark: SparkSession, root: str) -> DataFrame:
    return committees.committee_donor_overlap(_current(spark, root))


def committee_donor_overlap_estimate(spark: SparkSession, root: str) -> DataFrame:
    return committees.committee_donor_overlap_estimate(_current(spark, root))


def committee_partisan_lean(spark: SparkSession, root: str) -> DataFrame:
    return committees.committee_partisan_lean(_current(spark, root))


# ------------------------------------------------- history and model tables
def build_contribution_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge the filings, as one delivery, into the table of all versions."""
    store = _store(spark, "build_contribution_history", root)
    return refresh.apply_deliveries(store, history.HISTORY, [
        (files_tag(spark, f"{root}/contribution_filings.parquet"), Tables(spark, root).filings)], history.merge_versions)


def build_cycle_model_data(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _stored(spark, root, "cycle_model_data", history.cycle_model_data(t.voters, t.filings))


# ----------------------------------------------- checks, pace and forecasts
def contribution_limit_breaches(spark: SparkSession, root: str) -> DataFrame:
    return gift_checks.contribution_limit_breaches(_current(spark, root))


def suspected_double_reports(spark: SparkSession, root: str) -> DataFrame:
    return gift_checks.suspected_double_reports(_current(spark, root))


def coordinated_donors(spark: SparkSession, root: str) -> DataFrame:
    return gift_checks.coordinated_donors(_current(spark, root))


def race_fundraising_pace(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.race_fundraising_pace(_current_contributions(spark, root))


def donor_giving_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Store the forecasts, and their error per cycle in the table donor_giving_forecast_errors."""
    store = _store(spark, "donor_giving_forecast", root)
    store.write("donor_giving_forecast", forecasts.donor_giving_forecast(_current(spark, root)), "forecast")
    store.write("donor_giving_forecast_errors", forecasts.forecast_errors(store.read("donor_giving_forecast")), "errors")
    return store.read("donor_giving_forecast")


def receipts_nowcast(spark: SparkSession, root: str) -> DataFrame:
    """Store the estimates, and their error for months that are complete by now in the table receipts_nowcast_errors."""
    store = _store(spark, "receipts_nowcast", root)
    store.write("receipts_nowcast", forecasts.receipts_nowcast(Tables(spark, root).filings), "nowcast")
    store.write("receipts_nowcast_errors", forecasts.nowcast_errors(store.read("receipts_nowcast")), "errors")
    return store.read("receipts_nowcast")


def build_public_zip_giving(spark: SparkSession, root: str) -> DataFrame:
    """Nothing is written if the table would give away what a few donors gave."""
    return _stored(spark, root, "public_zip_giving", publishing.public_zip_giving(
        materialize(publishing.protected_totals(_current(spark, root)), "protected")))


# ---------------------------------------------------------------- outreach
def committee_donor_prospects(spark: SparkSession, root: str) -> DataFrame:
    """Store the prospects, and how many of them gave in the next cycle in the table committee_donor_prospects_hits."""
    store = _store(spark, "committee_donor_prospects", root)
    store.write("committee_donor_prospects", prospects.committee_donor_prospects(_current(spark, root)), "prospects")
    store.write("committee_donor_prospects_hits", store.read("committee_donor_prospects").agg(
        F.count(F.lit(1)).alias("listed"), F.count_if("gave_next").alias("gave_next")), "hits")
    return store.read("committee_donor_prospects")


def household_prospects(spark: SparkSession, root: str) -> DataFrame:
    return outreach.household_prospects(_current(spark, root), Tables(spark, root).voters)


def likely_voter_scores(spark: SparkSession, root: str) -> DataFrame:
    """Store the scores, and their ranking quality on held-out voters in the table likely_voter_holdout."""
    scores, ranking = outreach.likely_voter_scores(Tables(spark, root).voters)
    store = _store(spark, "likely_voter_scores", root)
    store.write("likely_voter_scores", scores, "scores")
    store.write("likely_voter_holdout", spark.createDataFrame([(ranking,)], "ranking_quality double"), "quality")
    return store.read("likely_voter_scores")
