"""Keeping stored tables current: keyed merges of new deliveries, the
incremental donor refresh, and the restartable full rebuild.

All state lives in a ``TableStore``: every step writes a new version tagged
with what it applied, so a stopped run resumes by skipping tagged steps, and a
replayed delivery leaves the tables as they were.  Tables that deliveries are
merged into are kept in buckets of their key (see ``sources.buckets``), and a
merge reads and writes only those that its rows fall into.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.cycles import cycle_of, report_year
from donorlens.functions.keys import donor_key
from donorlens.functions.rules import as_rules
from donorlens.operators.giving import BUCKET_COLUMNS, counted_twice, summed_cycles
from donorlens.operators.latest import current_lines
from donorlens.plans import builds
from donorlens.plans.history import filed_lines, merge_versions, number_versions
from donorlens.session import materialize
from donorlens.sources.buckets import KeyedTable, append_rows
from donorlens.sources.storage import TableStore, files_tag
from donorlens.sources.tables import PARQUET_TABLES, read_table

CURRENT_FILINGS = "current_filings"
CURRENT_VOTERS = "current_voters"


# ----------------------------------------------------------- keyed merges
def merge_filings(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a delivery into the current filings: per contribution_id the line with
    the greatest filed_at wins, so order, splits and replays do not matter."""
    both = batch if current is None else current.unionByName(batch)
    return current_lines(both)


def merge_voters(current: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """Merge a voter delivery: its rows replace stored rows with the same
    SOS_VOTERID; stored voters missing from it stay."""
    if current is None:
        return delivery
    kept = current.join(delivery.select("SOS_VOTERID"), "SOS_VOTERID", "left_anti")
    return kept.unionByName(delivery).select(*delivery.columns)


# How each merge runs on a table in buckets: its key, what brings stored and new rows together, and
# what settles them key by key.
IN_BUCKETS = {
    merge_filings: ("contribution_id", append_rows, current_lines),
    merge_versions: ("contribution_id", filed_lines, number_versions),
    merge_voters: ("SOS_VOTERID", merge_voters, None),
}


def apply_deliveries(store: TableStore, table: str, deliveries, merge) -> DataFrame:
    """Apply ``(delivery_id, DataFrame)`` pairs in order.  Each merge is a version
    tagged with its delivery id; deliveries already applied (found by tag) are
    skipped, so a rerun resumes after the last committed one."""
    key, combine, settle = IN_BUCKETS[merge]
    keyed = KeyedTable(store, table, key)
    for delivery_id, batch in deliveries:
        keyed.merge(batch, combine, delivery_id, settle)
    return store.read(table)


# ------------------------------------------------- incremental donors
def _beside_stored(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
    return rows if stored is None else stored.withColumn("place", F.lit(1)).unionByName(rows)


def _add_up(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per donor: the identity of the row with the greatest ``place``, and the sums of all rows."""
    sums = {c: F.sum(c).cast(rows.schema[c].dataType) for c in BUCKET_COLUMNS} | {"cycles": summed_cycles()}
    identity = [c for c in builds.DONOR_COLUMNS if c not in sums and c != "donor_id"]
    added = rows.groupBy(*columns, "donor_id").agg(
        F.max_by(F.struct(*identity), "place").alias("_who"), *(total.alias(c) for c, total in sums.items()))
    return added.select(*columns, *(F.col(f"_who.{c}").alias(c) if c in identity else F.col(c) for c in builds.DONOR_COLUMNS))


class DonorRefresher:
    """Keeps the donors table equal to ``builds.donors`` over every line received,
    changing only donor keys that appear in a new batch.

    The donors of a batch are built from its lines alone and added to those in ``donors``.
    Two things need earlier lines: a contribution counts once per year however often it is
    filed, and the latest line gives the identity.  ``donor_line_ids`` keeps what these need
    to know of each line, in a part for each batch.  It is written after the donors, so a
    batch that was stopped is applied again before the next one.
    """

    LINES, DONORS = "donor_line_ids", "donors"

    def __init__(self, store: TableStore, rules):
        self.store, self.rules = store, as_rules(rules)
        self.donors = KeyedTable(store, self.DONORS, "donor_id")

    def _changes(self, batch: DataFrame, lines: DataFrame) -> DataFrame:
        """What ``batch`` adds to the donors; ``lines`` are its line ids."""
        fresh = builds.donors(builds.donor_profile(batch), self.rules)
        earlier = self.store.read_parts(self.LINES)
        if earlier is None:
            return fresh.withColumn("place", F.lit(2))
        order = F.struct("report_year", "contribution_id", "filed_at")
        latest = (earlier.withColumn("place", F.lit(0)).unionByName(lines.withColumn("place", F.lit(2)))
                  .groupBy("donor_id").agg(F.max(F.struct(order.alias("line"), "place"))["place"].alias("place")))
        one = ["donor_id", "_year", "contribution_id"]
        again = (lines.withColumn("_year", report_year()).where(cycle_of(F.col("_year")).isNotNull()).select(*one).distinct()
                 .join(earlier.withColumn("_year", report_year()), one, "left_semi").withColumn("_cycle", cycle_of(F.col("_year"))))
        return fresh.join(latest, "donor_id").unionByName(counted_twice(again), allowMissingColumns=True)

    def apply(self, batch_id: str, batch: DataFrame) -> DataFrame:
        keyed = batch.where(donor_key().isNotNull())
        lines = keyed.select(donor_key().alias("donor_id"), "report_year", "contribution_id", "filed_at")
        if not self.store.has_tag(self.DONORS, batch_id):
            self.donors.merge(materialize(self._changes(keyed, lines), "donors"), _beside_stored, batch_id, _add_up)
        if not self.store.has_part(self.LINES, batch_id):
            self.store.write_part(self.LINES, batch_id, lines, batch_id)
        return self.store.read(self.DONORS)

    def run(self, batches) -> DataFrame:
        out = None
        for batch_id, batch in batches:
            out = self.apply(batch_id, batch)
        return out


# ------------------------------------------------------------ full rebuild
BUILD_ORDER = [
    "build_elections", "build_elections_candidates", "build_candidates", "build_contributions",
    "build_voterfiles", "build_donor_profile", "build_donor_professions", "build_donors",
    "build_donor_careers", "build_targeting_model_data", "build_targeting_model_input",
    "build_contribution_extract",
]


def refresh_all_tables(spark: SparkSession, root: str, store: TableStore,
                       run_tag: str | None = None) -> DataFrame:
    """Build every table in dependency order into ``store``; each step reads its
    inputs back from the store, so lineage is cut at every table.  Tables whose
    current version has this ``run_tag`` are skipped.  Returns (table_name, row_count)."""
    tag = run_tag or files_tag(spark, *(os.path.join(root, f"{n}.parquet") for n in PARQUET_TABLES))
    raw = {n: read_table(spark, root, n) for n in PARQUET_TABLES}
    rules = as_rules(raw["career_rules"])
    get = store.read
    steps = {
        "build_elections": lambda: builds.elections(raw["election_calendar"]),
        "build_elections_candidates": lambda: builds.elections_candidates(
            raw["contribution_filings"], get("build_elections")),
        "build_candidates": lambda: builds.candidates(get("build_elections_candidates")),
        "build_contributions": lambda: builds.contributions(
            raw["contribution_filings"], get("build_elections_candidates")),
        "build_voterfiles": lambda: builds.voterfiles(raw["voter_registrations"]),
        "build_donor_profile": lambda: builds.donor_profile(raw["contribution_filings"]),
        "build_donor_professions": lambda: builds.donor_professions(get("build_donor_profile"), rules),
        "build_donors": lambda: builds.donors(get("build_donor_profile"), rules),
        "build_donor_careers": lambda: builds.donor_careers(get("build_donors"), rules),
        "build_targeting_model_data": lambda: builds.targeting_model_data(
            get("build_voterfiles"), get("build_donors")),
        "build_targeting_model_input": lambda: builds.targeting_model_input(
            get("build_voterfiles"), get("build_donors")),
        "build_contribution_extract": lambda: builds.contribution_extract(
            get("build_contributions"), get("build_donors"), get("build_donor_careers"),
            get("build_elections_candidates"), get("build_voterfiles"), raw["zip_county"]),
    }
    counts = []
    for name in BUILD_ORDER:
        if store.tag_of(name) != tag:
            store.write(name, steps[name](), tag)
        counts.append((name, store.read(name).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _count_sql(name: str, sql: str) -> str:
    return f"select '{name}' as table_name, count(*) as row_count from ({sql})"


# Reference SQL (DuckDB): the row count each build gives over the raw tables.
REFRESH_ALL_TABLES_SQL = " union all ".join(_count_sql(n, s) for n, s in [
    ("build_elections", builds.ELECTIONS_SQL),
    ("build_elections_candidates", builds.ELECTIONS_CANDIDATES_SQL),
    ("build_candidates", builds.CANDIDATES_SQL),
    ("build_contributions", builds.CONTRIBUTIONS_SQL),
    ("build_voterfiles", builds.VOTERFILES_SQL),
    ("build_donor_profile", builds.DONOR_PROFILE_SQL),
    ("build_donor_professions", builds.DONOR_PROFESSIONS_SQL),
    ("build_donors", builds.DONORS_SQL),
    ("build_donor_careers", builds.DONOR_CAREERS_SQL),
    ("build_targeting_model_data", builds.TARGETING_MODEL_DATA_SQL),
    ("build_targeting_model_input", builds.TARGETING_MODEL_INPUT_SQL),
    ("build_contribution_extract", builds.CONTRIBUTION_EXTRACT_SQL),
])
