"""Loading raw deliveries with a declared schema, quarantining unusable rows.

Each loader returns the accepted rows and the rejected rows with a
``reject_reason`` (the first failing check); ``accepted + rejected`` always
equals the input.  ``ingest`` writes both to a ``TableStore``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.sources.schemas import CONTRIBUTIONS, ELECTIONS, VOTERS
from donorlens.sources.storage import TableStore, files_tag
from donorlens.sources.tables import conform

REASON, UNPARSED = "reject_reason", "unparsed"
YEAR_RANGE = (1990, 2100)
DISTRICT_SEATS = ("HOUSE", "SENATE")


def read_delivery(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a delivery with the declared types; extra columns pass through.

    CSV exports need a header row, by which columns are found whatever their
    order.  They get a column ``unparsed`` that lists the values that do not fit
    their type, or is NULL; such values read as NULL.
    """
    if fmt != "csv":
        return conform(spark.read.format(fmt).load(path), schema)
    raw = spark.read.option("header", True).csv(path)
    types = {f.name.lower(): f.dataType.simpleString() for f in schema.fields}
    missing = types.keys() - {c.lower() for c in raw.columns}
    if missing:
        raise ValueError(f"missing required columns: {sorted(missing)}")
    columns, unparsed = [], [F.lit(None).cast("string")]
    for name in raw.columns:
        value = F.col(f"`{name}`")
        if name.lower() in types:
            parsed = value.try_cast(types[name.lower()])
            unparsed.append(F.when(value.isNotNull() & parsed.isNull(), F.concat(F.lit(f"{name}="), value)))
            value = parsed
        columns.append(value.alias(name))
    return raw.select(*columns, F.nullif(F.concat_ws("; ", *unparsed), F.lit("")).alias(UNPARSED))


def _split(df: DataFrame, checks: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    reason = None
    for name, failing in checks:
        hit = F.coalesce(failing, F.lit(False))
        reason = F.when(hit, F.lit(name)) if reason is None else reason.when(hit, F.lit(name))
    tagged = df.withColumn(REASON, reason)
    return (tagged.where(F.col(REASON).isNull()).drop(REASON),
            tagged.where(F.col(REASON).isNotNull()))


def _repeated_values(df: DataFrame, col: str) -> DataFrame:
    """Values of ``col`` on more than one row, flagged, for a left join."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .select(col, F.lit(True).alias("_repeated")))


def check_contribution_filings(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reject lines without contribution_id or filed_at, or whose report_year does
    not begin with four ASCII digits."""
    return _split(df, [
        ("null_contribution_id", F.col("contribution_id").isNull()),
        ("null_filed_at", F.col("filed_at").isNull()),
        ("bad_report_year", F.col("report_year").isNotNull() & ~F.col("report_year").rlike("^[0-9]{4}")),
    ])


def check_voter_file(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reject voters without an id, and every row of an id that occurs twice."""
    flagged = df.join(_repeated_values(df, "SOS_VOTERID"), "SOS_VOTERID", "left")
    accepted, rejected = _split(flagged, [
        ("null_voter_id", F.col("SOS_VOTERID").isNull()),
        ("repeated_voter_id", F.col("_repeated")),
    ])
    return (accepted.drop("_repeated").select(*df.columns),
            rejected.drop("_repeated").select(*df.columns, REASON))


def check_election_sheet(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reject rows missing id, seat or year, with a year outside 1990-2100, a House or
    Senate row without district, or an id used on more than one row."""
    flagged = df.join(_repeated_values(df, "election_id"), "election_id", "left")
    lo, hi = YEAR_RANGE
    accepted, rejected = _split(flagged, [
        ("null_election_id", F.col("election_id").isNull()),
        ("null_seat", F.col("seat").isNull()),
        ("null_year", F.col("year").isNull()),
        ("year_out_of_range", (F.col("year") < lo) | (F.col("year") > hi)),
        ("missing_district", F.col("seat").isin(*DISTRICT_SEATS) & F.col("district").isNull()),
        ("repeated_election_id", F.col("_repeated")),
    ])
    return (accepted.drop("_repeated").select(*df.columns),
            rejected.drop("_repeated").select(*df.columns, REASON))


CHECKS = {
    "raw_contributions": (CONTRIBUTIONS, check_contribution_filings),
    "raw_voters": (VOTERS, check_voter_file),
    "raw_elections": (ELECTIONS, check_election_sheet),
}


def ingest(spark: SparkSession, path: str, table: str, store: TableStore,
           fmt: str = "parquet", tag: str | None = None) -> DataFrame:
    """Load a delivery into ``table`` of ``store`` and its rejects into
    ``<table>_quarantine``, replacing the delivery before.  A rerun after a stop skips
    what is already written for the same ``tag`` (by default one for the delivery's
    files), so no line is lost or doubled."""
    schema, check = CHECKS[table]
    tag = tag or files_tag(spark, path)
    delivery = read_delivery(spark, path, schema, fmt)
    unfit = None
    if UNPARSED in delivery.columns:
        unfit = delivery.where(F.col(UNPARSED).isNotNull()).withColumn(REASON, F.lit("unparsed_value"))
        delivery = delivery.where(F.col(UNPARSED).isNull()).drop(UNPARSED)
    accepted, rejected = check(delivery)
    if unfit is not None:
        rejected = rejected.unionByName(unfit, allowMissingColumns=True)
    if store.tag_of(f"{table}_quarantine") != tag:
        store.write(f"{table}_quarantine", rejected, tag)
    if store.tag_of(table) != tag:
        store.write(table, accepted, tag)
    return store.read(table)


# Reference SQL (DuckDB) for the accepted rows of each delivery.
ACCEPTED_FILINGS_SQL = """
select * from contribution_filings
where contribution_id is not null and filed_at is not null
  and (report_year is null or regexp_matches(report_year, '^[0-9]{4}'))
"""

ACCEPTED_VOTERS_SQL = """
select * from voter_registrations
where SOS_VOTERID is not null
  and SOS_VOTERID in (select SOS_VOTERID from voter_registrations group by 1 having count(*) = 1)
"""

ACCEPTED_ELECTIONS_SQL = """
select * from election_calendar
where election_id is not null and seat is not null and year is not null
  and year between 1990 and 2100
  and not (seat in ('HOUSE', 'SENATE') and district is null)
  and election_id in (select election_id from election_calendar group by 1 having count(*) = 1)
"""
