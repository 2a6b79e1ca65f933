"""Streaming jobs over contribution filings as they land in a folder.

Sources are file streams with the declared filings schema.  Exact repeats
(same contribution_id and filed_at) are dropped by ``dropDuplicates`` with
no watermark, because a repeat may arrive years after its first copy; the
dedup keys live in the state store (RocksDB by default in
``donorlens.session``), partitioned across the shuffle partitions.

Sinks are exactly-once: file sinks keep their own commit log, and
``foreachBatch`` sinks merge each micro-batch into keyed tables under its id,
so one that is replayed after a restart changes nothing.  A merge touches only
the buckets of its keys (see ``sources.buckets``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.dates import utc_date
from donorlens.functions.keys import donor_key
from donorlens.functions.money import cents, from_cents, total_money
from donorlens.operators.latest import current_lines
from donorlens.session import materialize
from donorlens.sources.buckets import KeyedTable, replace_rows
from donorlens.sources.schemas import CONTRIBUTIONS
from donorlens.sources.storage import TableStore

LATE_ALERT_DAYS = 365
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LINE_KEYS = ["contribution_id", "filed_at"]
RECEIPT_KEYS = ["committee_name", "filed_date"]


def filings_stream(spark: SparkSession, folder: str, glob: str = "contribution_filings*",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Filings landing in ``folder`` as a stream: files whose names match ``glob``, and the
    part files of folders that do.  The session's state goes to RocksDB, since the keys
    of all lines are kept."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    reader = spark.readStream.schema(CONTRIBUTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{glob}")


def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ------------------------------------------------------------- ingestion
def ingest_filings(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append each distinct line once to the Parquet table at ``sink``."""
    deduped = stream.dropDuplicates(LINE_KEYS)
    return _run(deduped.writeStream.format("parquet").option("path", sink).outputMode("append"),
                checkpoint, available_now)


def late_filing_alerts(stream: DataFrame, sink: str, checkpoint: str,
                       days: int = LATE_ALERT_DAYS, available_now: bool = True):
    """Append an alert for each distinct line filed more than ``days`` days after
    its contribution date."""
    lag = F.datediff(utc_date("filed_at"), F.col("contribution_date")).cast("bigint")
    alerts = (stream.dropDuplicates(LINE_KEYS)
              .where(F.col("contribution_date").isNotNull())
              .withColumn("lag_days", lag).where(F.col("lag_days") > days)
              .select("contribution_id", "filed_at", "committee_name", "contribution_amount", "lag_days"))
    return _run(alerts.writeStream.format("parquet").option("path", sink).outputMode("append"),
                checkpoint, available_now)


# ----------------------------------------------- keyed tables via batches
def committee_daily_receipts(stream: DataFrame, store: TableStore, checkpoint: str,
                             available_now: bool = True):
    """Lines and dollars per committee and UTC filing day, kept current in
    ``store`` table ``committee_daily_receipts``.  No watermark: a line filed on
    an old day still updates that day."""
    daily = (stream.dropDuplicates(LINE_KEYS)
             .groupBy("committee_name", utc_date("filed_at").alias("filed_date"))
             .agg(F.count(F.lit(1)).alias("lines"),
                  total_money(F.col("contribution_amount")).alias("dollars")))

    table = KeyedTable(store, "committee_daily_receipts", *RECEIPT_KEYS)

    def sink(batch: DataFrame, batch_id: int):
        table.merge(materialize(batch, "receipts"), replace_rows(*RECEIPT_KEYS), f"b{batch_id}")

    return _run(daily.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now)


def new_donor_alerts(stream: DataFrame, store: TableStore, checkpoint: str,
                     available_now: bool = True):
    """Per donor key, its earliest-filed line and distinct line count (table
    ``new_donors``), plus one alert per key the first time it is seen (table
    ``new_donor_alerts``, one part per micro-batch)."""
    amount = F.col("contribution_amount")
    first = F.struct(F.col("filed_at").alias("first_filed_at"), "contribution_id",
                     amount.isNull().alias("_null_amount"), amount.alias("contribution_amount"),
                     "committee_name")
    per_key = (stream.dropDuplicates(LINE_KEYS)
               .withColumn("donor_id", donor_key()).where(F.col("donor_id").isNotNull())
               .groupBy("donor_id").agg(F.min(first).alias("_first"), F.count(F.lit(1)).alias("lines")))
    donors = KeyedTable(store, "new_donors", "donor_id")

    def sink(batch: DataFrame, batch_id: int):
        rows = materialize(batch.select("donor_id", "_first.first_filed_at", "_first.contribution_id",
                                        "_first.committee_name", "_first.contribution_amount", "lines"), "donors")
        part = f"b{batch_id}"
        if not store.has_part("new_donor_alerts", part):  # new_donors holds the keys of all earlier batches
            seen = donors.read_for(rows)
            fresh = rows if seen is None else rows.join(seen.select("donor_id"), "donor_id", "left_anti")
            store.write_part("new_donor_alerts", part, fresh, part)
        donors.merge(rows, replace_rows("donor_id"), part)

    return _run(per_key.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now)


class RunningTotals:
    """Per-donor totals over current lines, where an amendment (same id, later
    filed_at) replaces its earlier version and may move the id to another key.

    The current version of every contribution is kept in buckets of its id.  A batch
    is compared with the versions it replaces, and what that changes per donor key is
    written down before anything else, so that a batch that stops half-way goes on
    with the same changes.  They are then added to the keys' sums; history is not read.
    """

    def __init__(self, store: TableStore):
        self.store = store
        self.current = KeyedTable(store, "current_versions", "contribution_id")
        self.sums = KeyedTable(store, "donor_sums", "donor_id")
        self.totals = KeyedTable(store, "donor_totals", "donor_id")

    def apply(self, batch: DataFrame, batch_id) -> None:
        store, tag = self.store, f"b{batch_id}"
        if store.has_tag("donor_totals", tag):
            return
        received = materialize(batch.select(*LINE_KEYS, donor_key().alias("donor_id"),
                                            cents(F.col("contribution_amount")).alias("cents")), "received")
        if not store.has_part("changes", tag):
            store.write_part("changes", tag, self._changes(received), tag)
        changes = store.read(f"changes/{tag}")
        self.current.merge(received, latest_versions, tag)
        self.sums.merge(changes, add_changes, tag)
        sums = self.sums.read_for(changes).join(changes.select("donor_id"), "donor_id", "left_semi")
        fresh = sums.select("donor_id", "lines", "gifts", F.when(F.col("gifts") > 0, from_cents(F.col("cents"))).alias("dollars"),
                            "last_filed")
        self.totals.merge(fresh, replace_totals, tag)

    def _changes(self, received: DataFrame) -> DataFrame:
        """(donor_id, lines, gifts, cents, last_filed): what the lines add to each donor key."""
        stored = self.current.read_for(received)
        before = None if stored is None else stored.join(received.select("contribution_id").distinct(),
                                                         "contribution_id", "left_semi")
        signed = latest_versions(before, received).withColumn("sign", F.lit(1))
        if before is not None:
            signed = signed.unionByName(before.withColumn("sign", F.lit(-1)))
        signed = signed.select("donor_id", "sign", F.when(F.col("cents").isNotNull(), F.col("sign")).alias("gift"),
                               (F.col("cents") * F.col("sign")).alias("cents"), F.lit(None).cast("timestamp").alias("filed_at"))
        filed = received.select("donor_id", F.lit(0).alias("sign"), F.lit(0).alias("gift"),
                                F.lit(0).cast("long").alias("cents"), "filed_at")
        return _summed(signed.unionByName(filed).where("donor_id is not null").select(
            "donor_id", F.col("sign").cast("long").alias("lines"), F.coalesce("gift", F.lit(0)).cast("long").alias("gifts"),
            F.coalesce("cents", F.lit(0)).cast("long").alias("cents"), F.col("filed_at").alias("last_filed")))


def latest_versions(stored: DataFrame | None, received: DataFrame) -> DataFrame:
    return current_lines(received if stored is None else stored.unionByName(received))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("donor_id").agg(*(F.sum(c).alias(c) for c in ("lines", "gifts", "cents")),
                                        F.max("last_filed").alias("last_filed"))


def add_changes(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
    return changes if stored is None else _summed(stored.unionByName(changes))


def replace_totals(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Replace the totals of the rows' donors; a key without a current line is left out."""
    fresh = rows.where("lines > 0").drop("lines")
    if stored is None:
        return fresh
    return stored.join(rows.select("donor_id"), "donor_id", "left_anti").unionByName(fresh)


def donor_running_totals(stream: DataFrame, store: TableStore, checkpoint: str,
                         available_now: bool = True):
    totals = RunningTotals(store)
    return _run(stream.writeStream.foreachBatch(lambda df, bid: totals.apply(df, bid)),
                checkpoint, available_now)


# Reference SQL (DuckDB) for the final tables the streams converge to.
DISTINCT_LINES_SQL = """distinct_lines as (select * exclude (rn) from (
  select *, row_number() over (partition by contribution_id, filed_at) as rn
  from contribution_filings) where rn = 1)"""

KEY_SQL = ("substring(donor_first_name, 1, 3) || substring(donor_last_name, 1, 4) || donor_zip"
           " || substring(donor_city, 1, 1) || substring(donor_original_address, 1, 2)")

STREAM_INGEST_FILINGS_SQL = f"with {DISTINCT_LINES_SQL} select * from distinct_lines"

STREAM_LATE_FILING_ALERTS_SQL = f"""
with {DISTINCT_LINES_SQL}
select contribution_id, filed_at, committee_name, contribution_amount,
       date_diff('day', contribution_date, cast(filed_at as date)) as lag_days
from distinct_lines
where contribution_date is not null and date_diff('day', contribution_date, cast(filed_at as date)) > 365
"""

STREAM_COMMITTEE_DAILY_RECEIPTS_SQL = f"""
with {DISTINCT_LINES_SQL}
select committee_name, cast(filed_at as date) as filed_date, count(*) as lines,
       coalesce(sum(contribution_amount), 0) as dollars
from distinct_lines group by 1, 2
"""

STREAM_NEW_DONOR_ALERTS_SQL = f"""
with {DISTINCT_LINES_SQL},
k as (select *, {KEY_SQL} as donor_id from distinct_lines where {KEY_SQL} is not null),
r as (select *, row_number() over (partition by donor_id order by filed_at, contribution_id,
                                   contribution_amount nulls last) as rn,
             count(*) over (partition by donor_id) as lines from k)
select donor_id, filed_at as first_filed_at, contribution_id, committee_name, contribution_amount, lines
from r where rn = 1
"""

STREAM_DONOR_RUNNING_TOTALS_SQL = f"""
with cur as (select * exclude (rn) from (
  select *, row_number() over (partition by contribution_id order by filed_at desc) as rn
  from contribution_filings) where rn = 1),
totals as (select {KEY_SQL} as donor_id, count(contribution_amount) as gifts,
                  sum(contribution_amount) as dollars
           from cur where {KEY_SQL} is not null group by 1),
last as (select {KEY_SQL} as donor_id, max(filed_at) as last_filed from contribution_filings group by 1)
select t.donor_id, gifts, dollars, last_filed from totals t join last l on t.donor_id = l.donor_id
"""
