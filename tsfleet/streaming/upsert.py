"""Copy-on-write upsert of the clean hourly table, one reading month at a time.

Layout under a state folder::

    data/batch=<id>/ym=<yyyy-MM>/...   rows of the months a batch touched, merged
    manifest/batch=<id>/               the months that a batch wrote
    arrivals/batch=<id>/               the arrival days that a batch covered, with a signature of their records
    commits/                           one row per applied batch (its id, number, stream epoch and high-water mark)
    quarantine/batch=<id>/             invalid records seen by a batch
    incoming/run=<id>/batch=<id>/      valid records that a run found to apply, dealt to its batches

A batch writes only the months it touches (old rows of those months merged
with its winners) to folders of its own, and then commits. Readers take, for
every month, the rows of the latest committed batch that wrote it. A stop at any
point leaves the last commit intact, and what an uncommitted batch left behind
is never read. The winner rule (latest ``received_at``, then highest ``row_no``)
is idempotent, so no record is lost or applied twice.

What is left to do follows from the records themselves: arrival days whose
signature differs from the one last applied are merged again. A feed may
therefore grow anywhere, and be resumed with any batch size.

A run deals these records to its batches in one pass, so a batch reads its own
records and the months that they touch, however long the feed is.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from tsfleet.functions.calendar import year_month_key
from tsfleet.operators.ingest import CLEAN_HOURLY_COLUMNS, latest_per_key, quarantine_hourly, valid_hourly


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def committed(spark: SparkSession, state: str) -> DataFrame | None:
    """Commit log: one row per applied batch (batch, number, epoch, hwm)."""
    return _read_or_none(spark, os.path.join(state, "commits"))


def applied_batches(spark: SparkSession, state: str) -> list[str]:
    c = committed(spark, state)
    return [] if c is None else [r["batch"] for r in c.orderBy("number").collect()]


def applied_epoch(spark: SparkSession, state: str, epoch: int) -> bool:
    """Whether a stream's micro-batch has been committed."""
    c = committed(spark, state)
    return c is not None and not c.where(F.col("epoch") == epoch).isEmpty()


def new_batch(spark: SparkSession, state: str) -> str:
    """An id that sorts after all committed batches and that no earlier attempt has used."""
    return _batch_id(len(applied_batches(spark, state)))


def _batch_id(number: int) -> str:
    return f"b{number:010d}-{uuid.uuid4().hex[:12]}"


def high_water_mark(spark: SparkSession, state: str):
    c = committed(spark, state)
    if c is None:
        return None
    return c.agg(F.max("hwm")).collect()[0][0]


def latest_months(spark: SparkSession, state: str) -> DataFrame | None:
    """For each month (``ym``), the latest committed ``batch`` that wrote it."""
    manifest = _read_or_none(spark, os.path.join(state, "manifest"))
    commits = committed(spark, state)
    if manifest is None or commits is None:
        return None
    return manifest.join(commits.select("batch").distinct(), "batch").groupBy("ym").agg(F.max("batch").alias("batch"))


def current_table(spark: SparkSession, state: str, months: DataFrame | None = None) -> DataFrame | None:
    """Current rows: for each month, the rows of the latest committed batch that wrote it."""
    latest = latest_months(spark, state)
    if latest is None:
        return None
    if months is not None:
        latest = latest.join(months, "ym")
    data = spark.read.parquet(os.path.join(state, "data"))
    # One row per month: small and bounded by the calendar, so it is broadcast,
    # which also lets Spark prune the data folders it does not name.
    return data.join(F.broadcast(latest), ["batch", "ym"]).drop("batch")


def merge_winners(spark: SparkSession, winners: DataFrame, state: str, batch: str, keys=("area_code", "ts")) -> None:
    """Merge already validated rows into the state table as batch ``batch`` (not yet committed)."""
    months = winners.select(year_month_key(F.col("ts")).alias("ym")).distinct().cache()
    current = current_table(spark, state, months)
    _write_merged(winners if current is None else current.select(*winners.columns).unionByName(winners), state, batch, keys)
    months.write.parquet(os.path.join(state, "manifest", f"batch={batch}"))
    months.unpersist()


def _write_merged(rows: DataFrame, state: str, batch: str, keys=("area_code", "ts")) -> None:
    """Write the winners among the old and new rows of the months that ``batch`` touches."""
    merged = latest_per_key(rows, list(keys)).withColumn("ym", year_month_key(F.col("ts")))
    merged.write.partitionBy("ym").parquet(os.path.join(state, "data", f"batch={batch}"))


def commit(spark: SparkSession, state: str, batch: str, hwm=None, epoch: int | None = None, number: int | None = None) -> None:
    """Add ``batch`` to the commit log, as batch ``number`` where the caller has counted those before it."""
    if number is None:
        number = len(applied_batches(spark, state))
    row = spark.range(1).select(
        F.lit(batch).alias("batch"), F.lit(number).cast("long").alias("number"), F.lit(epoch).cast("long").alias("epoch"), F.lit(hwm).cast("timestamp_ntz").alias("hwm")
    )
    row.coalesce(1).write.mode("append").parquet(os.path.join(state, "commits"))


def apply_hourly_batch(spark: SparkSession, raw_batch: DataFrame, state: str, epoch: int | None = None) -> None:
    """Validate one batch of raw records, quarantine the invalid ones, merge the winners and commit."""
    batch = new_batch(spark, state)
    quarantine_hourly(raw_batch).write.parquet(os.path.join(state, "quarantine", f"batch={batch}"))
    winners = latest_per_key(valid_hourly(raw_batch), ["area_code", "ts"]).select(*CLEAN_HOURLY_COLUMNS)
    merge_winners(spark, winners, state, batch)
    commit(spark, state, batch, epoch=epoch)


def pending_days(spark: SparkSession, raw: DataFrame, state: str) -> DataFrame:
    """Arrival days (``day``, ``records``, ``signature``) whose records aren't those that were last applied."""
    sign = F.sum(F.xxhash64("row_no", "received_at").cast("decimal(38,0)"))
    now = raw.groupBy(F.to_date("received_at").alias("day")).agg(F.count(F.lit(1)).alias("records"), sign.alias("signature"))
    seen, commits = _read_or_none(spark, os.path.join(state, "arrivals")), committed(spark, state)
    if seen is None or commits is None:
        return now
    latest = seen.join(commits.select("batch", "number"), "batch").groupBy("day").agg(F.max_by(F.struct("records", "signature"), "number").alias("last"))
    known = latest.select("day", "last.*")
    return now.join(known, ["day", "records", "signature"], "left_anti")


def _deal_records(spark: SparkSession, raw: DataFrame, state: str, batches: dict[str, list]) -> str:
    """Write the records of each batch's arrival days apart, valid ones to the folder returned and invalid ones to quarantine.

    The months and arrival days of the batches are noted too. None of it counts before a batch is committed.
    """
    rows = [(batch, *day) for batch, days in batches.items() for day in days]
    arrivals = spark.createDataFrame(rows, "batch string, day date, records long, signature decimal(38,0)").coalesce(1)
    arrivals.write.mode("append").partitionBy("batch").parquet(os.path.join(state, "arrivals"))
    # One row per arrival day: bounded by the calendar.
    batch_of_day = F.broadcast(arrivals.select("batch", F.col("day").alias("arrived")))

    def deal(records: DataFrame) -> DataFrame:
        return records.join(batch_of_day, F.to_date("received_at") == F.col("arrived")).drop("arrived")

    # The range lets the scans skip files; the join leaves out the days between that are applied.
    first, last = min(r[1] for r in rows), max(r[1] for r in rows) + dt.timedelta(days=1)
    part = raw.where((F.col("received_at") >= F.lit(first).cast("timestamp_ntz")) & (F.col("received_at") < F.lit(last).cast("timestamp_ntz")))
    deal(quarantine_hourly(part)).write.mode("append").partitionBy("batch").parquet(os.path.join(state, "quarantine"))
    incoming = os.path.join(state, "incoming", f"run={uuid.uuid4().hex[:12]}")
    deal(valid_hourly(part)).write.partitionBy("batch").parquet(incoming)
    return incoming


def upsert_in_batches(spark: SparkSession, raw: DataFrame, state: str, batch_days: int = 30, max_batches: int | None = None) -> DataFrame | None:
    """Apply the records of ``raw`` that aren't applied yet, in batches of at most ``batch_days`` arrival days.

    ``max_batches`` stops after that many batches (a planned stop); calling
    again goes on from there, with the same batch size or another.
    """
    # One row per arrival day, so the list is bounded by the calendar.
    days = sorted(pending_days(spark, raw, state).collect(), key=lambda r: r["day"])
    applied = len(applied_batches(spark, state))
    batches: dict[str, list] = {}
    while days and (max_batches is None or len(batches) < max_batches):
        end = days[0]["day"] + dt.timedelta(days=batch_days)
        batches[_batch_id(applied + len(batches))] = [r for r in days if r["day"] < end]
        days = [r for r in days if r["day"] >= end]
    if batches:
        _apply_batches(spark, _deal_records(spark, raw, state, batches), valid_hourly(raw).schema, state, list(batches), applied)
    return current_table(spark, state)


def _apply_batches(spark: SparkSession, incoming: str, schema: StructType, state: str, batches: list[str], applied: int) -> None:
    """Merge the records under ``incoming`` into the table and commit, one batch after the other."""
    records = spark.read.schema(StructType([*schema, StructField("batch", StringType())])).parquet(incoming)
    touched = records.select("batch", year_month_key(F.col("ts")).alias("ym")).distinct().coalesce(1).cache()
    touched.write.mode("append").partitionBy("batch").parquet(os.path.join(state, "manifest"))
    # The months of each batch, and the batch that last wrote each month: bounded by the calendar.
    months: dict[str, list[str]] = {}
    for r in touched.collect():
        months.setdefault(r["batch"], []).append(r["ym"])
    touched.unpersist()
    written = {r["ym"]: r["batch"] for r in latest_months(spark, state).collect()} if applied else {}
    for number, batch in enumerate(batches, applied):
        # A batch may hold invalid records only.
        if batch in months:
            old = [os.path.join(state, "data", f"batch={written[ym]}", f"ym={ym}") for ym in months[batch] if ym in written]
            _write_merged(spark.read.schema(schema).parquet(os.path.join(incoming, f"batch={batch}"), *old), state, batch)
            written.update(dict.fromkeys(months[batch], batch))
        commit(spark, state, batch, number=number)


def quarantine_table(spark: SparkSession, state: str) -> DataFrame | None:
    """Invalid records of the applied batches, once each."""
    q, commits = _read_or_none(spark, os.path.join(state, "quarantine")), committed(spark, state)
    if q is None or commits is None:
        return None
    return q.join(commits.select("batch"), "batch", "left_semi").drop("batch").dropDuplicates(["row_no"])
