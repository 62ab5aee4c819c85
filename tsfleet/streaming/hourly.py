"""Structured Streaming jobs over the hourly feed.

Both jobs read the feed with ``readStream`` and process each micro-batch in
``foreachBatch``, with Spark's checkpoint recording progress. Each batch is
applied with the copy-on-write upsert of :mod:`tsfleet.streaming.upsert`, and
re-applying a batch is harmless, so a restart neither loses nor repeats
records.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsfleet.operators.ingest import latest_per_key, valid_hourly
from tsfleet.sources.schemas import AIR_HOURLY
from tsfleet.streaming import upsert


def hourly_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The hourly feed as a stream of the Parquet files of ``path``, a file or a folder, with its declared schema.

    All files that are new go into one micro-batch unless ``files_per_trigger`` limits them.
    """
    reader = spark.readStream.schema(AIR_HOURLY)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A file source takes a single file only by a pattern, here one that matches just this name.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_clean_hourly_stream(spark: SparkSession, source: DataFrame, state: str) -> DataFrame | None:
    """Keep the clean hourly table current from a stream; returns the table once drained."""

    def apply(batch_df: DataFrame, epoch: int) -> None:
        if not upsert.applied_epoch(spark, state, epoch):
            upsert.apply_hourly_batch(spark, batch_df, state, epoch)

    q = source.writeStream.foreachBatch(apply).option("checkpointLocation", os.path.join(state, "_checkpoint")).trigger(availableNow=True).start()
    q.awaitTermination()
    return upsert.current_table(spark, state)


WATERMARK = dt.timedelta(hours=48)


def late_flags(valid: DataFrame, previous_max, delay: dt.timedelta = WATERMARK) -> DataFrame:
    """Flag records whose reading hour lies more than ``delay`` before the latest reading hour
    among records received strictly earlier (in this batch or in earlier batches).

    Records are summed up to their arrival times first, so a bulk delivery is one
    row, and the running maximum goes over the arrival times of each hour and
    over the hours.
    """
    times = valid.groupBy("received_at").agg(F.max("ts").alias("__max")).withColumn("__hour", F.date_trunc("hour", F.col("received_at")))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    hours = times.groupBy("__hour").agg(F.max("__max").alias("__hmax"))
    # One row per hour of arrival: bounded by the batch's arrival span.
    hours = hours.select("__hour", F.max("__hmax").over(before.orderBy("__hour")).alias("__hours_before"))
    within = times.withColumn("__within", F.max("__max").over(before.partitionBy("__hour").orderBy("received_at")))
    prev = F.lit(previous_max).cast("timestamp_ntz")
    limits = within.join(hours, "__hour").select("received_at", F.greatest(prev, "__hours_before", "__within").alias("__ref"))
    late = F.col("ts") < F.col("__ref") - F.expr(f"INTERVAL {int(delay.total_seconds())} SECONDS")
    return valid.join(limits, "received_at").withColumn("late", F.coalesce(late, F.lit(False))).drop("__ref")


def run_daily_rollup_stream(spark: SparkSession, source: DataFrame, state: str) -> DataFrame:
    """Streaming daily mean of PM_CENTRO per area with a 48-hour watermark on reading time.

    State: the kept winners (copy-on-write upsert), the dropped records and
    the high-water mark of reading time in the commit log. Within a micro-batch
    the order of files doesn't matter; a later one counts as arrived later.
    """

    def apply(batch_df: DataFrame, epoch: int) -> None:
        if upsert.applied_epoch(spark, state, epoch):
            return
        batch = upsert.new_batch(spark, state)
        prev = upsert.high_water_mark(spark, state)
        # The rollup needs one measure, and all of these columns are shuffled, sorted and kept.
        valid = valid_hourly(batch_df, ["PM_CENTRO"]).drop("network_code", "SEASON").dropDuplicates(["row_no"]).cache()
        flagged = late_flags(valid, prev).cache()
        dropped = flagged.where("late").select("row_no", "area_code", F.to_date("ts").alias("date"))
        dropped.write.parquet(os.path.join(state, "dropped", f"batch={batch}"))
        kept = flagged.where(~F.col("late")).drop("late")
        winners = latest_per_key(kept, ["area_code", "ts"])
        upsert.merge_winners(spark, winners, state, batch)
        batch_max = valid.agg(F.max("ts")).collect()[0][0]
        hwm = max([x for x in (prev, batch_max) if x is not None], default=None)
        upsert.commit(spark, state, batch, hwm, epoch)
        flagged.unpersist()
        valid.unpersist()

    q = source.writeStream.foreachBatch(apply).option("checkpointLocation", os.path.join(state, "_checkpoint")).trigger(availableNow=True).start()
    q.awaitTermination()
    return daily_rollup_from_state(spark, state)


def daily_rollup_from_state(spark: SparkSession, state: str) -> DataFrame:
    kept = upsert.current_table(spark, state)
    daily = kept.groupBy("area_code", F.to_date("ts").alias("date")).agg(
        F.avg("PM_CENTRO").alias("pm_centro_mean"), F.count(F.lit(1)).alias("n_hours")
    )
    # Every micro-batch writes its dropped records, if none then an empty table.
    dropped = spark.read.schema("row_no bigint, area_code string, date date, batch string").parquet(os.path.join(state, "dropped"))
    dropped = dropped.join(upsert.committed(spark, state).select("batch"), "batch").dropDuplicates(["row_no"])
    late = dropped.groupBy("area_code", "date").agg(F.count(F.lit(1)).alias("n_dropped_late"))
    out = daily.join(late, ["area_code", "date"], "full")
    return out.select(
        "area_code",
        "date",
        "pm_centro_mean",
        F.coalesce("n_hours", F.lit(0)).cast("long").alias("n_hours"),
        F.coalesce("n_dropped_late", F.lit(0)).cast("long").alias("n_dropped_late"),
    )
