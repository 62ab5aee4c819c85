"""Batch upsert (with a stop and resume) and the streaming jobs agree with the batch ingest."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from tsfleet.operators.ingest import CLEAN_HOURLY_COLUMNS, clean_hourly
from tsfleet.plans import inputs, jobs
from tsfleet.sources.schemas import AIR_HOURLY
from tsfleet.streaming import hourly, upsert


def _rows(df):
    return sorted(tuple(r) for r in df.select(*CLEAN_HOURLY_COLUMNS).collect())


def test_upsert_with_restart_equals_ingest(spark, sf001):
    state = tempfile.mkdtemp(prefix="upsert-test-")
    raw = inputs.raw(spark, sf001, "air_hourly")
    upsert.upsert_in_batches(spark, raw, state, batch_days=7, max_batches=2)
    first = upsert.applied_batches(spark, state)
    assert len(first) == 2
    final = upsert.upsert_in_batches(spark, raw, state, batch_days=7)
    assert _rows(final) == _rows(inputs.clean_hourly_rows(spark, sf001))
    again = upsert.upsert_in_batches(spark, raw, state, batch_days=7)
    assert _rows(again) == _rows(final)


def test_stream_ingest_equals_batch(spark, sf001):
    state = tempfile.mkdtemp(prefix="stream-test-")
    src = hourly.hourly_stream(spark, os.path.join(sf001, "air_hourly.parquet"))
    got = hourly.run_clean_hourly_stream(spark, src, state)
    assert _rows(got) == _rows(inputs.clean_hourly_rows(spark, sf001))


def test_watermark_rollup_matches_brute_force(spark, sf001):
    state = tempfile.mkdtemp(prefix="wm-test-")
    src = hourly.hourly_stream(spark, os.path.join(sf001, "air_hourly.parquet"))
    got = hourly.run_daily_rollup_stream(spark, src, state).toPandas()
    assert set(upsert.current_table(spark, state).columns) == {"area_code", "ts", "row_no", "PM_CENTRO", "received_at", "ym"}
    from tsfleet.operators.ingest import valid_hourly

    v = valid_hourly(inputs.raw(spark, sf001, "air_hourly")).dropDuplicates(["row_no"]).toPandas()
    v = v.sort_values(["received_at", "row_no"]).reset_index(drop=True)
    ref = []
    for r in v.itertuples():
        earlier = v[v.received_at < r.received_at]["ts"]
        ref.append(earlier.max() if len(earlier) else pd.NaT)
    v["ref"] = ref
    v["late"] = v["ref"].notna() & (v["ts"] < v["ref"] - pd.Timedelta(hours=48))
    kept = v[~v.late].sort_values(["received_at", "row_no"]).groupby(["area_code", "ts"]).tail(1)
    kept = kept.assign(date=kept.ts.dt.date)
    daily = kept.groupby(["area_code", "date"]).agg(pm_centro_mean=("PM_CENTRO", "mean"), n_hours=("ts", "size")).reset_index()
    late = v[v.late].assign(date=lambda x: x.ts.dt.date).groupby(["area_code", "date"]).size().rename("n_dropped_late").reset_index()
    exp = daily.merge(late, on=["area_code", "date"], how="outer").fillna({"n_hours": 0, "n_dropped_late": 0})
    got["date"] = pd.to_datetime(got["date"]).dt.date
    m = exp.merge(got, on=["area_code", "date"], suffixes=("_e", "_g"), how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m["n_hours_e"] == m["n_hours_g"]).all()
    assert (m["n_dropped_late_e"] == m["n_dropped_late_g"]).all()
    both = m["pm_centro_mean_e"].notna()
    assert (abs(m.loc[both, "pm_centro_mean_e"] - m.loc[both, "pm_centro_mean_g"]) < 1e-9).all()
    assert (m["pm_centro_mean_e"].isna() == m["pm_centro_mean_g"].isna()).all()


def test_upsert_recovers_from_a_batch_written_but_not_committed(spark, sf001):
    from tsfleet.operators.ingest import latest_per_key, valid_hourly

    state = tempfile.mkdtemp(prefix="upsert-crash-")
    raw = inputs.raw(spark, sf001, "air_hourly")
    upsert.upsert_in_batches(spark, raw, state, batch_days=7, max_batches=1)
    before = upsert.applied_batches(spark, state)
    # A stop after a batch's rows and manifest were written, before its commit.
    part = raw.where(F.col("row_no") % 3 == 0)
    upsert.merge_winners(spark, latest_per_key(valid_hourly(part), ["area_code", "ts"]).select(*CLEAN_HOURLY_COLUMNS), state, upsert.new_batch(spark, state))
    assert upsert.applied_batches(spark, state) == before
    final = upsert.upsert_in_batches(spark, raw, state, batch_days=7)
    assert _rows(final) == _rows(inputs.clean_hourly_rows(spark, sf001))


def test_upsert_takes_up_a_feed_that_grew_anywhere(spark, sf001):
    state = tempfile.mkdtemp(prefix="upsert-grown-")
    raw = inputs.raw(spark, sf001, "air_hourly")
    half = raw.where(F.xxhash64("row_no") % 2 == 0)
    upsert.upsert_in_batches(spark, half, state, batch_days=60, max_batches=2)
    final = upsert.upsert_in_batches(spark, raw, state, batch_days=90)
    assert _rows(final) == _rows(inputs.clean_hourly_rows(spark, sf001))
    assert not upsert.pending_days(spark, raw, state).count()


def test_streams_read_tables_of_several_files_and_resume(spark, sf001):
    folder = tempfile.mkdtemp(prefix="feed-")
    path = os.path.join(folder, "air_hourly.parquet")
    inputs.raw(spark, sf001, "air_hourly").repartition(3, F.xxhash64("row_no")).write.parquet(path)
    once = jobs.stream_daily_rollup_watermark(spark, sf001).toPandas()
    state = os.path.join(folder, "state")
    for _ in range(2):
        again = jobs.stream_daily_rollup_watermark(spark, folder, state).toPandas()
        keys = ["area_code", "date"]
        pd.testing.assert_frame_equal(once.sort_values(keys, ignore_index=True), again.sort_values(keys, ignore_index=True))
    assert len(upsert.applied_batches(spark, state)) == 1
    assert _rows(jobs.stream_hourly_ingest(spark, folder)) == _rows(inputs.clean_hourly_rows(spark, sf001))


def test_upsert_reads_the_feed_equally_often_for_few_and_many_batches(spark):
    hour = F.timestamp_seconds(F.lit(1577836800) + F.col("id") * 6 * 3600).cast("timestamp_ntz")
    parts = {"YEAR": F.year(hour), "MONTH": F.month(hour), "DAY": F.dayofmonth(hour), "HOUR": F.when(F.col("id") % 50 == 7, 24).otherwise(F.hour(hour))}
    made = {"row_no": F.col("id"), "area_code": F.lit("A"), "network_code": F.lit("N"), "PM_CENTRO": F.col("id") / 2, "received_at": hour + F.expr("INTERVAL 20 MINUTES"), **parts}
    feed = spark.range(240).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in AIR_HOURLY])
    reads = []
    for batch_days, batches in ((30, 2), (10, 6)):
        read = spark.sparkContext.accumulator(0)

        def count(frames, read=read):
            for frame in frames:
                read.add(len(frame))
                yield frame

        state = tempfile.mkdtemp(prefix="upsert-reads-")
        got = upsert.upsert_in_batches(spark, feed.mapInPandas(count, feed.schema), state, batch_days=batch_days)
        assert _rows(got) == _rows(clean_hourly(feed))
        assert upsert.quarantine_table(spark, state).count() == 5
        assert len(upsert.applied_batches(spark, state)) == batches
        reads.append(read.value)
    assert reads[0] == reads[1] > 0
