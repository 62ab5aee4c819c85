"""Cleaning of the raw feeds: validate reading times, resolve repeats and corrections.

The hourly feed delivers exact copies, late records and corrections (a newer
record for the same area and hour). The clean table holds one row per area
and hour: the record received last, ties going to the higher ``row_no``.
The winner is picked with ``max_by`` in a grouped aggregate, so each task
pre-reduces its own copies and corrections before the shuffle on
``(area_code, ts)``; a hot area or hour never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsfleet.functions.calendar import valid_date_parts
from tsfleet.functions.cleaning import nan_to_null
from tsfleet.sources.schemas import DAILY_MEASURES, HOURLY_MEASURES

CLEAN_HOURLY_COLUMNS = ["area_code", "ts", "row_no", "network_code", "SEASON", *HOURLY_MEASURES, "received_at"]
QUARANTINE_COLUMNS = ["row_no", "area_code", "YEAR", "MONTH", "DAY", "HOUR", "received_at", "reason"]
CLEAN_DAILY_COLUMNS = ["area_code", "date", "row_no", "SEASON", *DAILY_MEASURES]


def with_validity(raw: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for a valid reading time, 'bad_date' or 'bad_hour' otherwise."""
    good_date = valid_date_parts("YEAR", "MONTH", "DAY")
    good_hour = F.col("HOUR").between(0, 23)
    reason = (
        F.when(~F.coalesce(good_date, F.lit(False)), F.lit("bad_date"))
        .when(~F.coalesce(good_hour, F.lit(False)), F.lit("bad_hour"))
    )
    return raw.withColumn("reason", reason)


def quarantine_hourly(raw: DataFrame) -> DataFrame:
    """Records whose date parts or hour cannot form a real reading time, once per record."""
    bad = with_validity(raw).where(F.col("reason").isNotNull())
    return bad.select(*QUARANTINE_COLUMNS).dropDuplicates(["row_no"])


def valid_hourly(raw: DataFrame, measures=HOURLY_MEASURES) -> DataFrame:
    """Valid records with a zone-free reading time ``ts`` and NaN turned into NULL.

    ``measures`` limits the carried measure columns, so the Parquet scan reads
    only what a job needs (the winner struct below would otherwise keep every
    column alive).
    """
    valid = with_validity(raw).where(F.col("reason").isNull())
    ts = F.make_timestamp_ntz(F.col("YEAR"), F.col("MONTH"), F.col("DAY"), F.col("HOUR"), F.lit(0), F.lit(0))
    return valid.select(
        "area_code",
        ts.alias("ts"),
        "row_no",
        "network_code",
        "SEASON",
        *[nan_to_null(c).alias(c) for c in measures],
        "received_at",
    )


def latest_per_key(df: DataFrame, keys, order_cols=("received_at", "row_no")) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_cols`` (lexicographic).

    Grouped ``max_by`` with partial aggregation: copies and corrections are
    reduced inside each task before the shuffle.
    """
    payload = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*payload), F.struct(*order_cols)).alias("w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"w.{c}").alias(c) for c in payload])


def clean_hourly(raw: DataFrame, measures=HOURLY_MEASURES) -> DataFrame:
    """The clean hourly table: one row per area and reading hour (optionally fewer measures)."""
    measures = list(measures)
    cols = ["area_code", "ts", "row_no", "network_code", "SEASON", *measures, "received_at"]
    return latest_per_key(valid_hourly(raw, measures), ["area_code", "ts"]).select(*cols)


def clean_daily(raw: DataFrame, measures=DAILY_MEASURES) -> DataFrame:
    """The clean daily table: one row per area and date, the highest ``row_no`` winning."""
    measures = list(measures)
    cleaned = raw.select(
        "area_code",
        "date",
        "row_no",
        "SEASON",
        *[nan_to_null(c).alias(c) for c in measures],
    )
    return latest_per_key(cleaned, ["area_code", "date"], order_cols=("row_no",)).select("area_code", "date", "row_no", "SEASON", *measures)
