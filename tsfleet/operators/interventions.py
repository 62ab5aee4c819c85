"""Effects of dated interventions on a series, by least squares beside trend, month and weekday."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsfleet.functions.cleaning import finite_or_null
from tsfleet.session import ship_package, spread_by_key

EFFECT_SCHEMA = "intervention_id long, area_code string, kind string, n_days long, n_flagged long, effect double, std_err double, pct_change double"


def calendar_terms(days: pd.Series) -> np.ndarray:
    """Constant, linear trend, and indicators of month and weekday for each date."""
    when = pd.to_datetime(days)
    trend = (when - when.min()).dt.days.to_numpy(float)
    months = when.dt.month.to_numpy()[:, None] == np.arange(2, 13)
    weekdays = when.dt.weekday.to_numpy()[:, None] == np.arange(1, 7)
    return np.column_stack([np.ones(len(when)), trend / max(trend.max(initial=0.0), 1.0), months, weekdays]).astype(float)


def flag_effects(terms: np.ndarray, flags: np.ndarray, y: np.ndarray) -> list[tuple[float | None, float | None]]:
    """Coefficient and standard error of each column of ``flags``; None where the rows can't tell it from the other terms."""
    design = np.column_stack([terms, flags])
    if not len(y):
        return [(None, None)] * flags.shape[1]
    fitted, _, rank, _ = np.linalg.lstsq(design, y, rcond=1e-10)
    free = len(y) - rank
    residual = y - design @ fitted
    out = []
    for j in range(terms.shape[1], design.shape[1]):
        others, flag = np.delete(design, j, axis=1), design[:, j]
        # What the other terms leave of the flag carries its effect.
        own = flag - others @ np.linalg.lstsq(others, flag, rcond=1e-10)[0]
        weight = own @ own
        if weight <= 1e-9 * max(flag @ flag, 1.0):
            out.append((None, None))
        else:
            out.append((float(own @ y / weight), float(np.sqrt(residual @ residual / free / weight)) if free > 0 else None))
    return out


def intervention_effects(daily: DataFrame, interventions: DataFrame, date_col: str, value: str) -> DataFrame:
    """One row per step or impulse intervention: its effect on the logarithm of ``value``, and on ``value`` in percent.

    Rows count where ``value`` is finite and above 0. All interventions of an
    area are estimated together. A group is one area's days, which the calendar
    bounds. Areas without rows keep their interventions with NULL effects.
    """
    kind = F.lower(F.trim("kind"))
    dated = interventions.withColumn("kind", kind).where(F.col("kind").isin("step", "impulse")).dropDuplicates(["intervention_id"])
    dated = dated.select("area_code", "intervention_id", "kind", "start_date", "end_date")
    rows = daily.select("area_code", F.col(date_col).alias("_day"), F.ln(F.when(finite_or_null(value) > 0, F.col(value))).alias("_y")).where("_y is not null")

    def estimate(days: pd.DataFrame, events: pd.DataFrame) -> pd.DataFrame:
        if events.empty:
            return pd.DataFrame(columns=["intervention_id", "area_code", "kind", "n_days", "n_flagged", "effect", "std_err", "pct_change"])
        day = pd.to_datetime(days["_day"]).to_numpy("datetime64[D]")
        start = pd.to_datetime(events["start_date"])
        # An open step lasts, an open impulse is a single day.
        end = pd.to_datetime(events["end_date"]).fillna(start.where(events["kind"] == "impulse", pd.Timestamp("2262-01-01")))
        flags = (day[:, None] >= start.to_numpy("datetime64[D]")) & (day[:, None] <= end.to_numpy("datetime64[D]"))
        found = flag_effects(calendar_terms(days["_day"]), flags.astype(float), days["_y"].to_numpy(float))
        out = events[["intervention_id", "area_code", "kind"]].assign(n_days=len(days), n_flagged=flags.sum(axis=0))
        out["effect"], out["std_err"] = (pd.Series(x, index=out.index, dtype="float64") for x in zip(*found, strict=True))
        return out.assign(pct_change=100 * np.expm1(out["effect"]))

    ship_package(daily.sparkSession)
    found = spread_by_key(rows, ["area_code"]).groupBy("area_code").cogroup(spread_by_key(dated, ["area_code"]).groupBy("area_code")).applyInPandas(estimate, EFFECT_SCHEMA)
    return found.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("effect", "std_err", "pct_change")})
