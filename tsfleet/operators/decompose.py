"""Classical decompositions and the periodogram.

The centred moving average of the classical decomposition is taken from
differences of a running sum (two O(n) window passes), not from a wide
sliding frame, which Spark would re-aggregate row by row (O(n·period)).
Phase means are a grouped aggregate per (series, phase) joined back on the
same key.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tsfleet.session import ship_package, spread_by_key
from tsfleet.operators.missing import series_window


def centred_trend(df: DataFrame, keys: Sequence[str], ts: str, col: str, period: int) -> DataFrame:
    """Add t (0-based position), n, and the centred moving average ``trend`` (NULL at both edges)."""
    keys = list(keys)
    w = series_window(keys, ts)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    res = df.withColumns(
        {
            "t": F.row_number().over(w) - 1,
            "n": F.count(F.lit(1)).over(Window.partitionBy(*keys)),
            "__cs": F.sum(col).over(run),
        }
    )
    h = period // 2
    if period % 2:
        total = F.lead("__cs", h).over(w) - F.coalesce(F.lag("__cs", h + 1).over(w), F.lit(0.0))
        trend = total / F.lit(float(period))
    else:
        total = F.lead("__cs", h).over(w) - F.coalesce(F.lag("__cs", h + 1).over(w), F.lit(0.0))
        ends = 0.5 * F.lag(col, h).over(w) + 0.5 * F.lead(col, h).over(w)
        trend = (total - ends) / F.lit(float(period))
    inside = (F.col("t") >= h) & (F.col("t") <= F.col("n") - 1 - h)
    return res.withColumn("trend", F.when(inside, trend)).drop("__cs")


def _decompose(df, keys, ts, col, period, multiplicative):
    keys = list(keys)
    base = centred_trend(df.select(*keys, ts, col), keys, ts, col, period).where(F.col("n") >= 2 * period)
    if multiplicative:
        bad = F.max(F.when(F.col(col) <= 0, 1).otherwise(0)).over(Window.partitionBy(*keys))
        base = base.withColumn("__bad", bad).where(F.col("__bad") == 0).drop("__bad")
    base = base.withColumn("phase", F.pmod(F.col("t"), F.lit(period)))
    detr = (F.col(col) / F.col("trend")) if multiplicative else (F.col(col) - F.col("trend"))
    phase = base.where(F.col("trend").isNotNull()).groupBy(*keys, "phase").agg(F.avg(detr).alias("__pm"))
    level = F.avg("__pm").over(Window.partitionBy(*keys))
    phase = phase.withColumn("seasonal", (F.col("__pm") / level) if multiplicative else (F.col("__pm") - level))
    out = base.join(phase.select(*keys, "phase", "seasonal"), [*keys, "phase"], "left")
    resid = (F.col(col) / (F.col("trend") * F.col("seasonal"))) if multiplicative else (F.col(col) - F.col("trend") - F.col("seasonal"))
    return out.select(*keys, ts, F.col(col).alias("y"), "trend", "seasonal", resid.alias("resid"))


def decompose_additive(df: DataFrame, keys: Sequence[str], ts: str, col: str, period: int) -> DataFrame:
    """trend (centred moving average) + seasonal (phase means centred on 0) + resid; series shorter than 2 periods are skipped."""
    return _decompose(df, keys, ts, col, period, multiplicative=False)


def decompose_multiplicative(df: DataFrame, keys: Sequence[str], ts: str, col: str, period: int) -> DataFrame:
    """trend · seasonal (phase factors averaging 1) · resid; series with a value <= 0 or shorter than 2 periods are skipped."""
    return _decompose(df, keys, ts, col, period, multiplicative=True)


def periodogram(df: DataFrame, keys: Sequence[str], ts: str, col: str) -> DataFrame:
    """One-sided density 2|X_k|²/n of the mean-removed series at k/n, k = 1..n div 2 (|X|²/n at Nyquist).

    The discrete Fourier transform is a whole-series recursion, so each
    series (bounded by its calendar length) is one pandas group.
    """
    keys = list(keys)
    schema = StructType([*[df.schema[k] for k in keys], StructField("k", IntegerType()), StructField("freq", DoubleType()), StructField("density", DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        y = pdf[col].to_numpy(dtype=float)
        n = len(y)
        if n < 2:
            return pd.DataFrame(columns=[*keys, "k", "freq", "density"])
        spec = np.fft.rfft(y - y.mean())
        k = np.arange(1, n // 2 + 1)
        power = np.abs(spec[k]) ** 2 / n
        dens = 2.0 * power
        if n % 2 == 0:
            dens[-1] = power[-1]
        res = pd.DataFrame({"k": k.astype("int32"), "freq": k / n, "density": dens})
        for key in reversed(keys):
            res.insert(0, key, pdf[key].iloc[0])
        return res

    ship_package(df.sparkSession)
    return spread_by_key(df.select(*keys, ts, col), keys).groupBy(*keys).applyInPandas(run, schema)


def stl(df: DataFrame, keys: Sequence[str], ts: str, col: str, period: int) -> DataFrame:
    """Loess seasonal-trend decomposition (periodic seasonal) of each series; series shorter than two periods give no rows."""
    from tsfleet.models.stl import stl_periodic

    keys = list(keys)
    schema = StructType(
        [*[df.schema[k] for k in keys], df.schema[ts], StructField("y", DoubleType()), StructField("seasonal", DoubleType()), StructField("trend", DoubleType()), StructField("remainder", DoubleType())]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        res = stl_periodic(pdf[col].to_numpy(dtype=float), period)
        if res is None:
            return pd.DataFrame(columns=schema.fieldNames())
        out = pdf[[*keys, ts]].copy()
        out["y"] = pdf[col].to_numpy(dtype=float)
        for c in ("seasonal", "trend", "remainder"):
            out[c] = res[c]
        return out

    ship_package(df.sparkSession)
    return spread_by_key(df.select(*keys, ts, col), keys).groupBy(*keys).applyInPandas(run, schema)
