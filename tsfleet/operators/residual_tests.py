"""Residual tests per series in Spark aggregates: Ljung-Box, Jarque-Bera, ARCH LM.

All three reduce a series to a few sums (lagged products, central moments,
a simple regression), so they run as window passes and grouped aggregates;
only the chi-square tail runs in Python, on the one result row per series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsfleet.functions.distributions import chi2_sf_col
from tsfleet.operators.correlation import lag_product_sums
from tsfleet.operators.missing import series_window
from tsfleet.session import ship_package

# Largest Ljung-Box lag considered: ceil(ln n) stays below it for any n under e^24.
LJUNG_BOX_MAX_LAG = 24


def first_differences(df: DataFrame, keys: Sequence[str], ts: str, col: str, out: str = "e") -> DataFrame:
    """e_t = y_t - y_{t-1} by row position after dropping NULL rows; the first row is dropped."""
    keys = list(keys)
    clean = df.where(F.col(col).isNotNull())
    d = F.col(col) - F.lag(col, 1).over(series_window(keys, ts))
    return clean.select(*keys, ts, d.alias(out)).where(F.col(out).isNotNull())


def ljung_box(df: DataFrame, keys: Sequence[str], ts: str, col: str) -> DataFrame:
    """Q = n(n+2)·sum_{k=1}^{h} r_k²/(n-k), h = ceil(ln n), chi-square p-value with h degrees of freedom."""
    keys = list(keys)
    sums = lag_product_sums(df, keys, ts, col, LJUNG_BOX_MAX_LAG)
    h = F.ceil(F.ln(F.col("n").cast("double"))).cast("int")
    n = F.col("n").cast("double")
    terms = F.expr(
        "aggregate(sequence(1, greatest(__h, 1)), 0D, (acc, k) -> acc + IF(k < n, power(sums[k] / sums[0], 2) / (n - k), 0D))"
    )
    out = sums.withColumn("__h", h).withColumn("__sum", terms)
    ok = (F.col("n") >= 3) & (F.col("sums")[0] > 0)
    q = F.when(ok, n * (n + 2) * F.col("__sum"))
    res = out.select(*keys, "n", F.col("__h").alias("lag"), q.alias("q_stat"))
    return res.withColumn("p_value", F.when(F.col("q_stat").isNotNull(), chi2_sf_col(F.col("q_stat"), F.col("lag"))))


def jarque_bera(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """JB = n/6·(S² + K²/4) with population skewness S and excess kurtosis K; p = exp(-JB/2)."""
    x = F.col(col)
    agg = df.groupBy(*keys).agg(F.count(x).alias("n"), F.var_pop(x).alias("__m2"), F.skewness(x).alias("__s"), F.kurtosis(x).alias("__k"))
    ok = (F.col("n") >= 2) & (F.col("__m2") > 0)
    stat = F.when(ok, F.col("n") / 6.0 * (F.col("__s") ** 2 + F.col("__k") ** 2 / 4.0))
    return agg.select(*keys, "n", stat.alias("statistic")).withColumn("p_value", F.exp(-F.col("statistic") / 2.0))


def _explained_share():
    """R² of the first of several variables by the others, from the upper triangle of their covariances."""

    @F.pandas_udf("double")
    def share(covariances: pd.Series) -> pd.Series:
        found = []
        for upper in covariances:
            size = int((8 * len(upper) + 1) ** 0.5) // 2
            c = np.zeros((size, size))
            c[np.triu_indices(size)] = upper
            c = c + np.triu(c, 1).T
            varies = np.diag(c) > 0
            if not varies[0]:
                found.append(None)
                continue
            c = c[np.ix_(varies, varies)]
            scale = np.sqrt(np.diag(c))
            r = c / np.outer(scale, scale)
            found.append(min(max(float(r[0, 1:] @ np.linalg.pinv(r[1:, 1:]) @ r[1:, 0]), 0.0), 1.0))
        return pd.Series(found, dtype="object").astype("Float64")

    return share


def arch_lm(df: DataFrame, keys: Sequence[str], ts: str, col: str, lags: int | Sequence[int] = 1) -> DataFrame:
    """Engle's LM test: regress e_t² on a constant and its h previous values; statistic N·R² over the N rows that have them all.

    One row per series and h in ``lags``. The regression needs only the
    covariances of the lagged squares, which one grouped aggregate gives, and one
    small solve. Fewer than three rows or constant squares give NULLs.
    """
    keys, wanted = list(keys), [lags] if isinstance(lags, int) else list(lags)
    w = series_window(keys, ts)
    squares = df.select(*keys, ts, (F.col(col) * F.col(col)).alias("u0"))
    squares = squares.withColumns({f"u{k}": F.lag("u0", k).over(w) for k in range(1, max(wanted) + 1)})
    aggs = []
    for h in wanted:
        used = lambda k, h=h: F.when(F.col(f"u{h}").isNotNull(), F.col(f"u{k}"))
        upper = [F.covar_pop(used(i), used(j)) for i in range(h + 1) for j in range(i, h + 1)]
        aggs.append(F.struct(F.lit(h).alias("lags"), F.count(f"u{h}").alias("n_used"), F.array(*upper).alias("c")))
    each = squares.groupBy(*keys).agg(F.array(*aggs).alias("each")).select(*keys, F.explode("each").alias("t")).select(*keys, "t.*")
    ship_package(df.sparkSession)
    share = _explained_share()(F.when(F.col("n_used") >= 3, F.col("c")).otherwise(F.array(F.lit(0.0))))
    res = each.select(*keys, "lags", "n_used", (F.col("n_used") * share).alias("statistic"))
    return res.withColumn("p_value", F.when(F.col("statistic").isNotNull(), chi2_sf_col(F.col("statistic"), F.col("lags"))))
