"""Serial and cross correlation: ACF with Bartlett bands, Yule-Walker PACF, Pearson with
p-values, and lead/lag cross-correlation.

The ACF is computed in Spark: one window pass builds the lagged products of
the centred series and one grouped aggregate sums them per series and lag,
so no series ever leaves the JVM. PACF then runs the Durbin-Levinson
recursion on that short autocovariance row per series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tsfleet.session import ship_package, spread_by_key
from tsfleet.functions.distributions import t_two_sided_col
from tsfleet.operators.missing import series_window
from tsfleet.operators.transform import pct_change


def lag_product_sums(df: DataFrame, keys: Sequence[str], ts: str, col: str, nlags: int) -> DataFrame:
    """Per series: n, mean and s_k = sum_{t>=k} (y_t - m)(y_{t-k} - m) for k = 0..nlags, as an array."""
    keys = list(keys)
    w_all = Window.partitionBy(*keys)
    w = series_window(keys, ts)
    # Rounding in the mean would leave a constant series a tiny variance.
    constant = F.min(col).over(w_all) == F.max(col).over(w_all)
    centred = df.select(*keys, ts, F.when(constant, 0.0).otherwise(F.col(col) - F.avg(col).over(w_all)).alias("__e"), F.count(F.lit(1)).over(w_all).alias("__n"))
    prods = [(F.col("__e") * F.lag("__e", k).over(w)).alias(f"__p{k}") if k else (F.col("__e") * F.col("__e")).alias("__p0") for k in range(nlags + 1)]
    lagged = centred.select(*keys, "__n", *prods)
    sums = lagged.groupBy(*keys).agg(F.first("__n").alias("n"), *[F.sum(f"__p{k}").alias(f"__s{k}") for k in range(nlags + 1)])
    return sums.select(*keys, "n", F.array(*[F.coalesce(F.col(f"__s{k}"), F.lit(0.0)) for k in range(nlags + 1)]).alias("sums"))


def acf(df: DataFrame, keys: Sequence[str], ts: str, col: str, nlags: int = 50, z: float = 1.96) -> DataFrame:
    """acf_k = s_k / s_0 for k = 0..min(nlags, n-1), with the Bartlett band
    z·sqrt((1 + 2·sum_{j<k} acf_j²)/n). A constant series gives NULLs."""
    keys = list(keys)
    sums = lag_product_sums(df, keys, ts, col, nlags)
    rows = sums.select(*keys, "n", F.posexplode("sums").alias("lag", "s"), F.col("sums")[0].alias("s0")).where(F.col("lag") <= F.col("n") - 1)
    a = F.when(F.col("s0") > 0, F.col("s") / F.col("s0"))
    rows = rows.withColumn("acf", a)
    w = Window.partitionBy(*keys).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.coalesce(F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf"))).over(w), F.lit(0.0))
    band = F.when(F.col("lag") == 0, F.lit(0.0)).otherwise(F.lit(z) * F.sqrt((1 + 2 * prior) / F.col("n")))
    return rows.select(*keys, F.col("lag").cast("int").alias("lag"), "acf", F.when(F.col("acf").isNotNull(), band).alias("band"))


def durbin_levinson(c: np.ndarray, kmax: int) -> np.ndarray:
    """Partial autocorrelations 1..kmax from autocovariances c_0..c_kmax."""
    pacf = np.full(kmax + 1, np.nan)
    pacf[0] = 1.0
    if kmax < 1 or c[0] <= 0:
        return pacf
    phi = np.zeros(kmax + 1)
    v = c[0]
    for k in range(1, kmax + 1):
        acc = c[k] - np.dot(phi[1:k], c[1:k][::-1])
        a = acc / v
        new = phi.copy()
        new[k] = a
        new[1:k] = phi[1:k] - a * phi[1:k][::-1]
        phi = new
        v = v * (1 - a * a)
        pacf[k] = a
        if v == 0:
            break
    return pacf


def pacf(df: DataFrame, keys: Sequence[str], ts: str, col: str, nlags: int = 50, z: float = 1.96) -> DataFrame:
    """Yule-Walker PACF with adjusted autocovariances c_k = s_k/(n-k), lags 0..min(nlags, n div 2 - 1)."""
    keys = list(keys)
    sums = lag_product_sums(df, keys, ts, col, nlags)
    schema = StructType([*[sums.schema[k] for k in keys], StructField("lag", IntegerType()), StructField("pacf", DoubleType()), StructField("band", DoubleType())])

    def solve(batches):
        for pdf in batches:
            out = []
            for rec in pdf.itertuples(index=False):
                rec = rec._asdict()
                n = int(rec["n"])
                kmax = min(nlags, n // 2 - 1)
                if kmax < 0:
                    continue
                s = np.asarray(rec["sums"], dtype=float)
                c = np.array([s[k] / (n - k) for k in range(kmax + 1)])
                constant = s[0] <= 0
                vals = durbin_levinson(c, kmax) if not constant else np.full(kmax + 1, np.nan)
                for k in range(kmax + 1):
                    row = {k_: rec[k_] for k_ in keys}
                    row.update(lag=k, pacf=vals[k], band=np.nan if constant else (0.0 if k == 0 else z / np.sqrt(n)))
                    out.append(row)
            yield pd.DataFrame(out, columns=[*keys, "lag", "pacf", "band"])

    ship_package(df.sparkSession)
    return sums.mapInPandas(solve, schema)


def pearson_pairs(df: DataFrame, keys: Sequence[str], ts: str, target: str, drivers: Sequence[str]) -> DataFrame:
    """Percentage changes of the target and of each driver, long by driver, rows with a NULL on either side dropped.

    Returns (keys, driver, ts, x, y) where x is the target change and y the driver change.
    """
    keys = list(keys)
    cols = [target, *drivers]
    res = df.select(*keys, ts, *cols)
    for c in cols:
        res = pct_change(res, keys, ts, c, filled=f"__f_{c}", out=f"__pc_{c}")
    structs = [F.struct(F.lit(d).alias("driver"), F.col(f"__pc_{d}").alias("y")) for d in drivers]
    long = res.select(*keys, ts, F.col(f"__pc_{target}").alias("x"), F.explode(F.array(*structs)).alias("__s"))
    long = long.select(*keys, "__s.driver", ts, "x", "__s.y")
    return long.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def pearson(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """n, Pearson r and its two-sided Student-t p-value per group of (x, y) pairs."""
    agg = pairs.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("__c"),
        F.stddev_pop("x").alias("__sx"),
        F.stddev_pop("y").alias("__sy"),
    )
    ok = (F.col("n") >= 3) & (F.col("__sx") > 0) & (F.col("__sy") > 0)
    r = F.when(ok, F.least(F.greatest(F.try_divide(F.col("__c"), F.col("__sx") * F.col("__sy")), F.lit(-1.0)), F.lit(1.0)))
    out = agg.withColumn("r", r)
    t = F.col("r") * F.sqrt((F.col("n") - 2) / (1 - F.col("r") * F.col("r")))
    p = F.when(F.abs(F.col("r")) >= 1.0, F.lit(0.0)).when(F.col("r").isNotNull(), t_two_sided_col(t, F.col("n") - 2))
    return out.select(*group_cols, "n", "r", p.alias("p_value"))


def cross_correlation(pairs: DataFrame, group_cols: Sequence[str], ts: str, min_lags: int = 20) -> DataFrame:
    """corr(k) = sum_t x[t+k]·y[t] / sqrt(sum x²·sum y²) for k = -m..m, m = max(min_lags, n div 10), not centred.

    Each (series, driver) pair is one pandas group: the lag range grows with
    the series, so the products are computed with ``numpy.correlate``
    (O(n·m)) instead of exploding n·(2m+1) rows through a shuffle.
    """
    group_cols = list(group_cols)
    schema = StructType([*[pairs.schema[k] for k in group_cols], StructField("lags", IntegerType()), StructField("corr", DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        x = pdf["x"].to_numpy(dtype=float)
        y = pdf["y"].to_numpy(dtype=float)
        n = len(x)
        m = max(min_lags, n // 10)
        if n <= m:
            return pd.DataFrame(columns=[*group_cols, "lags", "corr"])
        denom = np.sqrt(np.sum(x * x) * np.sum(y * y))
        full = np.correlate(x, y, mode="full")  # index n-1+k holds sum_t x[t+k]·y[t]
        lags = np.arange(-m, m + 1)
        vals = full[n - 1 + lags] / denom if denom > 0 else np.full(len(lags), np.nan)
        res = pd.DataFrame({"lags": lags.astype("int32"), "corr": vals})
        for k in group_cols:
            res.insert(0, k, pdf[k].iloc[0])
        return res[[*group_cols, "lags", "corr"]]

    ship_package(pairs.sparkSession)
    return spread_by_key(pairs, group_cols).groupBy(*group_cols).applyInPandas(run, schema)


def _autocovariances(e: Column, nlags: Column) -> Column:
    """Sums of products of the centred series ``e`` with itself, 0 to ``nlags`` rows apart, each divided by its length."""
    n = F.size(e)
    product = lambda k: F.zip_with(F.slice(e, k + 1, n - k), F.slice(e, F.lit(1), n - k), lambda a, b: a * b)
    return F.transform(F.sequence(F.lit(0), nlags), lambda k: F.aggregate(product(k), F.lit(0.0), lambda total, x: total + x) / n)


def _yule_walker(c: Column) -> Column:
    """The last coefficient of the Yule-Walker equations of each order 1, 2, ... for autocovariances ``c``.

    Each order's coefficients follow from those of the order before and the
    prediction error ``v`` that these leave.
    """
    none = F.array().cast("array<double>")
    start = F.struct(none.alias("phi"), F.element_at(c, 1).alias("v"), none.alias("last"))

    def next_order(state: Column, k: Column) -> Column:
        phi = state["phi"]
        explained = F.aggregate(F.zip_with(phi, F.reverse(F.slice(c, F.lit(2), k - 1)), lambda p, x: p * x), F.lit(0.0), lambda total, x: total + x)
        a = F.try_divide(F.element_at(c, k + 1) - explained, state["v"])
        longer = F.concat(F.zip_with(phi, F.reverse(phi), lambda p, q: p - a * q), F.array(a))
        return F.struct(longer.alias("phi"), (state["v"] * (1 - a * a)).alias("v"), F.concat(state["last"], F.array(a)).alias("last"))

    orders = F.filter(F.sequence(F.lit(0), F.size(c) - 1), lambda k: k > 0)
    return F.aggregate(orders, start, next_order, lambda state: state["last"])


def correlogram(df: DataFrame, keys: Sequence[str], ts: str, col: str, z: float = 1.96) -> DataFrame:
    """Autocorrelation and partial autocorrelation up to the lag 10·log10(n), with the constant band z/sqrt(n).

    One grouped pass gathers each series, which is bounded by its calendar, and
    array expressions do the rest inside the JVM. Rows with a NULL value are
    left out, and a constant series has NULL correlations.
    """
    keys = list(keys)
    ordered = F.array_sort(F.collect_list(F.struct(F.col(ts).alias("t"), F.col(col).cast("double").alias("y"))))
    series = df.where(F.col(col).isNotNull()).groupBy(*keys).agg(ordered["y"].alias("y"), F.avg(col).alias("mean"), (F.min(col) < F.max(col)).alias("varies"))
    n = F.size("y")
    nlags = F.least(n - 1, F.floor(10 * F.log10(n)).cast("int"))
    centred = series.select(*keys, "varies", n.alias("n"), nlags.alias("nlags"), F.transform("y", lambda y: y - F.col("mean")).alias("e"))
    sums = centred.select(*keys, "varies", "n", _autocovariances(F.col("e"), F.col("nlags")).alias("c"))
    both = sums.select(*keys, "varies", "n", "c", _yule_walker(F.col("c")).alias("partial"))
    lags = both.select(*keys, "varies", "n", "partial", F.element_at("c", 1).alias("c0"), F.posexplode("c").alias("lag", "ck"))
    return lags.select(
        *keys,
        "lag",
        F.when(F.col("varies"), F.col("ck") / F.col("c0")).alias("acf"),
        F.when(F.col("varies") & (F.col("lag") > 0), F.get("partial", F.col("lag") - 1)).alias("pacf"),
        (F.lit(z) / F.sqrt("n")).alias("band"),
    )
