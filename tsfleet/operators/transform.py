"""Series transforms: logs and their inverse, differences, percentage change, rolling frames,
the configurable chained transform, train-only standardization and Yeo-Johnson.

Every frame counts rows, not elapsed time, as the series are declared by
row order. Windows are partitioned by the series keys, so one shuffle
serves any number of transforms on the same series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsfleet.functions.cleaning import safe_log, safe_sqrt
from tsfleet.functions.power import best_lambda
from tsfleet.functions.power import yeo_johnson as yeo_johnson_value
from tsfleet.operators.missing import interpolate, series_window


def log_transform(df: DataFrame, keys, col: str, out: str = "log_value", offset_col: str = "offset", mode: str = "auto") -> DataFrame:
    """ln(x); in ``auto`` mode the whole series switches to ln(1 + x) when it holds a 0. The offset is kept."""
    if mode == "plain":
        return df.withColumn(offset_col, F.lit(0.0)).withColumn(out, safe_log(F.col(col)))
    w = Window.partitionBy(*keys)
    has_zero = F.max(F.when(F.col(col) == 0, 1).otherwise(0)).over(w) == 1
    return df.withColumn(offset_col, F.when(has_zero, F.lit(1.0)).otherwise(F.lit(0.0))).withColumn(
        out, safe_log(F.col(col), F.col(offset_col))
    )


def inverse_log(df: DataFrame, cols: Sequence[str], offset_col: str = "offset", outputs=None) -> DataFrame:
    """exp(v) - offset for logged actuals, forecasts and bounds."""
    outputs = outputs or list(cols)
    return df.withColumns({o: F.exp(F.col(c)) - F.col(offset_col) for c, o in zip(cols, outputs) if c in df.columns})


def sqrt_shift(df: DataFrame, col: str, shift: float = 50.0, out: str = "value") -> DataFrame:
    """sqrt(x + shift), NULL where the argument is negative; never NaN."""
    return df.withColumn(out, safe_sqrt(F.col(col) + F.lit(shift)))


def difference(df: DataFrame, keys, ts, col: str, lag: int = 1, out: str = "diff") -> DataFrame:
    """x[t] - x[t - lag] by row position."""
    return df.withColumn(out, F.col(col) - F.lag(col, lag).over(series_window(keys, ts)))


def pct_change(df: DataFrame, keys, ts, col: str, filled: str = "filled", out: str = "pct_change") -> DataFrame:
    """Carry the last value forward over gaps, then x[t]/x[t-1] - 1 (NULL on division by 0)."""
    w = series_window(keys, ts)
    carried = F.last(F.col(col), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    res = df.withColumn(filled, carried)
    return res.withColumn(out, F.try_divide(F.col(filled), F.lag(filled, 1).over(w)) - F.lit(1.0))


def _rolling(df, keys, ts, col, window, out, agg):
    frame = series_window(keys, ts).rowsBetween(-(window - 1), Window.currentRow)
    full = F.count(F.col(col)).over(frame) == window
    return df.withColumn(out, F.when(full, agg(F.col(col)).over(frame)))


def rolling_mean(df: DataFrame, keys, ts, col: str, window: int = 2, out: str = "mean") -> DataFrame:
    """Trailing mean over ``window`` rows; NULL unless all of them are present."""
    return _rolling(df, keys, ts, col, window, out, F.avg)


def rolling_std(df: DataFrame, keys, ts, col: str, window: int = 4, out: str = "std") -> DataFrame:
    """Trailing sample standard deviation over ``window`` rows."""
    return _rolling(df, keys, ts, col, window, out, F.stddev_samp)


def rolling_sum(df: DataFrame, keys, ts, col: str, window: int, out: str = "total") -> DataFrame:
    """Trailing accumulation over a required number of rows."""
    if window is None:
        raise ValueError("rolling_sum needs a window")
    return _rolling(df, keys, ts, col, window, out, F.sum)


def series_transform(
    df: DataFrame,
    keys,
    ts,
    col: str,
    out: str = "value",
    fill_zeros: bool = False,
    fill_nan: bool = False,
    log_transform_: bool = False,
    fix_trend: bool = False,
    lag_differentiation: int = 1,
    ma_transform: bool = False,
    ma_periods: int = 2,
    accumulate_transform: bool = False,
    accumulation_periods: int | None = None,
) -> DataFrame:
    """The configurable transform, in fixed order: zeros to NULL, interpolation, log,
    differencing, moving average (rows left NULL dropped when ``fill_nan``), accumulation.

    The input column is never modified; the result goes to ``out``.
    """
    cur = "__v"
    res = df.withColumn(cur, F.col(col))
    if fill_zeros:
        res = res.withColumn(cur, F.when(F.col(cur) != 0, F.col(cur)))
    if fill_nan:
        res = interpolate(res, keys, ts, [cur], outputs=["__vi"]).drop(cur).withColumnRenamed("__vi", cur)
    if log_transform_:
        res = log_transform(res, keys, cur, out="__vl", offset_col="__off").drop(cur, "__off").withColumnRenamed("__vl", cur)
    if fix_trend:
        res = difference(res, keys, ts, cur, lag_differentiation, out="__vd").drop(cur).withColumnRenamed("__vd", cur)
    if ma_transform:
        res = rolling_mean(res, keys, ts, cur, ma_periods, out="__vm").drop(cur).withColumnRenamed("__vm", cur)
        if fill_nan:
            res = res.where(F.col(cur).isNotNull())
    if accumulate_transform:
        res = rolling_sum(res, keys, ts, cur, accumulation_periods, out="__va").drop(cur).withColumnRenamed("__va", cur)
    return res.withColumnRenamed(cur, out)


def standardize(df: DataFrame, keys, ts, cols: Sequence[str], train_split: int) -> DataFrame:
    """Z-score every row with the mean and population std of the first ``train_split`` rows only.

    The statistics are window aggregates over each series of a masked
    column, so the scaling never sees test rows and needs no join.
    """
    w_all = Window.partitionBy(*keys)
    res = df.withColumn("__pos", F.row_number().over(series_window(keys, ts)))
    in_train = F.col("__pos") <= train_split
    exprs = {}
    for c in cols:
        x = F.col(c).cast("double")
        masked = F.when(in_train, x)
        m = F.avg(masked).over(w_all)
        s = F.stddev_pop(masked).over(w_all)
        exprs[c] = F.when(s > 0, (x - m) / s)
    return res.withColumns(exprs).drop("__pos")


def with_power_lambda(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """``df`` with ``lambda``, the Yeo-Johnson exponent of the highest likelihood for its series; NULL for constant ones.

    A series is bounded by its calendar, so its values are gathered beside each other.
    """
    values = F.array_sort(F.collect_list(F.col(col).cast("double")))
    fitted = df.groupBy(*keys).agg(values.alias("__y")).select(*keys, best_lambda(F.col("__y")).alias("lambda"))
    return df.join(fitted, list(keys))


def yeo_johnson(df: DataFrame, keys: Sequence[str], ts: str, col: str, out: str = "value") -> DataFrame:
    """Yeo-Johnson power transform per series with its maximum-likelihood lambda."""
    fitted = with_power_lambda(df.select(*keys, ts, col), keys, col)
    return fitted.select(*keys, ts, yeo_johnson_value(F.col(col).cast("double"), F.col("lambda")).alias(out), "lambda")
