"""Forecasting models of many series: one fit per series (or per series and fold) in a grouped
pandas UDF, with models, forecasts and metrics kept as Spark tables.

Spark prepares the rows (cleaning, logs, folds) with column expressions and
windows and shuffles each series to one task. A series that cannot be fitted yields a 'failed' row; it never
stops the job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tsfleet.session import ship_package, spread_by_key

Z_95 = 1.959964


def _key_fields(df: DataFrame, keys: Sequence[str]):
    return [df.schema[k] for k in keys]


def fold_forecasts(folds: DataFrame, keys: Sequence[str], ts: str, model_fn: Callable, extra_cols: Sequence[str], testsize: int, out_fields=()) -> DataFrame:
    """Fit on each fold's training rows and forecast its test rows.

    ``folds`` carries (keys, cutoff, ts, split, columns...). ``model_fn(train, test)``
    returns a DataFrame of test predictions with ``yhat`` (and optionally
    ``yhat_lower``/``yhat_upper``), or None when the fit fails (then the
    fold's predictions are NULL).
    """
    keys = list(keys)
    schema = StructType(
        [
            *_key_fields(folds, keys),
            StructField("cutoff", DateType()),
            folds.schema[ts],
            StructField("y", DoubleType()),
            StructField("yhat", DoubleType()),
            StructField("yhat_lower", DoubleType()),
            StructField("yhat_upper", DoubleType()),
            *out_fields,
        ]
    )
    names = schema.fieldNames()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        train = pdf[pdf["split"] == "train"]
        test = pdf[pdf["split"] == "test"]
        try:
            pred = model_fn(train, test)
        except Exception:
            pred = None
        res = test[[*keys, "cutoff", ts]].copy()
        res["y"] = test["y"].to_numpy(dtype=float)
        for c in ("yhat", "yhat_lower", "yhat_upper"):
            res[c] = np.nan if pred is None or c not in pred else np.asarray(pred[c], dtype=float)
        for f in out_fields:
            res[f.name] = None if pred is None or f.name not in pred else pred[f.name]
        return res[names]

    ship_package(folds.sparkSession)
    return spread_by_key(folds.select(*keys, "cutoff", ts, "split", "y", *extra_cols), [*keys, "cutoff"]).groupBy(*keys, "cutoff").applyInPandas(run, schema)


def feature_importance(df: DataFrame, keys: Sequence[str], target: str, features: Sequence[str], n_estimators: int = 100, max_depth: int = 5, max_features: int = 10, seed: int = 0) -> DataFrame:
    """Random-forest impurity importance of ``features`` for ``target``, one forest per series.

    Rows with a NULL target or feature are dropped; series with fewer than
    two usable rows give no rows. ``max_features`` is clamped to the number
    of features.
    """
    from tsfleet.models.forest import forest_importance

    keys, features = list(keys), list(features)
    clean = df.select(*keys, target, *features).dropna(subset=[target, *features])
    schema = StructType([*_key_fields(df, keys), StructField("feature", StringType()), StructField("relative_importance", DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < 2:
            return pd.DataFrame(columns=schema.fieldNames())
        pdf = pdf.sort_values([target, *features]).reset_index(drop=True)
        imp = forest_importance(pdf[features].to_numpy(dtype=float), pdf[target].to_numpy(dtype=float), n_estimators, max_depth, max_features, seed)
        res = pd.DataFrame({"feature": features, "relative_importance": imp})
        for key in reversed(keys):
            res.insert(0, key, pdf[key].iloc[0])
        return res

    ship_package(df.sparkSession)
    return spread_by_key(clean, keys).groupBy(*keys).applyInPandas(run, schema)


def _days(values) -> np.ndarray:
    return pd.to_datetime(pd.Series(values)).to_numpy(dtype="datetime64[D]").astype("int64").astype(float)


def _has_trend(dates: pd.Series) -> bool:
    """Whether a trend can be fitted: two dates are enough, as penalties steady all other terms."""
    return dates.nunique() >= 2


def _holiday_matrix(names: pd.Series, vocabulary: list[str]) -> np.ndarray:
    if not vocabulary:
        return np.zeros((len(names), 0))
    return np.column_stack([(names == h).to_numpy(dtype=float) for h in vocabulary])


def _fit_ts(pdf: pd.DataFrame, ts: str, target: str, regressors, holiday_col, n_changepoints, changepoint_range):
    from tsfleet.models.trend_seasonal import changepoint_days, fit_trend_seasonal

    days = _days(pdf[ts])
    vocab = sorted(pdf[holiday_col].dropna().unique().tolist()) if holiday_col else []
    H = _holiday_matrix(pdf[holiday_col], vocab) if holiday_col else None
    X = pdf[list(regressors)].to_numpy(dtype=float) if regressors else None
    cps = changepoint_days(days, n_changepoints, changepoint_range)
    return fit_trend_seasonal(days, pdf[target].to_numpy(dtype=float), cps, H, vocab, X, list(regressors))


TS_COMPONENTS = ["yhat", "yhat_lower", "yhat_upper", "trend", "yearly", "weekly", "holidays", "additive_terms", "multiplicative_terms"]


def fit_trend_seasonal_models(df: DataFrame, keys: Sequence[str], ts: str, target: str, regressors=(), holiday_col: str | None = "holiday_name", n_changepoints: int = 30, changepoint_range: float = 0.95) -> DataFrame:
    """One trend-seasonal model row per series: changepoints and their slope changes, Fourier and holiday
    coefficients, multiplicative regressor coefficients and the noise scale. Series of fewer than two dates have status 'failed'."""
    keys = list(keys)
    arr = ArrayType(DoubleType())
    schema = StructType(
        [
            *_key_fields(df, keys),
            StructField("n", LongType()),
            StructField("base_slope", DoubleType()),
            StructField("base_level", DoubleType()),
            StructField("changepoints", ArrayType(DateType())),
            StructField("slope_changes", arr),
            StructField("yearly", arr),
            StructField("weekly", arr),
            StructField("holiday_names", ArrayType(StringType())),
            StructField("holiday_effects", arr),
            StructField("regressors", ArrayType(StringType())),
            StructField("regressor_coefs", arr),
            StructField("sigma_obs", DoubleType()),
            StructField("status", StringType()),
        ]
    )
    names = schema.fieldNames()
    cols = [*keys, ts, target, *regressors] + ([holiday_col] if holiday_col else [])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        row = {nm: None for nm in names}
        row.update({k: pdf[k].iloc[0] for k in keys})
        row["n"] = len(pdf)
        row["status"] = "failed"
        if _has_trend(pdf[ts]):
            try:
                m = _fit_ts(pdf, ts, target, regressors, holiday_col, n_changepoints, changepoint_range)
                cps = [pd.Timestamp(int(round(c * m.t_scale + m.t0)), unit="D").date() for c in m.changepoints]
                row.update(
                    base_level=float(m.trend_coef[0] * m.y_scale),
                    base_slope=float(m.trend_coef[1] * m.y_scale / m.t_scale),
                    changepoints=cps,
                    slope_changes=list(m.trend_coef[2:] * m.y_scale / m.t_scale),
                    yearly=list(m.yearly * m.y_scale),
                    weekly=list(m.weekly * m.y_scale),
                    holiday_names=m.holiday_names,
                    holiday_effects=list(m.holiday_coef * m.y_scale),
                    regressors=m.regressor_names,
                    regressor_coefs=list(m.regressor_coef),
                    sigma_obs=float(m.sigma * m.y_scale),
                    status="ok",
                )
            except Exception:
                pass
        return pd.DataFrame([row], columns=names)

    ship_package(df.sparkSession)
    return spread_by_key(df.select(*cols), keys).groupBy(*keys).applyInPandas(run, schema)


def forecast_trend_seasonal(history: DataFrame, future: DataFrame, keys: Sequence[str], ts: str, target: str, regressors=(), holiday_col: str | None = "holiday_name", n_changepoints: int = 30, changepoint_range: float = 0.95) -> DataFrame:
    """Fit on each series' history and return the components of the future rows (trend, yearly, weekly,
    holidays, additive and multiplicative terms, 80% bounds). A series whose fit fails gives no rows. History and future meet in a ``cogroup``."""
    keys = list(keys)
    schema = StructType([*_key_fields(history, keys), StructField("ds", DateType()), *[StructField(c, DoubleType()) for c in TS_COMPONENTS]])
    names = schema.fieldNames()
    hcols = [*keys, ts, target, *regressors] + ([holiday_col] if holiday_col else [])
    fcols = [*keys, "ds", *regressors] + ([holiday_col] if holiday_col else [])

    def run(hist: pd.DataFrame, fut: pd.DataFrame) -> pd.DataFrame:
        if fut.empty or not _has_trend(hist[ts]):
            return pd.DataFrame(columns=names)
        hist = hist.sort_values(ts)
        try:
            m = _fit_ts(hist, ts, target, regressors, holiday_col, n_changepoints, changepoint_range)
        except (np.linalg.LinAlgError, ValueError, FloatingPointError):
            return pd.DataFrame(columns=names)
        fut = fut.sort_values("ds")
        H = _holiday_matrix(fut[holiday_col], m.holiday_names) if holiday_col else np.zeros((len(fut), 0))
        X = fut[list(regressors)].to_numpy(dtype=float) if regressors else None
        bad = np.isnan(X).any(axis=1) if X is not None else np.zeros(len(fut), dtype=bool)
        comp = m.components(_days(fut["ds"]), H, np.nan_to_num(X) if X is not None else None)
        comp = {c: np.where(bad, np.nan, v) for c, v in comp.items()}
        res = pd.DataFrame({"ds": pd.to_datetime(fut["ds"]).dt.date.to_numpy(), **comp})
        for key in reversed(keys):
            res.insert(0, key, hist[key].iloc[0])
        return res[names]

    ship_package(history.sparkSession)
    # Fresh column identities on the future side: it is usually derived from the history.
    fut = future.select(*[F.col(c).alias(c) for c in fcols])
    return spread_by_key(history.select(*hcols), keys).groupBy(*keys).cogroup(spread_by_key(fut, keys).groupBy(*keys)).applyInPandas(run, schema)


def trend_seasonal_fold_model(ts: str, regressors=(), holiday_col: str | None = "holiday_name"):
    """A fold model for :func:`fold_forecasts`: fit on the training rows, forecast the test rows."""

    def model_fn(train: pd.DataFrame, test: pd.DataFrame):
        if not _has_trend(train[ts]):
            return None
        m = _fit_ts(train, ts, "y", regressors, holiday_col, 30, 0.95)
        H = _holiday_matrix(test[holiday_col], m.holiday_names) if holiday_col else np.zeros((len(test), 0))
        X = test[list(regressors)].to_numpy(dtype=float) if regressors else None
        comp = m.components(_days(test[ts]), H, X)
        return {"yhat": comp["yhat"], "yhat_lower": comp["yhat_lower"], "yhat_upper": comp["yhat_upper"]}

    return model_fn


def _windows_to_arrays(pdf: pd.DataFrame):
    X = np.array([np.array([np.asarray(r, dtype=float) for r in x]) for x in pdf["x"]], dtype=float)
    return X, pdf["y"].to_numpy(dtype=float)


def lstm_per_series(windows: DataFrame, keys: Sequence[str], units: int = 32, learning_rate: float = 0.001, batch_size: int = 200, epochs: int = 10, patience: int = 5, seed: int = 0, output: str = "model") -> DataFrame:
    """Train one small recurrent model per series on its 'train' windows, early-stopped on its
    'validation' windows. ``output='model'`` returns the model table (flattened best weights and
    the loss history); ``output='predictions'`` returns each validation window's prediction."""
    from tsfleet.models.lstm import predict, train

    keys = list(keys)
    arr = ArrayType(DoubleType())
    if output == "model":
        schema = StructType(
            [*_key_fields(windows, keys), StructField("n_train", LongType()), StructField("n_validation", LongType()), StructField("weights", arr), StructField("train_loss", arr), StructField("val_loss", arr), StructField("best_epoch", IntegerType()), StructField("status", StringType())]
        )
    else:
        schema = StructType([*_key_fields(windows, keys), StructField("i", IntegerType()), StructField("y", DoubleType()), StructField("yhat", DoubleType())])
    names = schema.fieldNames()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("i")
        tr, va = pdf[pdf["split"] == "train"], pdf[pdf["split"] == "validation"]
        if len(tr) == 0:
            if output == "model":
                row = {k: pdf[k].iloc[0] for k in keys}
                row.update(n_train=0, n_validation=len(va), weights=None, train_loss=None, val_loss=None, best_epoch=None, status="failed")
                return pd.DataFrame([row], columns=names)
            return pd.DataFrame(columns=names)
        X, y = _windows_to_arrays(tr)
        Xv, yv = _windows_to_arrays(va) if len(va) else (np.zeros((0,) + X.shape[1:]), np.zeros(0))
        res = train(X, y, Xv, yv, units, learning_rate, batch_size, epochs, patience, seed)
        if output == "model":
            row = {k: pdf[k].iloc[0] for k in keys}
            row.update(n_train=len(tr), n_validation=len(va), weights=list(res.weights.flat()), train_loss=res.train_loss, val_loss=res.val_loss, best_epoch=res.best_epoch, status="ok")
            return pd.DataFrame([row], columns=names)
        out = va[[*keys, "i", "y"]].copy()
        out["yhat"] = predict(res.weights, Xv) if len(va) else []
        return out[names]

    ship_package(windows.sparkSession)
    return spread_by_key(windows.select(*keys, "i", "x", "y", "split"), keys).groupBy(*keys).applyInPandas(run, schema)


def forecasts_on_dated_folds(rows: DataFrame, keys: Sequence[str], ts: str, actual: str, forecasters: dict[str, Callable[[pd.DataFrame, pd.DataFrame], np.ndarray]]) -> DataFrame:
    """One row per fold, test row and forecaster: ``cutoff``, ``ts``, ``y``, ``yhat``, ``model`` and ``error``.

    ``rows`` comes from :func:`evaluate.dated_folds`. Each series is sent once and
    cut into its folds where it is fitted. A forecaster takes the training and
    the test rows and returns a value per test row. If it fails, its fold has NULL forecasts
    and ``error`` tells why, and all others go on.
    """
    keys = list(keys)
    schema = StructType([*_key_fields(rows, keys), StructField("cutoff", DateType()), rows.schema[ts], StructField("y", DoubleType()), StructField("yhat", DoubleType()), StructField("model", StringType()), StructField("error", StringType())])

    def run(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(ts, ignore_index=True)
        folds = series["tested_by"].explode().dropna()
        parts = []
        for cutoff, test in folds.groupby(folds):
            train, tested = series[series[ts] <= cutoff], series.loc[test.index]
            for model, forecaster in forecasters.items():
                error, yhat = None, np.full(len(tested), np.nan)
                try:
                    yhat = np.asarray(forecaster(train, tested), dtype=float) + np.zeros(len(tested))
                except Exception as failure:
                    error = f"{type(failure).__name__}: {failure}"
                parts.append(tested[[*keys, ts]].assign(cutoff=cutoff, y=tested[actual].astype(float), yhat=np.where(np.isfinite(yhat), yhat, np.nan), model=model, error=error))
        return pd.concat(parts)[schema.fieldNames()] if parts else pd.DataFrame(columns=schema.fieldNames())

    ship_package(rows.sparkSession)
    return spread_by_key(rows, keys).groupBy(*keys).applyInPandas(run, schema)
