"""The model-ready daily table: clean daily readings, interpolated, logged and calendared.

Per area, in date order (absent dates stay absent):

* the weather and PM_CENTRO measures are linearly interpolated by row
  position (leading NULLs stay, trailing NULLs repeat the last value);
* ``log_*`` columns hold ln(v) of the interpolated value, or ln(1 + v) for
  the whole area when any interpolated value is 0 (the offset is kept in
  ``*_offset`` columns so forecasts can be returned to the original scale);
* ``Date``, ``Day of Week`` (Monday 0), ``year`` and ``month``.

The input is never modified: the raw station columns stay as read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsfleet.functions.cleaning import safe_log
from tsfleet.operators.missing import interpolate

# Measures that are interpolated in the model-ready table.
INTERPOLATED = [
    "PM_CENTRO",
    "DEW_POINT",
    "HUMIDITY",
    "TEMPERATURE",
    "WIND_SPEED",
    "PRECIPITAITON",
    "COMMULATIVE_PRECIPITATION",
]

# Logged columns and the interpolated measure each one comes from.
LOGGED = {
    "log_pmcentro": "PM_CENTRO",
    "log_dewpoint": "DEW_POINT",
    "log_humidity": "HUMIDITY",
    "log_temperature": "TEMPERATURE",
    "log_wind": "WIND_SPEED",
    "log_precipitation": "PRECIPITAITON",
    "log_cumprecipitation": "COMMULATIVE_PRECIPITATION",
}


def model_ready_daily(daily: DataFrame, keys=("area_code",), date_col: str = "date", measures=INTERPOLATED) -> DataFrame:
    """Build the model-ready table from clean daily readings, with the interpolated and logged columns of ``measures`` only."""
    keys = list(keys)
    logged = {log_col: src for log_col, src in LOGGED.items() if src in measures}
    raw_names = {c: f"__raw_{c}" for c in measures}
    base = daily.withColumns({raw_names[c]: F.col(c) for c in measures})
    filled = interpolate(base, keys, date_col, [raw_names[c] for c in measures], outputs=list(measures))
    w = Window.partitionBy(*keys)
    offsets = {}
    for log_col, src in logged.items():
        offsets[f"{log_col}_offset"] = F.when(
            F.max(F.when(F.col(src) == 0, 1).otherwise(0)).over(w) == 1, F.lit(1.0)
        ).otherwise(F.lit(0.0))
    res = filled.withColumns(offsets)
    res = res.withColumns({log_col: safe_log(F.col(src), F.col(f"{log_col}_offset")) for log_col, src in logged.items()})
    d = F.col(date_col)
    res = res.withColumns(
        {
            "Date": d,
            "Day of Week": F.weekday(d),
            "year": F.year(d),
            "month": F.month(d),
        }
    )
    return res.drop(*raw_names.values())


def series_s(model_ready: DataFrame, keys=("area_code",), value: str = "PM_CENTRO") -> DataFrame:
    """Series S: the interpolated value per area and ``Date``, NULL rows dropped, as ``y``."""
    return model_ready.where(F.col(value).isNotNull()).select(*keys, "Date", F.col(value).alias("y"))
