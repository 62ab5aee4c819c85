"""DuckDB SQL that states the results of some jobs independently of Spark.

Each constant reads the raw tables, registered as views under their own
names, and computes what the job of the same name returns. The tests run
both and compare them.
"""

from tsfleet.sources.schemas import DAILY_MEASURES, HOURLY_MEASURES

_NAN_SAFE_HOURLY = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in HOURLY_MEASURES)
_NAN_SAFE_DAILY = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in DAILY_MEASURES)

# Raw hourly records tagged with their reading time, or NULL when the parts are not a real time.
_TAGGED_HOURLY = """
SELECT *,
       TRY_CAST(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE) AS d_ok,
       CASE WHEN TRY_CAST(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE) IS NULL THEN 'bad_date'
            WHEN HOUR < 0 OR HOUR > 23 THEN 'bad_hour' END AS reason
FROM air_hourly
WHERE YEAR BETWEEN 1 AND 9999
UNION ALL
SELECT *, NULL AS d_ok, 'bad_date' AS reason FROM air_hourly WHERE NOT (YEAR BETWEEN 1 AND 9999)
"""

CLEAN_HOURLY_SQL = f"""
WITH tagged AS ({_TAGGED_HOURLY}),
valid AS (
  SELECT area_code, CAST(d_ok AS TIMESTAMP) + to_hours(HOUR) AS ts, row_no, network_code, SEASON,
         {_NAN_SAFE_HOURLY}, received_at
  FROM tagged WHERE reason IS NULL
)
SELECT area_code, ts, row_no, network_code, SEASON, {", ".join(HOURLY_MEASURES)}, received_at
FROM valid
QUALIFY row_number() OVER (PARTITION BY area_code, ts ORDER BY received_at DESC, row_no DESC) = 1
"""

QUARANTINE_SQL = f"""
WITH tagged AS ({_TAGGED_HOURLY})
SELECT DISTINCT row_no, area_code, YEAR, MONTH, DAY, HOUR, received_at, reason
FROM tagged WHERE reason IS NOT NULL
"""

CLEAN_DAILY_SQL = f"""
SELECT area_code, date, row_no, SEASON, {", ".join(DAILY_MEASURES)}
FROM (SELECT area_code, date, row_no, SEASON, {_NAN_SAFE_DAILY} FROM air_daily)
QUALIFY row_number() OVER (PARTITION BY area_code, date ORDER BY row_no DESC) = 1
"""

_ROLLUP_MEASURES = ["PM_RETIRO", "PM_VALLECAS", "PM_CIUDADLINEAL", "PM_CENTRO", "DEW_POINT", "HUMIDITY", "PREASSURE", "TEMPERATURE", "WIND_SPEED"]
_ROLLUP_AGGS = "MIN(SEASON) AS SEASON, " + ", ".join(f"AVG({c}) AS {c}" for c in _ROLLUP_MEASURES) + ", MAX(COMMULATIVE_PRECIPITATION) AS COMMULATIVE_PRECIPITATION"

HOURLY_TO_DAILY_SQL = f"""
SELECT area_code, CAST(ts AS DATE) AS FECHA, {_ROLLUP_AGGS}
FROM ({CLEAN_HOURLY_SQL}) GROUP BY 1, 2
"""

HOURLY_TO_WEEKLY_SQL = f"""
SELECT area_code, CAST(isoyear(ts) AS INTEGER) AS YEAR, CAST(week(ts) AS INTEGER) AS Week,
       CAST(CAST(ts AS DATE) + CAST(7 - isodow(ts) AS INTEGER) AS DATE) AS week_end, {_ROLLUP_AGGS}
FROM ({CLEAN_HOURLY_SQL}) GROUP BY 1, 2, 3, 4
"""

NULL_COUNTS_SQL = f"""
WITH c AS ({CLEAN_HOURLY_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT area_code, '{m}' AS measure, COUNT(*) - COUNT({m}) AS n_missing, COUNT(*) AS n_total FROM c GROUP BY 1"
    for m in HOURLY_MEASURES
)

SERIES_EXTENT_SQL = f"""
SELECT area_code, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS n_rows,
       COUNT(PM_CENTRO) AS n_values, MIN(PM_CENTRO) AS min_value, MAX(PM_CENTRO) AS max_value
FROM ({CLEAN_DAILY_SQL}) GROUP BY 1
"""

STATION_FALLBACK_SQL = f"""
SELECT area_code, FECHA, COALESCE(PM_CENTRO, PM_RETIRO, PM_VALLECAS, PM_CIUDADLINEAL) AS PM_CENTRO_final,
       CASE WHEN PM_CENTRO IS NOT NULL THEN 'PM_CENTRO' WHEN PM_RETIRO IS NOT NULL THEN 'PM_RETIRO'
            WHEN PM_VALLECAS IS NOT NULL THEN 'PM_VALLECAS' WHEN PM_CIUDADLINEAL IS NOT NULL THEN 'PM_CIUDADLINEAL' END AS source
FROM ({HOURLY_TO_DAILY_SQL})
"""

REGULARIZE_DAILY_SQL = f"""
WITH d AS ({CLEAN_DAILY_SQL}),
b AS (SELECT area_code, MIN(date) AS lo, MAX(date) AS hi FROM d GROUP BY 1),
g AS (SELECT area_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT g.area_code, g.date, d.PM_CENTRO, d.date IS NULL AS inserted
FROM g LEFT JOIN d USING (area_code, date)
"""

MONTHLY_VOLATILITY_SQL = f"""
SELECT area_code, strftime(FECHA, '%Y%m') AS yyyymm, COUNT(TEMPERATURE) AS n, AVG(TEMPERATURE) AS mean,
       CASE WHEN COUNT(TEMPERATURE) >= 2 THEN STDDEV_SAMP(TEMPERATURE) END AS std,
       AVG(TEMPERATURE) - 2 * CASE WHEN COUNT(TEMPERATURE) >= 2 THEN STDDEV_SAMP(TEMPERATURE) END AS lower,
       AVG(TEMPERATURE) + 2 * CASE WHEN COUNT(TEMPERATURE) >= 2 THEN STDDEV_SAMP(TEMPERATURE) END AS upper
FROM ({HOURLY_TO_DAILY_SQL}) WHERE TEMPERATURE IS NOT NULL GROUP BY 1, 2
"""

FUTURE_FRAME_SQL = f"""
WITH d AS ({CLEAN_DAILY_SQL})
SELECT area_code, date AS ds, FALSE AS is_future FROM d
UNION ALL
SELECT area_code, CAST(unnest(generate_series(MAX(date) + 1, MAX(date) + 15, INTERVAL 1 DAY)) AS DATE) AS ds, TRUE AS is_future
FROM d GROUP BY area_code
"""

HOLIDAY_FEATURES_SQL = f"""
SELECT d.area_code, d.date, h.holiday_name, CAST(1.0 AS DOUBLE) AS indicator
FROM ({CLEAN_DAILY_SQL}) d
JOIN areas a ON a.area_code = d.area_code
JOIN networks n ON n.network_code = a.network_code
JOIN (SELECT DISTINCT calendar_code, holiday_date, holiday_name FROM holidays) h
  ON h.calendar_code = n.calendar_code AND h.holiday_date = d.date
"""

INTERVENTION_FLAGS_SQL = f"""
SELECT d.area_code, d.date, i.intervention_id, lower(trim(i.kind)) AS kind,
       CAST(CASE WHEN lower(trim(i.kind)) = 'step' THEN
              CASE WHEN d.date >= i.start_date AND (i.end_date IS NULL OR d.date <= i.end_date) THEN 1.0 ELSE 0.0 END
            ELSE
              CASE WHEN i.end_date IS NULL THEN (CASE WHEN d.date = i.start_date THEN 1.0 ELSE 0.0 END)
                   WHEN d.date BETWEEN i.start_date AND i.end_date THEN 1.0 ELSE 0.0 END
       END AS DOUBLE) AS flag
FROM ({CLEAN_DAILY_SQL}) d JOIN interventions i ON i.area_code = d.area_code
WHERE lower(trim(i.kind)) IN ('step', 'impulse')
"""

LOG_TRANSFORM_AUTO_SQL = f"""
WITH d AS ({CLEAN_DAILY_SQL}),
o AS (SELECT area_code, CAST(CASE WHEN bool_or(PM_CENTRO = 0) THEN 1.0 ELSE 0.0 END AS DOUBLE) AS offset FROM d GROUP BY 1)
SELECT d.area_code, d.date, d.PM_CENTRO, o.offset,
       CASE WHEN d.PM_CENTRO + o.offset > 0 THEN ln(d.PM_CENTRO + o.offset) END AS log_value
FROM d JOIN o USING (area_code)
"""

HOURLY_TO_MONTHLY_SQL = f"""
WITH m AS (
  SELECT area_code, strftime(ts, '%Y-%m') AS YM, {_ROLLUP_AGGS}
  FROM ({CLEAN_HOURLY_SQL}) GROUP BY 1, 2
), o AS (SELECT area_code, CASE WHEN bool_or(PM_CENTRO = 0) THEN 1.0 ELSE 0.0 END AS off FROM m GROUP BY 1)
SELECT m.*, CASE WHEN m.PM_CENTRO + o.off > 0 THEN ln(m.PM_CENTRO + o.off) END AS log_PM_CENTRO
FROM m JOIN o USING (area_code)
"""

DAILY_MEAN_ALL_SQL = f"""
SELECT area_code, CAST(ts AS DATE) AS date, AVG(CAST(SEASON AS DOUBLE)) AS SEASON,
       {", ".join(f"AVG({c}) AS {c}" for c in HOURLY_MEASURES)}
FROM ({CLEAN_HOURLY_SQL}) GROUP BY 1, 2
"""

DAILY_TO_WEEKLY_SQL = f"""
WITH d AS ({CLEAN_DAILY_SQL}),
w AS (
  SELECT area_code, CAST(date + CAST((8 - isodow(date)) % 7 AS INTEGER) AS DATE) AS date,
         MIN(SEASON) AS SEASON, AVG(PM_RETIRO) AS PM_RETIRO, AVG(PM_VALLECAS) AS PM_VALLECAS,
         AVG(PM_CIUDADLINEAL) AS PM_CIUDADLINEAL, AVG(PM_CENTRO) AS PM_CENTRO, AVG(DEW_POINT) AS DEW_POINT,
         AVG(HUMIDITY) AS HUMIDITY, AVG(TEMPERATURE) AS TEMPERATURE, AVG(WIND_SPEED) AS WIND_SPEED,
         COALESCE(SUM(PRECIPITAITON), 0) AS PRECIPITAITON, MAX(COMMULATIVE_PRECIPITATION) AS COMMULATIVE_PRECIPITATION
  FROM d GROUP BY 1, 2
),
g AS (
  SELECT area_code, CAST(unnest(generate_series(MIN(date), MAX(date), INTERVAL 7 DAY)) AS DATE) AS date FROM w GROUP BY 1
)
SELECT g.area_code, g.date, w.SEASON, w.PM_RETIRO, w.PM_VALLECAS, w.PM_CIUDADLINEAL, w.PM_CENTRO, w.DEW_POINT,
       w.HUMIDITY, w.TEMPERATURE, w.WIND_SPEED, COALESCE(w.PRECIPITAITON, 0) AS PRECIPITAITON, w.COMMULATIVE_PRECIPITATION
FROM g LEFT JOIN w USING (area_code, date)
"""

PRESENCE_FLAGS_SQL = f"""
SELECT area_code, ts, {", ".join(f"CAST(CASE WHEN {c} > 0 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS has_{c.lower()}" for c in ["PM_RETIRO", "PM_VALLECAS", "PM_CIUDADLINEAL", "PM_CENTRO"])}
FROM ({CLEAN_HOURLY_SQL})
"""

ZERO_SENTINEL_SQL = f"""
SELECT area_code, ts,
       {", ".join(f"CASE WHEN {c} = 0 THEN NULL ELSE {c} END AS {c}" for c in ["PM_RETIRO", "PM_VALLECAS", "PM_CIUDADLINEAL", "PM_CENTRO"])},
       DEW_POINT, HUMIDITY, PREASSURE, TEMPERATURE, WIND_SPEED,
       CASE WHEN PRECIPITAITON = 999990 THEN NULL ELSE PRECIPITAITON END AS PRECIPITAITON,
       CASE WHEN COMMULATIVE_PRECIPITATION = 999990 THEN NULL ELSE COMMULATIVE_PRECIPITATION END AS COMMULATIVE_PRECIPITATION
FROM ({CLEAN_HOURLY_SQL})
"""

PARSE_TEXT_DATES_SQL = """
SELECT row_no, date_text, TRY_CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE) AS date
FROM (SELECT DISTINCT row_no, printf('%02d/%02d/%d', DAY, MONTH, YEAR) AS date_text FROM air_hourly)
"""

CALENDAR_FEATURES_SQL = f"""
SELECT area_code, FECHA, CAST(year(FECHA) AS INTEGER) AS year, CAST(month(FECHA) AS INTEGER) AS month,
       CAST(day(FECHA) AS INTEGER) AS day, CAST(week(FECHA) AS INTEGER) AS iso_week, CAST(isodow(FECHA) - 1 AS INTEGER) AS weekday,
       strftime(FECHA, '%Y-%m') AS ym, strftime(FECHA, '%Y%m') AS yyyymm,
       printf('%04d%02d', isoyear(FECHA), week(FECHA)) AS yyyyww,
       CASE WHEN day(FECHA) <= 5 THEN '1-5' WHEN day(FECHA) <= 10 THEN '6-10' WHEN day(FECHA) <= 15 THEN '11-15'
            WHEN day(FECHA) <= 20 THEN '16-20' WHEN day(FECHA) <= 25 THEN '21-25' ELSE '26-31' END AS day_bucket,
       ['01. Lunes', '02. Martes', '03. Miércoles', '04. Jueves', '05. Viernes', '06. Sábado', '07. Domingo'][isodow(FECHA)] AS weekday_label
FROM ({HOURLY_TO_DAILY_SQL})
"""

SERIES_POSITIONS_SQL = f"""
SELECT area_code, date, t, t // 365 AS cycle, CAST(t % 365 AS INTEGER) AS phase
FROM (SELECT area_code, date, row_number() OVER (PARTITION BY area_code ORDER BY date) - 1 AS t FROM ({CLEAN_DAILY_SQL}))
"""

HISTOGRAM_SQL = f"""
WITH v AS (SELECT area_code, PM_CENTRO AS x FROM ({CLEAN_DAILY_SQL}) WHERE PM_CENTRO IS NOT NULL),
b AS (SELECT area_code, MIN(x) AS lo, MAX(x) AS hi FROM v GROUP BY 1),
k AS (
  SELECT v.area_code, CASE WHEN b.hi = b.lo THEN 0 ELSE LEAST(CAST(floor((v.x - b.lo) / ((b.hi - b.lo) / 10.0)) AS INTEGER), 9) END AS bin
  FROM v JOIN b USING (area_code)
),
c AS (SELECT area_code, bin, COUNT(*) AS n FROM k GROUP BY 1, 2),
g AS (SELECT area_code, lo, hi, CAST(unnest(CASE WHEN hi = lo THEN [0] ELSE range(0, 10) END) AS INTEGER) AS bin FROM b)
SELECT g.area_code, g.bin,
       CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + g.bin * ((g.hi - g.lo) / 10.0) END AS lower,
       CASE WHEN g.hi = g.lo THEN g.lo WHEN g.bin = 9 THEN g.hi ELSE g.lo + (g.bin + 1) * ((g.hi - g.lo) / 10.0) END AS upper,
       COALESCE(c.n, 0) AS count
FROM g LEFT JOIN c USING (area_code, bin)
"""

DESCRIBE_MEASURES_SQL = f"""
WITH d AS ({CLEAN_DAILY_SQL})
""" + "\nUNION ALL\n".join(
    f"""SELECT area_code, '{m}' AS measure, COUNT({m}) AS count, AVG({m}) AS mean,
       CASE WHEN COUNT({m}) >= 2 THEN STDDEV_SAMP({m}) END AS std, MIN({m}) AS min,
       quantile_cont({m}, 0.25) AS q25, quantile_cont({m}, 0.5) AS q50, quantile_cont({m}, 0.75) AS q75, MAX({m}) AS max
FROM d GROUP BY 1"""
    for m in DAILY_MEASURES
)

BOX_STATS_BY_MONTH_SQL = f"""
WITH v AS (SELECT area_code, strftime(FECHA, '%Y%m') AS yyyymm, TEMPERATURE AS x FROM ({HOURLY_TO_DAILY_SQL}) WHERE TEMPERATURE IS NOT NULL),
q AS (
  SELECT area_code, yyyymm, COUNT(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY 1, 2
),
w AS (
  SELECT q.*, q3 - q1 AS iqr,
         (SELECT MIN(x) FROM v WHERE v.area_code = q.area_code AND v.yyyymm = q.yyyymm AND x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
         (SELECT MAX(x) FROM v WHERE v.area_code = q.area_code AND v.yyyymm = q.yyyymm AND x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
  FROM q
)
SELECT area_code, yyyymm, n, q1, median, q3, iqr, whisker_low, whisker_high,
       (SELECT COUNT(*) FROM v WHERE v.area_code = w.area_code AND v.yyyymm = w.yyyymm AND (x < w.whisker_low OR x > w.whisker_high)) AS n_outliers
FROM w
"""

PCT_CHANGE_SQL = f"""
WITH d AS (
  SELECT area_code, date, last_value(PM_CENTRO IGNORE NULLS) OVER (PARTITION BY area_code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
  FROM ({CLEAN_DAILY_SQL})
)
SELECT area_code, date, filled,
       CASE WHEN lag(filled) OVER (PARTITION BY area_code ORDER BY date) <> 0
            THEN filled / lag(filled) OVER (PARTITION BY area_code ORDER BY date) - 1 END AS pct_change
FROM d
"""

INTERPOLATE_GAPS_SQL = f"""
WITH c AS (
  SELECT area_code, ts, PM_CENTRO, row_number() OVER (PARTITION BY area_code ORDER BY ts) AS pos
  FROM ({CLEAN_HOURLY_SQL})
), n AS (
  SELECT *,
    last_value(PM_CENTRO IGNORE NULLS) OVER (PARTITION BY area_code ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    last_value(CASE WHEN PM_CENTRO IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY area_code ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
    first_value(PM_CENTRO IGNORE NULLS) OVER (PARTITION BY area_code ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
    first_value(CASE WHEN PM_CENTRO IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY area_code ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np
  FROM c
)
SELECT area_code, ts, PM_CENTRO,
       CASE WHEN PM_CENTRO IS NOT NULL THEN PM_CENTRO
            WHEN pv IS NOT NULL AND nv IS NOT NULL THEN pv + (nv - pv) * (pos - pp) / (np - pp)
            WHEN pv IS NOT NULL THEN pv END AS pm_centro_filled
FROM n
"""

ATTACH_DAILY_TO_WEEKLY_SQL = f"""
SELECT w.area_code, w.date, w.PM_CENTRO AS pm_centro_week, d.PM_CENTRO AS pm_centro_day
FROM ({DAILY_TO_WEEKLY_SQL}) w LEFT JOIN ({CLEAN_DAILY_SQL}) d USING (area_code, date)
"""


_INTERP = ["PM_CENTRO", "DEW_POINT", "HUMIDITY", "TEMPERATURE", "WIND_SPEED", "PRECIPITAITON", "COMMULATIVE_PRECIPITATION"]
_LOGS = {
    "log_pmcentro": "PM_CENTRO",
    "log_dewpoint": "DEW_POINT",
    "log_humidity": "HUMIDITY",
    "log_temperature": "TEMPERATURE",
    "log_wind": "WIND_SPEED",
    "log_precipitation": "PRECIPITAITON",
    "log_cumprecipitation": "COMMULATIVE_PRECIPITATION",
}
_W_ASC = "OVER (PARTITION BY area_code ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_W_DESC = "OVER (PARTITION BY area_code ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"

# The model-ready daily table: interpolated measures, logs with a per-area zero switch, calendar columns.
MODEL_READY_SQL = f"""
WITH d AS (SELECT *, row_number() OVER (PARTITION BY area_code ORDER BY date) AS pos FROM ({CLEAN_DAILY_SQL})),
n AS (
  SELECT d.*, {", ".join(
      f"last_value({c} IGNORE NULLS) {_W_ASC} AS pv_{c}, last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) {_W_ASC} AS pp_{c}, "
      f"first_value({c} IGNORE NULLS) {_W_DESC} AS nv_{c}, first_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) {_W_DESC} AS np_{c}"
      for c in _INTERP)}
  FROM d
),
i AS (
  SELECT area_code, date, row_no, SEASON, PM_RETIRO, PM_VALLECAS, PM_CIUDADLINEAL, {", ".join(
      f"CASE WHEN {c} IS NOT NULL THEN {c} WHEN pv_{c} IS NOT NULL AND nv_{c} IS NOT NULL THEN pv_{c} + (nv_{c} - pv_{c}) * (pos - pp_{c}) / (np_{c} - pp_{c}) WHEN pv_{c} IS NOT NULL THEN pv_{c} END AS {c}"
      for c in _INTERP)}
  FROM n
),
o AS (SELECT area_code, {", ".join(f"CASE WHEN bool_or({src} = 0) THEN 1.0 ELSE 0.0 END AS {lg}_offset" for lg, src in _LOGS.items())} FROM i GROUP BY 1)
SELECT i.*, {", ".join(f"o.{lg}_offset" for lg in _LOGS)}, {", ".join(f"CASE WHEN i.{src} + o.{lg}_offset > 0 THEN ln(i.{src} + o.{lg}_offset) END AS {lg}" for lg, src in _LOGS.items())},
       CAST(isodow(i.date) - 1 AS INTEGER) AS "Day of Week", CAST(year(i.date) AS INTEGER) AS year, CAST(month(i.date) AS INTEGER) AS month
FROM i JOIN o USING (area_code)
"""

SERIES_S_SQL = f"""
SELECT area_code, date AS "Date", PM_CENTRO AS y, row_number() OVER (PARTITION BY area_code ORDER BY date) - 1 AS t
FROM ({MODEL_READY_SQL}) WHERE PM_CENTRO IS NOT NULL
"""

DIFFERENCE_SERIES_SQL = f"""
SELECT area_code, Date, y, y - lag(y, 1) OVER (PARTITION BY area_code ORDER BY Date) AS diff FROM ({SERIES_S_SQL})
"""

ROLLING_MEAN_SQL = f"""
SELECT area_code, Date, CASE WHEN t >= 1 THEN AVG(y) OVER (PARTITION BY area_code ORDER BY Date ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) END AS mean
FROM ({SERIES_S_SQL})
"""

ROLLING_STD_SQL = f"""
SELECT area_code, Date, CASE WHEN t >= 3 THEN STDDEV_SAMP(y) OVER (PARTITION BY area_code ORDER BY Date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) END AS std
FROM ({SERIES_S_SQL})
"""

ROLLING_SUM_SQL = f"""
SELECT area_code, Date, CASE WHEN t >= 6 THEN SUM(y) OVER (PARTITION BY area_code ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS total
FROM ({SERIES_S_SQL})
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT area_code, Date, CASE WHEN row_number() OVER (PARTITION BY area_code ORDER BY Date DESC) <= 5 THEN 'test' ELSE 'train' END AS split
FROM ({SERIES_S_SQL})
"""

_TRAILING7 = f"""
SELECT area_code, Date, y, t,
       CASE WHEN t >= 7 THEN AVG(y) OVER (PARTITION BY area_code ORDER BY Date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS yhat,
       lag(y) OVER (PARTITION BY area_code ORDER BY Date) AS prev
FROM ({SERIES_S_SQL})
"""

FORECAST_ERROR_METRICS_SQL = f"""
SELECT area_code, COUNT(yhat) AS n, AVG(abs(y - yhat)) AS MAE, sqrt(AVG((y - yhat) * (y - yhat))) AS RMSE,
       CASE WHEN COUNT(CASE WHEN yhat IS NOT NULL AND y = 0 THEN 1 END) = 0 THEN 100 * AVG(abs((y - yhat) / y)) END AS MAPE,
       COUNT(CASE WHEN yhat IS NOT NULL AND y = 0 THEN 1 END) AS n_zero_actuals
FROM ({_TRAILING7}) GROUP BY 1
"""

DIRECTION_ACCURACY_SQL = f"""
SELECT area_code, COUNT(yhat) AS n, AVG(CASE WHEN yhat IS NOT NULL THEN CASE WHEN sign(y - prev) = sign(yhat - prev) THEN 1.0 ELSE 0.0 END END) AS mda
FROM ({_TRAILING7}) GROUP BY 1
"""

SEASONAL_PROFILE_SQL = f"""
SELECT area_code, year, month, COUNT(PM_CENTRO) AS n, AVG(PM_CENTRO) AS mean,
       CASE WHEN COUNT(PM_CENTRO) >= 2 THEN STDDEV_SAMP(PM_CENTRO) / sqrt(COUNT(PM_CENTRO)) END AS se,
       AVG(PM_CENTRO) - 1.96 * CASE WHEN COUNT(PM_CENTRO) >= 2 THEN STDDEV_SAMP(PM_CENTRO) / sqrt(COUNT(PM_CENTRO)) END AS lower,
       AVG(PM_CENTRO) + 1.96 * CASE WHEN COUNT(PM_CENTRO) >= 2 THEN STDDEV_SAMP(PM_CENTRO) / sqrt(COUNT(PM_CENTRO)) END AS upper
FROM ({MODEL_READY_SQL}) WHERE PM_CENTRO IS NOT NULL GROUP BY 1, 2, 3
"""

_FOLDS = f"""
WITH s AS ({SERIES_S_SQL}),
e AS (SELECT area_code, MAX(Date) AS last FROM s GROUP BY 1),
c AS (
  SELECT area_code, CAST(unnest(generate_series(0, CAST(ceil((last - DATE '2015-11-01') / 15.0) AS BIGINT) - 1)) AS INTEGER) AS fold
  FROM e WHERE last > DATE '2015-11-01'
),
f AS (
  SELECT c.area_code, c.fold, CAST(DATE '2015-11-01' + 15 * c.fold AS DATE) AS cutoff, s.Date, s.y,
         row_number() OVER (PARTITION BY c.area_code, c.fold ORDER BY s.Date DESC) AS back,
         row_number() OVER (PARTITION BY c.area_code, c.fold ORDER BY s.Date) AS pos
  FROM c JOIN s ON s.area_code = c.area_code AND s.Date <= CAST(DATE '2015-11-01' + 15 * c.fold + 5 AS DATE)
)
"""

WALK_FORWARD_FOLDS_SQL = _FOLDS + """
SELECT area_code, cutoff, fold, Date, CASE WHEN back <= 5 THEN 'test' ELSE 'train' END AS split FROM f
"""

BACKTEST_NAIVE_SQL = _FOLDS + """,
fc AS (
  SELECT area_code, fold, CASE WHEN COUNT(*) = 7 THEN AVG(y) END AS yhat
  FROM (SELECT * FROM f WHERE back > 5 AND back <= 12) GROUP BY 1, 2
),
t AS (SELECT f.*, fc.yhat FROM f LEFT JOIN fc USING (area_code, fold) WHERE back <= 5)
SELECT area_code, 'PM_CENTRO' AS series_name, 'NAIVE_MEAN7' AS model_type, cutoff AS test_start,
       CAST(cutoff + 5 AS DATE) AS test_end, MIN(Date) AS first_test_date, MAX(Date) AS last_test_date, COUNT(*) AS n_test,
       CASE WHEN COUNT(yhat) = COUNT(*) THEN AVG(abs(y - yhat)) END AS MAE,
       CASE WHEN COUNT(yhat) = COUNT(*) AND COUNT(CASE WHEN y = 0 THEN 1 END) = 0 THEN 100 * AVG(abs((y - yhat) / y)) END AS MAPE,
       CASE WHEN COUNT(yhat) = COUNT(*) THEN sqrt(AVG((y - yhat) * (y - yhat))) END AS RMSE
FROM t GROUP BY area_code, cutoff
"""

CHANGEPOINT_CANDIDATES_SQL = f"""
WITH r AS (
  SELECT area_code, date AS d, row_number() OVER (PARTITION BY area_code ORDER BY date) - 1 AS pos, COUNT(*) OVER (PARTITION BY area_code) AS n
  FROM ({MODEL_READY_SQL}) WHERE log_pmcentro IS NOT NULL
),
k AS (
  SELECT DISTINCT area_code, CAST(floor(0.95 * n) AS BIGINT) AS h, LEAST(30, CAST(floor(0.95 * n) AS BIGINT) - 1) AS k FROM r
),
j AS (SELECT area_code, h, k, CAST(unnest(generate_series(1, k)) AS INTEGER) AS j FROM k WHERE k > 0)
SELECT j.area_code, j.j, r.d AS changepoint
FROM j JOIN r ON r.area_code = j.area_code AND r.pos = CAST(round_even(j.j * (j.h - 1) / CAST(j.k AS DOUBLE), 0) AS BIGINT)
"""


AUTOCORRELATION_SQL = f"""
WITH s AS (SELECT *, y - AVG(y) OVER (PARTITION BY area_code) AS e, COUNT(*) OVER (PARTITION BY area_code) AS n FROM ({SERIES_S_SQL})),
l AS (SELECT DISTINCT area_code, n, CAST(unnest(generate_series(0, LEAST(50, n - 1))) AS INTEGER) AS lag FROM s),
p AS (
  SELECT l.area_code, l.lag, l.n, SUM(a.e * b.e) AS num
  FROM l JOIN s a ON a.area_code = l.area_code AND a.t >= l.lag
         JOIN s b ON b.area_code = l.area_code AND b.t = a.t - l.lag
  GROUP BY 1, 2, 3
),
z AS (SELECT area_code, num AS s0 FROM p WHERE lag = 0),
r AS (SELECT p.area_code, p.lag, p.n, CASE WHEN z.s0 > 0 THEN p.num / z.s0 END AS acf FROM p JOIN z USING (area_code))
SELECT area_code, lag, acf,
       CASE WHEN acf IS NULL THEN NULL WHEN lag = 0 THEN 0.0
            ELSE 1.96 * sqrt((1 + 2 * COALESCE(SUM(CASE WHEN lag >= 1 THEN acf * acf END) OVER (PARTITION BY area_code ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM r
"""

MEASURE_CORRELATION_SQL = f"""
WITH d AS ({CLEAN_DAILY_SQL})
""" + "\nUNION ALL\n".join(
    f"""SELECT area_code, '{a}' AS measure_a, '{b}' AS measure_b,
       COUNT(CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN 1 END) AS n,
       CASE WHEN COUNT(CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN 1 END) >= 2
             AND STDDEV_POP(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 AND STDDEV_POP(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0
            THEN GREATEST(-1.0, LEAST(1.0, COVAR_POP({a}, {b}) / (STDDEV_POP(CASE WHEN {b} IS NOT NULL THEN {a} END) * STDDEV_POP(CASE WHEN {a} IS NOT NULL THEN {b} END)))) END AS r
FROM d GROUP BY 1"""
    for a in DAILY_MEASURES for b in DAILY_MEASURES if a != b
)


SQRT_SHIFT_SQL = f"""
SELECT area_code, FECHA, CASE WHEN TEMPERATURE + 50 >= 0 THEN sqrt(TEMPERATURE + 50) END AS value FROM ({HOURLY_TO_DAILY_SQL})
"""

BACK_TRANSFORM_LOG_SQL = f"""
SELECT area_code, date, exp(log_value) - "offset" AS value FROM ({LOG_TRANSFORM_AUTO_SQL})
"""

READINGS_LONG_SQL = f"""
WITH c AS ({CLEAN_HOURLY_SQL})
""" + "\nUNION ALL\n".join(f"SELECT area_code, ts, '{m}' AS measure, {m} AS value FROM c" for m in HOURLY_MEASURES)

FILL_CONSTANT_ZERO_SQL = f"""
SELECT area_code, FECHA, SEASON, {", ".join(f"COALESCE({c}, 0.0) AS {c}" for c in _ROLLUP_MEASURES + ["COMMULATIVE_PRECIPITATION"])}
FROM ({HOURLY_TO_DAILY_SQL})
"""

REGRESSOR_SCENARIO_SQL = """
SELECT area_code, target_date,
       CASE WHEN HUMIDITY * 0.9 > 0 THEN ln(HUMIDITY * 0.9) END AS log_humidity,
       COMMULATIVE_PRECIPITATION * 0.9 AS commulative_precipitation
FROM weather_outlook
QUALIFY row_number() OVER (PARTITION BY area_code, target_date ORDER BY issued_at DESC, outlook_id DESC) = 1
"""

_LSTM_FEATURES = ["SEASON", "month", "HUMIDITY", "WIND_SPEED", "PRECIPITAITON", "COMMULATIVE_PRECIPITATION", "PM_CENTRO"]

STANDARDIZE_TRAIN_SPLIT_SQL = f"""
WITH m AS (SELECT *, row_number() OVER (PARTITION BY area_code ORDER BY date) AS pos FROM ({MODEL_READY_SQL})),
s AS (
  SELECT area_code, {", ".join(f"AVG(CASE WHEN pos <= 1031 THEN CAST({c} AS DOUBLE) END) AS m_{c}, STDDEV_POP(CASE WHEN pos <= 1031 THEN CAST({c} AS DOUBLE) END) AS s_{c}" for c in _LSTM_FEATURES)}
  FROM m GROUP BY 1
)
SELECT m.area_code, m.date AS "Date", {", ".join(f"CASE WHEN s.s_{c} > 0 THEN (CAST(m.{c} AS DOUBLE) - s.m_{c}) / s.s_{c} END AS {c}" for c in _LSTM_FEATURES)}
FROM m JOIN s USING (area_code)
"""


PROFILE_MEASURES_SQL = f"""
WITH d AS ({CLEAN_DAILY_SQL}),
n AS (SELECT area_code, COUNT(*) AS n_rows FROM d GROUP BY 1)
""" + "\nUNION ALL\n".join(
    f"""SELECT s.area_code, '{m}' AS measure, n.n_rows, s.n_missing, s.n_distinct, s.n_zeros, s.mean, s.skewness, s.kurtosis, md.mode
FROM (
  SELECT area_code, COUNT(*) - COUNT({m}) AS n_missing, COUNT(DISTINCT {m}) AS n_distinct,
         COUNT(CASE WHEN {m} = 0 THEN 1 END) AS n_zeros, AVG({m}) AS mean,
         CASE WHEN VAR_POP({m}) > 0 THEN AVG(power({m} - m1, 3)) / power(VAR_POP({m}), 1.5) END AS skewness,
         CASE WHEN VAR_POP({m}) > 0 THEN AVG(power({m} - m1, 4)) / power(VAR_POP({m}), 2) - 3 END AS kurtosis
  FROM (SELECT *, AVG({m}) OVER (PARTITION BY area_code) AS m1 FROM d) GROUP BY 1
) s
JOIN n USING (area_code)
LEFT JOIN (
  SELECT area_code, {m} AS mode FROM (SELECT area_code, {m}, COUNT(*) AS c FROM d WHERE {m} IS NOT NULL GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY area_code ORDER BY c DESC, {m} ASC) = 1
) md USING (area_code)"""
    for m in DAILY_MEASURES
)


SEASONALITY_REPORT_SQL = f"""
SELECT area_code, COUNT(*) AS n,
       CASE WHEN COUNT(*) < 730 THEN 'too_short' WHEN MIN(y) <= 0 THEN 'additive_only' ELSE 'both' END AS status
FROM ({SERIES_S_SQL}) GROUP BY 1
"""

_FALLBACK_SERIES = f"""
SELECT area_code, FECHA AS "Date", PM_CENTRO_final AS y FROM ({STATION_FALLBACK_SQL}) WHERE PM_CENTRO_final IS NOT NULL
"""

HOURLY_STATION_BACKTEST_SQL = (
    BACKTEST_NAIVE_SQL.replace(f"WITH s AS ({SERIES_S_SQL})", f"WITH s AS ({_FALLBACK_SERIES})", 1).replace("'PM_CENTRO' AS series_name", "'PM_CENTRO_final' AS series_name")
)

BOX_STATS_BY_DAY_BUCKET_SQL = f"""
WITH c AS ({CALENDAR_FEATURES_SQL}),
d AS ({HOURLY_TO_DAILY_SQL}),
v AS (
  SELECT c.area_code, 'day_bucket' AS grouping, c.day_bucket AS label, d.TEMPERATURE AS x FROM c JOIN d USING (area_code, FECHA) WHERE d.TEMPERATURE IS NOT NULL
  UNION ALL
  SELECT c.area_code, 'weekday' AS grouping, c.weekday_label AS label, d.TEMPERATURE AS x FROM c JOIN d USING (area_code, FECHA) WHERE d.TEMPERATURE IS NOT NULL
),
q AS (
  SELECT area_code, grouping, label, COUNT(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY 1, 2, 3
),
w AS (
  SELECT q.*, q3 - q1 AS iqr,
         (SELECT MIN(x) FROM v WHERE v.area_code = q.area_code AND v.grouping = q.grouping AND v.label = q.label AND x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
         (SELECT MAX(x) FROM v WHERE v.area_code = q.area_code AND v.grouping = q.grouping AND v.label = q.label AND x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
  FROM q
)
SELECT area_code, grouping, label, n, q1, median, q3, iqr, whisker_low, whisker_high,
       (SELECT COUNT(*) FROM v WHERE v.area_code = w.area_code AND v.grouping = w.grouping AND v.label = w.label AND (x < w.whisker_low OR x > w.whisker_high)) AS n_outliers
FROM w
"""


_WEEKLY_RESIDUALS = f"""
SELECT area_code, week_end, e FROM (
  SELECT area_code, week_end, PM_CENTRO - lag(PM_CENTRO) OVER (PARTITION BY area_code ORDER BY week_end) AS e
  FROM ({HOURLY_TO_WEEKLY_SQL}) WHERE PM_CENTRO IS NOT NULL
) WHERE e IS NOT NULL
"""

JARQUE_BERA_SQL = f"""
WITH r AS (SELECT *, AVG(e) OVER (PARTITION BY area_code) AS m FROM ({_WEEKLY_RESIDUALS})),
mo AS (
  SELECT area_code, COUNT(*) AS n, AVG(power(e - m, 2)) AS m2, AVG(power(e - m, 3)) AS m3, AVG(power(e - m, 4)) AS m4
  FROM r GROUP BY 1
),
st AS (
  SELECT area_code, n,
         CASE WHEN n >= 2 AND m2 > 0 THEN n / 6.0 * (power(m3 / power(m2, 1.5), 2) + power(m4 / power(m2, 2) - 3, 2) / 4.0) END AS statistic
  FROM mo
)
SELECT area_code, n, statistic, exp(-statistic / 2) AS p_value FROM st
"""


KPSS_SQL = f"""
WITH s AS (
  SELECT *, y - AVG(y) OVER (PARTITION BY area_code) AS e, COUNT(*) OVER (PARTITION BY area_code) AS n FROM ({SERIES_S_SQL})
),
c AS (SELECT *, SUM(e) OVER (PARTITION BY area_code ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS S FROM s),
b AS (
  SELECT area_code, MIN(n) AS n, SUM(e * e) AS s0, SUM(S * S) AS ss,
         CAST(LEAST(ceil(12 * power(MIN(n) / 100.0, 0.25)), MIN(n) - 1) AS INTEGER) AS L
  FROM c GROUP BY 1
),
l AS (SELECT area_code, CAST(unnest(generate_series(1, GREATEST(L, 1))) AS INTEGER) AS k, L FROM b),
p AS (
  SELECT l.area_code, SUM(CASE WHEN l.k <= l.L THEN (1 - l.k / (l.L + 1.0)) * a.e * z.e ELSE 0 END) AS acc
  FROM l JOIN s a ON a.area_code = l.area_code AND a.t >= l.k
         JOIN s z ON z.area_code = l.area_code AND z.t = a.t - l.k
  GROUP BY 1
),
st AS (
  SELECT b.area_code, b.L AS lags,
         CASE WHEN b.s0 > 0 THEN b.ss / (b.n * b.n * ((b.s0 + 2 * COALESCE(p.acc, 0)) / b.n)) END AS statistic
  FROM b LEFT JOIN p USING (area_code)
)
SELECT area_code, statistic,
       CASE WHEN statistic IS NULL THEN NULL
            WHEN statistic <= 0.347 THEN CAST(0.10 AS DOUBLE)
            WHEN statistic <= 0.463 THEN 0.10 + (statistic - 0.347) * (0.05 - 0.10) / (0.463 - 0.347)
            WHEN statistic <= 0.574 THEN 0.05 + (statistic - 0.463) * (0.025 - 0.05) / (0.574 - 0.463)
            WHEN statistic <= 0.739 THEN 0.025 + (statistic - 0.574) * (0.01 - 0.025) / (0.739 - 0.574)
            ELSE CAST(0.01 AS DOUBLE) END AS p_value,
       lags, CAST(0.347 AS DOUBLE) AS crit_10, CAST(0.463 AS DOUBLE) AS crit_5, CAST(0.574 AS DOUBLE) AS crit_2_5, CAST(0.739 AS DOUBLE) AS crit_1
FROM st
"""


_DRIVERS = ["DEW_POINT", "HUMIDITY", "TEMPERATURE", "WIND_SPEED", "PRECIPITAITON", "COMMULATIVE_PRECIPITATION"]
_W_CARRY = "OVER (PARTITION BY area_code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_W_PREV = "OVER (PARTITION BY area_code ORDER BY date)"

# Daily percentage changes (last value carried forward) of PM_CENTRO and each driver, long by driver.
_CHANGE_PAIRS = f"""
WITH f AS (
  SELECT area_code, date, {", ".join(f"last_value({c} IGNORE NULLS) {_W_CARRY} AS f_{c}" for c in ["PM_CENTRO", *_DRIVERS])}
  FROM ({MODEL_READY_SQL})
),
pc AS (
  SELECT area_code, date, {", ".join(f"CASE WHEN lag(f_{c}) {_W_PREV} <> 0 THEN f_{c} / lag(f_{c}) {_W_PREV} - 1 END AS pc_{c}" for c in ["PM_CENTRO", *_DRIVERS])}
  FROM f
),
l AS (
""" + "\nUNION ALL\n".join(f"  SELECT area_code, '{d}' AS driver, date, pc_PM_CENTRO AS x, pc_{d} AS y FROM pc" for d in _DRIVERS) + """
)
SELECT area_code, driver, date, x, y, row_number() OVER (PARTITION BY area_code, driver ORDER BY date) - 1 AS t,
       COUNT(*) OVER (PARTITION BY area_code, driver) AS n
FROM l WHERE x IS NOT NULL AND y IS NOT NULL
"""

CROSS_CORRELATION_SQL = f"""
WITH p AS ({_CHANGE_PAIRS}),
s AS (SELECT area_code, driver, MIN(n) AS n, GREATEST(20, MIN(n) // 10) AS m, SUM(x * x) AS sxx, SUM(y * y) AS syy FROM p GROUP BY 1, 2),
g AS (SELECT area_code, driver, n, m, sxx, syy, CAST(unnest(generate_series(-m, m)) AS INTEGER) AS lags FROM s WHERE n > m),
j AS (
  SELECT g.area_code, g.driver, g.lags, SUM(a.x * b.y) AS num
  FROM g JOIN p b ON b.area_code = g.area_code AND b.driver = g.driver
         JOIN p a ON a.area_code = g.area_code AND a.driver = g.driver AND a.t = b.t + g.lags
  GROUP BY 1, 2, 3
)
SELECT g.area_code, g.driver, g.lags,
       CASE WHEN g.sxx > 0 AND g.syy > 0 THEN COALESCE(j.num, 0) / sqrt(g.sxx * g.syy) END AS corr
FROM g LEFT JOIN j USING (area_code, driver, lags)
"""


SERIES_TRANSFORM_SQL = f"""
WITH z AS (
  SELECT area_code, date, CASE WHEN PM_CENTRO = 0 THEN NULL ELSE PM_CENTRO END AS v,
         row_number() OVER (PARTITION BY area_code ORDER BY date) AS pos
  FROM ({CLEAN_DAILY_SQL})
),
n AS (
  SELECT *, last_value(v IGNORE NULLS) {_W_ASC} AS pv, last_value(CASE WHEN v IS NOT NULL THEN pos END IGNORE NULLS) {_W_ASC} AS pp,
         first_value(v IGNORE NULLS) {_W_DESC} AS nv, first_value(CASE WHEN v IS NOT NULL THEN pos END IGNORE NULLS) {_W_DESC} AS np
  FROM z
),
i AS (
  SELECT area_code, date, pos,
         CASE WHEN v IS NOT NULL THEN v WHEN pv IS NOT NULL AND nv IS NOT NULL THEN pv + (nv - pv) * (pos - pp) / (np - pp) WHEN pv IS NOT NULL THEN pv END AS v
  FROM n
),
o AS (SELECT area_code, CASE WHEN bool_or(v = 0) THEN 1.0 ELSE 0.0 END AS off FROM i GROUP BY 1),
lg AS (SELECT i.area_code, i.date, i.pos, CASE WHEN i.v + o.off > 0 THEN ln(i.v + o.off) END AS v FROM i JOIN o USING (area_code)),
df AS (SELECT area_code, date, pos, v - lag(v) OVER (PARTITION BY area_code ORDER BY pos) AS v FROM lg),
ma AS (
  SELECT area_code, date,
         CASE WHEN COUNT(v) OVER (PARTITION BY area_code ORDER BY pos ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) = 2
              THEN AVG(v) OVER (PARTITION BY area_code ORDER BY pos ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) END AS value
  FROM df
)
SELECT area_code, date, value FROM ma WHERE value IS NOT NULL
"""


WATERMARK_DAILY_SQL = f"""
WITH tagged AS ({_TAGGED_HOURLY}),
v AS (
  SELECT DISTINCT row_no, area_code, CAST(d_ok AS TIMESTAMP) + to_hours(HOUR) AS ts, received_at,
         CASE WHEN isnan(PM_CENTRO) THEN NULL ELSE PM_CENTRO END AS PM_CENTRO
  FROM tagged WHERE reason IS NULL
),
r AS (
  SELECT *, MAX(ts) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS ref
  FROM v
),
f AS (SELECT *, ref IS NOT NULL AND ts < ref - INTERVAL 48 HOUR AS late FROM r),
w AS (
  SELECT * FROM f WHERE NOT late
  QUALIFY row_number() OVER (PARTITION BY area_code, ts ORDER BY received_at DESC, row_no DESC) = 1
),
d AS (SELECT area_code, CAST(ts AS DATE) AS date, AVG(PM_CENTRO) AS pm_centro_mean, COUNT(*) AS n_hours FROM w GROUP BY 1, 2),
l AS (SELECT area_code, CAST(ts AS DATE) AS date, COUNT(DISTINCT row_no) AS n_dropped_late FROM f WHERE late GROUP BY 1, 2)
SELECT area_code, date, d.pm_centro_mean, COALESCE(d.n_hours, 0) AS n_hours, COALESCE(l.n_dropped_late, 0) AS n_dropped_late
FROM d FULL OUTER JOIN l USING (area_code, date)
"""


PERIODOGRAM_SQL = f"""
WITH s AS (SELECT *, y - AVG(y) OVER (PARTITION BY area_code) AS x, COUNT(*) OVER (PARTITION BY area_code) AS n FROM ({SERIES_S_SQL})),
k AS (SELECT DISTINCT area_code, n, CAST(unnest(generate_series(1, n // 2)) AS INTEGER) AS k FROM s WHERE n >= 2),
f AS (
  SELECT k.area_code, k.k, k.n, SUM(s.x * cos(2 * pi() * k.k * s.t / k.n)) AS re, SUM(s.x * sin(2 * pi() * k.k * s.t / k.n)) AS im
  FROM k JOIN s USING (area_code) GROUP BY 1, 2, 3
)
SELECT area_code, k, k / CAST(n AS DOUBLE) AS freq,
       CASE WHEN n % 2 = 0 AND k = n // 2 THEN (re * re + im * im) / n ELSE 2 * (re * re + im * im) / n END AS density
FROM f
"""


# Job name -> SQL stating its result.
REFERENCE_SQL = {
    "ingest_hourly_readings": CLEAN_HOURLY_SQL,
    "quarantine_hourly_rows": QUARANTINE_SQL,
    "ingest_daily_readings": CLEAN_DAILY_SQL,
    "hourly_to_daily_rollup": HOURLY_TO_DAILY_SQL,
    "hourly_to_weekly_rollup": HOURLY_TO_WEEKLY_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "series_extent": SERIES_EXTENT_SQL,
    "station_fallback_fill": STATION_FALLBACK_SQL,
    "regularize_daily_grid": REGULARIZE_DAILY_SQL,
    "monthly_volatility_bands": MONTHLY_VOLATILITY_SQL,
    "future_frame": FUTURE_FRAME_SQL,
    "holiday_features": HOLIDAY_FEATURES_SQL,
    "intervention_flags": INTERVENTION_FLAGS_SQL,
    "log_transform_auto": LOG_TRANSFORM_AUTO_SQL,
    "hourly_to_monthly_rollup": HOURLY_TO_MONTHLY_SQL,
    "daily_mean_all_columns": DAILY_MEAN_ALL_SQL,
    "daily_to_weekly_resample": DAILY_TO_WEEKLY_SQL,
    "presence_flags": PRESENCE_FLAGS_SQL,
    "zero_sentinel_to_null": ZERO_SENTINEL_SQL,
    "parse_text_dates": PARSE_TEXT_DATES_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "series_positions": SERIES_POSITIONS_SQL,
    "histogram_bins": HISTOGRAM_SQL,
    "describe_measures": DESCRIBE_MEASURES_SQL,
    "box_stats_by_month": BOX_STATS_BY_MONTH_SQL,
    "pct_change_series": PCT_CHANGE_SQL,
    "interpolate_gaps": INTERPOLATE_GAPS_SQL,
    "attach_daily_to_weekly": ATTACH_DAILY_TO_WEEKLY_SQL,
    "difference_series": DIFFERENCE_SERIES_SQL,
    "rolling_mean": ROLLING_MEAN_SQL,
    "rolling_std": ROLLING_STD_SQL,
    "rolling_sum": ROLLING_SUM_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "forecast_error_metrics": FORECAST_ERROR_METRICS_SQL,
    "direction_accuracy": DIRECTION_ACCURACY_SQL,
    "seasonal_profile": SEASONAL_PROFILE_SQL,
    "walk_forward_folds": WALK_FORWARD_FOLDS_SQL,
    "backtest_naive_baseline": BACKTEST_NAIVE_SQL,
    "changepoint_candidates": CHANGEPOINT_CANDIDATES_SQL,
    "autocorrelation": AUTOCORRELATION_SQL,
    "measure_correlation_matrix": MEASURE_CORRELATION_SQL,
    "sqrt_shift": SQRT_SHIFT_SQL,
    "back_transform_log": BACK_TRANSFORM_LOG_SQL,
    "readings_long": READINGS_LONG_SQL,
    "fill_constant_zero": FILL_CONSTANT_ZERO_SQL,
    "regressor_scenario": REGRESSOR_SCENARIO_SQL,
    "standardize_train_split": STANDARDIZE_TRAIN_SPLIT_SQL,
    "profile_measures": PROFILE_MEASURES_SQL,
    "seasonality_report": SEASONALITY_REPORT_SQL,
    "hourly_station_backtest": HOURLY_STATION_BACKTEST_SQL,
    "box_stats_by_day_bucket": BOX_STATS_BY_DAY_BUCKET_SQL,
    "jarque_bera_test": JARQUE_BERA_SQL,
    "kpss_test": KPSS_SQL,
    "cross_correlation": CROSS_CORRELATION_SQL,
    "series_transform": SERIES_TRANSFORM_SQL,
    "upsert_hourly_readings": CLEAN_HOURLY_SQL,
    "stream_hourly_ingest": CLEAN_HOURLY_SQL,
    "stream_daily_rollup_watermark": WATERMARK_DAILY_SQL,
    "periodogram": PERIODOGRAM_SQL,
}
