"""DuckDB SQL that states the results of the history jobs independently of Spark."""

from tsfleet.plans.reference_sql import CLEAN_DAILY_SQL, CLEAN_HOURLY_SQL, HOURLY_TO_DAILY_SQL

_ARCHIVED = ["PM_CENTRO", "DEW_POINT", "HUMIDITY", "TEMPERATURE", "WIND_SPEED", "PRECIPITAITON", "COMMULATIVE_PRECIPITATION"]

FULL_DAILY_HISTORY_SQL = f"""
WITH archive AS (
  SELECT area_code, date, SEASON, {", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _ARCHIVED)}
  FROM air_archive QUALIFY row_number() OVER (PARTITION BY area_code, date ORDER BY row_no DESC) = 1
), found AS (
  SELECT 1 AS place, 'daily' AS source, * EXCLUDE (row_no) FROM ({CLEAN_DAILY_SQL})
  UNION ALL BY NAME
  SELECT 2 AS place, 'hourly' AS source, * EXCLUDE (FECHA, PREASSURE), FECHA AS date FROM ({HOURLY_TO_DAILY_SQL})
  UNION ALL BY NAME
  SELECT 3 AS place, 'archive' AS source, * FROM archive
)
SELECT area_code, date, source, SEASON, PM_RETIRO, PM_VALLECAS, PM_CIUDADLINEAL, {", ".join(_ARCHIVED)}
FROM found QUALIFY row_number() OVER (PARTITION BY area_code, date ORDER BY place) = 1
"""

_COMPLETE = ["PM_CENTRO", "DEW_POINT", "HUMIDITY", "TEMPERATURE", "WIND_SPEED"]

RECENT_COMPLETE_READINGS_SQL = f"""
WITH latest AS (
  SELECT area_code, date, {", ".join(_COMPLETE)} FROM ({FULL_DAILY_HISTORY_SQL})
  WHERE date > DATE '2010-01-01' AND {" AND ".join(f"isfinite({c})" for c in _COMPLETE)}
  QUALIFY row_number() OVER (PARTITION BY area_code ORDER BY date DESC) <= 180
)
SELECT area_code, date, CAST(row_number() OVER (PARTITION BY area_code ORDER BY date) AS INTEGER) AS position, {", ".join(_COMPLETE)} FROM latest
"""

_IN_TIME = CLEAN_HOURLY_SQL.replace("reason IS NULL", "reason IS NULL AND received_at < d_ok + INTERVAL 2 DAY")

DAILY_VALUE_REVISIONS_SQL = f"""
SELECT f.area_code, CAST(f.ts AS DATE) AS date, AVG(i.PM_CENTRO) AS first_value, AVG(f.PM_CENTRO) AS final_value,
       COUNT(i.PM_CENTRO) AS first_hours, COUNT(f.PM_CENTRO) AS final_hours,
       CAST(COUNT(*) FILTER (i.PM_CENTRO IS DISTINCT FROM f.PM_CENTRO) AS BIGINT) AS changed_hours
FROM ({CLEAN_HOURLY_SQL}) f LEFT JOIN ({_IN_TIME}) i ON i.area_code IS NOT DISTINCT FROM f.area_code AND i.ts = f.ts
GROUP BY 1, 2
"""

HISTORY_SQL = {
    "full_daily_history": FULL_DAILY_HISTORY_SQL,
    "recent_complete_readings": RECENT_COMPLETE_READINGS_SQL,
    "daily_value_revisions": DAILY_VALUE_REVISIONS_SQL,
}
