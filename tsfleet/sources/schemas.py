"""Declared schemas of the air-quality feeds and their lookup tables."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# PM2.5 readings at the four station slots of an area, in the feed's order.
PM_COLUMNS = ["PM_RETIRO", "PM_VALLECAS", "PM_CIUDADLINEAL", "PM_CENTRO"]

# The eleven hourly measures, spelled as the feed spells them.
HOURLY_MEASURES = PM_COLUMNS + [
    "DEW_POINT",
    "HUMIDITY",
    "PREASSURE",
    "TEMPERATURE",
    "WIND_SPEED",
    "PRECIPITAITON",
    "COMMULATIVE_PRECIPITATION",
]

# The ten daily measures (the daily feed carries no pressure).
DAILY_MEASURES = PM_COLUMNS + [
    "DEW_POINT",
    "HUMIDITY",
    "TEMPERATURE",
    "WIND_SPEED",
    "PRECIPITAITON",
    "COMMULATIVE_PRECIPITATION",
]

# Logger value that stands for "no reading" in precipitation columns.
PRECIPITATION_SENTINEL = 999990.0


def _doubles(names):
    return [StructField(n, DoubleType()) for n in names]


AIR_HOURLY = StructType(
    [
        StructField("row_no", LongType()),
        StructField("area_code", StringType()),
        StructField("network_code", StringType()),
        StructField("YEAR", IntegerType()),
        StructField("MONTH", IntegerType()),
        StructField("DAY", IntegerType()),
        StructField("HOUR", IntegerType()),
        StructField("SEASON", IntegerType()),
        *_doubles(HOURLY_MEASURES),
        StructField("received_at", TimestampNTZType()),
    ]
)

AIR_DAILY = StructType(
    [
        StructField("row_no", LongType()),
        StructField("area_code", StringType()),
        StructField("date", DateType()),
        StructField("SEASON", IntegerType()),
        *_doubles(DAILY_MEASURES),
    ]
)

AREAS = StructType(
    [
        StructField("area_code", StringType()),
        StructField("area_name", StringType()),
        StructField("network_code", StringType()),
        StructField("feed", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("elevation_m", IntegerType()),
        StructField("opened_on", DateType()),
        StructField("description", StringType()),
    ]
)

NETWORKS = StructType(
    [
        StructField("network_code", StringType()),
        StructField("network_name", StringType()),
        StructField("calendar_code", StringType()),
        StructField("reporting_unit", StringType()),
    ]
)

HOLIDAYS = StructType(
    [
        StructField("calendar_code", StringType()),
        StructField("holiday_date", DateType()),
        StructField("holiday_name", StringType()),
    ]
)

WEATHER_OUTLOOK = StructType(
    [
        StructField("outlook_id", LongType()),
        StructField("area_code", StringType()),
        StructField("issued_at", TimestampNTZType()),
        StructField("target_date", DateType()),
        *_doubles(["DEW_POINT", "HUMIDITY", "TEMPERATURE", "WIND_SPEED", "PRECIPITAITON", "COMMULATIVE_PRECIPITATION"]),
    ]
)

INTERVENTIONS = StructType(
    [
        StructField("intervention_id", LongType()),
        StructField("area_code", StringType()),
        StructField("kind", StringType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("label", StringType()),
    ]
)

SCHEMAS = {
    "air_hourly": AIR_HOURLY,
    "air_daily": AIR_DAILY,
    "areas": AREAS,
    "networks": NETWORKS,
    "holidays": HOLIDAYS,
    "weather_outlook": WEATHER_OUTLOOK,
    "interventions": INTERVENTIONS,
}

__all__ = [
    "AIR_DAILY",
    "AIR_HOURLY",
    "AREAS",
    "DAILY_MEASURES",
    "HOLIDAYS",
    "HOURLY_MEASURES",
    "INTERVENTIONS",
    "NETWORKS",
    "PM_COLUMNS",
    "PRECIPITATION_SENTINEL",
    "SCHEMAS",
    "WEATHER_OUTLOOK",
]
