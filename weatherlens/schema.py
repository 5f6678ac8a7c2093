"""Column names, types and daily reducers of the weather tables.

One table of measures drives the readers, the merge of overlapping files and
the daily roll-up, so a measure is named in one place only.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 hourly measures of a reading, in source order.
MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "apparent_temperature",
    "precipitation",
    "rain",
    "snowfall",
    "snow_depth",
    "pressure_msl",
    "surface_pressure",
    "cloud_cover",
    "cloud_cover_low",
    "cloud_cover_mid",
    "cloud_cover_high",
    "wind_speed_10m",
    "wind_speed_100m",
    "wind_direction_10m",
    "wind_direction_100m",
    "wind_gusts_10m",
)

# Measures the daily job leaves out.
DROPPED_MEASURES = ("pressure_msl", "surface_pressure")

# The 17 measures of the daily table, in output order, with their daily reducer.
DAILY_REDUCERS = (
    ("temperature_2m", "mean"),
    ("relative_humidity_2m", "mean"),
    ("dew_point_2m", "mean"),
    ("apparent_temperature", "mean"),
    ("precipitation", "sum"),
    ("rain", "sum"),
    ("snowfall", "sum"),
    ("snow_depth", "sum"),
    ("cloud_cover", "mean"),
    ("cloud_cover_low", "mean"),
    ("cloud_cover_mid", "mean"),
    ("cloud_cover_high", "mean"),
    ("wind_speed_10m", "mean"),
    ("wind_speed_100m", "mean"),
    ("wind_direction_10m", "mean"),
    ("wind_direction_100m", "mean"),
    ("wind_gusts_10m", "max"),
)
DAILY_MEASURES = tuple(name for name, _ in DAILY_REDUCERS)
WIND_DIRECTIONS = ("wind_direction_10m", "wind_direction_100m")

GEOGRAPHY = ("state", "latitude", "longitude", "region")

# Column order of the published daily table.
DAILY_COLUMNS = ("city", "date", "year", "month", *DAILY_MEASURES, *GEOGRAPHY, "season")

READINGS_SCHEMA = T.StructType(
    [T.StructField("date", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField("file_only", T.StringType())]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
    + list(READINGS_SCHEMA.fields)
)

MAPPING_COLUMNS = ("city", "state", "district", "latitude", "longitude", "region", "population")
MAPPING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in MAPPING_COLUMNS])

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in DAILY_MEASURES]
    + [
        T.StructField("state", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("season", T.StringType()),
    ]
)
