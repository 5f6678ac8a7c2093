"""Row-level cleaning of readings and of the city list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherlens.functions import city_from_path, city_key, day_of, decimal_number, parse_instant
from weatherlens.plans import broadcast_if_small, guarded_broadcast
from weatherlens.schema import DROPPED_MEASURES


def drop_pressure(obs: DataFrame) -> DataFrame:
    """Drop the two pressure measures, which the daily table does not carry."""
    return obs.drop(*DROPPED_MEASURES)


def file_cities(readings: DataFrame) -> DataFrame:
    """One row per distinct non-null source path: its city and whether that city has several files.

    Paths repeat on every reading of a file, so the string rule runs here
    once per file instead of once per reading; the table is as small as the
    list of files.
    """
    files = readings.select("file_only").where(F.col("file_only").isNotNull()).distinct()
    files = files.withColumn("city", city_from_path("file_only"))
    n_files = F.count(F.lit(1)).over(Window.partitionBy("city"))
    return files.withColumn("is_multi", n_files > 1)


def with_city(obs: DataFrame) -> DataFrame:
    """Add `city` (from the source path) and `is_multi` (the city has more than one file).

    The per-file table is joined back if it is small enough to broadcast.
    With more files than that, each row derives its own city and only the names of
    multi-file cities are joined, so readings are not shuffled to learn it. Rows
    without a path get null for both.
    """
    files = file_cities(obs)
    small = broadcast_if_small(files)
    if small is not None:
        return obs.join(small, "file_only", "left")
    several = guarded_broadcast(files.where("is_multi").select("city").distinct().withColumn("several", F.lit(True)))
    placed = obs.withColumn("city", F.when(F.col("file_only").isNotNull(), city_from_path("file_only")))
    flag = F.when(F.col("file_only").isNotNull(), F.coalesce("several", F.lit(False)))
    return placed.join(several, "city", "left").withColumn("is_multi", flag).drop("several")


def fill_missing(obs: DataFrame, defaults: dict[str, float] | None = None) -> DataFrame:
    """Replace null and NaN by a default; by default only snow depth becomes 0."""
    defaults = {"snow_depth": 0.0} if defaults is None else defaults
    return obs.withColumns(
        {c: F.when(F.col(c).isNull() | F.isnan(c), F.lit(float(v))).otherwise(F.col(c)) for c, v in defaults.items()}
    )


def with_calendar(obs: DataFrame, offset_seconds: int = 0, date_col: str = "date") -> DataFrame:
    """Add `instant`, the calendar `day` in a fixed zone, and its `year` and `month`."""
    instant = parse_instant(date_col)
    day = day_of(instant, offset_seconds)
    return obs.withColumns({"instant": instant, "day": day}).withColumns(
        {"year": F.year("day"), "month": F.month("day")}
    )


def clean_mapping(mapping: DataFrame) -> DataFrame:
    """The geography dimension: city key, title-cased state and region, numeric coordinates.

    One row per input row, repeats kept. Coordinates that are not plain decimal
    numbers ('n/a', empty, decimal comma) become null.
    """
    return mapping.select(
        city_key("city").alias("city"),
        F.initcap("state").alias("state"),
        decimal_number("latitude").alias("latitude"),
        decimal_number("longitude").alias("longitude"),
        F.initcap("region").alias("region"),
    )
