"""Reconciling overlapping source files of one city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weatherlens.functions import day_of, exact_avg, is_number, parse_instant, zero_if_missing
from weatherlens.operators.clean import file_cities, with_city
from weatherlens.operators.daily_sql import CITY_FROM_PATH_SQL, INSTANT_SQL
from weatherlens.plans import guarded_broadcast
from weatherlens.schema import DAILY_MEASURES


def city_file_profile(readings: DataFrame) -> DataFrame:
    """Files and rows per city, and whether the daily job merges the city.

    Rows with a null path form one group with a null city; unmatched paths form
    the group ''. `kind` is 'multi' for more than one distinct file, 'single'
    for one and 'none' for none. Rows are first counted per file (a few rows
    per task after partial aggregation), then files are rolled up per city.
    """
    per_file = readings.groupBy("file_only").agg(F.count(F.lit(1)).alias("n"))
    prof = with_city(per_file).groupBy("city").agg(
        F.count("file_only").alias("n_files"), F.sum("n").cast("long").alias("n_rows")
    )
    kind = F.when(F.col("n_files") > 1, "multi").when(F.col("n_files") == 1, "single").otherwise("none")
    return prof.withColumn("kind", kind)


def merged_files(readings: DataFrame) -> DataFrame:
    """Source files of multi-file cities: file_only, city and file_no, the file's place among the city's files.

    Aggregations compare files by number: hash aggregation keeps numbers, but not texts.
    """
    number = F.row_number().over(Window.partitionBy("city").orderBy("file_only"))
    return guarded_broadcast(file_cities(readings).where("is_multi").select("file_only", "city", number.alias("file_no")))


def merged_hourly_readings(readings: DataFrame) -> DataFrame:
    """One averaged reading per multi-file city and exact timestamp text.

    Null and NaN snow depth become 0 first. Means skip nulls and propagate NaN
    (exact for short decimals); `file_only` is the least path of the group.
    Two spellings of one instant stay apart, as does the null date.
    """
    files = merged_files(readings)
    obs = readings.select("date", "file_only", *DAILY_MEASURES).join(files, "file_only").withColumn("snow_depth", zero_if_missing("snow_depth"))
    merged = obs.groupBy("city", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[exact_avg(m).alias(m) for m in DAILY_MEASURES],
        F.min("file_no").alias("file_no"),
    )
    return merged.join(files, ["city", "file_no"]).select("city", "date", "n_rows", *DAILY_MEASURES, "file_only")


def gap_to_extremes(high: Column, low: Column, stamp: WindowSpec) -> Column:
    """How far a row's values lie from the timestamp's highest and lowest value, where those are another file's.

    The greatest difference between two files always involves one of these two values.
    """
    top = F.max(F.when(high.isNotNull(), F.struct(high.alias("value"), "file_no"))).over(stamp)
    bottom = F.min(F.when(low.isNotNull(), F.struct(low.alias("value"), "file_no"))).over(stamp)
    below = F.when(top["file_no"] != F.col("file_no"), top["value"] - low)
    above = F.when(bottom["file_no"] != F.col("file_no"), high - bottom["value"])
    return F.greatest(below, above)


def city_day_reconciliation(readings: DataFrame) -> DataFrame:
    """Audit of the merge of overlapping files: per multi-file city and day, timestamps merged and how far files disagreed.

    Readings are dealt out by city and day once, which serves every later step. A window over the
    timestamp compares every reading with its extremes, so any number of files can report one timestamp.
    """
    obs = readings.select("date", "file_only", *DAILY_MEASURES).join(merged_files(readings), "file_only")
    obs = obs.withColumn("snow_depth", zero_if_missing("snow_depth")).withColumn("day", day_of(parse_instant("date"))).where("day is not null")
    known = [F.when(is_number(m), F.col(m)).alias(m) for m in DAILY_MEASURES]
    dealt = obs.select("city", "day", "date", "file_no", *known).repartition("city", "day")
    stamp = Window.partitionBy("city", "day", "date")
    gaps = dealt.select("city", "day", "date", "file_no", *[gap_to_extremes(F.col(m), F.col(m), stamp).alias(m) for m in DAILY_MEASURES])
    several = F.min("file_no") != F.max("file_no")
    stamps = gaps.groupBy("city", "day", "date").agg(F.count(F.lit(1)).alias("n"), several.alias("several"), *[F.max(m).alias(m) for m in DAILY_MEASURES])
    return stamps.groupBy("city", F.col("day").alias("date")).agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_timestamps"), F.count_if(F.col("n") > 1).alias("merged_timestamps"), F.count_if("several").alias("shared_timestamps"),
        *[F.max(m).alias(f"{m}_diff") for m in DAILY_MEASURES],
    )


# Reference SQL for DuckDB over `readings`.

# Every pair of rows from different files at one timestamp.
CITY_DAY_RECONCILIATION_SQL = f"""WITH r AS (
  SELECT * REPLACE (CASE WHEN snow_depth IS NULL OR isnan(snow_depth) THEN 0.0 ELSE snow_depth END AS snow_depth),
    {CITY_FROM_PATH_SQL} AS city, CAST({INSTANT_SQL} AS DATE) AS day FROM readings WHERE file_only IS NOT NULL),
o AS (SELECT * FROM r WHERE day IS NOT NULL AND city IN (SELECT city FROM r GROUP BY city HAVING count(DISTINCT file_only) > 1)),
s AS (SELECT city, day, date, count(*) AS n, count(DISTINCT file_only) AS files FROM o GROUP BY ALL),
c AS (SELECT city, day, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS stamps, count(*) FILTER (n > 1) AS merged, count(*) FILTER (files > 1) AS shared FROM s GROUP BY ALL),
p AS (SELECT a.city, a.day, {", ".join(f"max(abs(a.{m} - b.{m})) FILTER (NOT isnan(a.{m}) AND NOT isnan(b.{m})) AS {m}" for m in DAILY_MEASURES)}
  FROM o a JOIN o b ON a.city = b.city AND a.date = b.date AND a.file_only < b.file_only GROUP BY ALL)
SELECT c.*, p.* EXCLUDE (city, day) FROM c LEFT JOIN p USING (city, day)"""

CITY_FILE_PROFILE_SQL = f"""SELECT city, n_files, n_rows,
  CASE WHEN n_files > 1 THEN 'multi' WHEN n_files = 1 THEN 'single' ELSE 'none' END AS kind
FROM (SELECT {CITY_FROM_PATH_SQL} AS city, count(DISTINCT file_only) AS n_files, count(*) AS n_rows
      FROM readings GROUP BY 1)"""

MERGED_HOURLY_READINGS_SQL = f"""WITH obs AS (
  SELECT * REPLACE (CASE WHEN snow_depth IS NULL OR isnan(snow_depth) THEN 0.0 ELSE snow_depth END AS snow_depth),
    {CITY_FROM_PATH_SQL} AS city FROM readings WHERE file_only IS NOT NULL),
prof AS (SELECT city FROM obs GROUP BY city HAVING count(DISTINCT file_only) > 1)
SELECT city, date, count(*) AS n_rows, avg(temperature_2m), avg(relative_humidity_2m), avg(dew_point_2m),
  avg(apparent_temperature), avg(precipitation), avg(rain), avg(snowfall), avg(snow_depth), avg(cloud_cover),
  avg(cloud_cover_low), avg(cloud_cover_mid), avg(cloud_cover_high), avg(wind_speed_10m), avg(wind_speed_100m),
  avg(wind_direction_10m), avg(wind_direction_100m), avg(wind_gusts_10m), min(file_only)
FROM obs WHERE city IN (SELECT city FROM prof) GROUP BY city, date"""
