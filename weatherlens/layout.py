"""File layout of the published daily table: rows close in both city and date lie together.

Sorted by city, a file holds all dates, and by date, all cities; a search by the other column then reads everything. Here the bits of a row's
place among the cities and of its place in time take turns in one key. Files and row groups along that key cover a few cities and a
short time each, so Parquet's statistics rule most of them out for either filter.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherlens.plans import guarded_broadcast, scratch_path
from weatherlens.publish import run_daily_job
from weatherlens.schema import DAILY_SCHEMA
from weatherlens.sources.sinks import read_daily_table
from weatherlens.versions import current_version, properties, publish_version

BITS = 10  # of each place
FILE_ROWS = 1_000_000


def interleaved(one: Column, other: Column, bits: int = BITS) -> Column:
    """A number whose bits are those of two whole numbers in turn, the first one's ahead."""
    def spread(x: Column, shift: int) -> Column:
        return sum((F.shiftleft(F.shiftright(x, i).bitwiseAND(1), 2 * i + shift) for i in range(bits)), F.lit(0))

    return spread(one, 1) + spread(other, 0)


def with_place(days: DataFrame) -> DataFrame:
    """Add `place`, the row's position in its state along the key of city and date; rows without a date come first in time."""
    top = (1 << BITS) - 1
    cities = days.groupBy("state", "city").agg(F.count(F.lit(1)).alias("n"), F.min("date").alias("first"), F.max("date").alias("last"))
    state = Window.partitionBy("state")  # one row for each city
    before = F.sum("n").over(state.orderBy("city")) - F.col("n")
    placed = cities.select(
        F.col("state").alias("own_state"), F.col("city").alias("own_city"), F.floor(top * before / F.sum("n").over(state)).cast("int").alias("city_place"),
        F.min("first").over(state).alias("start"), F.greatest(F.date_diff(F.max("last").over(state), F.min("first").over(state)), F.lit(1)).alias("span"),
    )
    joined = days.join(guarded_broadcast(placed), F.col("state").eqNullSafe(F.col("own_state")) & (F.col("city") == F.col("own_city")))
    date_place = F.coalesce(F.floor(top * F.date_diff("date", "start") / F.col("span")).cast("int"), F.lit(0))
    return joined.withColumn("place", interleaved(F.col("city_place"), date_place)).select(*days.columns, "place")


def optimize_daily_table(spark: SparkSession, table: str, file_rows: int = FILE_ROWS) -> DataFrame:
    """Publish a version of the daily table with the same rows in files of about `file_rows` along the key of city and date.

    Readers see the old files until all new ones are there. Returns what each state's partition holds.
    """
    days, notes = read_daily_table(spark, table), properties(spark, current_version(spark, table))
    path = f"{notes['folder']}/layout-{uuid.uuid4().hex[:12]}"
    files = math.ceil(days.count() / file_rows) or 1
    ranges = with_place(days).repartitionByRange(files, "state", "place", "city", "date").sortWithinPartitions("state", "place", "city", "date")
    ranges.drop("place").write.option("maxRecordsPerFile", 2 * file_rows).partitionBy("state").parquet(path)
    publish_version(spark, table, DAILY_SCHEMA, "state", path, notes={key: notes[key] for key in ("folder", "feed", "changes") if notes.get(key)})
    return partition_report(read_daily_table(spark, table))


def partition_report(days: DataFrame) -> DataFrame:
    """Rows, cities, undated rows and the span of dates of every state."""
    return days.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("city").alias("n_cities"), F.count_if(F.col("date").isNull()).alias("n_undated"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    )


def optimized_daily(spark: SparkSession, root: str) -> DataFrame:
    """Publish the daily table for a folder of tables, reorganise its files, and report its partitions."""
    name = f"weather.daily_{uuid.uuid4().hex[:12]}"
    run_daily_job(spark, [f"{root}/readings.parquet"], f"{root}/city_mapping.parquet", scratch_path(spark, "daily-weather"), name)
    return optimize_daily_table(spark, name)
