"""A lasting register of source files: which city each belongs to, how many readings it gave and from when to when.

The daily job treats cities with several source files differently. With the register it needn't scan
all readings to find them. The register grows by the data files that it hasn't seen; what is registered is never read again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlens.functions import parse_instant
from weatherlens.operators.clean import file_cities
from weatherlens.operators.daily_sql import CITY_FROM_PATH_SQL, INSTANT_SQL
from weatherlens.plans import guarded_broadcast, scratch_path
from weatherlens.publish import feed_as_readings
from weatherlens.versions import current_version, partition_folders, properties, publish_version


def register_files(spark: SparkSession, name: str, path: str, roots: list[str], as_readings: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> int:
    """Add what the Parquet folders `roots` hold to the register published as `name`; returns the number of data files read.

    Data files that the register knows are skipped, so a repeated run adds nothing, and a
    run that stops adds nothing either. `as_readings` prepares the rows read, for example to
    count re-sent feed rows once; it sees all new data files together. New folders are made under `path`.
    """
    before = current_version(spark, name)
    seen = spark.read.parquet(properties(spark, before)["data_files"]) if before else spark.createDataFrame([], "data_file string")
    listed = spark.createDataFrame([(file,) for root in roots for file in spark.read.parquet(root).inputFiles()], "data_file string")
    new = [row["data_file"] for row in listed.join(seen, "data_file", "left_anti").collect()]
    if not new:
        return 0
    folder, batch = f"{path.rstrip('/')}/files-{uuid.uuid4().hex[:12]}", uuid.uuid4().hex
    instant = parse_instant("date")
    rows = as_readings(spark.read.parquet(*new)).where("file_only is not null")
    files = rows.groupBy("file_only").agg(F.count(F.lit(1)).alias("n_rows"), F.min(instant).alias("first_reading"), F.max(instant).alias("last_reading")).withColumn("batch", F.lit(f"b{batch}"))
    files.write.partitionBy("batch").parquet(f"{folder}/files")
    seen.unionByName(spark.createDataFrame([(file,) for file in new], "data_file string")).write.parquet(f"{folder}/data-files")
    publish_version(spark, name, files.schema, "batch", f"{folder}/files", partition_folders(spark, before) if before else None, {"data_files": f"{folder}/data-files"})
    return len(new)


def registered_files(spark: SparkSession, name: str) -> DataFrame:
    """One row per source file: file_only, city, kind, n_rows, first_reading and last_reading.

    `kind` is 'multi' if the register holds several files of the city, else 'single'. Paths that fit no
    city form the city ''.
    """
    files = spark.table(name).groupBy("file_only").agg(F.sum("n_rows").alias("n_rows"), F.min("first_reading").alias("first_reading"), F.max("last_reading").alias("last_reading"))
    placed = files.join(guarded_broadcast(file_cities(files)), "file_only")
    return placed.select("file_only", "city", F.when(F.col("is_multi"), "multi").otherwise("single").alias("kind"), "n_rows", "first_reading", "last_reading")


def source_files(spark: SparkSession, root: str) -> DataFrame:
    """Register the source files of a folder's readings, then those of its feed, and return the register."""
    name, path = f"weather.files_{uuid.uuid4().hex[:12]}", scratch_path(spark, "register")
    register_files(spark, name, path, [f"{root}/readings.parquet"])
    register_files(spark, name, path, [f"{root}/reading_feed.parquet"], feed_as_readings)
    return registered_files(spark, name)


# Reference SQL for DuckDB: the register built from readings and distinct feed rows at once.
SOURCE_FILES_SQL = f"""WITH r AS (SELECT *, {CITY_FROM_PATH_SQL} AS city, {INSTANT_SQL} AS instant
  FROM (SELECT * FROM readings UNION ALL SELECT DISTINCT * EXCLUDE (feed_seq, arrived_at) FROM reading_feed) WHERE file_only IS NOT NULL),
f AS (SELECT file_only, city, count(*) AS n_rows, min(instant) AS first_reading, max(instant) AS last_reading FROM r GROUP BY ALL)
SELECT file_only, city, CASE WHEN count(*) OVER (PARTITION BY city) > 1 THEN 'multi' ELSE 'single' END AS kind, n_rows, first_reading, last_reading FROM f"""
