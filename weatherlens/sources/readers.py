"""Scans of readings, the city list and the live feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlens.schema import FEED_SCHEMA, MAPPING_COLUMNS, READINGS_SCHEMA


def require_columns(df: DataFrame, needed, what: str) -> None:
    """Fail early, naming the table, when required columns are missing."""
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns: {', '.join(missing)}")


def read_observations(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or more Parquet roots of readings as one table, repeats kept.

    Each root is read by its own schema. Numeric measures are cast to double
    and a measure that a root lacks reads as null, so roots written at
    different times or with other number types still union.
    """
    if not paths:
        raise ValueError("no reading roots given")

    def read(path: str) -> DataFrame:
        df = spark.read.parquet(path)
        require_columns(df, ("date", "file_only"), "readings")
        return df.select([(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in READINGS_SCHEMA.fields])

    return reduce(DataFrame.unionByName, map(read, paths))


def read_city_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Read the city list, every column as text.

    A `.csv` path (or folder of CSV parts) is read by its header line; other
    paths are read as Parquet. Columns the list lacks read as null.
    """
    if path.rstrip("/").lower().endswith(".csv"):
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        df = spark.read.parquet(path)
    cols = [
        (F.col(c).cast("string") if c in df.columns else F.lit(None).cast("string")).alias(c)
        for c in MAPPING_COLUMNS
    ]
    return df.select(*cols)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored copy of the live feed as a batch table."""
    df = spark.read.parquet(path)
    require_columns(df, [f.name for f in FEED_SCHEMA.fields], "reading_feed")
    return df.select([F.col(f.name).cast(f.dataType) for f in FEED_SCHEMA.fields])


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of feed Parquet files as a stream with a declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
