"""Publishing the daily table: write, register, query."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlens.schema import DAILY_COLUMNS


def write_daily(
    daily: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    dynamic: bool = False,
    max_records_per_file: int = 5_000_000,
) -> None:
    """Write the daily table as Parquet partitioned by state.

    Rows are rebalanced by state: small states share tasks, a large one is
    split over several, and every file has about the session's advisory
    partition size. Within a task rows are sorted by city and date, so readers
    can skip row groups on those columns. With `dynamic`, an overwrite replaces only
    the states present in `daily`; otherwise it replaces the whole output.
    """
    out = (
        daily.hint("rebalance", "state")
        .sortWithinPartitions("state", "city", "date")
        .write.mode(mode)
        .option("maxRecordsPerFile", max_records_per_file)
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy("state")
    )
    out.parquet(path)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Register a state-partitioned Parquet folder as a catalog table.

    `name` may carry a database ('weather.daily'), which is created in the
    session's warehouse if needed. A table already registered for this folder
    has its partitions brought in line with the disk; one registered for
    another folder is registered anew, which leaves its files alone.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.', 1)[0]}`")
    if spark.catalog.tableExists(name):
        described = {row["col_name"]: row["data_type"] for row in spark.sql(f"DESCRIBE FORMATTED {name}").collect()}
        if _same_folder(described["Location"], path):
            spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
            spark.catalog.refreshTable(name)
            return
        if described["Type"] != "EXTERNAL":
            raise ValueError(f"{name} is a table that holds its own files")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def _same_folder(one: str, other: str) -> bool:
    """Whether two spellings of a local path or URI name one folder."""
    return re.sub("^file:/*", "/", one).rstrip("/") == re.sub("^file:/*", "/", other).rstrip("/")


def read_daily_table(spark: SparkSession, name: str) -> DataFrame:
    """The registered daily table with its columns in published order."""
    return spark.table(name).select(*[F.col(c) for c in DAILY_COLUMNS])


def query(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run SQL with named parameter markers (`:state`); values are never spliced into the text."""
    return spark.sql(sql, args=params or None)
