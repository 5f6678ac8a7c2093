"""Tables that readers switch from one version to the next at once.

A published name is a view of its current version. Every version is a table of its own, whose
partitions name the folders that hold their rows. A partition that did not change
keeps the folder it had, so a new version only writes what is new. Readers move to it by
one change in the catalog, once it is complete. A run that stops before leaves them with the
version they had, and running it again makes the change anew.

Earlier versions stay until someone drops their tables and deletes their folders, so a published name can go back to
them. One job at a time may publish under a name.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_NULL = "__HIVE_DEFAULT_PARTITION__"  # how partition folders spell a null


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {_quoted(name)}").collect()}


def current_version(spark: SparkSession, name: str) -> str | None:
    """The table that a published name shows; None if nothing is published under it. A plain table is its own first version."""
    return properties(spark, name).get("version", name) if spark.catalog.tableExists(name) else None


def partition_folders(spark: SparkSession, table: str) -> dict[str | None, str]:
    """Folder of every partition of a table with one partition column, by its value."""
    found = {}
    for row in spark.sql(f"SHOW PARTITIONS {_quoted(table)}").collect():
        column, value = row[0].split("=", 1)
        value = unquote(value)
        described = spark.sql(f"DESCRIBE FORMATTED {_quoted(table)} PARTITION ({column} = {_text(value)})").collect()
        found[None if value == _NULL else value] = next(line["data_type"] for line in described if line["col_name"] == "Location")
    return found


def publish_version(
    spark: SparkSession, name: str, schema: StructType, partition: str, path: str,
    kept: dict[str | None, str] | None = None, notes: dict[str, str] | None = None, shown: list[str] | None = None,
) -> str:
    """Make a version of `name` from the partition folders under `path` and the `kept` ones, and move readers to it.

    `kept` gives the folders of partitions that stay as they are, by value.
    `notes` are stored with the version, and readers see the `shown` columns, by default all. Returns its table name.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(name.split('.', 1)[0])}")
    before = current_version(spark, name)
    if before == name:  # a plain table from before there were versions
        before = f"{name}_{uuid.uuid4().hex[:12]}"
        spark.sql(f"ALTER TABLE {_quoted(name)} RENAME TO {_quoted(before)}")
    version = f"{name}_{uuid.uuid4().hex[:12]}"
    stored = {"previous": before or "", **(notes or {})}
    listed = ", ".join(f"{_text(key)} = {_text(value)}" for key, value in stored.items())
    spark.sql(f"CREATE TABLE {_quoted(version)} ({schema.toDDL()}) USING parquet PARTITIONED BY ({partition}) LOCATION {_text(path)} TBLPROPERTIES ({listed})")
    spark.sql(f"MSCK REPAIR TABLE {_quoted(version)}")
    if kept:
        folders = " ".join(f"PARTITION ({partition} = {_text(_NULL if value is None else value)}) LOCATION {_text(folder)}" for value, folder in kept.items())
        spark.sql(f"ALTER TABLE {_quoted(version)} ADD {folders}")
    show_version(spark, name, version, shown or schema.names)
    return version


def show_version(spark: SparkSession, name: str, version: str, columns: list[str] | None = None) -> None:
    """Let a published name show one of its versions, from now on and for all readers; also the way back to an earlier one."""
    chosen = ", ".join(f"`{column}`" for column in columns or spark.table(name).columns)
    spark.sql(f"CREATE OR REPLACE VIEW {_quoted(name)} TBLPROPERTIES ('version' = {_text(version)}) AS SELECT {chosen} FROM {_quoted(version)}")


def earlier_versions(spark: SparkSession, name: str) -> list[str]:
    """Tables of a name's versions before the current one, newest first."""
    found, version = [], current_version(spark, name)
    while version and (version := properties(spark, version).get("previous")):
        found.append(version)
    return found


def read_version(spark: SparkSession, name: str, version: str) -> DataFrame:
    """An earlier version's rows with the published columns."""
    return spark.table(version).select(*spark.table(name).columns)
