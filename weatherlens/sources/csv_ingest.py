"""Ingesting raw per-city CSV files into typed readings.

Files differ in column order and may lack columns, so each file is read by
its own header, never by position: the header's names are matched
case-insensitively to the readings schema, and every data line is mapped
through them. Lines with the wrong number of fields are set aside with their
path, line number and reason; headers with missing or unknown names are
reported per file.

All of it is built from Spark's array and string functions over a table of
(file_path, line_number, line). `read_csv_lines` makes that table from files.
Many tasks read one large file, each a block of it; a line's number is its place in
its block plus the lines of all blocks before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherlens.functions import DECIMAL_TEXT
from weatherlens.plans import guarded_broadcast, scratch_path
from weatherlens.schema import MEASURES, READINGS_SCHEMA

# Names a header may carry: the timestamp and the measures.
CSV_COLUMNS = ("date", *MEASURES)
# Outcome of a line that gives a reading.
GOOD = "ok"


def read_csv_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Raw lines of CSV files: (file_path, line_number, line), numbered from 1.

    The text is read once and kept in the shared scratch folder, so that lines are
    counted and numbered over the same blocks.
    """
    text = spark.read.option("lineSep", "\n").text(list(paths))
    block = [F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block")]
    staged = scratch_path(spark, "csv-lines")
    text.select(*block, F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")).write.parquet(staged)
    lines = spark.read.parquet(staged)
    blocks = lines.groupBy("file_path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    shifts = blocks.select("file_path", "block", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(guarded_broadcast(shifts), ["file_path", "block"]).select("file_path", (F.col("place") + F.col("shift")).alias("line_number"), "line")


def _clean(line: Column) -> Column:
    """Line text without a leading byte-order mark and trailing carriage returns."""
    return F.regexp_replace(F.regexp_replace(line, r"^\uFEFF", ""), "\r+$", "")


def _unquote(field: Column) -> Column:
    return F.regexp_replace(field, r'^"(.*)"$', "$1")


def _headers(lines: DataFrame) -> DataFrame:
    head = lines.where(F.col("line_number") == 1).select("file_path", _clean(F.col("line")).alias("header_line"))
    names = F.transform(F.split("header_line", ","), lambda x: F.lower(F.trim(_unquote(x))))
    return head.withColumn("names", names)


def header_report(lines: DataFrame) -> DataFrame:
    """Files whose header lacks a readings column or names an unknown one."""
    return _header_faults(_headers(lines))


def _header_faults(heads: DataFrame) -> DataFrame:
    known = F.array(*[F.lit(c) for c in CSV_COLUMNS])
    missing = F.filter(known, lambda c: ~F.array_contains(F.col("names"), c))
    unknown = F.filter(F.col("names"), lambda c: ~F.array_contains(known, c))
    return heads.select("file_path", missing.alias("missing"), unknown.alias("unknown")).where(
        (F.size("missing") > 0) | (F.size("unknown") > 0)
    )


def _parsed_lines(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """Every data line as a typed reading, with its text and `reason`: 'ok', or why it gives no reading."""
    data = lines.where(F.col("line_number") > 1).withColumn("text", _clean(F.col("line"))).join(heads, "file_path", "left")
    data = data.where((F.col("text") != "") & (F.col("header_line").isNull() | (F.col("text") != F.col("header_line"))))
    data = data.withColumn("fields", F.split("text", ",", -1))
    reason = F.when(F.col("names").isNull(), "no_header").when(F.size("fields") != F.size("names"), "field_count").otherwise(GOOD)

    def field(name: str, kind: str) -> Column:
        place = F.array_position(F.col("names"), name)
        raw = F.when(place > 0, _unquote(F.get(F.col("fields"), (place - 1).cast("int"))))
        return (raw if kind == "string" else F.when(raw.rlike(DECIMAL_TEXT), F.trim(raw).cast("double"))).alias(name)

    typed = [field(f.name, f.dataType.simpleString()) for f in READINGS_SCHEMA.fields if f.name != "file_only"]
    return data.select(F.col("file_path").alias("file_only"), "line_number", *typed, "line", reason.alias("reason"))


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Typed readings from raw lines, one row per well-formed data line."""
    return _parsed_lines(lines, guarded_broadcast(_headers(lines))).where(F.col("reason") == GOOD).drop("line", "reason")


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Data lines that give no row, with path, line number, text and reason."""
    found = _parsed_lines(lines, guarded_broadcast(_headers(lines)))
    return found.where(F.col("reason") != GOOD).select(F.col("file_only").alias("file_path"), "line_number", "line", "reason")


def store_lines(lines: DataFrame, path: str) -> DataFrame:
    """Store what raw CSV lines hold, in one pass over them, and return the readings.

    `<path>/lines` holds all data lines with a folder for each outcome: readings are in
    `reason=ok`, which the daily job can read, and lines that give none keep their text and reason in the
    others. `<path>/headers` lists files with missing or unknown columns.
    """
    heads = guarded_broadcast(_headers(lines))
    _header_faults(heads).write.mode("overwrite").parquet(f"{path}/headers")
    parsed = _parsed_lines(lines, heads)
    parsed.withColumn("line", F.when(F.col("reason") != GOOD, F.col("line"))).write.mode("overwrite").partitionBy("reason").parquet(f"{path}/lines")
    return lines.sparkSession.read.schema(parsed.schema).parquet(f"{path}/lines").where(F.col("reason") == GOOD).drop("line", "reason")


def ingest_city_csv(spark: SparkSession, paths: list[str], path: str) -> DataFrame:
    """Read per-city CSV files by header and store what they hold under `path`, as `store_lines` does."""
    return store_lines(read_csv_lines(spark, *paths), path)


def _measure_sql(name: str) -> str:
    v = f"regexp_replace(fields[coalesce(list_position(names, '{name}'), 0)], '^\"(.*)\"$', '\\1')"
    return (
        f"CASE WHEN coalesce(list_position(names, '{name}'), 0) > 0 AND regexp_full_match({v}, "
        f"'\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)\\s*') THEN CAST(trim({v}) AS DOUBLE) END AS {name}"
    )


# Reference SQL for DuckDB over `csv_lines`: the readings the ingest produces.
INGEST_CITY_CSV_SQL = (
    """WITH l AS (
  SELECT file_path, line_number, line,
    regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r+$', '') AS text FROM csv_lines),
h AS (SELECT file_path, text AS header_line,
        list_transform(string_split(text, ','), lambda x: lower(trim(regexp_replace(x, '^"(.*)"$', '\\1')))) AS names
      FROM l WHERE line_number = 1),
g AS (SELECT l.*, h.names, string_split(l.text, ',') AS fields FROM l JOIN h USING (file_path)
      WHERE l.line_number > 1 AND l.text <> '' AND l.text <> h.header_line
        AND len(string_split(l.text, ',')) = len(h.names))
SELECT file_path AS file_only, line_number,
  CASE WHEN coalesce(list_position(names, 'date'), 0) > 0
    THEN regexp_replace(fields[list_position(names, 'date')], '^"(.*)"$', '\\1') END AS date,
  """
    + ",\n  ".join(_measure_sql(m) for m in MEASURES)
    + "\nFROM g"
)
