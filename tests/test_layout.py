"""The reorganised daily table holds the same rows, and filters on city or date skip most of its files."""

from __future__ import annotations

import datetime as dt
import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from weatherlens.layout import interleaved, optimize_daily_table
from weatherlens.publish import run_daily_job
from weatherlens.schema import READINGS_SCHEMA


def test_bits_take_turns(spark):
    pairs = [(0, 0), (1, 0), (0, 1), (5, 3), (1023, 1023)]
    found = spark.createDataFrame(pairs, "a int, b int").select(interleaved(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in found] == [sum((a >> i & 1) << 2 * i + 1 | (b >> i & 1) << 2 * i for i in range(10)) for a, b in pairs]


def _share_read(files: list[str], column: str, value) -> float:
    """Share of the files whose statistics allow for a value."""
    fits = 0
    for file in files:
        group = pq.ParquetFile(file.removeprefix("file:")).metadata.row_group(0)
        stats = next(group.column(i).statistics for i in range(group.num_columns) if group.column(i).path_in_schema == column)
        fits += stats.min <= value <= stats.max
    return fits / len(files)


def test_either_filter_skips_most_files(spark, workdir):
    cities, days = 40, 64
    row = [F.date_add(F.lit(dt.date(2020, 1, 1)), (F.col("id") % days).cast("int")).cast("string").alias("date"), F.format_string("/a/C%02d.csv", F.floor(F.col("id") / days)).alias("file_only")]
    filled = [F.lit(1.0).alias(f.name) for f in READINGS_SCHEMA.fields if f.name not in ("date", "file_only")]
    spark.range(cities * days).select(*row, *filled).write.parquet(f"{workdir}/readings")
    spark.createDataFrame([(f"C{i:02d}", "S") for i in range(cities)], "city string, state string").write.parquet(f"{workdir}/cities")
    name = f"weather.l_{uuid.uuid4().hex[:8]}"
    before = run_daily_job(spark, [f"{workdir}/readings"], f"{workdir}/cities", f"{workdir}/daily", name)
    for _ in range(2):  # a second run changes nothing
        report = optimize_daily_table(spark, name, file_rows=cities * days // 64).collect()
        assert [tuple(r) for r in report] == [("S", cities * days, cities, 0, dt.date(2020, 1, 1), dt.date(2020, 3, 4))]
        after = spark.table(name)
        assert after.exceptAll(before).isEmpty() and before.exceptAll(after).isEmpty()
        files = after.inputFiles()
        assert len(files) > 30
        assert _share_read(files, "city", "C17") < 0.35 and _share_read(files, "date", dt.date(2020, 2, 2)) < 0.35
