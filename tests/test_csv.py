"""Ingesting per-city CSV files by header, from real files with awkward content."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from weatherlens.schema import MEASURES
from weatherlens.sources import read_observations
from weatherlens.sources.csv_ingest import header_report, ingest_city_csv, quarantined_lines, read_csv_lines


def _write(path, text: str) -> None:
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_ingest_by_header(spark, workdir):
    # Made-up file contents for the test: a byte-order mark, CRLF endings, another column order,
    # quoted and missing values, a repeated header, a blank line and a truncated line.
    header = "date," + ",".join(MEASURES)
    row = "2020-01-01 00:00:00," + ",".join(["1.5"] * len(MEASURES))
    _write(
        f"{workdir}/Old Town.csv",
        "﻿" + header + "\r\n" + row + "\r\n" + header + "\r\n\r\n" + '"2020-01-01 01:00:00",NA,' + ",".join(["2"] * (len(MEASURES) - 1)) + "\r\n" + "2020-01-01 02:00:00,3\r\n",
    )
    reordered = ["wind_gusts_10m", "date", "temperature_2m", "Rain", "mystery"]
    _write(f"{workdir}/pune_1.csv", ",".join(reordered) + "\n" + "9.5,2021-05-05 05:00:00, 31.25 ,0.4,x\n")
    paths = [f"{workdir}/Old Town.csv", f"{workdir}/pune_1.csv"]
    out = ingest_city_csv(spark, paths, f"{workdir}/stored")
    rows = {(r["line_number"], os.path.basename(r["file_only"])): r for r in out.collect()}
    assert set(rows) == {(2, "Old%20Town.csv"), (5, "Old%20Town.csv"), (2, "pune_1.csv")}
    first = rows[(2, "Old%20Town.csv")]
    assert first["date"] == "2020-01-01 00:00:00" and first["temperature_2m"] == 1.5 and first["wind_gusts_10m"] == 1.5
    quoted = rows[(5, "Old%20Town.csv")]
    assert quoted["date"] == "2020-01-01 01:00:00" and quoted["temperature_2m"] is None and quoted["rain"] == 2.0
    pune = rows[(2, "pune_1.csv")]
    assert (pune["temperature_2m"], pune["rain"], pune["wind_gusts_10m"], pune["snowfall"]) == (31.25, 0.4, 9.5, None)
    lines = read_csv_lines(spark, *paths)
    bad = quarantined_lines(lines).collect()
    assert [(os.path.basename(r["file_path"]), r["line_number"], r["reason"]) for r in bad] == [("Old%20Town.csv", 6, "field_count")]
    report = {os.path.basename(r["file_path"]): r for r in header_report(lines).collect()}
    assert set(report) == {"pune_1.csv"}
    assert report["pune_1.csv"]["unknown"] == ["mystery"]
    assert "snowfall" in report["pune_1.csv"]["missing"]
    stored = spark.read.parquet(f"{workdir}/stored/lines")
    assert [tuple(r) for r in stored.where("reason <> 'ok'").select("line_number", "line").collect()] == [(6, "2020-01-01 02:00:00,3\r")]
    assert read_observations(spark, f"{workdir}/stored/lines/reason=ok").count() == 3


def test_many_tasks_number_the_lines_of_one_file(spark, workdir):
    sizes = {"a.csv": 20_000, "b.csv": 1, "c.csv": 7000}
    for name, n in sizes.items():
        _write(f"{workdir}/{name}", "\n".join(f"{name} {i}" + "é" * (i % 7) for i in range(1, n + 1)) + "\n" * (name != "b.csv"))
    _write(f"{workdir}/empty.csv", "")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        text = spark.read.text(f"{workdir}/a.csv")
        assert text.rdd.getNumPartitions() > 10
        lines = read_csv_lines(spark, *[f"{workdir}/{name}" for name in [*sizes, "empty.csv"]])
        assert lines.count() == sum(sizes.values())
        assert lines.where(F.regexp_extract("line", r"\.csv (\d+)", 1).cast("long") != F.col("line_number")).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
