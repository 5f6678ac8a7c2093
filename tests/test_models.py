"""Learned models checked on held-out days or by brute force; approximate reports checked against exact counts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from weatherlens import reports
from weatherlens.operators import kpi


@pytest.fixture(scope="module")
def days(spark, data_dir):
    return reports._days(spark, f"{data_dir}/sf0.1").cache()


def test_approximate_reports_within_their_bounds(spark, days, data_dir):
    exact = {r[0]: r[1] for r in days.groupBy("state").agg(F.count_distinct("city")).collect()}
    assert {r[0]: r[1] for r in reports.approx_cities_per_state(spark, f"{data_dir}/sf0.1").collect()} == exact
    values = {}
    for r in days.where(F.col("temperature_2m").isNotNull() & ~F.isnan("temperature_2m")).select("state", "temperature_2m").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in kpi.approx_temperature_quantiles(days).collect():
        vals = sorted(values[r["state"]])
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
    readings = reports.readings_of(spark, f"{data_dir}/sf0.1")
    from weatherlens.operators.quality import approx_top_cities_by_readings

    top = {r["city"]: r for r in approx_top_cities_by_readings(readings).collect()}
    counts = {r[0]: r[1] for r in readings.where(F.col("file_only").isNotNull()).groupBy(
        __import__("weatherlens.functions", fromlist=["x"]).city_from_path("file_only")).count().collect()}
    total = sum(counts.values())
    assert {c for c, n in counts.items() if n >= 0.01 * total} <= set(top)
    assert all(counts[c] >= 0.005 * total and abs(r["approx_rows"] - counts[c]) <= 0.001 * total for c, r in top.items())
