"""Physical plans of the daily job: JVM-only, hash exchanges only, small sides broadcast, pruned scans."""

from __future__ import annotations

from weatherlens import reports
from weatherlens.operators.daily import build_daily, city_days, daily_measures
from weatherlens.operators.reconcile import merged_hourly_readings
from weatherlens.sources import read_city_mapping, read_observations


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_plan(spark, odd_dir):
    daily = build_daily(
        read_observations(spark, f"{odd_dir}/readings.parquet"),
        read_city_mapping(spark, f"{odd_dir}/city_mapping.parquet"),
    )
    plan = _plan(daily)
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "rangepartitioning" not in plan.lower()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line or "ReadSchema" in line]
    assert scans and not any("pressure_msl" in line or "surface_pressure" in line for line in scans)


def test_merging_files_needs_no_sort(spark, odd_dir):
    plan = _plan(merged_hourly_readings(read_observations(spark, f"{odd_dir}/readings.parquet")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def _planned(df) -> str:
    """The plan before it runs."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeats_are_found_by_one_sort(spark, odd_dir):
    plan = _planned(reports.duplicate_readings(spark, odd_dir))
    assert plan.count("Window [") == 1 and plan.index("Aggregate") < plan.index("Window [")  # groups hold repeated texts only


def test_gaps_are_filled_in_one_order(spark, odd_dir):
    assert _planned(reports.gap_fill_hourly_temperature(spark, odd_dir)).count("Sort [") == 1


def test_anomalies_read_the_readings_once(spark, odd_dir):
    assert not [f for f in reports.sensor_anomaly_model(spark, odd_dir).inputFiles() if "readings.parquet" in f]


def test_readings_of_several_files_are_shuffled_once_and_before_they_are_summed(spark, odd_dir):
    daily = daily_measures(read_observations(spark, f"{odd_dir}/readings.parquet"))
    exchanges = [line for line in _planned(daily).splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2  # readings of several files, and the sums of single ones
    assert [("REPARTITION_BY_COL" in line) for line in exchanges].count(True) == 1


def test_reconciliation_shuffles_readings_once(spark, odd_dir):
    assert _planned(reports.city_day_reconciliation(spark, odd_dir)).count("Exchange hashpartitioning(city") == 1


def test_source_agreement_shuffles_readings_once(spark, odd_dir):
    assert _planned(reports.source_agreement(spark, odd_dir)).count("REPARTITION_BY_COL") == 1
