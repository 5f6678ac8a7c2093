"""The validation job writes clean and quarantined readings that together are exactly the input."""

from __future__ import annotations

from pyspark.sql import functions as F

from weatherlens.operators.quality import quarantined_readings, split_readings, store_repairs, validate_readings
from weatherlens.schema import READINGS_SCHEMA
from weatherlens.sources import read_observations


def test_split_readings_partitions_the_input(spark, odd_dir, workdir):
    readings = read_observations(spark, f"{odd_dir}/readings.parquet")
    counts = {r["reason"]: r["n_rows"] for r in split_readings(readings, workdir).collect()}
    assert sum(counts.values()) == readings.count()
    assert counts.get("ok", 0) > 0 and "bad_date" in counts and "null_path" in counts
    clean, bad = read_observations(spark, f"{workdir}/reason=ok"), quarantined_readings(spark, workdir)
    assert bad.count() == validate_readings(readings).count()
    rebuilt = clean.unionByName(bad.drop("reason"))
    assert rebuilt.exceptAll(readings).count() == 0 and readings.exceptAll(rebuilt).count() == 0
    assert bad.where(F.col("reason") == "temperature_range").where(F.col("temperature_2m") == -999.0).count() > 0


def test_repairs_are_certain_and_lose_no_row(spark, workdir):
    # Made-up faulty readings for the test: (date, path, temperature, rain) and what they become.
    good, path, nan = "2020-02-29 05:00:00", "/a/Aro.csv", float("nan")
    cases = [
        (("29/02/2020 05:00", path, 1.0, 0.0), ((good, path, 1.0, 0.0), ["date"])),
        (("2020-02-28 24:00:00", "/a/Aro.CSV", -999.0, nan), (("2020-02-29 00:00:00", path, None, None), ["date", "file_only", "rain", "temperature_2m"])),
        ((good, path, 61.0, None), ((good, path, None, None), ["temperature_2m"])), ((good, path, 61.0, None), ((good, path, None, None), ["temperature_2m"])),
        (("30/02/2020 05:00", path, 1.0, 0.0), None), (("2021-02-29 24:00:00", path, 1.0, 0.0), None), (("NaT", path, nan, 0.0), None), ((good, None, 1.0, 0.0), None), ((good, "/a/Aro.txt", 1.0, 0.0), None),
    ]
    names = ("date", "file_only", "temperature_2m", "rain")
    rows = spark.createDataFrame([tuple(dict(zip(names, row, strict=True)).get(f.name) for f in READINGS_SCHEMA.fields) for row, _ in cases], READINGS_SCHEMA)
    bad = validate_readings(rows)
    for _ in range(2):  # a second run replaces the first
        found = store_repairs(bad, workdir)
        assert sorted(map(repr, ((tuple(r[n] for n in names), r["repaired"]) for r in found.collect()))) == sorted(repr(new) for _, new in cases if new)
    left = spark.read.parquet(f"{workdir}/quarantine")
    assert left.count() == 5 and left.exceptAll(bad).count() == 0
