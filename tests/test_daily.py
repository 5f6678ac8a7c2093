"""The daily job on hand-worked inputs and against its reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_matches, duck, same_rows
from pyspark.sql import functions as F

from weatherlens.operators import daily_sql
from weatherlens.operators.daily import build_daily, city_days
from weatherlens.schema import DAILY_COLUMNS, MAPPING_SCHEMA, READINGS_SCHEMA
from weatherlens.sources import read_city_mapping, read_observations

FIELDS = [f.name for f in READINGS_SCHEMA.fields]


def readings(spark, rows):
    """Readings from dicts; unnamed measures are null."""
    data = [tuple(r.get(c) for c in FIELDS) for r in rows]
    return spark.createDataFrame(data, READINGS_SCHEMA)


def mapping(spark, rows):
    return spark.createDataFrame([tuple(r) + (None,) * (7 - len(r)) for r in rows], MAPPING_SCHEMA)


def one_day(df, city):
    rows = df.where(F.col("city") == city).collect()
    assert len(rows) == 1
    return rows[0]


def test_merge_then_roll_up(spark):
    obs = readings(
        spark,
        [
            {"date": "2020-01-01 00:00:00", "file_only": "/a/Pune.csv", "temperature_2m": 10.0, "rain": 1.0, "wind_gusts_10m": 10.0},
            {"date": "2020-01-01 01:00:00", "file_only": "/a/Pune.csv", "temperature_2m": 30.0, "rain": 2.0, "wind_gusts_10m": 12.0},
            {"date": "2020-01-01 00:00:00", "file_only": "/a/pune_1.csv", "temperature_2m": 20.0, "rain": 3.0, "wind_gusts_10m": 20.0},
        ],
    )
    row = one_day(build_daily(obs, mapping(spark, [])), "Pune")
    assert (row["temperature_2m"], row["rain"], row["wind_gusts_10m"]) == (22.5, 4.0, 15.0)


def test_single_file_repeats_count_twice(spark):
    obs = readings(
        spark,
        [
            {"date": "2020-01-01 00:00:00", "file_only": "/a/Pune.csv", "rain": 1.0},
            {"date": "2020-01-01 00:00:00", "file_only": "/a/Pune.csv", "rain": 3.0},
        ],
    )
    assert one_day(build_daily(obs, mapping(spark, [])), "Pune")["rain"] == 4.0


def test_snow_depth_filled_before_merge_and_summed(spark):
    obs = readings(
        spark,
        [
            {"date": "2020-01-01 00:00:00", "file_only": "/a/Leh.csv", "snow_depth": None},
            {"date": "2020-01-01 00:00:00", "file_only": "/a/Leh_1.csv", "snow_depth": 4.0},
        ]
        + [{"date": f"2020-01-02 {h:02d}:00:00", "file_only": "/a/Kargil.csv", "snow_depth": 5.0} for h in range(24)],
    )
    daily = build_daily(obs, mapping(spark, []))
    assert one_day(daily.where(F.col("date") == dt.date(2020, 1, 1)), "Leh")["snow_depth"] == 2.0
    assert one_day(daily, "Kargil")["snow_depth"] == 120.0
    level = build_daily(obs, mapping(spark, []), depth_as_level=True)
    assert one_day(level, "Kargil")["snow_depth"] == 5.0


def test_wind_direction_arithmetic_and_circular(spark):
    obs = readings(
        spark,
        [
            {"date": "2020-01-01 00:00:00", "file_only": "/a/Goa.csv", "wind_direction_10m": 350.0},
            {"date": "2020-01-01 01:00:00", "file_only": "/a/Goa.csv", "wind_direction_10m": 10.0},
        ],
    )
    assert one_day(build_daily(obs, mapping(spark, [])), "Goa")["wind_direction_10m"] == 180.0
    circ = one_day(build_daily(obs, mapping(spark, []), circular_wind=True), "Goa")["wind_direction_10m"]
    assert min(circ, 360 - circ) < 1e-9


def test_all_null_day_and_null_date(spark):
    obs = readings(
        spark,
        [
            {"date": "2020-01-01 00:00:00", "file_only": "/a/Agra.csv"},
            {"date": None, "file_only": "/a/Agra.csv", "temperature_2m": 20.0},
            {"date": "2020-01-01 00:00:00", "file_only": None, "temperature_2m": 99.0},
        ],
    )
    daily = build_daily(obs, mapping(spark, []))
    assert daily.count() == 2
    day = one_day(daily.where(F.col("date").isNotNull()), "Agra")
    assert day["rain"] is None and day["snow_depth"] == 0.0
    nodate = one_day(daily.where(F.col("date").isNull()), "Agra")
    assert nodate["season"] == "Post-Monsoon" and nodate["temperature_2m"] == 20.0


def test_mapping_repeats_unmapped_and_unique(spark):
    obs = readings(
        spark,
        [
            {"date": "2020-06-01 00:00:00", "file_only": "/a/aurangabad.csv", "temperature_2m": 30.0},
            {"date": "2020-06-01 00:00:00", "file_only": "/a/nowhere.csv", "temperature_2m": 31.0},
        ],
    )
    cities = mapping(
        spark,
        [
            ("Aurangabad", "maharashtra", None, "20.0", "75.25", "west"),
            ("aurangabad", "bihar", None, "24,75", " 84.25", "EAST"),
        ],
    )
    daily = build_daily(obs, cities)
    assert daily.columns == list(DAILY_COLUMNS)
    aur = daily.where(F.col("city") == "Aurangabad").orderBy("state").collect()
    assert [(r["state"], r["latitude"], r["longitude"], r["region"]) for r in aur] == [
        ("Bihar", None, 84.25, "East"),
        ("Maharashtra", 20.0, 75.25, "West"),
    ]
    assert all(r["season"] == "Monsoon" for r in aur)
    lone = one_day(daily, "Nowhere")
    assert (lone["state"], lone["latitude"], lone["region"]) == (None, None, None)
    first = build_daily(obs, cities, on_ambiguous="first").where(F.col("city") == "Aurangabad").collect()
    assert [r["state"] for r in first] == ["Bihar"]
    with pytest.raises(ValueError):
        build_daily(obs, cities, on_ambiguous="error")


def test_local_days(spark):
    obs = readings(spark, [{"date": "2020-05-31 19:00:00", "file_only": "/a/Pune.csv", "temperature_2m": 1.0}])
    utc = one_day(build_daily(obs, mapping(spark, [])), "Pune")
    ist = one_day(build_daily(obs, mapping(spark, []), offset_seconds=19800), "Pune")
    assert (utc["date"], utc["season"]) == (dt.date(2020, 5, 31), "Summer")
    assert (ist["date"], ist["season"]) == (dt.date(2020, 6, 1), "Monsoon")


def test_exact_sums_at_thresholds(spark):
    # Ten readings of 0.1 mm make exactly 1 mm, not 0.9999999999999999.
    obs = readings(spark, [{"date": f"2020-01-01 {h:02d}:00:00", "file_only": "/a/Pune.csv", "precipitation": 0.1} for h in range(10)])
    assert one_day(build_daily(obs, mapping(spark, [])), "Pune")["precipitation"] == 1.0


def test_row_order_does_not_matter(spark, odd_dir):
    obs = read_observations(spark, f"{odd_dir}/readings.parquet")
    geo = read_city_mapping(spark, f"{odd_dir}/city_mapping.parquet")
    a = build_daily(obs, geo)
    b = build_daily(obs.repartition(7).orderBy(F.rand(3)), geo.orderBy(F.rand(5)))
    # Exact wherever readings are short decimals; means of disagreeing files may differ in the last bit.
    ok, extra, missing = same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()], rel=1e-13)
    assert ok, (extra, missing)


def test_city_days_once_per_state_city_date(spark, odd_dir):
    obs = read_observations(spark, f"{odd_dir}/readings.parquet")
    geo = read_city_mapping(spark, f"{odd_dir}/city_mapping.parquet")
    days = city_days(obs, geo)
    assert days.groupBy("state", "city", "date").count().where("count > 1").count() == 0
    assert days.where(F.col("date").isNull()).count() == 0


@pytest.mark.parametrize(
    "options,sql",
    [
        ({}, daily_sql.BUILD_DAILY_WEATHER_SQL),
        ({"offset_seconds": 19800}, daily_sql.LOCAL_DAYS_DAILY_WEATHER_SQL),
        ({"depth_as_level": True}, daily_sql.DEPTH_AS_LEVEL_DAILY_WEATHER_SQL),
        ({"circular_wind": True}, daily_sql.CIRCULAR_WIND_DAILY_WEATHER_SQL),
        ({"on_ambiguous": "first"}, daily_sql.UNIQUE_MAPPING_DAILY_WEATHER_SQL),
    ],
)
def test_daily_matches_reference_sql(spark, sf001, options, sql):
    obs = read_observations(spark, f"{sf001}/readings.parquet")
    geo = read_city_mapping(spark, f"{sf001}/city_mapping.parquet")
    assert_matches(build_daily(obs, geo, **options), duck(sf001), sql)
