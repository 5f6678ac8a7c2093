"""Hand-worked cases of the column rules: city keys, timestamps, seasons, fixed point."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from weatherlens.functions import city_from_path, city_key, day_of, decimal_number, fixed_point, hour_of, parse_instant, season_of


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_city_from_path(spark):
    cases = {
        "/x/new%20delhi_2.csv": "NewDelhi",
        "/x/sector_1_2.csv": "Sector_1",
        "pune.csv": "",
        "/x/pune.CSV": "",
        "/archive/set2/Port%20Nandkahalli.csv": "PortNandkahalli",
        "/a/b/MUMBAI.csv": "Mumbai",
    }
    for path, want in cases.items():
        assert _one(spark, city_from_path(F.col("v")), path) == want, path
    assert _one(spark, city_from_path(F.col("v")), None) is None


def test_city_key_is_applied_once(spark):
    assert _one(spark, city_key(F.col("v")), "NEW DELHI") == "NewDelhi"
    assert _one(spark, city_key(F.col("v")), "NewDelhi") == "Newdelhi"
    assert _one(spark, city_key(F.col("v")), "hubli-dharwad") == "Hubli-dharwad"
    assert _one(spark, city_key(F.col("v")), "Taragarh ") == "Taragarh"


def test_parse_instant_spellings_and_junk(spark):
    utc = dt.timezone.utc
    same = dt.datetime(2020, 5, 31, 19, 0, tzinfo=utc)
    rows = spark.createDataFrame(
        [(s,) for s in ["2020-05-31 19:00:00", "2020-05-31T19:00:00Z", "2020-06-01T00:30:00+05:30"]], "v string"
    )
    got = rows.select(F.unix_seconds(parse_instant("v")).alias("u")).collect()
    assert {r["u"] for r in got} == {int(same.timestamp())}
    for junk in ["NaT", "", "n/a", "14/03/2017 06:00", "2016-02-30 10:00:00", "2019-07-01 24:00:00", None]:
        assert _one(spark, parse_instant(F.col("v")), junk) is None, junk


def test_day_boundary_utc_and_local(spark):
    df = spark.createDataFrame([("2020-05-31 19:00:00+00:00".replace("+00:00", ""),)], "v string")
    inst = parse_instant("v")
    row = df.select(day_of(inst).alias("utc"), day_of(inst, 19800).alias("ist"), hour_of(inst).alias("h")).first()
    assert row["utc"] == dt.date(2020, 5, 31)
    assert row["ist"] == dt.date(2020, 6, 1)
    assert row["h"] == 19


def test_season_edges(spark):
    months = [2, 3, 5, 6, 9, 10, 11, 12, None]
    want = ["Winter", "Summer", "Summer", "Monsoon", "Monsoon", "Post-Monsoon", "Post-Monsoon", "Winter", "Post-Monsoon"]
    df = spark.createDataFrame([(m,) for m in months], "m int")
    assert [r[0] for r in df.select(season_of("m")).collect()] == want


def test_fixed_point_only_for_short_decimals(spark):
    df = spark.createDataFrame([(20.2,), (0.1234567,), (float("nan"),), (None,), (-999.0,), (1e12,)], "v double")
    got = [r[0] for r in df.select(fixed_point("v")).collect()]
    assert got == [20200000, None, None, None, -999000000, None]


def test_parse_instant_other_readable_spellings(spark):
    midnight = [
        "2010-01-01 00:00:00+00:00", "2010-01-01 00:00:00Z", "2010-01-01 00:00", "2010-01-01", "2010-01-01T05:30:00+0530",
        "2010-01-01T05:30+05:30", "2010-01-01 00:00:00.000",
    ]
    for text in midnight:
        assert _one(spark, F.unix_seconds(parse_instant(F.col("v"))), text) == 1262304000, text
    for text in ("2010-01", "2010-1-1", "2010-01-01 25:00", "2010-02-30", "12:00", "2010-01-01 00:00:00 x"):
        assert _one(spark, parse_instant(F.col("v")), text) is None, text


def test_decimal_number(spark):
    for text, value in ((" 1e-05 ", 1e-5), ("-3.5", -3.5), (".5", 0.5), ("NaN", None), ("inf", None), ("1.5f", None), ("2d", None), ("1,5", None), ("", None)):
        assert _one(spark, decimal_number(F.col("v")), text) == value, text
