"""Rain events and name suggestions on small made-up tables."""

from __future__ import annotations

import datetime as dt
from weatherlens.operators.quality import suggest_city_matches
from weatherlens.schema import MAPPING_SCHEMA, READINGS_SCHEMA


def test_suggestions_are_the_nearest_listed_names(spark):
    blank = (None,) * (len(READINGS_SCHEMA) - 2)
    readings = spark.createDataFrame([("2020-01-01 00:00:00", *blank, f"/a/{name}.csv") for name in ("rampur", "sitapor", "zzz")], READINGS_SCHEMA)
    listed = [(name, "S", *(None,) * (len(MAPPING_SCHEMA) - 2)) for name in ("ranpur", "rampura", "rapu", "sitapurr", "elsewhere", None)]
    found = suggest_city_matches(readings, spark.createDataFrame(listed, MAPPING_SCHEMA)).collect()
    assert {tuple(row) for row in found} == {("Rampur", "Ranpur", 1, 1), ("Rampur", "Rampura", 1, 1), ("Sitapor", "Sitapurr", 2, 1), ("Zzz", None, None, 1)}
