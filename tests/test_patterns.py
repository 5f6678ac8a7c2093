"""Yearly cycles, temperature breaks and the drought index against plain numeric versions."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pytest

from weatherlens.operators import patterns

SCHEMA = "state string, city string, date date, year int, month int, temperature_2m double, relative_humidity_2m double, precipitation double"


def _days(spark, cities: dict, start=dt.date(2001, 1, 1)):
    """City-days made up for the test: by city, a list of (temperature, humidity, precipitation)."""
    rows = []
    for city, values in cities.items():
        dates = [start + dt.timedelta(i) for i in range(len(values))]
        rows += [(None if city == "Nowhere" else "S", city, d, d.year, d.month, *v) for d, v in zip(dates, values, strict=True)]
    return spark.createDataFrame(rows, SCHEMA).repartition(6)


def test_cycle_equals_a_plain_fit(spark):
    rng, t = np.random.default_rng(1), np.arange(800)
    wave = 20 + 8 * np.cos(2 * np.pi * (t - 130) / 365.25) + rng.normal(0, 2, 800)
    cities = {"Nowhere": [(float(x), None if i % 3 else 50.0, float("nan") if i % 5 == 0 else float(i % 7)) for i, x in enumerate(wave)], "Short": [(1.0, 2.0, 3.0)] * 300}
    found = {(r["city"], r["measure"]): r for r in patterns.seasonal_cycle(_days(spark, cities)).collect()}
    assert len(found) == 6
    days = [dt.date(2001, 1, 1) + dt.timedelta(i) for i in range(800)]
    for place, measure in ((0, "temperature_2m"), (2, "precipitation")):
        used = [(d.timetuple().tm_yday, v[place]) for d, v in zip(days, cities["Nowhere"], strict=True) if not math.isnan(v[place])]
        angle, y = 2 * np.pi * np.array([d for d, _ in used]) / 365.25, np.array([v for _, v in used])
        design = np.stack([np.ones_like(angle), np.cos(angle), np.sin(angle)], axis=1)
        (m, b, c), *_ = np.linalg.lstsq(design, y, rcond=None)
        r = found["Nowhere", measure]
        explained = 1 - ((y - design @ [m, b, c]) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert (r["n_days"], r["level"], r["amplitude"], r["peak_day"], r["explained"]) == pytest.approx((len(y), m, math.hypot(b, c), math.atan2(c, b) % (2 * math.pi) * 365.25 / 2 / math.pi, explained))
    even = found["Nowhere", "relative_humidity_2m"]
    assert (even["level"], even["amplitude"], even["peak_day"], even["explained"]) == (50.0, 0.0, None, None)
    assert {found["Short", m][name] for m in patterns.CYCLE_MEASURES for name in ("level", "amplitude", "peak_day", "explained")} == {None}


def _plain_breaks(means: list[float]) -> list[int]:
    n = len(means)
    v = sum((a - b) ** 2 for a, b in zip(means, means[1:])) / (2 * (n - 1)) if n > 1 else 0
    options = []
    for k in range(n // 2 + 1):
        for cut in combinations(range(2, n - 1), k):
            edges = [0, *cut, n]
            if all(b - a >= 2 for a, b in zip(edges, edges[1:])) or n == 1:
                sse = sum(((np.array(means[a:b]) - np.mean(means[a:b])) ** 2).sum() for a, b in zip(edges, edges[1:]))
                options.append((round(sse + 3 * math.log(n) * v * (k + 1), 9), k, edges[:-1]))
    return min(options)[2]


def test_breaks_equal_the_best_of_all_cuts(spark):
    rng = np.random.default_rng(2)
    series = {f"R{i}": rng.normal(20, 1, n).round(3).tolist() for i, n in enumerate((1, 2, 3, 4, 5, 9, 11))}
    series |= {"Jump": [20.1, 20.0, 20.2, 20.1, 20.0, 23.1, 23.0, 23.1, 23.2, 23.0, 23.1], "Steady": [18.7] * 9, "Gap": [20.0, 20.1, 20.0, None, 25.0, 25.1, 25.0, 25.1, 25.0, 25.1]}
    rows = [("S", city, dt.date(2001 + y, 1, 1), 2001 + y, 1, value, None, None) for city, values in series.items() for y, value in enumerate(values)]
    found = patterns.temperature_breaks(spark.createDataFrame(rows, SCHEMA), min_days=1).orderBy("city", "start_year").collect()
    for city, values in series.items():
        years = [2001 + y for y, value in enumerate(values) if value is not None]
        means = [value for value in values if value is not None]
        own, starts = [r for r in found if r["city"] == city], _plain_breaks(means)
        ends = [*starts[1:], len(means)]
        assert [(r["start_year"], r["end_year"], r["n_years"]) for r in own] == [(years[a], years[b - 1], b - a) for a, b in zip(starts, ends, strict=True)]
        level = [float(np.mean(means[a:b])) for a, b in zip(starts, ends, strict=True)]
        assert [r["mean_temp"] for r in own] == pytest.approx(level)
        assert own[0]["jump"] is None and [r["jump"] for r in own[1:]] == pytest.approx(np.diff(level).tolist())
    assert [r["start_year"] for r in found if r["city"] == "Jump"] == [2001, 2006] and len([r for r in found if r["city"] == "Steady"]) == 1


def test_gamma_share_equals_a_sum_of_its_density():
    places = (np.arange(400_000) + 0.5) / 400_000
    for shape in (0.3, 1.0, 2.5, 40.0, 900.0, 9_000.0, 11_000.0):
        x = np.array([0.2, 0.99, 1.01, 2.0]) * shape
        if shape < 1:  # over powers of x, the density has no pole
            plain = [np.exp(-((places * end**shape) ** (1 / shape))).mean() * end**shape / math.gamma(shape + 1) for end in x]
        else:
            plain = [np.exp((shape - 1) * np.log(places * end) - places * end - math.lgamma(shape)).mean() * end for end in x]
        assert patterns.gamma_share(np.full(4, shape), x) == pytest.approx(plain, abs=1e-6)


def test_drought_index_orders_months_and_keeps_dry_ones(spark):
    rng = np.random.default_rng(3)
    rain = {"Wet": rng.gamma(0.4, 6, 3650), "Dry": np.where(rng.random(3650) < 0.99, 0, 5.0), "Even": np.full(3650, 1.5)}
    days = _days(spark, {city: [(None, None, float(x).__round__(2)) for x in values] for city, values in rain.items()})
    found = patterns.drought_index(days).toPandas()
    assert len(found) == 3 * 120 - 3 * (found.groupby("city").size().max() < 120)
    assert found[found["city"] == "Even"]["spi"].isna().sum() >= 100  # February varies with leap years
    for _, own in found.dropna().sort_values("total_precipitation").groupby(["city", "month"]):
        assert own["spi"].is_monotonic_increasing and own["spi"].between(-3, 3).all()
        x = own["total_precipitation"].to_numpy()
        wet = x[x > 0]
        a = math.log(wet.mean()) - np.log(wet).mean()
        shape = (1 + math.sqrt(1 + 4 * a / 3)) / (4 * a)
        q = 1 - len(wet) / len(x)
        share = [patterns.gamma_share(np.array([shape]), np.array([v * shape / wet.mean()]))[0] if v > 0 else 0.0 for v in x]
        plain = [max(-3, min(3, NormalDist().inv_cdf(min(max(q + (1 - q) * g, 1e-12), 1 - 1e-12)))) for g in share]
        assert own["spi"].tolist() == pytest.approx(plain, abs=1e-9)
    assert patterns.drought_index(days.limit(0)).count() == 0
