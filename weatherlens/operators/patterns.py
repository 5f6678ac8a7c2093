"""Patterns over a city's whole record: its yearly cycle, lasting jumps in temperature, and droughts.

Input are city-days, one row per state, city and date, as `city_days` builds them; a null
state is a value of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherlens.functions import exact_sum, is_number
from weatherlens.operators.kpi import CITY

YEAR_DAYS = 365.25
# Gamma distributions of a larger shape are as good as normal after a cube root.
LARGE_SHAPE = 1e4
CYCLE_MEASURES = ("temperature_2m", "relative_humidity_2m", "precipitation")


def _cycle(measure: str) -> list[Column]:
    """Aggregates from which a wave of one year is fitted to a measure; they combine over any split of the days."""
    y = F.when(is_number(measure), F.col(measure))
    angle = F.when(y.isNotNull(), 2 * math.pi * F.dayofyear("date") / YEAR_DAYS)
    c, s = F.cos(angle), F.sin(angle)
    found = {
        "n_days": F.count(y), "months": F.bit_or(F.when(y.isNotNull(), F.call_function("shiftleft", F.lit(1), F.month("date")))), "even": F.min(y) == F.max(y), "mean": F.avg(y), "mean_c": F.avg(c), "mean_s": F.avg(s),
        "cc": F.var_pop(c), "ss": F.var_pop(s), "yy": F.var_pop(y), "cs": F.covar_pop(c, s), "cy": F.covar_pop(c, y), "sy": F.covar_pop(s, y),
    }
    return [column.alias(f"{name}_{measure}") for name, column in found.items()]


def seasonal_cycle(days: DataFrame) -> DataFrame:
    """For each city and measure, the wave of one year that fits its days best.

    `level` is the wave's mean, `amplitude` its height above that, `peak_day` the day of the year at
    which it is highest, and `explained` the share of the daily variance that it accounts for. They are null
    unless every calendar month has a used day. A measure that never varies has amplitude 0 and no peak.
    """
    sums = days.groupBy(*CITY).agg(*[column for m in CYCLE_MEASURES for column in _cycle(m)])
    names = [column[: -len("_precipitation")] for column in sums.columns if column.endswith("_precipitation")]
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), *[F.col(f"{name}_{m}").alias(name) for name in names]) for m in CYCLE_MEASURES]))
    rows = sums.select(*CITY, each.alias("m")).select(*CITY, "m.*")
    whole_year = F.col("months") == sum(1 << month for month in range(1, 13))
    size = F.col("cc") * F.col("ss") - F.col("cs") * F.col("cs")
    rows = rows.withColumns({
        "b": F.when(F.col("even"), 0.0).otherwise(F.try_divide(F.col("ss") * F.col("cy") - F.col("cs") * F.col("sy"), size)),
        "c": F.when(F.col("even"), 0.0).otherwise(F.try_divide(F.col("cc") * F.col("sy") - F.col("cs") * F.col("cy"), size)),
    })
    peak = F.pmod(F.atan2("c", "b") * (YEAR_DAYS / (2 * math.pi)), F.lit(YEAR_DAYS))
    varies = whole_year & ~F.col("even")
    return rows.select(
        *CITY, "measure", "n_days", F.when(whole_year, F.col("mean") - F.col("b") * F.col("mean_c") - F.col("c") * F.col("mean_s")).alias("level"),
        F.when(whole_year, F.hypot("b", "c")).alias("amplitude"), F.when(varies, F.when(peak < YEAR_DAYS, peak).otherwise(0.0)).alias("peak_day"),
        F.when(varies, (F.col("b") * F.col("cy") + F.col("c") * F.col("sy")) / F.col("yy")).alias("explained"),
    )


def _running(values: Column) -> Column:
    """Sums of the first 0, 1, 2, ... values."""
    return F.aggregate(values, F.array(F.lit(0.0)), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))


def temperature_breaks(days: DataFrame, min_days: int = 360, least_years: int = 2, strictness: float = 3.0) -> DataFrame:
    """Cut each city's complete years into periods of steady temperature; a new period is a lasting jump.

    Of all cuts into periods of at least `least_years`, the one with the least cost counts: squared deviations from
    the periods' means, plus for each period `strictness` * ln(years) * the variance from year to year. The best cuts of the first years
    build on those of fewer years. Ties go to fewer periods, then to the earlier first break.
    """
    yearly = days.groupBy(*CITY, "year").agg(F.count(F.lit(1)).alias("n_days"), F.avg("temperature_2m").alias("mean"))
    complete = yearly.where((F.col("n_days") >= min_days) & is_number("mean"))
    cities = complete.groupBy(*CITY).agg(F.array_sort(F.collect_list(F.struct("year", "mean"))).alias("years"))  # as many entries as years
    n, means = F.size("years"), F.col("years.mean")
    off = F.transform(means, lambda x: x - means[0])  # steady series have exact sums of zero
    steps = F.aggregate(F.sequence(F.lit(1), F.col("n") - 1), F.lit(0.0), lambda total, i: total + F.pow(F.get("off", i) - F.get("off", i - 1), 2))
    cities = cities.withColumns({"n": n, "off": off})
    cities = cities.withColumns({"sums": _running(F.col("off")), "squares": _running(F.transform("off", lambda x: x * x))})
    cities = cities.withColumn("price", F.when(F.col("n") > 1, strictness * F.log(F.col("n").cast("double")) * steps / (2 * (F.col("n") - 1))).otherwise(0.0))

    def cost(start: Column, end: Column) -> Column:
        total = F.get("sums", end) - F.get("sums", start)
        return F.greatest(F.get("squares", end) - F.get("squares", start) - total * total / (end - start), F.lit(0.0))

    def best(cuts: Column, end: Column) -> Column:
        """The cheapest cut of the first `end` years, over all starts of its last period; null if they are too few."""
        starts = F.filter(F.sequence(F.lit(0), F.greatest(end - least_years, F.lit(0))), lambda start: F.get(cuts, start).isNotNull())
        tried = F.transform(starts, lambda start: F.struct(
            F.round(F.get(cuts, start)["cost"] + cost(start, end) + F.col("price"), 9).alias("cost"), (F.get(cuts, start)["periods"] + 1).alias("periods"),
            F.concat(F.get(cuts, start)["starts"], F.array(start)).alias("starts"),
        ))
        return F.when((end >= least_years) | (F.col("n") < least_years), F.array_min(tried))

    nothing = F.struct(F.lit(0.0).alias("cost"), F.lit(0).alias("periods"), F.array().cast("array<int>").alias("starts"))
    cuts = F.aggregate(F.sequence(F.lit(1), F.col("n")), F.array(nothing), lambda cuts, end: F.concat(cuts, F.array(best(cuts, end))))
    cut = cities.withColumn("starts", F.element_at(cuts, -1)["starts"])
    periods = cut.select(*CITY, "years", "n", "starts", F.posexplode("starts").alias("number", "start"))
    own = F.slice("years", F.col("start") + 1, F.coalesce(F.get("starts", F.col("number") + 1), F.col("n")) - F.col("start"))
    found = periods.select(*CITY, own.alias("own")).select(
        *CITY, F.col("own")[0]["year"].alias("start_year"), F.element_at("own", -1)["year"].alias("end_year"), F.size("own").cast("long").alias("n_years"),
        (F.aggregate("own", F.lit(0.0), lambda total, x: total + x["mean"]) / F.size("own")).alias("mean_temp"),
    )
    return found.withColumn("jump", F.col("mean_temp") - F.lag("mean_temp").over(Window.partitionBy(*CITY).orderBy("start_year")))


def gamma_share(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Share of a gamma distribution of scale 1 that lies below x, for x above 0.

    A series serves below the mean and a continued fraction above it. Distributions with a
    very large shape are taken as the cube of a normal one.
    """
    large, given = shape > LARGE_SHAPE, x
    a, x = np.where(large, 1.0, shape), np.where(large, 1.0, x)
    log_gamma = np.array([math.lgamma(value) for value in a])
    below = x < a + 1
    term = total = 1 / a
    for i in range(1, 1000):
        term = term * np.where(below, x, 0) / (a + i)
        total = total + term
        if (term <= 1e-17 * total).all():
            break
    b = np.where(below, a + 2, x) + 1 - a
    c, d = np.full_like(b, 1e300), 1 / b
    fraction = d
    for i in range(1, 1000):
        factor, b = -i * (i - a), b + 2
        d, c = 1 / (factor * d + b), b + factor / c
        fraction = fraction * d * c
        if (np.abs(d * c - 1) < 1e-15).all():
            break
    weight = np.exp(a * np.log(x) - x - log_gamma)
    found = np.where(below, weight * total, 1 - weight * fraction)
    cube = 3 * np.sqrt(shape[large]) * (np.cbrt(given[large] / shape[large]) - 1 + 1 / (9 * shape[large]))
    found[large] = [NormalDist().cdf(value) for value in cube]
    return found


def _index(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Standard normal quantile of q + (1 - q) * (share of the gamma distribution below the total), limited to -3 to 3."""
    normal = NormalDist()
    for batch in batches:
        total, dry_share, shape, scale = (column.to_numpy(zero_copy_only=False).astype(float) for column in batch)
        known, wet = ~np.isnan(shape), (total > 0) & ~np.isnan(shape)
        share = np.zeros(len(total))
        share[wet] = gamma_share(shape[wet], total[wet] / scale[wet])
        chance = dry_share + (1 - dry_share) * share
        low, high = normal.cdf(-3), normal.cdf(3)
        yield pa.array([3.0 if p >= high else -3.0 if p <= low else normal.inv_cdf(p) for p in np.where(known, chance, 0.5)], pa.float64(), mask=~known)


def drought_index(days: DataFrame, min_days: int = 25) -> DataFrame:
    """Standardised precipitation index: how dry (negative) or wet a month was for that city and calendar month.

    Months with under `min_days` measured days are left out. A gamma distribution is fitted to the wet
    totals of a city's calendar month over the years, and the share of dry ones is added below it. The index is null
    where the wet totals don't differ.
    """
    p = F.when(is_number("precipitation"), F.col("precipitation"))
    months = days.groupBy(*CITY, "year", "month").agg(F.count(p).alias("measured"), exact_sum(p).alias("total_precipitation")).where(F.col("measured") >= min_days)
    own = Window.partitionBy(*CITY, "month")  # one row for each year
    wet = F.when(F.col("total_precipitation") > 0, F.col("total_precipitation"))
    spread = F.max(wet).over(own) - F.min(wet).over(own) > 1e-6
    mean, gap = F.avg(wet).over(own), F.log(F.avg(wet).over(own)) - F.avg(F.log(wet)).over(own)
    months = months.withColumns({"n_years": F.count(F.lit(1)).over(own), "n_wet": F.count(wet).over(own), "mean": mean, "gap": F.when(spread, F.greatest(gap, F.lit(1e-12)))})
    shape = (1 + F.sqrt(1 + 4 * F.col("gap") / 3)) / (4 * F.col("gap"))
    index = F.arrow_udf(_index, "double")("total_precipitation", 1 - F.col("n_wet") / F.col("n_years"), shape, F.col("mean") / shape)
    return months.select(*CITY, "year", "month", "total_precipitation", "n_years", index.alias("spi"))
