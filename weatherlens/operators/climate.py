"""Spells, rolling windows, extremes and rankings over city-days.

Runs of consecutive days are found with the gaps-and-islands rule: among the
qualifying days of one city, the day number minus the row number is constant
exactly along a run of consecutive calendar days. Every window here is
partitioned by city (at most one row per calendar day) or by something
smaller, so no task holds more than one city's days whatever the data size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherlens.functions import SCALE, exact_sum, fixed_point, is_finite
from weatherlens.operators.clean import with_calendar, with_city
from weatherlens.operators.daily_sql import CITY_DAYS_SQL, CITY_FROM_PATH_SQL, DAILY_WEATHER_SQL, INSTANT_SQL, exact_sum_sql, fixed_point_sql

CITY = ("state", "city")


def _day_number(c: str = "date") -> Column:
    return F.unix_date(F.col(c))


def runs(days: DataFrame, qualifies: Column, aggs: list[Column], min_days: int) -> DataFrame:
    """Maximal runs of qualifying days on consecutive calendar days per city, of at least `min_days`."""
    hits = days.where(qualifies)
    order = Window.partitionBy(*CITY).orderBy("date")
    island = _day_number() - F.row_number().over(order)
    grouped = hits.withColumn("island", island).groupBy(*CITY, "island").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        *aggs,
    )
    return grouped.where(F.col("n_days") >= min_days).drop("island")


def dry_spells(days: DataFrame, dry_mm: float = 1.0, min_days: int = 7) -> DataFrame:
    """Runs of at least `min_days` days with measured precipitation under `dry_mm`."""
    p = F.col("precipitation")
    return runs(days, p.isNotNull() & (p < dry_mm), [exact_sum(p).alias("total_precipitation")], min_days)


def _spell_sql(cond: str, extra: str, min_days: int) -> str:
    return DAILY_WEATHER_SQL + CITY_DAYS_SQL + f""",
h AS (SELECT *, date_diff('day', DATE '1970-01-01', date) - row_number() OVER (PARTITION BY state, city ORDER BY date) AS isl
      FROM city_days WHERE {cond})
SELECT state, city, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS n_days{extra}
FROM h GROUP BY state, city, isl HAVING count(*) >= {min_days}"""


DRY_SPELLS_SQL = _spell_sql("precipitation < 1", f", {exact_sum_sql('precipitation')} AS total_precipitation", 7)


def wet_spells(days: DataFrame, wet_mm: float = 2.5, min_days: int = 3) -> DataFrame:
    """Runs of at least `min_days` days with precipitation of `wet_mm` or more."""
    p = F.col("precipitation")
    aggs = [exact_sum(p).alias("total_precipitation"), F.max(p).alias("peak_precipitation")]
    return runs(days, p.isNotNull() & (p >= wet_mm), aggs, min_days)


WET_SPELLS_SQL = _spell_sql(
    "precipitation >= 2.5",
    f", {exact_sum_sql('precipitation')} AS total_precipitation, max(precipitation) AS peak_precipitation",
    3,
)


def extreme_days(days: DataFrame, measure: str = "temperature_2m", q: float | None = None, tail: str = "high") -> DataFrame:
    """Days whose value lies strictly beyond the city's own quantile of finite daily values.

    The quantile interpolates linearly between order statistics. It is a
    window aggregate over one city's days, so no join is needed.
    """
    if tail not in ("high", "low"):
        raise ValueError("tail must be 'high' or 'low'")
    q = (0.95 if tail == "high" else 0.05) if q is None else q
    v = F.col(measure)
    finite = days.where(is_finite(v)).select(*CITY, "date", v.alias("value"))
    threshold = F.percentile("value", F.lit(q)).over(Window.partitionBy(*CITY))
    out = finite.withColumn("threshold", threshold)
    beyond = F.col("value") > F.col("threshold") if tail == "high" else F.col("value") < F.col("threshold")
    return out.where(beyond)


EXTREME_DAYS_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + """,
f AS (SELECT state, city, date, temperature_2m AS value FROM city_days
      WHERE temperature_2m IS NOT NULL AND isfinite(temperature_2m)),
t AS (SELECT *, quantile_cont(value, 0.95) OVER (PARTITION BY state, city) AS threshold FROM f)
SELECT * FROM t WHERE value > threshold"""


def extreme_spells(days: DataFrame, min_days: int = 3, **extreme_options) -> DataFrame:
    """Runs of consecutive extreme days per city with their peak and the city's threshold."""
    ext = extreme_days(days, **extreme_options)
    aggs = [F.max("value").alias("peak"), F.first("threshold").alias("threshold")]
    return runs(ext, F.lit(True), aggs, min_days)


EXTREME_SPELLS_SQL = EXTREME_DAYS_SQL.replace(
    "SELECT * FROM t WHERE value > threshold",
    """, e AS (SELECT *, date_diff('day', DATE '1970-01-01', date) - row_number() OVER (PARTITION BY state, city ORDER BY date) AS isl
      FROM t WHERE value > threshold)
SELECT state, city, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS n_days,
  max(value) AS peak, min(threshold) AS threshold
FROM e GROUP BY state, city, isl HAVING count(*) >= 3""",
)


def monsoon_onset(days: DataFrame, onset_mm: float = 20.0, first_month: int = 6, last_month: int = 9) -> DataFrame:
    """First day from June to September starting three consecutive days with at least `onset_mm` in total."""
    p = F.col("precipitation")
    w = Window.partitionBy(*CITY).orderBy("date")
    d1, d2 = F.lead("date", 1).over(w), F.lead("date", 2).over(w)
    p1, p2 = F.lead("precipitation", 1).over(w), F.lead("precipitation", 2).over(w)
    q, q1, q2 = fixed_point(p), F.lead(fixed_point(p), 1).over(w), F.lead(fixed_point(p), 2).over(w)
    exact = q.isNotNull() & q1.isNotNull() & q2.isNotNull()
    enough = F.when(exact, q + q1 + q2 >= round(onset_mm * SCALE)).otherwise(p + p1 + p2 >= onset_mm)
    starts = (
        (d1 == F.date_add("date", 1)) & (d2 == F.date_add("date", 2))
        & p.isNotNull() & p1.isNotNull() & p2.isNotNull() & enough
    )
    season = F.col("month").between(first_month, last_month)
    flagged = days.withColumn("starts", starts).where(season)
    return flagged.groupBy(*CITY, "year").agg(F.min(F.when(F.col("starts"), F.col("date"))).alias("onset_date"))


MONSOON_ONSET_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + f""",
q AS (SELECT *, {fixed_point_sql("precipitation")} AS pq FROM city_days),
l AS (SELECT *, lead(date, 1) OVER w AS d1, lead(date, 2) OVER w AS d2,
        lead(pq, 1) OVER w AS q1, lead(pq, 2) OVER w AS q2
      FROM q WINDOW w AS (PARTITION BY state, city ORDER BY date))
SELECT state, city, year, min(CASE WHEN d1 = date + 1 AND d2 = date + 2 AND pq IS NOT NULL
    AND q1 IS NOT NULL AND q2 IS NOT NULL AND pq + q1 + q2 >= 20000000 THEN date END) AS onset_date
FROM l WHERE month BETWEEN 6 AND 9 GROUP BY state, city, year"""


def _trailing(days_back: int) -> Window:
    return Window.partitionBy(*CITY).orderBy(_day_number()).rangeBetween(-days_back, 0)


def rolling_7day_precipitation(days: DataFrame) -> DataFrame:
    """Precipitation over the trailing seven calendar days (the day and six before) per city."""
    w = _trailing(6)
    p = F.col("precipitation")
    q = fixed_point(p)
    exact = F.count(p).over(w) == F.count(q).over(w)
    total = F.when(exact, F.sum(q).over(w) / F.lit(float(SCALE))).otherwise(F.sum(p).over(w))
    return days.select(
        *CITY, "date",
        total.alias("precip_7d"),
        F.count(F.lit(1)).over(w).alias("days_present"),
    )


ROLLING_7DAY_PRECIPITATION_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + f"""
SELECT state, city, date, CASE WHEN count(precipitation) OVER w = count(pq) OVER w THEN sum(pq) OVER w / 1e6
    ELSE sum(precipitation) OVER w END AS precip_7d, count(*) OVER w AS days_present
FROM (SELECT *, {fixed_point_sql("precipitation")} AS pq FROM city_days) WINDOW w AS (PARTITION BY state, city ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""


def rolling_30day_temperature(days: DataFrame) -> DataFrame:
    """Mean temperature over the trailing thirty calendar days per city."""
    w = _trailing(29)
    return days.select(
        *CITY, "date",
        F.avg("temperature_2m").over(w).alias("temp_30d"),
        F.count(F.lit(1)).over(w).alias("days_present"),
    )


ROLLING_30DAY_TEMPERATURE_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + """
SELECT state, city, date, avg(temperature_2m) OVER w AS temp_30d, count(*) OVER w AS days_present
FROM city_days WINDOW w AS (PARTITION BY state, city ORDER BY date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)"""


def hottest_days_by_state(days: DataFrame, k: int = 10) -> DataFrame:
    """The `k` hottest city-days of each state, ranked by temperature, then city, then date.

    Ranking runs in two steps so no task sorts a whole state: first the top
    `k` of each city and year (at most 366 rows per group), then the top `k`
    of each state among those candidates, which hold every state's winners.
    """
    t = F.col("temperature_2m")
    rows = days.where(t.isNotNull() & ~F.isnan(t)).select(*CITY, "year", "date", "temperature_2m")
    local = Window.partitionBy(*CITY, "year").orderBy(F.desc("temperature_2m"), "date")
    cand = rows.withColumn("r", F.row_number().over(local)).where(F.col("r") <= k)
    overall = Window.partitionBy("state").orderBy(F.desc("temperature_2m"), "city", "date")
    top = cand.withColumn("rank", F.row_number().over(overall).cast("int")).where(F.col("rank") <= k)
    return top.select("state", "rank", "city", "date", "temperature_2m")


HOTTEST_DAYS_BY_STATE_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + """
SELECT state, rank, city, date, temperature_2m FROM (
  SELECT state, city, date, temperature_2m,
    CAST(row_number() OVER (PARTITION BY state ORDER BY temperature_2m DESC, city, date) AS INTEGER) AS rank
  FROM city_days WHERE temperature_2m IS NOT NULL AND NOT isnan(temperature_2m))
WHERE rank <= 10"""


def wettest_cities(days: DataFrame, k: int = 10) -> DataFrame:
    """The `k` cities with the highest total precipitation over the whole record.

    A sort with a limit plans as a per-partition top-k and one small merge.
    """
    totals = (
        days.groupBy(*CITY)
        .agg(exact_sum("precipitation").alias("total_precipitation"), F.count(F.lit(1)).alias("n_days"))
        .where(F.col("total_precipitation").isNotNull())
    )
    order = [F.desc("total_precipitation"), F.asc_nulls_first("state"), F.asc("city")]
    top = totals.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *CITY, "total_precipitation", "n_days")


WETTEST_CITIES_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY total_precipitation DESC, state ASC NULLS FIRST, city) AS INTEGER) AS rank,
  state, city, total_precipitation, n_days
FROM (SELECT state, city, {exact_sum_sql("precipitation")} AS total_precipitation, count(*) AS n_days FROM city_days
      GROUP BY state, city HAVING count(precipitation) > 0)
ORDER BY rank LIMIT 10"""


def daily_pressure_profile(readings: DataFrame) -> DataFrame:
    """Daily mean of both pressures per city, and the range of the sea-level one, in hPa.

    The daily table leaves pressure out; days, cities and the merge of cities
    with several files follow it, so the rows line up by city and date. Null and NaN
    are ignored, and a day without any value keeps its row.
    """
    measures = ("pressure_msl", "surface_pressure")
    obs = with_calendar(with_city(readings.where(F.col("file_only").isNotNull()).select("date", "file_only", *measures))).where(F.col("day").isNotNull())
    values = obs.select("city", "day", "is_multi", F.when(F.col("is_multi"), F.col("date")).alias("stamp"), *[F.when(~F.isnan(m), F.col(m)).alias(m) for m in measures])
    # Cities with one file collapse to a row a day here, others to one a timestamp.
    merged = values.groupBy("city", "day", "is_multi", "stamp").agg(
        *[F.sum(m).alias(f"sum_{m}") for m in measures], *[F.count(m).alias(f"n_{m}") for m in measures],
        F.min("pressure_msl").alias("low"), F.max("pressure_msl").alias("high"),
    )

    def mean(m: str) -> Column:
        total, n = F.col(f"sum_{m}"), F.col(f"n_{m}")
        several = F.col("is_multi")
        return F.try_divide(F.sum(F.when(several, F.try_divide(total, n)).otherwise(total)), F.sum(F.when(several, (n > 0).cast("long")).otherwise(n)))

    stamp = F.try_divide(F.col("sum_pressure_msl"), F.col("n_pressure_msl"))
    return merged.groupBy("city", F.col("day").alias("date")).agg(
        *[mean(m).alias(m) for m in measures],
        F.min(F.when(F.col("is_multi"), stamp).otherwise(F.col("low"))).alias("min_pressure_msl"),
        F.max(F.when(F.col("is_multi"), stamp).otherwise(F.col("high"))).alias("max_pressure_msl"),
    )


RETURN_YEARS = (2, 10, 50, 100)
# A year's greatest day counts if the year has at least this many days.
COMPLETE_YEAR_DAYS = 360


def rainfall_return_levels(days: DataFrame) -> DataFrame:
    """Daily precipitation that each city must expect once in 2, 10, 50 and 100 years.

    A Gumbel distribution is fitted by moments to the greatest daily precipitation of each
    complete year. Cities with fewer than two such years have no level.
    """
    p = F.when(~F.isnan("precipitation"), F.col("precipitation"))
    years = days.groupBy("state", "city", "year").agg(F.count(F.lit(1)).alias("n_days"), F.max(p).alias("greatest"))
    counted = F.when(F.col("n_days") >= COMPLETE_YEAR_DAYS, F.col("greatest"))
    fits = years.groupBy("state", "city").agg(F.count(counted).alias("n_years"), F.avg(counted).alias("m"), F.stddev_samp(counted).alias("s"))
    t = F.explode(F.lit(list(RETURN_YEARS)))
    level = F.col("m") - F.col("s") * (6**0.5 / math.pi) * (0.5772156649 + F.log(-F.log(1 - 1 / F.col("return_years"))))
    return fits.withColumn("return_years", t).select("state", "city", "return_years", "n_years", F.when(F.col("n_years") >= 2, level).alias("level_mm"))


DAILY_PRESSURE_PROFILE_SQL = f"""WITH obs AS (
  SELECT *, {CITY_FROM_PATH_SQL} AS city, CAST({INSTANT_SQL} AS DATE) AS day,
    CASE WHEN NOT isnan(pressure_msl) THEN pressure_msl END AS msl, CASE WHEN NOT isnan(surface_pressure) THEN surface_pressure END AS surface
  FROM readings WHERE file_only IS NOT NULL),
multi AS (SELECT city FROM obs GROUP BY city HAVING count(DISTINCT file_only) > 1),
used AS (
  SELECT city, day, msl, surface FROM obs WHERE city NOT IN (SELECT city FROM multi)
  UNION ALL
  SELECT city, day, avg(msl), avg(surface) FROM obs WHERE city IN (SELECT city FROM multi) GROUP BY city, date, day)
SELECT city, day AS date, avg(msl), avg(surface), min(msl), max(msl) FROM used WHERE day IS NOT NULL GROUP BY city, day"""

RAINFALL_RETURN_LEVELS_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + """,
years AS (SELECT state, city, year, count(*) AS n, max(CASE WHEN NOT isnan(precipitation) THEN precipitation END) AS top FROM city_days GROUP BY ALL),
fits AS (SELECT state, city, count(top) FILTER (n >= 360) AS n_years, avg(top) FILTER (n >= 360) AS m, stddev_samp(top) FILTER (n >= 360) AS s FROM years GROUP BY ALL)
SELECT state, city, t AS return_years, n_years, CASE WHEN n_years >= 2 THEN m - s * sqrt(6) / pi() * (0.5772156649 + ln(-ln(1 - 1.0 / t))) END AS level_mm
FROM fits, (SELECT unnest([2, 10, 50, 100]) AS t)"""
