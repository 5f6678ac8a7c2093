"""Climate indicators over the daily table.

Every function takes city-days: daily rows with a date, one per
(state, city, date), as `city_days` builds them, and keys cities by
(state, city) with a null state as a value of its own. All are plain
aggregations or windows over bounded groups: no window spans more than one
city's days, and groupings above city level aggregate partially before
their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherlens.functions import exact_avg, exact_sum, is_number
from weatherlens.operators.daily_sql import CITY_DAYS_SQL, DAILY_WEATHER_SQL, exact_avg_sql, exact_sum_sql

CITY = ("state", "city")


def solar_potential(days: DataFrame) -> DataFrame:
    """Mean of the four cloud covers per city; higher is cloudier. Days with a missing cover are skipped."""
    covers = [F.col(c) for c in ("cloud_cover", "cloud_cover_low", "cloud_cover_mid", "cloud_cover_high")]
    complete = covers[0].isNotNull() & covers[1].isNotNull() & covers[2].isNotNull() & covers[3].isNotNull()
    mean4 = F.when(complete, (covers[0] + covers[1] + covers[2] + covers[3]) / 4)
    out = days.groupBy(*CITY).agg(F.avg(mean4).alias("solar_potential_score"), F.count(mean4).alias("n_days"))
    return out.select(
        *CITY, "solar_potential_score", (100 - F.col("solar_potential_score")).alias("clear_sky_pct"), "n_days"
    )


SOLAR_POTENTIAL_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + """
SELECT state, city, avg(s) AS solar_potential_score, 100 - avg(s) AS clear_sky_pct, count(s) AS n_days
FROM (SELECT state, city, CASE WHEN cloud_cover IS NOT NULL AND cloud_cover_low IS NOT NULL
        AND cloud_cover_mid IS NOT NULL AND cloud_cover_high IS NOT NULL
        THEN (cloud_cover + cloud_cover_low + cloud_cover_mid + cloud_cover_high) / 4 END AS s
      FROM city_days)
GROUP BY state, city"""


def climate_trend(days_any_state: DataFrame) -> DataFrame:
    """Mean, least and greatest daily temperature at date, month, year and overall level.

    Input is one row per (city, date). A rollup builds the four levels in one
    aggregation; each level's grouping keys are small (days, months, years).
    """
    t = F.col("temperature_2m")
    out = days_any_state.rollup("year", "month", "date").agg(
        F.avg(t).alias("mean_temp"),
        F.min(t).alias("min_temp"),
        F.max(t).alias("max_temp"),
        F.count(t).alias("n_city_days"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, "date").when(F.col("gid") == 1, "month").when(F.col("gid") == 3, "year").otherwise("all")
    )
    return out.select(level.alias("level"), "year", "month", "date", "mean_temp", "min_temp", "max_temp", "n_city_days")


CLIMATE_TREND_SQL = DAILY_WEATHER_SQL + """,
days AS (SELECT DISTINCT ON (city, date) * FROM daily_weather WHERE date IS NOT NULL)
SELECT CASE grouping(year, month, date) WHEN 0 THEN 'date' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS level,
  year, month, date, avg(temperature_2m) AS mean_temp, min(temperature_2m) AS min_temp,
  max(temperature_2m) AS max_temp, count(temperature_2m) AS n_city_days
FROM days GROUP BY ROLLUP (year, month, date)"""


def rainfall_risk(days: DataFrame, heavy_mm: float = 64.5) -> DataFrame:
    """Rain totals and the percentage of measured days with heavy precipitation, ranked within the state."""
    p = F.col("precipitation")
    out = days.groupBy(*CITY).agg(
        exact_sum("rain").alias("total_rain"),
        exact_sum(p).alias("total_precipitation"),
        F.count(p).alias("measured_days"),
        F.count_if(p >= heavy_mm).alias("heavy_days"),
    )
    out = out.withColumn("risk_score", F.try_divide(100.0 * F.col("heavy_days"), F.col("measured_days")))
    rank = F.dense_rank().over(Window.partitionBy("state").orderBy(F.desc_nulls_last("risk_score")))
    return out.withColumn("risk_rank", rank.cast("int"))


RAINFALL_RISK_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + f""",
c AS (SELECT state, city, {exact_sum_sql("rain")} AS total_rain, {exact_sum_sql("precipitation")} AS total_precipitation,
        count(precipitation) AS measured_days, count_if(precipitation >= 64.5) AS heavy_days
      FROM city_days GROUP BY state, city)
SELECT state, city, total_rain, total_precipitation, measured_days, CAST(heavy_days AS BIGINT) AS heavy_days,
  100.0 * heavy_days / nullif(measured_days, 0) AS risk_score,
  CAST(dense_rank() OVER (PARTITION BY state ORDER BY 100.0 * heavy_days / nullif(measured_days, 0) DESC NULLS LAST) AS INTEGER) AS risk_rank
FROM c"""


def average_humidity(days_any_state: DataFrame) -> DataFrame:
    """Mean daily humidity per year over all cities (one row per city and date)."""
    h = F.col("relative_humidity_2m")
    return days_any_state.groupBy("year").agg(F.avg(h).alias("avg_humidity"), F.count(h).alias("n_city_days"))


AVERAGE_HUMIDITY_SQL = DAILY_WEATHER_SQL + """,
days AS (SELECT DISTINCT ON (city, date) * FROM daily_weather WHERE date IS NOT NULL)
SELECT year, avg(relative_humidity_2m) AS avg_humidity, count(relative_humidity_2m) AS n_city_days
FROM days GROUP BY year"""


def temperature_anomaly(days: DataFrame) -> DataFrame:
    """Monthly mean temperature against the mean of the same month in the city's earlier years."""
    monthly = days.groupBy(*CITY, "year", "month").agg(F.avg("temperature_2m").alias("monthly_mean"))
    prior = Window.partitionBy(*CITY, "month").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    return (
        monthly.withColumn("baseline", F.avg("monthly_mean").over(prior))
        .withColumn("n_prior_years", F.count("monthly_mean").over(prior))
        .select(
            *CITY, "year", "month", "monthly_mean", "baseline",
            (F.col("monthly_mean") - F.col("baseline")).alias("anomaly"), "n_prior_years",
        )
    )


TEMPERATURE_ANOMALY_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + """,
m AS (SELECT state, city, year, month, avg(temperature_2m) AS monthly_mean FROM city_days GROUP BY ALL)
SELECT state, city, year, month, monthly_mean, baseline, monthly_mean - baseline AS anomaly, n_prior_years
FROM (SELECT *, avg(monthly_mean) OVER w AS baseline, count(monthly_mean) OVER w AS n_prior_years FROM m
      WINDOW w AS (PARTITION BY state, city, month ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


def ideal_travel_days(
    days: DataFrame,
    temp: tuple[float, float] = (18.0, 28.0),
    humidity: tuple[float, float] = (30.0, 70.0),
    max_rain: float = 1.0,
) -> DataFrame:
    """Days with mild temperature, moderate humidity and little rain, per city; nulls and NaN fail."""
    t, h, r = F.col("temperature_2m"), F.col("relative_humidity_2m"), F.col("rain")
    ideal = (
        is_number(t) & is_number(h) & is_number(r)
        & t.between(*temp) & h.between(*humidity) & (r < max_rain)
    )
    out = days.groupBy(*CITY).agg(F.count_if(ideal).alias("ideal_days"), F.count(F.lit(1)).alias("n_days"))
    return out.withColumn("ideal_pct", 100.0 * F.col("ideal_days") / F.col("n_days"))


IDEAL_TRAVEL_DAYS_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + """
SELECT state, city, CAST(count_if(temperature_2m BETWEEN 18 AND 28 AND relative_humidity_2m BETWEEN 30 AND 70
    AND rain < 1 AND NOT isnan(temperature_2m) AND NOT isnan(relative_humidity_2m) AND NOT isnan(rain)) AS BIGINT) AS ideal_days,
  count(*) AS n_days,
  100.0 * count_if(temperature_2m BETWEEN 18 AND 28 AND relative_humidity_2m BETWEEN 30 AND 70
    AND rain < 1 AND NOT isnan(temperature_2m) AND NOT isnan(relative_humidity_2m) AND NOT isnan(rain)) / count(*) AS ideal_pct
FROM city_days GROUP BY state, city"""


def precipitation_trend(days: DataFrame, band: float = 0.1, min_days: int = 360) -> DataFrame:
    """Annual totals per city; complete years labelled wet, dry or normal against the city's mean."""
    yearly = days.groupBy(*CITY, "year").agg(
        F.count(F.lit(1)).alias("n_days"),
        exact_sum("rain").alias("total_rain"),
        exact_sum("precipitation").alias("total_precipitation"),
    )
    complete = F.col("n_days") >= min_days
    m = F.avg(F.when(complete, F.col("total_precipitation"))).over(Window.partitionBy(*CITY))
    yearly = yearly.withColumn("mean_precipitation", m)
    total, mean = F.col("total_precipitation"), F.col("mean_precipitation")
    cls = (
        F.when(~complete, "partial")
        .when(total.isNull() | mean.isNull(), "normal")
        .when(total > mean * (1 + band), "wet")
        .when(total < mean * (1 - band), "dry")
        .otherwise("normal")
    )
    return yearly.withColumn("year_class", cls)


PRECIPITATION_TREND_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + f""",
y AS (SELECT state, city, year, count(*) AS n_days, {exact_sum_sql("rain")} AS total_rain, {exact_sum_sql("precipitation")} AS total_precipitation
      FROM city_days GROUP BY ALL),
m AS (SELECT *, avg(CASE WHEN n_days >= 360 THEN total_precipitation END) OVER (PARTITION BY state, city) AS mean_precipitation FROM y)
SELECT *, CASE WHEN n_days < 360 THEN 'partial'
  WHEN total_precipitation IS NULL OR mean_precipitation IS NULL THEN 'normal'
  WHEN total_precipitation > mean_precipitation * 1.1 THEN 'wet'
  WHEN total_precipitation < mean_precipitation * 0.9 THEN 'dry' ELSE 'normal' END AS year_class
FROM m"""


def seasonal_profile(daily: DataFrame, by: tuple[str, ...] = ("state",)) -> DataFrame:
    """Each state's climate per season from the full daily table (null dates and repeated list rows included)."""
    return daily.groupBy(*by, "season").agg(
        F.count(F.lit(1)).alias("city_days"),
        F.avg("temperature_2m").alias("mean_temp"),
        F.avg("relative_humidity_2m").alias("mean_humidity"),
        exact_avg("precipitation").alias("mean_precipitation"),
        F.max("wind_gusts_10m").alias("peak_gust"),
    )


SEASONAL_PROFILE_SQL = DAILY_WEATHER_SQL + f"""
SELECT state, season, count(*) AS city_days, avg(temperature_2m) AS mean_temp,
  avg(relative_humidity_2m) AS mean_humidity, {exact_avg_sql("precipitation")} AS mean_precipitation,
  max(wind_gusts_10m) AS peak_gust
FROM daily_weather GROUP BY state, season"""


def region_season_summary(days_by_region: DataFrame) -> DataFrame:
    """Each region's climate per season; input has one row per (region, state, city, date), null dates included."""
    return days_by_region.groupBy("region", "season").agg(
        F.count(F.lit(1)).alias("city_days"),
        F.count_distinct(F.struct("state", "city")).alias("n_cities"),
        F.avg("temperature_2m").alias("mean_temp"),
        F.avg("relative_humidity_2m").alias("mean_humidity"),
        exact_avg("precipitation").alias("mean_precipitation"),
        F.max("wind_gusts_10m").alias("peak_gust"),
    )


REGION_SEASON_SUMMARY_SQL = DAILY_WEATHER_SQL + f""",
d AS (SELECT DISTINCT ON (region, state, city, date) * FROM daily_weather)
SELECT region, season, count(*) AS city_days, count(DISTINCT {{'s': state, 'c': city}}) AS n_cities,
  avg(temperature_2m) AS mean_temp, avg(relative_humidity_2m) AS mean_humidity,
  {exact_avg_sql("precipitation")} AS mean_precipitation, max(wind_gusts_10m) AS peak_gust
FROM d GROUP BY region, season"""


def monthly_city_climate(days: DataFrame) -> DataFrame:
    """Monthly summary per city: temperature mean and range of daily means, totals, humidity, peak gust."""
    t = F.col("temperature_2m")
    return days.groupBy(*CITY, "year", "month").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(t).alias("mean_temp"),
        F.min(t).alias("min_temp"),
        F.max(t).alias("max_temp"),
        exact_sum("rain").alias("total_rain"),
        exact_sum("precipitation").alias("total_precipitation"),
        F.avg("relative_humidity_2m").alias("mean_humidity"),
        F.max("wind_gusts_10m").alias("max_gust"),
    )


MONTHLY_CITY_CLIMATE_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + f"""
SELECT state, city, year, month, count(*) AS n_days, avg(temperature_2m) AS mean_temp,
  min(temperature_2m) AS min_temp, max(temperature_2m) AS max_temp, {exact_sum_sql("rain")} AS total_rain,
  {exact_sum_sql("precipitation")} AS total_precipitation, avg(relative_humidity_2m) AS mean_humidity, max(wind_gusts_10m) AS max_gust
FROM city_days GROUP BY ALL"""


def city_climate_normals(days: DataFrame) -> DataFrame:
    """Normals per city and calendar month across years: temperature, humidity, monthly precipitation.

    Built from per-month partial sums, so the second grouping sees one row per
    city, year and month instead of every day.
    """
    t, h = F.col("temperature_2m"), F.col("relative_humidity_2m")
    months = days.groupBy(*CITY, "year", "month").agg(
        F.sum(t).alias("st"), F.count(t).alias("ct"),
        F.sum(h).alias("sh"), F.count(h).alias("ch"),
        exact_sum("precipitation").alias("pt"),
    )
    return months.groupBy(*CITY, "month").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.try_divide(F.sum("st"), F.sum("ct")).alias("mean_temp"),
        F.try_divide(F.sum("sh"), F.sum("ch")).alias("mean_humidity"),
        F.avg("pt").alias("mean_monthly_precipitation"),
    )


CITY_CLIMATE_NORMALS_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + f""",
ym AS (SELECT state, city, year, month, {exact_sum_sql("precipitation")} AS pt FROM city_days GROUP BY ALL),
a AS (SELECT state, city, month, count(DISTINCT year) AS n_years, avg(temperature_2m) AS mean_temp,
        avg(relative_humidity_2m) AS mean_humidity FROM city_days GROUP BY ALL),
b AS (SELECT state, city, month, avg(pt) AS mean_monthly_precipitation FROM ym GROUP BY ALL)
SELECT a.state, a.city, a.month, a.n_years, a.mean_temp, a.mean_humidity, b.mean_monthly_precipitation
FROM a JOIN b ON a.state IS NOT DISTINCT FROM b.state AND a.city = b.city AND a.month = b.month"""


def state_rainfall_summary(days: DataFrame) -> DataFrame:
    """Annual precipitation per state as the mean of its cities' totals, with the wettest city."""
    totals = (
        days.groupBy(*CITY, "year")
        .agg(exact_sum("precipitation").alias("total"))
        .where(F.col("total").isNotNull())
    )
    wettest = F.min(F.struct((-F.col("total")).alias("k"), F.col("city").alias("c")))["c"]
    return totals.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("n_cities"),
        F.avg("total").alias("mean_city_precipitation"),
        F.max("total").alias("max_city_precipitation"),
        wettest.alias("wettest_city"),
    )


STATE_RAINFALL_SUMMARY_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + f""",
t AS (SELECT state, city, year, {exact_sum_sql("precipitation")} AS total FROM city_days GROUP BY ALL HAVING {exact_sum_sql("precipitation")} IS NOT NULL)
SELECT state, year, count(*) AS n_cities, avg(total) AS mean_city_precipitation, max(total) AS max_city_precipitation,
  arg_min(city, {{'k': -total, 'c': city}}) AS wettest_city
FROM t GROUP BY state, year"""


def fog_risk_days(days: DataFrame, min_humidity: float = 90.0, max_spread: float = 2.0) -> DataFrame:
    """Days per city and month with very humid air and temperature near the dew point."""
    t, d, h = F.col("temperature_2m"), F.col("dew_point_2m"), F.col("relative_humidity_2m")
    fog = is_number(t) & is_number(d) & is_number(h) & (h >= min_humidity) & (t - d <= max_spread)
    return days.groupBy(*CITY, "year", "month").agg(
        F.count_if(fog).alias("fog_days"), F.count(F.lit(1)).alias("n_days")
    )


FOG_RISK_DAYS_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + """
SELECT state, city, year, month,
  CAST(count_if(relative_humidity_2m >= 90 AND temperature_2m - dew_point_2m <= 2 AND NOT isnan(temperature_2m)
    AND NOT isnan(dew_point_2m) AND NOT isnan(relative_humidity_2m)) AS BIGINT) AS fog_days,
  count(*) AS n_days
FROM city_days GROUP BY ALL"""


def extreme_gust_days(days: DataFrame, gust_threshold: float = 20.0) -> DataFrame:
    """Days with damaging gusts per city: count, strongest gust, first such day."""
    g = F.col("wind_gusts_10m")
    hit = g >= gust_threshold
    return days.groupBy(*CITY).agg(
        F.count_if(hit).alias("gust_days"),
        F.max(g).alias("max_gust"),
        F.min(F.when(hit, F.col("date"))).alias("first_gust_date"),
    )


EXTREME_GUST_DAYS_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + """
SELECT state, city, CAST(count_if(wind_gusts_10m >= 20) AS BIGINT) AS gust_days, max(wind_gusts_10m) AS max_gust,
  min(CASE WHEN wind_gusts_10m >= 20 THEN date END) AS first_gust_date
FROM city_days GROUP BY state, city"""


def state_coverage(days: DataFrame) -> DataFrame:
    """Cities reporting, city-days and the share of possible days present, per state and year."""
    from weatherlens.functions import days_in_year

    per_city = days.groupBy(*CITY, "year").agg(F.count(F.lit(1)).alias("n"))
    out = per_city.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("n_cities"), F.sum("n").alias("city_days")
    )
    return out.withColumn(
        "coverage_pct", 100.0 * F.col("city_days") / (F.col("n_cities") * days_in_year("year"))
    )


STATE_COVERAGE_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + """
SELECT state, year, count(DISTINCT city) AS n_cities, count(*) AS city_days,
  100.0 * count(*) / (count(DISTINCT city) * (CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END)) AS coverage_pct
FROM city_days GROUP BY state, year"""


def heavy_rain_months(days: DataFrame, heavy_mm: float = 64.5) -> DataFrame:
    """Heavy-precipitation city-days per state and month, and how many cities they hit."""
    per_city = days.groupBy(*CITY, "year", "month").agg(
        F.count_if(F.col("precipitation") >= heavy_mm).alias("h"), F.count(F.lit(1)).alias("n")
    )
    return per_city.groupBy("state", "year", "month").agg(
        F.sum("h").alias("heavy_days"),
        F.sum("n").alias("n_city_days"),
        F.count_if(F.col("h") > 0).alias("n_cities_hit"),
    )


HEAVY_RAIN_MONTHS_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + """
SELECT state, year, month, CAST(count_if(precipitation >= 64.5) AS BIGINT) AS heavy_days, count(*) AS n_city_days,
  count(DISTINCT CASE WHEN precipitation >= 64.5 THEN city END) AS n_cities_hit
FROM city_days GROUP BY ALL"""


def snow_days(days: DataFrame) -> DataFrame:
    """Snowy days, total snowfall and deepest daily snow per city and year, for years with snow."""
    snowy = F.col("snowfall") > 0
    out = days.groupBy(*CITY, "year").agg(
        F.count_if(snowy).alias("snow_days"),
        exact_sum("snowfall").alias("total_snowfall"),
        F.max("snow_depth").alias("max_snow_depth"),
    )
    return out.where(F.col("snow_days") > 0)


SNOW_DAYS_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + f"""
SELECT state, city, year, CAST(count_if(snowfall > 0) AS BIGINT) AS snow_days, {exact_sum_sql("snowfall")} AS total_snowfall,
  max(snow_depth) AS max_snow_depth
FROM city_days GROUP BY ALL HAVING count_if(snowfall > 0) > 0"""


def _yearly_change(days: DataFrame, measure: str, mean_name: str, change_name: str, with_count: bool) -> DataFrame:
    aggs = [F.avg(measure).alias(mean_name)]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_city_days"))
    yearly = days.groupBy("state", "year").agg(*aggs)
    w = Window.partitionBy("state").orderBy("year")
    prev_year, prev = F.lag("year").over(w), F.lag(mean_name).over(w)
    change = F.when(prev_year == F.col("year") - 1, F.col(mean_name) - prev)
    return yearly.withColumn(change_name, change)


def yoy_state_temperature(days: DataFrame) -> DataFrame:
    """Mean temperature per state and year and its change from the previous calendar year."""
    return _yearly_change(days, "temperature_2m", "mean_temp", "change", with_count=True)


YOY_STATE_TEMPERATURE_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + """,
y AS (SELECT state, year, avg(temperature_2m) AS mean_temp, count(*) AS n_city_days FROM city_days GROUP BY ALL)
SELECT a.state, a.year, a.mean_temp, a.n_city_days, a.mean_temp - b.mean_temp AS change
FROM y a LEFT JOIN y b ON a.state IS NOT DISTINCT FROM b.state AND b.year = a.year - 1"""


def humidity_shift(days: DataFrame) -> DataFrame:
    """Mean humidity per state and year and its change from the previous calendar year."""
    return _yearly_change(days, "relative_humidity_2m", "avg_humidity", "shift", with_count=False)


HUMIDITY_SHIFT_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + """,
y AS (SELECT state, year, avg(relative_humidity_2m) AS avg_humidity FROM city_days GROUP BY ALL)
SELECT a.state, a.year, a.avg_humidity, a.avg_humidity - b.avg_humidity AS shift
FROM y a LEFT JOIN y b ON a.state IS NOT DISTINCT FROM b.state AND b.year = a.year - 1"""


def rainfall_variability(days: DataFrame) -> DataFrame:
    """Coefficient of variation across years of a city's rain total for each calendar month."""
    totals = (
        days.groupBy(*CITY, "year", "month").agg(exact_sum("rain").alias("total")).where(F.col("total").isNotNull())
    )
    out = totals.groupBy(*CITY, "month").agg(
        F.count(F.lit(1)).alias("n_years"), F.avg("total").alias("mean_total"), F.stddev_samp("total").alias("sd")
    )
    cv = F.when((F.col("n_years") >= 2) & (F.col("mean_total") != 0), F.col("sd") / F.col("mean_total"))
    return out.select(*CITY, "month", "n_years", "mean_total", cv.alias("cv"))


RAINFALL_VARIABILITY_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + f""",
t AS (SELECT state, city, year, month, {exact_sum_sql("rain")} AS total FROM city_days GROUP BY ALL HAVING {exact_sum_sql("rain")} IS NOT NULL)
SELECT state, city, month, count(*) AS n_years, avg(total) AS mean_total,
  CASE WHEN count(*) >= 2 AND avg(total) <> 0 THEN stddev_samp(total) / avg(total) END AS cv
FROM t GROUP BY ALL"""


def temperature_slope(days: DataFrame, min_days: int = 360) -> DataFrame:
    """Least-squares trend in degrees per year over the annual means of a city's complete years."""
    yearly = days.groupBy(*CITY, "year").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("temperature_2m").alias("annual_mean")
    )
    complete = (F.col("n_days") >= min_days) & F.col("annual_mean").isNotNull()
    y = F.when(complete, F.col("annual_mean"))
    x = F.when(complete, F.col("year").cast("double"))
    out = yearly.groupBy(*CITY).agg(F.count_if(complete).alias("n_years"), F.regr_slope(y, x).alias("slope"))
    return out.withColumn("slope", F.when(F.col("n_years") >= 2, F.col("slope")))


TEMPERATURE_SLOPE_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + """,
y AS (SELECT state, city, year, count(*) AS n_days, avg(temperature_2m) AS annual_mean FROM city_days GROUP BY ALL),
c AS (SELECT *, n_days >= 360 AND annual_mean IS NOT NULL AS complete FROM y)
SELECT state, city, CAST(count_if(complete) AS BIGINT) AS n_years,
  CASE WHEN count_if(complete) >= 2 THEN regr_slope(CASE WHEN complete THEN annual_mean END,
    CASE WHEN complete THEN CAST(year AS DOUBLE) END) END AS slope
FROM c GROUP BY state, city"""


def daily_temperature_anomaly(days: DataFrame) -> DataFrame:
    """Each city-day's temperature against the city's mean for that calendar month over all years."""
    normal = F.avg("temperature_2m").over(Window.partitionBy(*CITY, "month"))
    out = days.withColumn("normal", normal).where(F.col("temperature_2m").isNotNull())
    return out.select(
        *CITY, "date", "temperature_2m", "normal", (F.col("temperature_2m") - F.col("normal")).alias("anomaly")
    )


DAILY_TEMPERATURE_ANOMALY_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + """
SELECT state, city, date, temperature_2m, normal, temperature_2m - normal AS anomaly
FROM (SELECT *, avg(temperature_2m) OVER (PARTITION BY state, city, month) AS normal FROM city_days)
WHERE temperature_2m IS NOT NULL"""


def approx_temperature_quantiles(days: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of daily temperature per state, from mergeable sketches."""
    t = F.col("temperature_2m")
    q = F.percentile_approx(t, [0.05, 0.5, 0.95], accuracy)
    out = days.where(is_number(t)).groupBy("state").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("state", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))



# Reference SQL for DuckDB: each city's five closest yearly temperature cycles, comparing every pair.
SIMILAR_CLIMATE_CITIES_SQL = CITY_CLIMATE_NORMALS_SQL.replace(
    "SELECT a.state, a.city, a.month, a.n_years, a.mean_temp, a.mean_humidity, b.mean_monthly_precipitation\nFROM a JOIN b",
    """, n AS (SELECT a.state, a.city, a.month, a.mean_temp FROM a),
v AS (SELECT state, city, list(mean_temp ORDER BY month) AS vec FROM n WHERE mean_temp IS NOT NULL
      GROUP BY state, city HAVING count(*) = 12),
d AS (SELECT x.state, x.city, y.state AS other_state, y.city AS other_city, list_distance(x.vec, y.vec) AS distance
      FROM v x JOIN v y ON NOT (x.state IS NOT DISTINCT FROM y.state AND x.city = y.city))
SELECT state, city, rank, other_state, other_city, distance FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY state, city ORDER BY distance, other_state ASC NULLS FIRST, other_city) AS INTEGER) AS rank
  FROM d) WHERE rank <= 5
-- unused: FROM a JOIN b""",
    1,
)


def heat_stress_days(days: DataFrame, threshold: float = 40.0) -> DataFrame:
    """Days per city and month whose mean apparent temperature reaches `threshold` (°C), with the month's peak."""
    a = F.col("apparent_temperature")
    return days.groupBy(*CITY, "year", "month").agg(
        F.count_if(is_number(a) & (a >= threshold)).alias("heat_days"),
        F.max(F.when(is_number(a), a)).alias("max_apparent_temperature"),
        F.count(F.lit(1)).alias("n_days"),
    )


HEAT_STRESS_DAYS_SQL = DAILY_WEATHER_SQL + CITY_DAYS_SQL + """
SELECT state, city, year, month,
  CAST(count_if(apparent_temperature >= 40 AND NOT isnan(apparent_temperature)) AS BIGINT) AS heat_days,
  max(CASE WHEN NOT isnan(apparent_temperature) THEN apparent_temperature END) AS max_apparent_temperature,
  count(*) AS n_days
FROM city_days GROUP BY ALL"""
