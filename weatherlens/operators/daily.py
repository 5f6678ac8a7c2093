"""The daily job: hourly readings to one row per city and day, with geography and season.

Cities with several source files are first averaged per exact timestamp text;
single-file cities are rolled up as they are, so their repeated readings
count each time:

1. A table of the distinct source files gives each reading its city and
   whether the city has several files (broadcast when its size allows).
2. Sums (exact, in millionths, for short decimals), counts and maxima per
   measure are kept for each city-day of single-file cities, which collapse to
   one row per city-day before the shuffle (partial aggregation).
3. Readings of multi-file cities are dealt out by city and day. There the same
   sums give each timestamp's mean, which is one value of the daily mean, total
   and peak.

The only hourly-sized shuffle carries the readings of multi-file cities, once and
no wider than they are. Each kind of city is read by a scan of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlens.functions import SCALE, fixed_point, season_of
from weatherlens.operators.clean import clean_mapping, drop_pressure, fill_missing, with_calendar, with_city
from weatherlens.plans import guarded_broadcast
from weatherlens.schema import DAILY_COLUMNS, DAILY_MEASURES, DAILY_REDUCERS, GEOGRAPHY, WIND_DIRECTIONS

_EPS = 1e-12


def _circular(sin_mean: Column, cos_mean: Column) -> Column:
    """Angle in [0, 360) of a mean unit vector; null when it has no direction."""
    flat = (F.abs(sin_mean) < _EPS) & (F.abs(cos_mean) < _EPS)
    angle = F.pmod(F.degrees(F.atan2(sin_mean, cos_mean)), F.lit(360.0))
    return F.when(sin_mean.isNull() | cos_mean.isNull() | flat, F.lit(None).cast("double")).otherwise(angle)


def _reducers(depth_as_level: bool, circular_wind: bool) -> list[tuple[str, str]]:
    out = []
    for name, how in DAILY_REDUCERS:
        if depth_as_level and name == "snow_depth":
            how = "mean"
        if circular_wind and name in WIND_DIRECTIONS:
            how = "circular"
        out.append((name, how))
    return out


def prepare_readings(obs: DataFrame, offset_seconds: int = 0) -> DataFrame:
    """Readings with a path, their city, snow depth filled and the calendar day."""
    obs = drop_pressure(obs).where(F.col("file_only").isNotNull())
    obs = fill_missing(with_city(obs))
    return with_calendar(obs, offset_seconds)


def _day_measures(reducers: list[tuple[str, str]], several_files: bool) -> list[Column]:
    """Daily measures from sums, counts and maxima: of a whole day, or with several files, aggregates over those of each timestamp."""
    scale, out = F.lit(float(SCALE)), []
    for name, how in reducers:
        c = F.col(f"c_{name}")
        if how == "circular":
            angle = _circular(F.try_divide(f"ss_{name}", c), F.try_divide(f"sc_{name}", c))
            if several_files:
                angle = _circular(F.avg(F.sin(F.radians(angle))), F.avg(F.cos(F.radians(angle))))
            out.append(angle.alias(name))
            continue
        # Values in millionths: exact where every reading is a short decimal.
        sq, sb = F.col(f"sq_{name}").cast("double"), F.col(f"sb_{name}")
        total = F.when(sb.isNull(), sq).otherwise(F.coalesce(sq, F.lit(0.0)) + sb * scale)
        mean = F.try_divide(total, c)
        if how == "mean":
            value = F.try_divide(F.sum(mean), F.count_if(c > 0) * scale) if several_files else F.try_divide(total, c * scale)
        elif how == "sum":
            value = (F.sum(mean) if several_files else total) / scale
        else:
            value = F.max(mean / scale) if several_files else F.col(f"x_{name}")
        out.append(value.alias(name))
    return out


def daily_rollup(
    obs: DataFrame,
    *,
    depth_as_level: bool = False,
    circular_wind: bool = False,
) -> DataFrame:
    """Daily measures per city from prepared readings.

    `obs` carries city, is_multi, date text, day and the 17 measures.
    """
    reducers = _reducers(depth_as_level, circular_wind)
    obs = obs.select("city", "day", "date", F.coalesce("is_multi", F.lit(False)).alias("is_multi"), *[name for name, _ in reducers])

    first = []
    for name, how in reducers:
        if how == "circular":
            rad = F.radians(name)
            first += [F.sum(F.sin(rad)).alias(f"ss_{name}"), F.sum(F.cos(rad)).alias(f"sc_{name}")]
        else:
            q = fixed_point(name)
            # Exact sum of short decimals; values that are not (NaN, more decimals) are summed apart.
            first += [
                F.sum(q).alias(f"sq_{name}"),
                F.sum(F.when(q.isNull(), F.col(name))).alias(f"sb_{name}"),
            ]
        first.append(F.count(name).alias(f"c_{name}"))
        if how == "max":
            first.append(F.max(name).alias(f"x_{name}"))
    totals, merged = _day_measures(reducers, False), _day_measures(reducers, True)
    # Readings are narrower than their sums, and few of one file share a timestamp, so those of several files travel as they are.
    stamps = obs.where("is_multi").repartition("city", "day").groupBy("city", "day", "date").agg(*first)
    single = obs.where("not is_multi").groupBy("city", "day").agg(*first)
    daily = single.select("city", "day", *totals).unionByName(stamps.groupBy("city", "day").agg(*merged))
    return daily.select(
        "city",
        F.col("day").alias("date"),
        F.year("day").alias("year"),
        F.month("day").alias("month"),
        *DAILY_MEASURES,
    )


def daily_measures(
    readings: DataFrame,
    *,
    offset_seconds: int = 0,
    depth_as_level: bool = False,
    circular_wind: bool = False,
) -> DataFrame:
    """Daily measures per city and day, before geography is added."""
    obs = prepare_readings(readings, offset_seconds).select("city", "is_multi", "date", "day", *DAILY_MEASURES)
    return daily_rollup(obs, depth_as_level=depth_as_level, circular_wind=circular_wind)


def unique_geography(geo: DataFrame) -> DataFrame:
    """One geography per city: the least (state, latitude, longitude, region), nulls last."""
    order = []
    for c in GEOGRAPHY:
        order += [F.col(c).isNull(), F.col(c)]
    packed = F.struct(*[x.alias(f"k{i}") for i, x in enumerate(order)])
    return (
        geo.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.min(packed).alias("k"))
        .select("city", *[F.col(f"k.k{2 * i + 1}").alias(c) for i, c in enumerate(GEOGRAPHY)])
    )


def with_geography(daily: DataFrame, geo: DataFrame, on_ambiguous: str = "keep") -> DataFrame:
    """Left join of daily rows to the cleaned city list on the city key.

    With 'keep' every list row of a city gives one output row; with 'first'
    only the least geography is used; with 'error' a city listed twice fails
    the job. Unlisted cities keep null geography. The list is broadcast when
    its measured size allows.
    """
    geo = geo.where(F.col("city").isNotNull()).select("city", *GEOGRAPHY)
    if on_ambiguous == "first":
        geo = unique_geography(geo)
    elif on_ambiguous == "error":
        dup = geo.groupBy("city").count().where("count > 1").limit(1).collect()
        if dup:
            raise ValueError(f"city {dup[0]['city']!r} is listed more than once")
    elif on_ambiguous != "keep":
        raise ValueError(f"unknown on_ambiguous: {on_ambiguous}")
    return daily.join(guarded_broadcast(geo), "city", "left")


def build_daily(
    readings: DataFrame,
    mapping: DataFrame,
    *,
    offset_seconds: int = 0,
    depth_as_level: bool = False,
    circular_wind: bool = False,
    on_ambiguous: str = "keep",
) -> DataFrame:
    """The whole daily job, from raw readings and the raw city list to the 26-column table."""
    daily = daily_measures(
        readings, offset_seconds=offset_seconds, depth_as_level=depth_as_level, circular_wind=circular_wind
    )
    return daily_table(daily, mapping, on_ambiguous)


def daily_table(daily: DataFrame, mapping: DataFrame, on_ambiguous: str = "keep") -> DataFrame:
    """The published columns from daily measures and the raw city list."""
    joined = with_geography(daily, clean_mapping(mapping), on_ambiguous)
    return joined.withColumn("season", season_of("month")).select(*DAILY_COLUMNS)


def order_daily(daily: DataFrame) -> DataFrame:
    """Daily rows sorted by date, then city (a global sort; use only for small outputs)."""
    return daily.orderBy("date", "city")


def city_days(
    readings: DataFrame,
    mapping: DataFrame,
    *,
    keys: tuple[str, ...] = ("state",),
    include_null_dates: bool = False,
) -> DataFrame:
    """Daily rows kept once per (state, city, date), by default only those with a date.

    Repeated list rows of one city and state only repeat identical measures,
    so instead of removing duplicates from the daily table (a shuffle of every
    city-day), the city list is reduced to its distinct (city, state) pairs
    before the join. `keys` may add 'region' to keep one row per
    (region, state, city, date) instead. Rows carry their season.
    """
    daily = daily_measures(readings)
    if not include_null_dates:
        daily = daily.where(F.col("date").isNotNull())
    geo = clean_mapping(mapping).where(F.col("city").isNotNull()).select("city", *keys).distinct()
    joined = daily.join(guarded_broadcast(geo), "city", "left")
    extra = [k for k in keys if k != "state"]
    return joined.select("state", *extra, *daily.columns).withColumn("season", season_of("month"))


def city_days_any_state(readings: DataFrame) -> DataFrame:
    """Daily rows with a date, one per (city, date), for analyses across all cities."""
    return daily_measures(readings).where(F.col("date").isNotNull())


def with_season(daily: DataFrame) -> DataFrame:
    """Add the season of each row's month."""
    return daily.withColumn("season", season_of("month"))
