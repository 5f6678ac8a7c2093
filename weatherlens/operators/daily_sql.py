"""Reference SQL of the daily table, for DuckDB over `readings` and `city_mapping`.

Each constant is a `WITH` prefix whose last relation, `daily_weather`, is the
daily table. It restates the rules of the daily job directly (merge the
multi-file cities per timestamp text, then roll up per day) so tests can
compare the one-pass Spark plan against it. DuckDB has no `initcap`, so the
capitalisation is spelled out with a list lambda.
"""

from __future__ import annotations

_MEANS = (
    "temperature_2m relative_humidity_2m dew_point_2m apparent_temperature cloud_cover "
    "cloud_cover_low cloud_cover_mid cloud_cover_high wind_speed_10m wind_speed_100m"
).split()
_SUMS = ("precipitation", "rain", "snowfall", "snow_depth")
_DIRS = ("wind_direction_10m", "wind_direction_100m")
_ORDER = (
    "temperature_2m relative_humidity_2m dew_point_2m apparent_temperature precipitation rain "
    "snowfall snow_depth cloud_cover cloud_cover_low cloud_cover_mid cloud_cover_high "
    "wind_speed_10m wind_speed_100m wind_direction_10m wind_direction_100m wind_gusts_10m"
).split()


def initcap_sql(x: str) -> str:
    """DuckDB expression capitalising each space-separated word, rest lower case."""
    return (
        f"array_to_string(list_transform(string_split({x}, ' '), "
        f"lambda w: concat(upper(w[1]), lower(w[2:]))), ' ')"
    )


def city_key_sql(x: str) -> str:
    """DuckDB expression of the city join key."""
    return f"replace({initcap_sql(f'replace({x}, {chr(39)}%20{chr(39)}, {chr(39)} {chr(39)})')}, ' ', '')"


CITY_FROM_PATH_SQL = city_key_sql(r"regexp_extract(file_only, '/([^/]+?)(?:_\d+)?\.csv$', 1)")

INSTANT_SQL = """CASE
    WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}')
      THEN try_strptime(replace(date, 'T', ' '), '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
      THEN try_strptime(date, '%Y-%m-%dT%H:%M:%SZ')
    WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}[+-]\\d{2}:\\d{2}')
      THEN timezone('UTC', try_strptime(date, '%Y-%m-%dT%H:%M:%S%z'))
  END"""


def _circ(sin_expr: str, cos_expr: str) -> str:
    return (
        f"CASE WHEN ({sin_expr}) IS NULL OR (abs({sin_expr}) < 1e-12 AND abs({cos_expr}) < 1e-12) THEN NULL "
        f"ELSE (degrees(atan2({sin_expr}, {cos_expr})) + 360) % 360 END"
    )


def fixed_point_sql(x: str) -> str:
    """DuckDB expression: the value in millionths when it is a short finite decimal, else null."""
    return (
        f"CASE WHEN isfinite({x}) AND abs({x}) < 1e6 AND abs({x} * 1e6 - round({x} * 1e6)) < 1e-3 "
        f"THEN round({x} * 1e6) END"
    )


def exact_sum_sql(x: str) -> str:
    """DuckDB aggregate: sum, exact for short decimals."""
    q = fixed_point_sql(x)
    return f"(CASE WHEN count({x}) = count({q}) THEN sum({q}) / 1e6 ELSE sum({x}) END)"


def exact_avg_sql(x: str) -> str:
    """DuckDB aggregate: mean, exact before its final rounding for short decimals."""
    q = fixed_point_sql(x)
    return f"(CASE WHEN count({x}) = count({q}) THEN sum({q}) / (count({x}) * 1e6) ELSE avg({x}) END)"


def _daily_sql(offset_minutes: int = 0, depth: str = "sum", circular: bool = False, unique: bool = False) -> str:
    # Hourly values: in millionths (exact for short decimals) except circular directions,
    # which stay in degrees, and `gmax`, the gust value the daily peak is taken over.
    merge_cols, single_cols = [], []
    for m in _ORDER:
        if circular and m in _DIRS:
            merge_cols.append(f"{_circ(f'avg(sin(radians({m})))', f'avg(cos(radians({m})))')} AS {m}")
            single_cols.append(m)
        else:
            q = fixed_point_sql(m)
            merge_cols.append(f"CASE WHEN count({m}) = count({q}) THEN sum({q}) / count({m}) ELSE sum({m}) * 1e6 / count({m}) END AS {m}")
            single_cols.append(f"coalesce({q}, {m} * 1e6) AS {m}")
    merge_cols.append("wind_gusts_10m / 1e6 AS gmax")
    single_cols.append("wind_gusts_10m / 1e6 AS gmax")
    day_cols = []
    for m in _ORDER:
        if circular and m in _DIRS:
            day_cols.append(f"{_circ(f'avg(sin(radians({m})))', f'avg(cos(radians({m})))')} AS {m}")
        elif m in _MEANS or m in _DIRS or (m == "snow_depth" and depth == "mean"):
            day_cols.append(f"sum({m}) / (count({m}) * 1e6) AS {m}")
        elif m in _SUMS:
            day_cols.append(f"sum({m}) / 1e6 AS {m}")
        else:
            day_cols.append(f"max(gmax) AS {m}")
    cols = ", ".join(_ORDER) + ", gmax"
    shift = f" + INTERVAL {offset_minutes} MINUTE" if offset_minutes else ""
    if unique:
        geo_src = """(SELECT city, state, latitude, longitude, region FROM (
        SELECT *, row_number() OVER (PARTITION BY city ORDER BY state ASC NULLS LAST,
          latitude ASC NULLS LAST, longitude ASC NULLS LAST, region ASC NULLS LAST) AS rn
        FROM geo WHERE city IS NOT NULL) WHERE rn = 1)"""
    else:
        geo_src = "geo"
    return f"""WITH obs AS (
  SELECT date, file_only, {CITY_FROM_PATH_SQL} AS city,
    {", ".join(m if m != "snow_depth" else "CASE WHEN snow_depth IS NULL OR isnan(snow_depth) THEN 0.0 ELSE snow_depth END AS snow_depth" for m in _ORDER)}
  FROM readings WHERE file_only IS NOT NULL
),
prof AS (SELECT city, count(DISTINCT file_only) AS n_files FROM obs GROUP BY city),
merged0 AS (
  SELECT city, date, {", ".join(merge_cols[:-1])}
  FROM obs WHERE city IN (SELECT city FROM prof WHERE n_files > 1) GROUP BY city, date
),
merged AS (SELECT *, {merge_cols[-1]} FROM merged0),
single AS (
  SELECT city, date, {", ".join(single_cols[:-1])}, wind_gusts_10m AS gmax
  FROM obs WHERE city IN (SELECT city FROM prof WHERE n_files = 1)
),
hourly AS (
  SELECT city, date, {cols} FROM merged
  UNION ALL
  SELECT city, date, {cols} FROM single
),
stamped AS (SELECT *, CAST(({INSTANT_SQL}){shift} AS DATE) AS day FROM hourly),
daily AS (
  SELECT city, day AS date, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
    {", ".join(day_cols)}
  FROM stamped GROUP BY city, day
),
geo AS (
  SELECT {city_key_sql("city")} AS city, {initcap_sql("state")} AS state,
    TRY_CAST(trim(latitude) AS DOUBLE) AS latitude, TRY_CAST(trim(longitude) AS DOUBLE) AS longitude,
    {initcap_sql("region")} AS region
  FROM city_mapping
),
daily_weather AS (
  SELECT d.city, d.date, d.year, d.month, {", ".join("d." + m for m in _ORDER)},
    g.state, g.latitude, g.longitude, g.region,
    CASE WHEN d.month IN (12, 1, 2) THEN 'Winter' WHEN d.month IN (3, 4, 5) THEN 'Summer'
         WHEN d.month IN (6, 7, 8, 9) THEN 'Monsoon' ELSE 'Post-Monsoon' END AS season
  FROM daily d LEFT JOIN {geo_src} g ON d.city = g.city
)"""


# The daily table as published.
DAILY_WEATHER_SQL = _daily_sql()
# Days, years, months and seasons cut at UTC+05:30.
DAILY_WEATHER_LOCAL_DAYS_SQL = _daily_sql(offset_minutes=330)
# Snow depth reduced as a daily mean.
DAILY_WEATHER_DEPTH_AS_LEVEL_SQL = _daily_sql(depth="mean")
# Wind directions averaged as angles in both stages.
DAILY_WEATHER_CIRCULAR_WIND_SQL = _daily_sql(circular=True)
# At most one geography per city.
DAILY_WEATHER_UNIQUE_MAPPING_SQL = _daily_sql(unique=True)

# Daily rows with a date, kept once per state, city and date; appended to a daily prefix.
CITY_DAYS_SQL = """,
city_days AS (
  SELECT DISTINCT ON (state, city, date) * FROM daily_weather WHERE date IS NOT NULL
)"""

# Complete queries returning the daily table and its variants.
BUILD_DAILY_WEATHER_SQL = DAILY_WEATHER_SQL + "\nSELECT * FROM daily_weather"
LOCAL_DAYS_DAILY_WEATHER_SQL = DAILY_WEATHER_LOCAL_DAYS_SQL + "\nSELECT * FROM daily_weather"
DEPTH_AS_LEVEL_DAILY_WEATHER_SQL = DAILY_WEATHER_DEPTH_AS_LEVEL_SQL + "\nSELECT * FROM daily_weather"
CIRCULAR_WIND_DAILY_WEATHER_SQL = DAILY_WEATHER_CIRCULAR_WIND_SQL + "\nSELECT * FROM daily_weather"
UNIQUE_MAPPING_DAILY_WEATHER_SQL = DAILY_WEATHER_UNIQUE_MAPPING_SQL + "\nSELECT * FROM daily_weather"

# The cleaned city list.
CLEAN_CITY_MAPPING_SQL = f"""SELECT {city_key_sql("city")} AS city, {initcap_sql("state")} AS state,
  TRY_CAST(trim(latitude) AS DOUBLE) AS latitude, TRY_CAST(trim(longitude) AS DOUBLE) AS longitude,
  {initcap_sql("region")} AS region
FROM city_mapping"""
