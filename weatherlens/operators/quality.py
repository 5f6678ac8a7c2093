"""Analyses of the raw hourly readings: coverage, duplicates, spellings, agreement, validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from weatherlens.functions import day_of, hour_of, is_number, parse_instant
from weatherlens.operators.clean import clean_mapping, with_city
from weatherlens.operators.daily_sql import CITY_FROM_PATH_SQL, DAILY_WEATHER_SQL, INSTANT_SQL, city_key_sql
from weatherlens.operators.reconcile import gap_to_extremes, merged_files
from weatherlens.plans import guarded_broadcast, shared_dir
from weatherlens.schema import MEASURES, READINGS_SCHEMA


def readable(readings: DataFrame) -> DataFrame:
    """Readings with a path and a readable instant, with city, UTC day and hour."""
    inst = parse_instant("date")
    rows = readings.where(F.col("file_only").isNotNull()).withColumn("instant", inst).where(F.col("instant").isNotNull())
    return with_city(rows).withColumns({"day": day_of("instant"), "hour": hour_of("instant")})


def diurnal_temperature_range(readings: DataFrame) -> DataFrame:
    """Spread between the warmest and coolest hourly temperature per city and UTC day."""
    t = F.col("temperature_2m")
    rows = readable(readings).where(is_number(t))
    return rows.groupBy("city", F.col("day").alias("date")).agg(
        F.min(t).alias("temp_min"),
        F.max(t).alias("temp_max"),
        (F.max(t) - F.min(t)).alias("dtr"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def hourly_climatology(readings: DataFrame) -> DataFrame:
    """Mean temperature and humidity by UTC month and hour of day per city."""
    rows = readable(readings).withColumn("month", F.month("day"))
    return rows.groupBy("city", "month", "hour").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("temperature_2m").alias("mean_temp"),
        F.avg("relative_humidity_2m").alias("mean_humidity"),
    )


def city_day_completeness(readings: DataFrame) -> DataFrame:
    """Readings, files and distinct UTC hours per city-day before roll-up.

    Rows are counted per file first, with the hours present as bits of one
    number, so a city-day never gathers its file paths.
    """
    hours = F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("hour").cast("int"))).alias("hours")
    per_file = readable(readings).groupBy("city", F.col("day").alias("date"), "file_only").agg(F.count(F.lit(1)).alias("n"), hours)
    out = per_file.groupBy("city", "date").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_files"),
        F.bit_count(F.bit_or("hours")).cast("long").alias("n_hours"),
    )
    return out.withColumn("complete", F.col("n_hours") == 24)


def missing_city_days(readings: DataFrame) -> DataFrame:
    """Runs of calendar days without any reading between a city's first and last day."""
    days = readable(readings).select("city", "day").distinct()
    nxt = F.lead("day").over(Window.partitionBy("city").orderBy("day"))
    gaps = days.withColumn("next_day", nxt).where(F.date_diff("next_day", "day") > 1)
    return gaps.select(
        "city",
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub("next_day", 1).alias("gap_end"),
        (F.date_diff("next_day", "day") - 1).cast("int").alias("gap_days"),
    )


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """File and timestamp texts occurring more than once, and whether the repeats disagree.

    Measures travel as 128 bits of hash beside a mask of the missing ones, not
    as full rows, and all steps run on one partitioning. One sort, which can spill to disk, finds the
    repeated texts; only their rows are grouped. Null counts as equal to null and NaN as equal to NaN.
    """
    missing = sum((F.when(F.col(m).isNull(), 1 << i).otherwise(0) for i, m in enumerate(MEASURES)), F.lit(0))
    rows = readings.where(F.col("file_only").isNotNull() & F.col("date").isNotNull()).select(
        "file_only", "date", missing.alias("missing"), F.xxhash64(*MEASURES).alias("key"), F.xxhash64(F.lit("check"), *MEASURES).alias("check")
    )
    n_rows = F.count(F.lit(1)).over(Window.partitionBy("file_only", "date"))
    repeated = rows.repartition("file_only", "date").withColumn("n_rows", n_rows).where("n_rows > 1")
    full = repeated.groupBy("file_only", "date", "missing", "key", "check").agg(F.count(F.lit(1)).alias("n"))
    out = full.groupBy("file_only", "date").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return out.withColumn("conflicting", F.col("n_distinct") > 1)


# Timestamp shapes audited per file: plain UTC, UTC with 'Z', and a stated offset.
PLAIN_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ZULU_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
OFFSET_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"


def date_spelling_audit(readings: DataFrame) -> DataFrame:
    """How each source file spells its timestamps, and how many cannot be read."""
    d = F.col("date")
    plain, zulu, offset = d.rlike(PLAIN_SHAPE), d.rlike(ZULU_SHAPE), d.rlike(OFFSET_SHAPE)
    return readings.groupBy("file_only").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(plain).alias("n_plain"),
        F.count_if(zulu).alias("n_zulu"),
        F.count_if(offset).alias("n_offset"),
        F.count_if(d.isNotNull() & ~plain & ~zulu & ~offset).alias("n_other"),
        F.count_if(d.isNull()).alias("n_null"),
        F.count_if(parse_instant(d).isNull()).alias("n_unreadable"),
    )


def data_freshness(readings: DataFrame) -> DataFrame:
    """Span of each city's readings and its lag behind the newest reading overall."""
    rows = readable(readings)
    per_city = rows.groupBy("city").agg(
        F.min("instant").alias("first_reading"),
        F.max("instant").alias("last_reading"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("file_only").alias("n_files"),
    )
    newest = per_city.select(F.max("last_reading")).scalar()
    lag = F.floor((F.unix_seconds(newest) - F.unix_seconds("last_reading")) / 3600).cast("long")
    return per_city.withColumn("lag_hours", lag)


def unmapped_cities(readings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Cities with readings but no entry in the cleaned city list.

    Readings are first reduced to one row per city, then anti-joined against
    the list's keys.
    """
    rows = with_city(readings.where(F.col("file_only").isNotNull())).withColumn("day", day_of(parse_instant("date")))
    per_city = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("file_only").alias("n_files"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    keys = clean_mapping(mapping).where(F.col("city").isNotNull()).select("city").distinct()
    return per_city.join(guarded_broadcast(keys), "city", "left_anti")


def cities_per_state(readings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Number of cities with a dated reading per state; unlisted cities count under the null state.

    Readings shrink to one row per city before any shuffle, so counting exactly costs no more than a sketch.
    """
    rows = with_city(readings.where(F.col("file_only").isNotNull()).select("file_only", "date"))
    cities = rows.where(parse_instant("date").isNotNull()).select("city").distinct()
    listed = clean_mapping(mapping).where(F.col("city").isNotNull()).select("city", "state").distinct()
    return cities.join(guarded_broadcast(listed), "city", "left").groupBy("state").agg(F.count(F.lit(1)).alias("approx_cities"))


def _shortened(names: Column, rounds: int) -> Column:
    """All texts left of a name after deleting up to `rounds` characters, the name included."""
    found = F.array(names)
    for _ in range(rounds):
        less = F.flatten(F.transform(found, lambda text: F.when(
            F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))),
        ).otherwise(F.array().cast("array<string>"))))
        found = F.array_union(found, less)
    return found


def suggest_city_matches(readings: DataFrame, mapping: DataFrame, max_distance: int = 2) -> DataFrame:
    """The listed cities whose names are nearest to each unlisted city's, at most `max_distance` edits away.

    Names within that distance become equal once at most that many characters are deleted
    from each, so only cities that share such a shortened name are compared. A
    city without a suggestion keeps one row with nulls.
    """
    unlisted = unmapped_cities(readings, mapping).where("city != ''").select("city", "n_rows").checkpoint()
    listed = clean_mapping(mapping).where("city != ''").select(F.col("city").alias("candidate")).distinct()
    ours = unlisted.select("city", F.explode(_shortened(F.lower("city"), max_distance)).alias("short"))
    theirs = listed.select("candidate", F.explode(_shortened(F.lower("candidate"), max_distance)).alias("short"))
    pairs = ours.join(theirs, "short").select("city", "candidate").distinct().withColumn("distance", F.levenshtein(F.lower("city"), F.lower("candidate")))
    near = pairs.where(F.col("distance") <= max_distance).withColumn("least", F.min("distance").over(Window.partitionBy("city"))).where("distance = least")
    return unlisted.join(near, "city", "left").select("city", "candidate", "distance", "n_rows")


def ambiguous_city_mappings(mapping: DataFrame) -> DataFrame:
    """City keys the cleaned list maps more than once."""
    geo = clean_mapping(mapping).where(F.col("city").isNotNull())
    variant = F.struct("state", "latitude", "longitude", "region")
    out = geo.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(variant).alias("n_variants"),
        F.array_sort(F.collect_set("state")).alias("states"),
    )
    return out.where(F.col("n_rows") > 1)


def _pair_abs_sum(x: Column, part: list[str]) -> Column:
    """Sum over unordered pairs of |x_i - x_j| within a window partition, from sorted ranks; null values take no part."""
    ranked = Window.partitionBy(*part).orderBy(x.asc_nulls_last())
    n = F.count(x).over(ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return x * (2 * F.row_number().over(ranked) - n - 1)


def source_agreement(readings: DataFrame) -> DataFrame:
    """How far overlapping files of one city disagree on temperature at the same timestamp text.

    Pairs are never materialised. Per (city, timestamp) the counts follow from
    n(n-1)/2 less the pairs within one file; the sum of absolute differences
    over pairs follows from sorted ranks (sum of x_k (2k - n - 1)), again less
    the within-file part; the largest difference across files follows from
    each file's extremes against those of the timestamp. Cities with a single file have no pairs
    and are left out before the one shuffle, in which files travel as numbers.
    """
    t = F.col("temperature_2m")
    known = readings.where(F.col("file_only").isNotNull() & F.col("date").isNotNull())
    rows = known.join(merged_files(known), "file_only").select("city", "date", "file_no", F.when(is_number(t), t).alias("x"))
    g, gf = ["city", "date"], ["city", "date", "file_no"]
    x = F.col("x")
    ranked = rows.repartition(*g).withColumn("file_part", _pair_abs_sum(x, gf)).withColumn("all_part", _pair_abs_sum(x, g))
    per_file = ranked.groupBy(*gf).agg(
        F.count(F.lit(1)).alias("n"), F.count("x").alias("v"), F.max("x").alias("high_x"), F.min("x").alias("low_x"),
        F.sum("all_part").alias("all_part"), F.sum("file_part").alias("file_part"),
    )
    per_file = per_file.withColumn("spread", gap_to_extremes(F.col("high_x"), F.col("low_x"), Window.partitionBy(*g)))
    stamps = per_file.groupBy(*g).agg(
        ((F.sum("n") * (F.sum("n") - 1) - F.sum(F.col("n") * (F.col("n") - 1))) / 2).cast("long").alias("n_pairs"),
        ((F.sum("v") * (F.sum("v") - 1) - F.sum(F.col("v") * (F.col("v") - 1))) / 2).cast("long").alias("n_compared"),
        F.max("spread").alias("max_diff"),
        (F.sum("all_part") - F.sum("file_part")).alias("abs_sum"),
    )
    out = stamps.where(F.col("n_pairs") > 0).groupBy("city").agg(
        F.sum("n_pairs").alias("n_pairs"),
        F.sum("n_compared").alias("n_compared"),
        F.sum(F.when(F.col("n_compared") > 0, F.col("abs_sum"))).alias("abs_sum"),
        F.max("max_diff").alias("max_abs_diff"),
    )
    mean = F.when(F.col("n_compared") > 0, F.col("abs_sum") / F.col("n_compared"))
    return out.select("city", "n_pairs", "n_compared", mean.alias("mean_abs_diff"), "max_abs_diff")


def gap_fill_hourly_temperature(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Straight-line temperature for whole hours missing inside short gaps of each file.

    One pass over each file's readable whole-hour instants (same-instant rows
    averaged): for every pair of consecutive instants more than an hour apart,
    the hours between them have no readable row; they are filled when the
    surrounding valid temperatures are at most `max_gap_hours` apart. The
    next valid value of such a gap is within as many rows, since instants are
    whole hours, so one order of the rows serves both sides.
    """
    t = F.col("temperature_2m")
    rows = (
        readings.where(F.col("file_only").isNotNull())
        .withColumn("instant", parse_instant("date"))
        .where(F.col("instant").isNotNull())
        .withColumn("u", F.unix_seconds("instant"))
        .where(F.pmod("u", F.lit(3600)) == 0)
    )
    stamps = rows.groupBy("file_only", "u").agg(F.avg(F.when(is_number(t), t)).alias("temp"))
    up = Window.partitionBy("file_only").orderBy("u")
    soon = up.rowsBetween(1, max_gap_hours)
    vu = F.when(F.col("temp").isNotNull(), F.col("u"))
    stamps = stamps.withColumns(
        {
            "next_u": F.lead("u").over(up),
            "t1": F.last(vu, ignorenulls=True).over(up.rowsBetween(Window.unboundedPreceding, 0)),
            "y1": F.last("temp", ignorenulls=True).over(up.rowsBetween(Window.unboundedPreceding, 0)),
            "t2": F.first(vu, ignorenulls=True).over(soon),
            "y2": F.first("temp", ignorenulls=True).over(soon),
        }
    )
    span = F.col("t2") - F.col("t1")
    gaps = stamps.where(
        (F.col("next_u") - F.col("u") > 3600) & F.col("t1").isNotNull() & F.col("t2").isNotNull()
        & (span > 3600) & (span <= max_gap_hours * 3600)
    )
    hours = gaps.withColumn("h", F.explode(F.sequence(F.col("u") + 3600, F.col("next_u") - 3600, F.lit(3600))))
    temp = F.col("y1") + (F.col("y2") - F.col("y1")) * (F.col("h") - F.col("t1")) / span
    return hours.select("file_only", F.timestamp_seconds("h").alias("observed_at"), temp.alias("temperature_2m"))


# Validation checks in order; the first that fails names the reason.
TEMPERATURE_LIMITS = (-60.0, 60.0)
HUMIDITY_LIMITS = (0.0, 100.0)


def with_reason(readings: DataFrame) -> DataFrame:
    """Add `reason`, the first failed check of each reading, null when every check passes."""
    path, t, h = F.col("file_only"), F.col("temperature_2m"), F.col("relative_humidity_2m")
    other_nan = F.lit(False)
    for m in MEASURES:
        if m not in ("temperature_2m", "relative_humidity_2m"):
            other_nan = other_nan | F.coalesce(F.isnan(m), F.lit(False))
    reason = (
        F.when(path.isNull(), "null_path")
        .when(~path.rlike(r"/[^/]+\.csv$"), "bad_path")
        .when(parse_instant("date").isNull(), "bad_date")
        .when(F.isnan(t) | (t < TEMPERATURE_LIMITS[0]) | (t > TEMPERATURE_LIMITS[1]), "temperature_range")
        .when(F.isnan(h) | (h < HUMIDITY_LIMITS[0]) | (h > HUMIDITY_LIMITS[1]), "humidity_range")
        .when(other_nan, "nan_value")
    )
    return readings.withColumn("reason", reason)


def validate_readings(readings: DataFrame) -> DataFrame:
    """Quarantined readings: every input row that fails a check, with all columns and the reason."""
    cols = [f.name for f in READINGS_SCHEMA.fields]
    return with_reason(readings).where(F.col("reason").isNotNull()).select(*cols, "reason")


def split_readings(readings: DataFrame, path: str) -> DataFrame:
    """Write all readings in one pass, with a folder for each outcome; return row counts per reason.

    Clean rows are in `<path>/reason=ok`, which the daily job can read; the other folders hold
    the quarantined rows. Together they are exactly the input. Counting reads file footers only.
    """
    cols = [f.name for f in READINGS_SCHEMA.fields]
    tagged = with_reason(readings).select(*cols, F.coalesce("reason", F.lit("ok")).alias("reason"))
    tagged.write.mode("overwrite").partitionBy("reason").parquet(path)
    return readings.sparkSession.read.schema(tagged.schema).parquet(path).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


def quarantined_readings(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined rows, with their reason, that `split_readings` stored under `path`."""
    schema = StructType([*READINGS_SCHEMA.fields, StructField("reason", StringType())])
    return spark.read.schema(schema).parquet(path).where("reason <> 'ok'")


def with_repairs(quarantined: DataFrame) -> DataFrame:
    """Quarantined readings with every certain repair made, `repaired` (the columns changed, sorted) and what is still wrong as `reason`.

    A path gets its extension in lower case. `DD/MM/YYYY HH:MM` and an hour of 24 become plain
    timestamps, if that day and time exist. Temperatures and humidities out of range, and NaN in any measure, become null.
    """
    text = F.col("date")
    slashed = F.regexp_replace(text, r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2})$", "$3-$2-$1 $4:00")
    midnight = F.concat(F.date_add(F.substring(text, 1, 10).try_cast("date"), 1).cast("string"), F.lit(" 00:00:00"))
    spelt = F.when(text.rlike(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"), slashed).when(text.rlike(r"^\d{4}-\d{2}-\d{2} 24:00:00$"), midnight)
    # Each step is a column of its own: nested into one another, the expressions would outgrow compiled code.
    new = {"date": F.when(parse_instant("spelt").isNotNull(), F.col("spelt")).otherwise(text), "file_only": F.regexp_replace("file_only", r"(?i)\.csv$", ".csv")}
    limits = {"temperature_2m": TEMPERATURE_LIMITS, "relative_humidity_2m": HUMIDITY_LIMITS}
    for m in MEASURES:
        low, high = limits.get(m, (float("-inf"), float("inf")))
        new[m] = F.when(~F.isnan(m) & F.col(m).between(low, high), F.col(m))
    mended = quarantined.drop("reason").withColumn("spelt", spelt).withColumns({f"new_{name}": value for name, value in new.items()})
    names = F.array_compact(F.array(*[F.when(~F.col(name).eqNullSafe(F.col(f"new_{name}")), name) for name in sorted(new)]))
    replaced = mended.withColumn("repaired", names).withColumns({name: F.col(f"new_{name}") for name in new})
    return with_reason(replaced.drop("spelt", *[f"new_{name}" for name in new]))


def store_repairs(quarantined: DataFrame, path: str) -> DataFrame:
    """Store quarantined readings anew and return the repaired ones, with the columns changed.

    `<path>/repaired` holds rows that pass every check after repair, as readings that the daily job can read.
    `<path>/quarantine` holds the others unchanged, with their reason. Running it again replaces both.
    """
    cols = [f.name for f in READINGS_SCHEMA.fields]
    before = F.struct(*cols, "reason").alias("before")
    shared_dir(quarantined.sparkSession)
    both = with_repairs(quarantined.withColumn("before", before)).checkpoint()  # repaired and checked once for both writes
    both.where("reason is null").select(*cols, "repaired").write.mode("overwrite").parquet(f"{path}/repaired")
    both.where("reason is not null").select("before.*").write.mode("overwrite").parquet(f"{path}/quarantine")
    return quarantined.sparkSession.read.parquet(f"{path}/repaired")


def approx_top_cities_by_readings(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Cities holding at least `min_share` of all readings, with their counts and shares.

    Counting per city combines map-side, so the shuffle carries one row per
    city and task whatever the skew, and the counts come out exact, which
    meets any error allowance.
    """
    per_file = readings.where(F.col("file_only").isNotNull()).groupBy("file_only").agg(F.count(F.lit(1)).alias("n"))
    counts = with_city(per_file).groupBy("city").agg(F.sum("n").cast("long").alias("approx_rows"))
    total = counts.select(F.sum("approx_rows")).scalar()
    return counts.where(F.col("approx_rows") >= total * min_share).withColumn(
        "share", F.col("approx_rows") / total
    )


# Compass sectors of 45 degrees centred on north, clockwise.
SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def wind_rose(readings: DataFrame) -> DataFrame:
    """Share of readings and mean wind speed per compass sector and city.

    Multi-file cities use their merged readings (one averaged reading per
    timestamp text), single-file cities their readings as they are. One scan
    serves both: single-file readings are counted per sector directly, merged
    readings per timestamp first.
    """
    obs = readings.where(F.col("file_only").isNotNull()).select(
        "file_only", "date", F.col("wind_direction_10m").alias("d"), F.col("wind_speed_10m").alias("s")
    )
    d = F.col("d")
    flagged = with_city(obs)

    def sector(x: Column) -> Column:
        return F.floor(F.pmod(x + 22.5, F.lit(360.0)) / 45).cast("int")

    key = F.when(F.col("is_multi"), F.col("date")).alias("mkey")
    raw_sector = F.when(~F.col("is_multi") & is_number(d), sector(d)).alias("raw_sector")
    first = flagged.groupBy("city", "is_multi", key, raw_sector).agg(
        F.count(F.lit(1)).alias("n"), F.sum("s").alias("ss"), F.count("s").alias("cs"),
        F.avg("d").alias("md"), F.avg("s").alias("ms"),
    )
    multi_row = F.col("is_multi")
    merged_ok = multi_row & is_number(F.col("md"))
    with_sector = first.where((~multi_row & F.col("raw_sector").isNotNull()) | merged_ok).withColumn(
        "sector_id", F.when(multi_row, sector(F.col("md"))).otherwise(F.col("raw_sector"))
    )
    per = with_sector.groupBy("city", "sector_id").agg(
        F.sum(F.when(multi_row, F.lit(1)).otherwise(F.col("n"))).alias("n_rows"),
        F.sum(F.when(multi_row, F.col("ms")).otherwise(F.col("ss"))).alias("speed_sum"),
        F.sum(F.when(multi_row, F.col("ms").isNotNull().cast("long")).otherwise(F.col("cs"))).alias("speed_n"),
    )
    total = F.sum("n_rows").over(Window.partitionBy("city"))
    label = F.element_at(F.array(*[F.lit(x) for x in SECTORS]), F.col("sector_id") + 1)
    return per.select(
        "city",
        label.alias("sector"),
        F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("n_rows") / total).alias("share"),
        F.try_divide(F.col("speed_sum"), F.col("speed_n")).alias("mean_speed"),
    )


# Reference SQL for DuckDB over `readings` and `city_mapping`.

_READABLE_SQL = f"""WITH r0 AS (
  SELECT *, {CITY_FROM_PATH_SQL} AS city, {INSTANT_SQL} AS instant FROM readings WHERE file_only IS NOT NULL),
r AS (SELECT *, CAST(instant AS DATE) AS day, CAST(hour(instant) AS INTEGER) AS hour FROM r0 WHERE instant IS NOT NULL)
"""

DIURNAL_TEMPERATURE_RANGE_SQL = _READABLE_SQL + """
SELECT city, day AS date, min(temperature_2m) AS temp_min, max(temperature_2m) AS temp_max,
  max(temperature_2m) - min(temperature_2m) AS dtr, count(*) AS n_readings
FROM r WHERE temperature_2m IS NOT NULL AND NOT isnan(temperature_2m) GROUP BY city, day"""

HOURLY_CLIMATOLOGY_SQL = _READABLE_SQL + """
SELECT city, CAST(month(day) AS INTEGER) AS month, hour, count(*) AS n_readings, avg(temperature_2m) AS mean_temp,
  avg(relative_humidity_2m) AS mean_humidity
FROM r GROUP BY ALL"""

CITY_DAY_COMPLETENESS_SQL = _READABLE_SQL + """
SELECT city, day AS date, count(*) AS n_rows, count(DISTINCT file_only) AS n_files, count(DISTINCT hour) AS n_hours,
  count(DISTINCT hour) = 24 AS complete
FROM r GROUP BY city, day"""

MISSING_CITY_DAYS_SQL = _READABLE_SQL + """,
d AS (SELECT DISTINCT city, day FROM r),
n AS (SELECT city, day, lead(day) OVER (PARTITION BY city ORDER BY day) AS nd FROM d)
SELECT city, day + 1 AS gap_start, nd - 1 AS gap_end, CAST(nd - day - 1 AS INTEGER) AS gap_days
FROM n WHERE nd - day > 1"""

DUPLICATE_READINGS_SQL = """
SELECT file_only, date, sum(n) AS n_rows, count(*) AS n_distinct, count(*) > 1 AS conflicting FROM (
  SELECT file_only, date, count(*) AS n FROM readings WHERE file_only IS NOT NULL AND date IS NOT NULL
  GROUP BY file_only, date, temperature_2m, relative_humidity_2m, dew_point_2m, apparent_temperature, precipitation, rain,
    snowfall, snow_depth, pressure_msl, surface_pressure, cloud_cover, cloud_cover_low, cloud_cover_mid,
    cloud_cover_high, wind_speed_10m, wind_speed_100m, wind_direction_10m, wind_direction_100m, wind_gusts_10m)
GROUP BY file_only, date HAVING sum(n) > 1"""

DATE_SPELLING_AUDIT_SQL = f"""
SELECT file_only, count(*) AS n_rows,
  CAST(count_if(regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')) AS BIGINT) AS n_plain,
  CAST(count_if(regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z')) AS BIGINT) AS n_zulu,
  CAST(count_if(regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}[+-]\\d{{2}}:\\d{{2}}')) AS BIGINT) AS n_offset,
  CAST(count_if(date IS NOT NULL AND NOT regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
    AND NOT regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z')
    AND NOT regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}[+-]\\d{{2}}:\\d{{2}}')) AS BIGINT) AS n_other,
  CAST(count_if(date IS NULL) AS BIGINT) AS n_null,
  CAST(count_if(({INSTANT_SQL}) IS NULL) AS BIGINT) AS n_unreadable
FROM readings GROUP BY file_only"""

DATA_FRESHNESS_SQL = _READABLE_SQL + """,
c AS (SELECT city, min(instant) AS first_reading, max(instant) AS last_reading, count(*) AS n_rows,
        count(DISTINCT file_only) AS n_files FROM r GROUP BY city)
SELECT *, CAST(floor(date_diff('second', last_reading, (SELECT max(last_reading) FROM c)) / 3600) AS BIGINT) AS lag_hours FROM c"""

UNMAPPED_CITIES_SQL = f"""WITH r AS (
  SELECT *, {CITY_FROM_PATH_SQL} AS city, CAST({INSTANT_SQL} AS DATE) AS day FROM readings WHERE file_only IS NOT NULL)
SELECT city, count(*) AS n_rows, count(DISTINCT file_only) AS n_files, min(day) AS first_day, max(day) AS last_day
FROM r WHERE city NOT IN (SELECT {city_key_sql("city")} FROM city_mapping WHERE city IS NOT NULL)
GROUP BY city"""

# Reference SQL for DuckDB: distinct cities per state in the daily table.
CITIES_PER_STATE_SQL = DAILY_WEATHER_SQL + "\nSELECT state, count(DISTINCT city) FROM daily_weather WHERE date IS NOT NULL GROUP BY state"

SUGGEST_CITY_MATCHES_SQL = f"""WITH u AS ({UNMAPPED_CITIES_SQL}),
g AS (SELECT DISTINCT {city_key_sql('city')} AS candidate FROM city_mapping),
p AS (SELECT u.city, candidate, levenshtein(lower(u.city), lower(candidate)) AS distance FROM u JOIN g ON candidate <> ''),
n AS (SELECT * FROM p WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY city))
SELECT u.city, candidate, distance, n_rows FROM u LEFT JOIN n USING (city) WHERE u.city <> ''"""

AMBIGUOUS_CITY_MAPPINGS_SQL = f"""WITH g AS (
  SELECT {city_key_sql("city")} AS city,
    array_to_string(list_transform(string_split(state, ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') AS state,
    TRY_CAST(trim(latitude) AS DOUBLE) AS latitude, TRY_CAST(trim(longitude) AS DOUBLE) AS longitude,
    array_to_string(list_transform(string_split(region, ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') AS region
  FROM city_mapping WHERE city IS NOT NULL)
SELECT city, count(*) AS n_rows, count(DISTINCT {{'s': state, 'a': latitude, 'o': longitude, 'r': region}}) AS n_variants,
  list_sort(list_distinct(list(state) FILTER (WHERE state IS NOT NULL))) AS states
FROM g GROUP BY city HAVING count(*) > 1"""

SOURCE_AGREEMENT_SQL = f"""WITH r AS (
  SELECT row_number() OVER () AS id, {CITY_FROM_PATH_SQL} AS city, date, file_only,
    CASE WHEN NOT isnan(temperature_2m) THEN temperature_2m END AS x
  FROM readings WHERE file_only IS NOT NULL AND date IS NOT NULL),
p AS (SELECT a.city, a.x AS xa, b.x AS xb FROM r a JOIN r b
      ON a.city = b.city AND a.date = b.date AND a.file_only < b.file_only)
SELECT city, count(*) AS n_pairs, count(abs(xa - xb)) AS n_compared, avg(abs(xa - xb)) AS mean_abs_diff,
  max(abs(xa - xb)) AS max_abs_diff
FROM p GROUP BY city"""

GAP_FILL_HOURLY_TEMPERATURE_SQL = f"""WITH r AS (
  SELECT file_only, epoch({INSTANT_SQL}) AS u, temperature_2m AS t FROM readings WHERE file_only IS NOT NULL),
s AS (SELECT file_only, u, avg(CASE WHEN NOT isnan(t) THEN t END) AS temp FROM r
      WHERE u IS NOT NULL AND u % 3600 = 0 GROUP BY file_only, u),
v AS (SELECT file_only, u, temp, lead(u) OVER (PARTITION BY file_only ORDER BY u) AS u2,
        lead(temp) OVER (PARTITION BY file_only ORDER BY u) AS temp2 FROM s WHERE temp IS NOT NULL),
g AS (SELECT file_only, u AS t1, temp AS y1, u2 AS t2, temp2 AS y2, unnest(generate_series(CAST(u AS BIGINT) + 3600, CAST(u2 AS BIGINT) - 3600, 3600)) AS h
      FROM v WHERE u2 - u > 3600 AND u2 - u <= 6 * 3600)
SELECT g.file_only, make_timestamp(CAST(h AS BIGINT) * 1000000) AS observed_at, y1 + (y2 - y1) * (h - t1) / (t2 - t1) AS temperature_2m
FROM g WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.file_only = g.file_only AND s.u = g.h)"""

VALIDATE_READINGS_SQL = f"""SELECT * FROM (
  SELECT *, CASE
    WHEN file_only IS NULL THEN 'null_path'
    WHEN NOT regexp_matches(file_only, '/([^/]+?)(?:_\\d+)?\\.csv$') THEN 'bad_path'
    WHEN ({INSTANT_SQL}) IS NULL THEN 'bad_date'
    WHEN isnan(temperature_2m) OR temperature_2m < -60 OR temperature_2m > 60 THEN 'temperature_range'
    WHEN isnan(relative_humidity_2m) OR relative_humidity_2m < 0 OR relative_humidity_2m > 100 THEN 'humidity_range'
    WHEN isnan(dew_point_2m) OR isnan(apparent_temperature) OR isnan(precipitation) OR isnan(rain) OR isnan(snowfall)
      OR isnan(snow_depth) OR isnan(pressure_msl) OR isnan(surface_pressure) OR isnan(cloud_cover)
      OR isnan(cloud_cover_low) OR isnan(cloud_cover_mid) OR isnan(cloud_cover_high) OR isnan(wind_speed_10m)
      OR isnan(wind_speed_100m) OR isnan(wind_direction_10m) OR isnan(wind_direction_100m) OR isnan(wind_gusts_10m)
      THEN 'nan_value' END AS reason
  FROM readings) WHERE reason IS NOT NULL"""

# What each column becomes by repair; the others stay.
_REPAIRED_SQL = {
    "date": "CASE WHEN try_cast(spelt AS TIMESTAMP) IS NOT NULL THEN spelt ELSE date END",
    "file_only": "regexp_replace(file_only, '\\.csv$', '.csv', 'i')",
    "temperature_2m": "CASE WHEN temperature_2m BETWEEN -60 AND 60 THEN temperature_2m END",
    "relative_humidity_2m": "CASE WHEN relative_humidity_2m BETWEEN 0 AND 100 THEN relative_humidity_2m END",
} | {m: f"CASE WHEN NOT isnan({m}) THEN {m} END" for m in MEASURES if m not in ("temperature_2m", "relative_humidity_2m")}

# The repaired rows take the place of `readings` for the second validation.
REPAIR_QUARANTINED_READINGS_SQL = f"""WITH bad AS ({VALIDATE_READINGS_SQL}),
spelt AS (SELECT * EXCLUDE (reason), CASE
    WHEN regexp_full_match(date, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}') THEN concat(date[7:10], '-', date[4:5], '-', date[1:2], date[11:], ':00')
    WHEN regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}} 24:00:00') THEN strftime(try_cast(date[1:10] AS DATE) + 1, '%Y-%m-%d 00:00:00') END AS spelt FROM bad),
readings AS MATERIALIZED (SELECT * EXCLUDE (spelt) REPLACE ({", ".join(f"{new} AS {name}" for name, new in _REPAIRED_SQL.items())}),
  list_filter([{", ".join(f"CASE WHEN {name} IS DISTINCT FROM {_REPAIRED_SQL[name]} THEN '{name}' END" for name in sorted(_REPAIRED_SQL))}], lambda x: x IS NOT NULL) AS repaired,
  row_number() OVER () AS id FROM spelt)
SELECT * EXCLUDE (id) FROM readings WHERE id NOT IN (SELECT id FROM ({VALIDATE_READINGS_SQL}))"""

WIND_ROSE_SQL = f"""WITH obs AS (
  SELECT {CITY_FROM_PATH_SQL} AS city, file_only, date, wind_direction_10m AS d, wind_speed_10m AS s
  FROM readings WHERE file_only IS NOT NULL),
prof AS (SELECT city, count(DISTINCT file_only) AS n FROM obs GROUP BY city),
rows_ AS (
  SELECT city, avg(d) AS d, avg(s) AS s FROM obs WHERE city IN (SELECT city FROM prof WHERE n > 1) GROUP BY city, date
  UNION ALL
  SELECT city, d, s FROM obs WHERE city IN (SELECT city FROM prof WHERE n = 1)),
k AS (SELECT city, CAST(floor(((d + 22.5) % 360 + 360) % 360 / 45) AS INTEGER) AS sid, s FROM rows_
      WHERE d IS NOT NULL AND NOT isnan(d))
SELECT city, ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][sid + 1] AS sector, count(*) AS n_rows,
  count(*) / sum(count(*)) OVER (PARTITION BY city) AS share, avg(s) AS mean_speed
FROM k GROUP BY city, sid"""

APPROX_TOP_CITIES_BY_READINGS_SQL = f"""WITH c AS (
  SELECT {CITY_FROM_PATH_SQL} AS city, count(*) AS approx_rows FROM readings WHERE file_only IS NOT NULL GROUP BY 1)
SELECT city, approx_rows, approx_rows / (SELECT sum(approx_rows) FROM c) AS share FROM c
WHERE approx_rows >= 0.01 * (SELECT sum(approx_rows) FROM c)"""
