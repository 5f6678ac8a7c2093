"""Publishing the daily table: the batch job, ad hoc queries and feed upserts.

The published table is Parquet partitioned by state. Every job writes a new version
of it (see `weatherlens.versions`), and readers move to that version once it is complete:
a run that stops part way changes nothing, and running it again completes the change.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlens.operators.clean import file_cities
from weatherlens.operators.daily import build_daily, daily_rollup, daily_table, order_daily, prepare_readings
from weatherlens.operators.daily_sql import BUILD_DAILY_WEATHER_SQL, DAILY_WEATHER_SQL
from weatherlens.plans import guarded_broadcast, scratch_path
from weatherlens.schema import DAILY_COLUMNS, DAILY_MEASURES, DAILY_SCHEMA, READINGS_SCHEMA
from weatherlens.sources import query, read_city_mapping, read_observations, write_daily
from weatherlens.sources.sinks import read_daily_table
from weatherlens.versions import current_version, partition_folders, properties, publish_version

log = logging.getLogger(__name__)


def run_daily_job(
    spark: SparkSession,
    reading_roots: list[str] | tuple[str, ...],
    mapping_path: str,
    output_path: str,
    table: str = "weather.daily_weather",
    **options,
) -> DataFrame:
    """The whole batch job: read readings and the city list, build, write, register.

    `reading_roots` are Parquet folders read as one table; `mapping_path` is
    the city list (headed CSV, or Parquet). Each run makes a version of its own in a new folder under
    `output_path`. It holds what the readings hold: feed readings folded in earlier are
    in it if they are among the readings by then, and count once. Returns the published
    table with its columns in published order.
    """
    readings = read_observations(spark, *reading_roots)
    mapping = read_city_mapping(spark, mapping_path)
    folder = f"{output_path.rstrip('/')}/build-{uuid.uuid4().hex[:12]}"
    write_daily(build_daily(readings, mapping, **options), f"{folder}/days")
    publish_version(spark, table, DAILY_SCHEMA, "state", f"{folder}/days", notes={"folder": folder})
    return read_daily_table(spark, table)


STATE_DAYS_SQL = (
    "SELECT * FROM {table} WHERE state = :state AND date BETWEEN :start_date AND :end_date"
)


def query_state_daily(
    spark: SparkSession,
    table: str,
    state: str | None = None,
    start_date: str = "2015-01-01",
    end_date: str = "2015-12-31",
) -> DataFrame:
    """One state's days within a date range, through the catalog table.

    The state and dates are bound as named parameters, never spliced into the
    text; the equality on the partition column lets Spark read only that
    state's folder. The default state is the least non-null state stored.
    """
    if state is None:
        state = spark.table(table).select(F.min("state")).first()[0]
    sql = STATE_DAYS_SQL.format(table=table)
    out = query(
        spark, sql, state=state, start_date=dt.date.fromisoformat(start_date), end_date=dt.date.fromisoformat(end_date)
    )
    return order_daily(out.select(*DAILY_COLUMNS))


def feed_as_readings(feed: DataFrame) -> DataFrame:
    """Feed rows as readings: arrival columns dropped, re-sent copies counted once."""
    return feed.select([F.col(f.name).cast(f.dataType) for f in READINGS_SCHEMA.fields]).dropDuplicates()


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """City-days that `after` adds to `before` or holds with other measures: city, date, change and changed_measures.

    Values differ if only one is null or NaN, or if they are over a millionth
    apart. A city listed in several states has one row for each date; a null date is a date of its own.
    """
    keys = ("city", "date")
    old = before.select(*keys, F.struct(*DAILY_MEASURES).alias("old")).dropDuplicates(keys)
    new = after.select(*keys, F.struct(*DAILY_MEASURES).alias("new")).dropDuplicates(keys)
    joined = new.alias("n").join(old.alias("o"), (F.col("n.city") == F.col("o.city")) & F.col("n.date").eqNullSafe(F.col("o.date")), "left")

    def differs(name: str) -> Column:
        x, y = F.col(f"old.{name}"), F.col(f"new.{name}")
        both = x.isNotNull() & y.isNotNull()
        return (x.isNull() != y.isNull()) | (both & ((F.isnan(x) != F.isnan(y)) | (~F.isnan(x) & ~F.isnan(y) & (F.abs(x - y) > 1e-6))))

    names = F.array_compact(F.array(*[F.when(differs(name), name) for name in sorted(DAILY_MEASURES)]))
    added = F.col("old").isNull()
    found = joined.select("n.city", "n.date", F.when(added, "added").otherwise("changed").alias("change"), F.when(~added, names).alias("changed_measures"))
    return found.where("change = 'added' or size(changed_measures) > 0")


def _became_multi(before: DataFrame, after: DataFrame) -> DataFrame:
    """Cities that have several source files in `after`, but had fewer than two in `before`."""
    several = [file_cities(readings).where("is_multi").select("city").distinct() for readings in (after, before)]
    return several[0].join(several[1], "city", "left_anti")


def _touched_days(fresh: DataFrame, whole: DataFrame) -> DataFrame:
    """What new readings touch, one row per city: its `days`, whether some are `undated`, and whether all its days count (`whole`).

    A day in a list takes a few bytes, so the days of large feeds can still be broadcast, which
    spares the join with them a shuffle of all readings.
    """
    return fresh.join(whole, "city", "left").groupBy("city").agg(
        F.collect_set(F.when(F.col("whole").isNull(), F.col("day"))).alias("days"),
        F.bool_or(F.col("day").isNull()).alias("undated"),
        F.bool_or(F.col("whole").isNotNull()).alias("whole"),
    )


def upsert_feed(
    spark: SparkSession,
    table: str,
    reading_roots: list[str] | tuple[str, ...],
    mapping_path: str,
    feed: DataFrame,
    *,
    offset_seconds: int = 0,
    on_ambiguous: str = "keep",
    **rollup,
) -> list[str | None]:
    """Fold feed readings into the published table as a new version that rewrites only changed states.

    The city-days of new feed readings are rebuilt from all their readings. So is the whole
    history of a city that gets its second source file with them, since days of cities
    with several files are merged differently. The table then equals the batch job
    over readings and feed, if readings, city list and options are those of the last batch job.
    Only states with a changed city-day are written anew; the others keep their folders.

    Every version knows the feed readings folded in since the last batch job, so
    running the job again with the same feed changes nothing and later feeds build on earlier ones.
    The changes are kept as a table, which `latest_changes` reads. Returns the states rewritten.
    """
    notes = properties(spark, current_version(spark, table))
    given = feed_as_readings(feed)
    known = spark.read.schema(READINGS_SCHEMA).parquet(notes["feed"]) if notes.get("feed") else given.limit(0)
    folder = f"{notes['folder']}/feed-{uuid.uuid4().hex[:12]}"
    given.exceptAll(known).write.parquet(f"{folder}/new")
    fresh = spark.read.schema(READINGS_SCHEMA).parquet(f"{folder}/new")
    if fresh.isEmpty():
        log.info("the feed holds nothing new")
        return []
    known.unionByName(fresh).write.parquet(f"{folder}/readings")

    readings, mapping = read_observations(spark, *reading_roots), read_city_mapping(spark, mapping_path)
    every = readings.unionByName(spark.read.schema(READINGS_SCHEMA).parquet(f"{folder}/readings"))
    whole = guarded_broadcast(_became_multi(readings.unionByName(known), every).withColumn("whole", F.lit(True)))
    touched = guarded_broadcast(_touched_days(prepare_readings(fresh, offset_seconds), whole))

    def pick(rows: DataFrame, date: str, how: str) -> DataFrame:
        day = F.col(f"rows.{date}")
        dated = F.when(day.isNull(), F.col("touched.undated")).otherwise(F.array_contains("touched.days", day))
        same = (F.col("rows.city") == F.col("touched.city")) & (F.col("touched.whole") | dated)
        return rows.alias("rows").join(touched.alias("touched"), same, how)

    own = pick(prepare_readings(every, offset_seconds), "day", "left_semi")
    daily_table(daily_rollup(own, **rollup), mapping, on_ambiguous).write.parquet(f"{folder}/rebuilt")
    rebuilt = spark.read.parquet(f"{folder}/rebuilt").select(*DAILY_COLUMNS)
    stored = read_daily_table(spark, table)
    changed_days(pick(stored, "date", "left_semi"), rebuilt).write.parquet(f"{folder}/changes")

    cities = guarded_broadcast(spark.read.parquet(f"{folder}/changes").select("city").distinct())
    states = [row["state"] or None for row in rebuilt.join(cities, "city", "left_semi").select("state").distinct().collect()]
    in_states = F.coalesce("state", F.lit("")).isin([state or "" for state in states])
    replaced = pick(stored.where(in_states), "date", "left_anti").select(*DAILY_COLUMNS).unionByName(rebuilt.where(in_states))
    write_daily(replaced, f"{folder}/days")
    kept = {state: place for state, place in partition_folders(spark, current_version(spark, table)).items() if state not in states}
    stored_notes = {"folder": notes["folder"], "feed": f"{folder}/readings", "changes": f"{folder}/changes"}
    publish_version(spark, table, DAILY_SCHEMA, "state", f"{folder}/days", kept, stored_notes)
    return states


def latest_changes(spark: SparkSession, table: str) -> DataFrame:
    """The city-days that the published table's current version added or changed, as `changed_days` lists them."""
    place = properties(spark, current_version(spark, table)).get("changes")
    if place is None:
        raise ValueError(f"{table} comes from a batch job, which lists no changes")
    return spark.read.parquet(place)


def published_daily(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch job over a folder of tables into a fresh scratch folder and return the table."""
    out = scratch_path(spark, "daily-weather")
    name = f"weather.daily_{uuid.uuid4().hex[:12]}"
    return run_daily_job(spark, [f"{root}/readings.parquet"], f"{root}/city_mapping.parquet", out, name)


def state_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish the daily table for a folder of tables, then query one state's year."""
    out = scratch_path(spark, "daily-weather")
    name = f"weather.daily_{uuid.uuid4().hex[:12]}"
    run_daily_job(spark, [f"{root}/readings.parquet"], f"{root}/city_mapping.parquet", out, name)
    return query_state_daily(spark, name)


def changed_by_feed(spark: SparkSession, root: str) -> DataFrame:
    """Publish the daily table for a folder of tables, fold in its feed as a new version, and list what that changed."""
    name, roots, mapping = f"weather.daily_{uuid.uuid4().hex[:12]}", [f"{root}/readings.parquet"], f"{root}/city_mapping.parquet"
    run_daily_job(spark, roots, mapping, scratch_path(spark, "daily-weather"), name)
    upsert_feed(spark, name, roots, mapping, spark.read.parquet(f"{root}/reading_feed.parquet"))
    return latest_changes(spark, name)


def upserted_daily(spark: SparkSession, root: str) -> DataFrame:
    """Publish the daily table for a folder of tables, fold in its feed, and return the table."""
    out = scratch_path(spark, "daily-weather")
    name = f"weather.daily_{uuid.uuid4().hex[:12]}"
    roots = [f"{root}/readings.parquet"]
    mapping = f"{root}/city_mapping.parquet"
    run_daily_job(spark, roots, mapping, out, name)
    feed = spark.read.parquet(f"{root}/reading_feed.parquet")
    upsert_feed(spark, name, roots, mapping, feed)
    return read_daily_table(spark, name)


# Reference SQL for DuckDB: one state's 2015 rows, the least stored state by default.
QUERY_STATE_DAILY_SQL = DAILY_WEATHER_SQL + """
SELECT * FROM daily_weather
WHERE state = (SELECT min(state) FROM daily_weather) AND date BETWEEN DATE '2015-01-01' AND DATE '2015-12-31'"""

# Reference SQL for DuckDB: the batch table over readings plus the distinct feed rows.
UPSERT_FEED_INTO_DAILY_SQL = BUILD_DAILY_WEATHER_SQL.replace(
    "FROM readings WHERE file_only IS NOT NULL",
    "FROM (SELECT * FROM readings UNION ALL SELECT DISTINCT * EXCLUDE (feed_seq, arrived_at) FROM reading_feed)"
    " WHERE file_only IS NOT NULL",
)

# Reference SQL for DuckDB: city-days that the feed adds to the batch table or changes in it.
CHANGED_BY_FEED_SQL = f"""WITH old AS (SELECT DISTINCT ON (city, date) * FROM ({BUILD_DAILY_WEATHER_SQL})),
new AS (SELECT DISTINCT ON (city, date) * FROM ({UPSERT_FEED_INTO_DAILY_SQL})),
j AS (SELECT n.city, n.date, o.city IS NULL AS added, list_filter([{", ".join(
    f"CASE WHEN n.{m} IS NULL <> (o.{m} IS NULL) OR isnan(n.{m}) <> isnan(o.{m}) OR (NOT isnan(n.{m}) AND abs(n.{m} - o.{m}) > 1e-6) THEN '{m}' END" for m in sorted(DAILY_MEASURES)
)}], lambda x: x IS NOT NULL) AS names FROM new n LEFT JOIN old o ON n.city = o.city AND n.date IS NOT DISTINCT FROM o.date)
SELECT city, date, CASE WHEN added THEN 'added' ELSE 'changed' END AS change, CASE WHEN NOT added THEN names END AS changed_measures
FROM j WHERE added OR len(names) > 0"""
