"""The dashboard's seven indicators, kept up to date from the published daily table.

Five indicators belong to one state each and are computed again only for
states whose days changed. Temperature and humidity over all cities come from stored sums,
counts and extremes for each state and date, which add up without the days themselves.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from weatherlens.operators import kpi
from weatherlens.operators.clean import clean_mapping
from weatherlens.operators.daily import unique_geography
from weatherlens.plans import guarded_broadcast, scratch_path
from weatherlens.publish import run_daily_job, upsert_feed
from weatherlens.sources import read_city_mapping
from weatherlens.sources.sinks import read_daily_table
from weatherlens.versions import current_version, partition_folders, properties, publish_version

KEYS = {"state": "string", "city": "string", "year": "int", "month": "int", "date": "date"}
COLUMNS = ["kpi", "measure", *KEYS, "value", "label"]
COUNTRY = "country"


def _part(state: str | None) -> str:
    """Partition of a state's rows, apart from the one of the whole country."""
    return "no state" if state is None else f"state {state}"


def _part_column() -> Column:
    return F.coalesce(F.concat(F.lit("state "), "state"), F.lit("no state")).alias("part")


def _as_rows(name: str, table: DataFrame) -> DataFrame:
    """One row per indicator row and numeric column: its keys, null where it has none of that name, and the value."""
    measures = [f.name for f in table.schema.fields if isinstance(f.dataType, NumericType) and f.name not in KEYS]
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
    own = [(F.col(key) if key in table.columns else F.lit(None)).cast(kind).alias(key) for key, kind in KEYS.items()]
    label = F.col("year_class") if "year_class" in table.columns else F.lit(None)
    return table.select(F.lit(name).alias("kpi"), *own, label.cast("string").alias("label"), values.alias("m")).select("kpi", "m.measure", *KEYS, "m.value", "label")


def state_indicators(days: DataFrame) -> DataFrame:
    """The five indicators of single states, from rows unique by state, city and date."""
    tables = (kpi.solar_potential, kpi.rainfall_risk, kpi.temperature_anomaly, kpi.ideal_travel_days, kpi.precipitation_trend)
    return reduce(DataFrame.unionByName, [_as_rows(table.__name__, table(days)) for table in tables]).withColumn("part", _part_column())


def country_sums(days: DataFrame, mapping: DataFrame) -> DataFrame:
    """For each state and date, what its cities add to the country's temperature and humidity.

    A city listed in several states counts in the least of them only.
    """
    owners = unique_geography(clean_mapping(mapping)).select("city", F.when(F.col("state") != "", F.col("state")).alias("owner"))
    own = days.join(guarded_broadcast(owners), "city", "left").where(F.col("owner").eqNullSafe(F.col("state")))
    t, h = F.col("temperature_2m"), F.col("relative_humidity_2m")
    return own.groupBy(_part_column(), "year", "month", "date").agg(
        F.sum(t).alias("sum_t"), F.count(t).alias("n_t"), F.min(t).alias("min_t"), F.max(t).alias("max_t"), F.sum(h).alias("sum_h"), F.count(h).alias("n_h")
    )


def country_indicators(sums: DataFrame) -> DataFrame:
    """Temperature by date, month, year and overall, and humidity by year, from the sums of all states."""
    level = F.element_at(F.create_map(*map(F.lit, (0, "date", 1, "month", 3, "year", 7, "all"))), F.grouping_id().cast("int"))
    trend = sums.rollup("year", "month", "date").agg(
        level.alias("level"), F.try_divide(F.sum("sum_t"), F.sum("n_t")).alias("mean_temp"), F.min("min_t").alias("min_temp"), F.max("max_t").alias("max_temp"), F.sum("n_t").alias("n_city_days")
    )
    humidity = sums.groupBy("year").agg(F.try_divide(F.sum("sum_h"), F.sum("n_h")).alias("avg_humidity"), F.sum("n_h").alias("n_city_days"))
    return _as_rows("climate_trend", trend).unionByName(_as_rows("average_humidity", humidity)).withColumn("part", F.lit(COUNTRY))


def refresh_dashboard(spark: SparkSession, daily_table: str, mapping_path: str, path: str, table: str) -> list[str | None]:
    """Bring the indicators published as `table` in line with the published daily table; returns the states computed anew.

    A state is computed anew if its days lie in another folder than those the stored indicators
    come from. The first run computes all. A run without changes publishes nothing, and
    a run that stops is made good by the next. New folders are made under `path`. `mapping_path` is the city list of the daily table.
    """
    source, before = current_version(spark, daily_table), current_version(spark, table)
    used = properties(spark, before).get("daily") if before else None
    then = partition_folders(spark, used) if used and spark.catalog.tableExists(used) else {}
    now = partition_folders(spark, source)
    states = [state for state, folder in now.items() if then.get(state) != folder]
    if before and not states and now.keys() == then.keys():
        return []

    named = read_daily_table(spark, daily_table).where(F.coalesce("state", F.lit("")).isin([state or "" for state in states]))
    days = named.where("date is not null").dropDuplicates(["state", "city", "date"])
    folder = f"{path.rstrip('/')}/indicators-{uuid.uuid4().hex[:12]}"
    unchanged = {_part(state) for state in now if state not in states}

    def publish(name: str, rows: DataFrame, kind: str, shown: list[str], notes: dict[str, str]) -> None:
        rows.hint("rebalance", "part").write.partitionBy("part").parquet(f"{folder}/{kind}")
        stored = current_version(spark, name)
        kept = {part: place for part, place in (partition_folders(spark, stored) if stored else {}).items() if part in unchanged}
        publish_version(spark, name, rows.select(*shown, *[c for c in rows.columns if c not in shown]).schema, "part", f"{folder}/{kind}", kept, notes, shown)

    sums = country_sums(days, read_city_mapping(spark, mapping_path))
    publish(f"{table}_sums", sums, "sums", sums.columns, {})
    rows = state_indicators(days).unionByName(country_indicators(spark.table(f"{table}_sums")))
    publish(table, rows, "rows", COLUMNS, {"daily": source})
    return states


def _published(spark: SparkSession, root: str, with_feed: bool) -> DataFrame:
    name, path = f"weather.daily_{uuid.uuid4().hex[:12]}", scratch_path(spark, "dashboard")
    roots, mapping = [f"{root}/readings.parquet"], f"{root}/city_mapping.parquet"
    run_daily_job(spark, roots, mapping, f"{path}/daily", name)
    refresh_dashboard(spark, name, mapping, path, f"{name}_kpis")
    if with_feed:
        upsert_feed(spark, name, roots, mapping, spark.read.parquet(f"{root}/reading_feed.parquet"))
        refresh_dashboard(spark, name, mapping, path, f"{name}_kpis")
    return spark.table(f"{name}_kpis")


def published_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Publish the daily table for a folder of tables, then the dashboard's indicators from it."""
    return _published(spark, root, with_feed=False)


def refreshed_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Publish the indicators for a folder of tables, fold the feed into the daily table, and refresh what that changed."""
    return _published(spark, root, with_feed=True)
