"""Structured Streaming jobs over the live reading feed.

The feed lands as Parquet files in a folder, in arrival (feed_seq) order, and
is read with a declared schema. Every job checkpoints its progress, so a
stopped job resumes where it left off. Sinks written from `foreachBatch`
overwrite one folder per batch id, so a batch replayed after a failure
replaces its own output instead of adding to it.

A feed row with a null feed_seq is a clock tick: it carries no reading and
only advances event time, which closes days and windows when the feed is
quiet (or, in a bounded replay, at its end).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weatherlens.functions import city_from_path, day_of, parse_instant
from weatherlens.schema import FEED_SCHEMA, MEASURES, READINGS_SCHEMA

CONTENT = tuple(f.name for f in READINGS_SCHEMA.fields)
FEED_COLUMNS = tuple(f.name for f in FEED_SCHEMA.fields)


def content_key() -> Column:
    """Text key equal for feed rows equal in every reading column (null = null, NaN = NaN)."""
    parts = [(F.col(m) + F.lit(0.0)).alias(m) if m in MEASURES else F.col(m) for m in CONTENT]
    return F.to_json(F.struct(*parts))


def start(writer, trigger: str) -> StreamingQuery:
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def batch_dir(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


_NOTES = "key long, check long, day string, batch_id long"


def unseen_readings(batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """The batch's feed rows, one per reading content, that no earlier batch has noted.

    Of copies within the batch the one with the smallest feed_seq stays.
    `key` and `check` together identify a content in 128 bits. Notes are stored by the reading's `day`, which copies
    share, so only the days in the batch are read, however long the feed has run.
    """
    text, day = content_key(), F.coalesce(day_of(parse_instant("date")).cast("string"), F.lit("none"))
    hashed = batch.select(day.alias("day"), F.xxhash64(text).alias("key"), F.xxhash64(F.lit("check"), text).alias("check"), F.struct(*FEED_COLUMNS).alias("row"))
    keyed = hashed.groupBy("day", "key", "check").agg(F.min("row").alias("first")).select("first.*", "key", "check", "day")
    days = [row["day"] for row in batch.select(day.alias("day")).distinct().collect()]
    try:
        seen = batch.sparkSession.read.schema(_NOTES).parquet(seen_path).where(F.col("day").isin(days) & (F.col("batch_id") < batch_id))
    except AnalysisException as e:  # no batch committed yet
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return keyed
    return keyed.join(seen.drop("batch_id"), ["day", "key", "check"], "left_anti")


def note_readings(new: DataFrame, seen_path: str, batch_id: int) -> None:
    """Remember the batch's readings; a replayed batch replaces its own notes.

    A day's notes are gathered before they are written, so a batch makes a file for each of its days, not for each day and task.
    """
    notes = new.select("key", "check", "day", F.lit(batch_id).alias("batch_id")).hint("rebalance", "day")
    notes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(seen_path)


ALERT_RULES = (
    ("heat", "temperature_2m", 35.0),
    ("heavy_rain", "precipitation", 10.0),
    ("gust", "wind_gusts_10m", 15.0),
)


def threshold_alerts(readings: DataFrame) -> DataFrame:
    """Alerts for hot, very wet or gusty hours: one row per qualifying reading and kind."""
    instant = parse_instant("date")
    rows = readings.withColumns({"observed_at": instant, "city": city_from_path("file_only")}).where(
        F.col("observed_at").isNotNull()
    )
    kinds = [
        F.when(F.col(m).isNotNull() & ~F.isnan(m) & (F.col(m) >= limit), F.struct(F.lit(k).alias("kind"), F.col(m).alias("value")))
        for k, m, limit in ALERT_RULES
    ]
    hit = rows.withColumn("alert", F.explode(F.filter(F.array(*kinds), lambda x: x.isNotNull())))
    return hit.select("feed_seq", "alert.kind", "city", "observed_at", "alert.value", "arrived_at")


def append_feed(
    feed: DataFrame,
    checkpoint: str,
    readings_path: str | None = None,
    alerts_path: str | None = None,
    trigger: str = "available_now",
) -> StreamingQuery:
    """Append the feed to a readings store exactly once, dropping re-sent copies.

    Each content is written once. Every batch notes the contents it wrote, and
    later batches leave those out, however long a copy takes to arrive and in
    whatever order feed_seq comes. A replayed batch ignores its own note. Optionally the
    new rows' threshold alerts go to an append-only alerts table.
    """
    seen = f"{checkpoint}/_feed_days"

    def write(batch: DataFrame, batch_id: int) -> None:
        new = unseen_readings(batch, seen, batch_id).cache()
        rows = new.select(*FEED_COLUMNS)
        if readings_path:
            rows.write.mode("overwrite").parquet(batch_dir(readings_path, batch_id))
        if alerts_path:
            threshold_alerts(rows).write.mode("overwrite").parquet(batch_dir(alerts_path, batch_id))
        note_readings(new, seen, batch_id)
        new.unpersist()

    writer = feed.where(F.col("feed_seq").isNotNull()).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return start(writer, trigger)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A table written one folder per batch, without the batch column."""
    return spark.read.parquet(path).drop("batch_id")


def latest_by_city(feed: DataFrame) -> DataFrame:
    """Streaming aggregate: each city's newest readable reading (ties to the greater feed_seq)."""
    instant = parse_instant("date")
    rows = feed.where(F.col("feed_seq").isNotNull()).withColumns(
        {"observed_at": instant, "city": city_from_path("file_only")}
    )
    rows = rows.where(F.col("observed_at").isNotNull() & F.col("city").isNotNull() & (F.col("city") != ""))
    newest = F.max(
        F.struct(
            "observed_at", "feed_seq", "temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m"
        )
    )
    return rows.groupBy("city").agg(newest.alias("r")).select("city", "r.*")


def upsert_latest(feed: DataFrame, checkpoint: str, table_path: str, trigger: str = "available_now") -> StreamingQuery:
    """Keep a current-conditions table keyed by city up to date from the feed.

    Each batch's changed cities are merged into the previous version and the
    whole table, one row per city, is written as a new version; a late older
    reading never wins because the aggregate keeps the newest per city.
    """
    spark = feed.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        current = current_table(spark, table_path, before=batch_id)
        merged = batch if current is None else current.unionByName(batch)
        best = merged.groupBy("city").agg(F.max(F.struct(*[c for c in batch.columns if c != "city"])).alias("r"))
        best.select("city", "r.*").write.mode("overwrite").parquet(f"{table_path}/version={batch_id}")

    writer = latest_by_city(feed).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return start(writer, trigger)


def current_table(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of the current-conditions table (older than `before` if given)."""
    try:
        versions = spark.read.parquet(table_path)
    except AnalysisException:  # nothing written yet
        return None
    if before is not None:
        versions = versions.where(F.col("version") < before)
    last = versions.agg(F.max("version")).first()[0]
    if last is None:
        return None
    return versions.where(F.col("version") == last).drop("version")


def arrival_monitor(feed: DataFrame) -> DataFrame:
    """Per arrival hour and city: rows, unreadable timestamps, late rows and the longest delay.

    Hourly windows on arrival time close one hour after their end.
    """
    instant = parse_instant("date")
    rows = feed.withWatermark("arrived_at", "1 hour").withColumns(
        {"instant": instant, "city": city_from_path("file_only"), "real": F.col("feed_seq").isNotNull()}
    )
    delay = F.floor((F.unix_seconds("arrived_at") - F.unix_seconds("instant")) / 60)
    late = F.col("instant") < F.col("arrived_at") - F.expr("INTERVAL 24 HOURS")
    agg = rows.groupBy(F.window("arrived_at", "1 hour"), "city").agg(
        F.count_if("real").alias("n_rows"),
        F.count_if(F.col("real") & F.col("instant").isNull()).alias("n_unreadable"),
        F.count_if(F.col("real") & late).alias("n_late"),
        F.max(F.when(F.col("real"), delay)).cast("long").alias("max_delay_minutes"),
    )
    return agg.where(F.col("n_rows") > 0).select(
        F.col("window.start").alias("window_start"), "city", "n_rows", "n_unreadable", "n_late", "max_delay_minutes"
    )


def monitor_arrivals(feed: DataFrame, checkpoint: str, path: str, trigger: str = "available_now") -> StreamingQuery:
    """Write closed arrival-hour windows to an append-only Parquet table."""
    writer = (
        arrival_monitor(feed).writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint).option("path", path)
    )
    return start(writer, trigger)


# A city's day takes readings that arrive up to this long after it ends.
LATENESS_HOURS = 48
_DAY_SCHEMA = (
    "city string, key long, check long, closes long, temperature_2m double, relative_humidity_2m double, "
    "precipitation double, rain double, wind_gusts_10m double, date date, batch_id long"
)
_MICROS = 1_000_000


def _day_readings(feed: DataFrame) -> DataFrame:
    """Feed rows that arrived in time for their city's day, with the moment it closes and 128 bits for their content."""
    text = content_key()
    closes = (F.unix_date("date").cast("long") * 24 + 24 + LATENESS_HOURS) * 3600 * _MICROS
    rows = feed.where(F.col("feed_seq").isNotNull()).withColumns({"key": F.xxhash64(text), "check": F.xxhash64(F.lit("check"), text)})
    dated = rows.withColumns({"city": city_from_path("file_only"), "date": day_of(parse_instant("date"))}).withColumn("closes", closes)
    return dated.where((F.col("city") != "") & F.col("date").isNotNull() & (F.unix_micros("arrived_at") <= F.col("closes")))


def day_totals(readings: DataFrame) -> DataFrame:
    """One row per city and day over readings of distinct content."""
    return readings.dropDuplicates(["city", "date", "key", "check"]).groupBy("city", "date").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("temperature_2m").alias("temperature_2m"),
        F.avg("relative_humidity_2m").alias("relative_humidity_2m"),
        F.sum("precipitation").alias("precipitation"),
        F.sum("rain").alias("rain"),
        F.max("wind_gusts_10m").alias("wind_gusts_10m"),
    )


def rollup_feed(feed: DataFrame, checkpoint: str, path: str, trigger: str = "available_now") -> StreamingQuery:
    """Write each city-day of the feed once, when the latest arrival has passed its lateness allowance.

    Readings wait under the checkpoint folder, one folder per date, until their day
    closes; only the dates that a batch closes are read again, and the folders
    of closed dates can be deleted at any time. Files must land in order of arrival.
    """
    spark = feed.sparkSession
    waiting, clocks = f"{checkpoint}/_day_readings", f"{checkpoint}/_clocks"

    def write(batch: DataFrame, batch_id: int) -> None:
        columns = [field.split()[0] for field in _DAY_SCHEMA.split(", ")]
        arrived = _day_readings(batch).withColumn("batch_id", F.lit(batch_id)).select(*columns)
        arrived.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch_id").parquet(waiting)

        before = spark.read.parquet(batch_dir(clocks, batch_id - 1)).first()["clock"] if batch_id else 0
        now = max(before, batch.agg(F.max(F.unix_micros("arrived_at"))).first()[0] or 0)
        # The dates follow from the closing times; naming them lets Spark skip the other folders.
        last_date = F.date_from_unix_date(F.lit(now // _MICROS // 86400).cast("int"))
        first_date = F.date_from_unix_date(F.lit(before // _MICROS // 86400 - 2 - LATENESS_HOURS // 24).cast("int"))
        closing = (F.col("closes") >= before) & (F.col("closes") < now) & F.col("date").between(first_date, last_date)
        held = spark.read.schema(_DAY_SCHEMA).parquet(waiting).where((F.col("batch_id") <= batch_id) & closing)
        day_totals(held).write.mode("overwrite").parquet(batch_dir(path, batch_id))
        spark.createDataFrame([(now,)], "clock long").write.mode("overwrite").parquet(batch_dir(clocks, batch_id))

    return start(feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger)
