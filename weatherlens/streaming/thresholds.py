"""Thresholds for extreme temperatures that follow the live feed.

Each city's temperatures are summed up in a quantile sketch of bounded size. Sketches merge, so new
readings update a city's thresholds without its old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weatherlens.functions import city_from_path, is_number
from weatherlens.plans import guarded_broadcast
from weatherlens.streaming.feed import FEED_COLUMNS, batch_dir, current_table, note_readings, start, unseen_readings

LOW, HIGH = 0.05, 0.95
# Size of a sketch. Ranks are off by about 0.3 % of the readings, however many there are.
SKETCH_SIZE = 1600


def _temperatures(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("file_only").isNotNull() & is_number("temperature_2m"))


def _merged(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("city").agg(F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def city_sketches(readings: DataFrame) -> DataFrame:
    """city, n_values and sketch of its temperatures.

    Each source file is summed up first, so the city is read from a path once per file and not once per reading.
    """
    summed = F.kll_sketch_agg_double("temperature_2m", SKETCH_SIZE).alias("sketch")
    files = _temperatures(readings).groupBy("file_only").agg(F.count(F.lit(1)).alias("n_values"), summed)
    # A test of the city alone would be moved in front of the sum and run for every reading.
    return _merged(files.withColumn("city", city_from_path("file_only")).where("if(city <> '', n_values, 0) > 0"))


def thresholds(sketches: DataFrame) -> DataFrame:
    """city, n_values, low_threshold and high_threshold: each threshold is one of the city's readings."""
    low, high = (F.kll_sketch_get_quantile_double("sketch", F.lit(q)) for q in (LOW, HIGH))
    return sketches.select("city", "n_values", low.alias("low_threshold"), high.alias("high_threshold"))


def start_thresholds(readings: DataFrame, table_path: str) -> None:
    """Store the sketches of all past readings, which the feed then adds to."""
    city_sketches(readings).write.mode("overwrite").parquet(f"{table_path}/version=-1")


def follow_thresholds(feed: DataFrame, checkpoint: str, table_path: str, extremes_path: str, trigger: str = "available_now") -> StreamingQuery:
    """Merge the feed's temperatures into the stored sketches, and append readings beyond their city's thresholds to a table.

    Re-sent copies count once, whichever batch they come in. Every batch writes its own version of the
    sketches from the one before, and a replayed batch replaces what it wrote.
    """
    spark, seen = feed.sparkSession, f"{checkpoint}/_feed_days"

    def write(batch: DataFrame, batch_id: int) -> None:
        new = unseen_readings(batch, seen, batch_id).cache()
        added, before = city_sketches(new), current_table(spark, table_path, before=batch_id)
        every = added if before is None else before.unionByName(added)
        version = f"{table_path}/version={batch_id}"
        _merged(every).write.mode("overwrite").parquet(version)
        limits = guarded_broadcast(thresholds(spark.read.parquet(version)).drop("n_values"))
        beyond = _temperatures(new).withColumn("city", city_from_path("file_only")).join(limits, "city").where("temperature_2m < low_threshold or temperature_2m > high_threshold")
        beyond.select("city", *FEED_COLUMNS, "low_threshold", "high_threshold").write.mode("overwrite").parquet(batch_dir(extremes_path, batch_id))
        note_readings(new, seen, batch_id)
        new.unpersist()

    return start(feed.where(F.col("feed_seq").isNotNull()).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger)
