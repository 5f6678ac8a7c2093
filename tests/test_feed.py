"""The live feed: rows arriving out of feed_seq order, and copies in later batches."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from weatherlens.functions import city_from_path
from weatherlens.schema import FEED_SCHEMA
from weatherlens.sources import read_feed, read_feed_stream, read_observations
from weatherlens.streaming.feed import append_feed, current_table, monitor_arrivals, note_readings, read_batches, rollup_feed, unseen_readings, upsert_latest
from weatherlens.streaming.thresholds import city_sketches, follow_thresholds, start_thresholds, thresholds


def _arrive(spark, folder, rows, at=dt.datetime(2024, 12, 1)):
    """Feed files made up for the test: (feed_seq, temperature) readings of one station."""
    named = [{"feed_seq": seq, "arrived_at": at, "date": "2024-12-01 00:00:00", "temperature_2m": t, "file_only": "/live/Aro_1.csv"} for seq, t in rows]
    full = [tuple(row.get(f.name) for f in FEED_SCHEMA.fields) for row in named]
    spark.createDataFrame(full, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_late_sequence_numbers_are_stored_and_copies_are_not(spark, workdir):
    landing, out, checkpoint = f"{workdir}/landing", f"{workdir}/out", f"{workdir}/checkpoint"
    for rows in ([(1, 10.0), (3, 30.0)], [(2, 20.0), (4, 40.0), (5, 30.0)], [(6, 10.0)]):
        _arrive(spark, landing, rows)
        append_feed(read_feed_stream(spark, landing, 1), checkpoint, readings_path=out).awaitTermination()
    assert sorted(r["feed_seq"] for r in read_batches(spark, out).select("feed_seq").collect()) == [1, 2, 3, 4]


def test_a_day_closes_once_with_what_arrived_in_time(spark, workdir):
    landing, out, checkpoint = f"{workdir}/landing", f"{workdir}/out", f"{workdir}/checkpoint"
    arrivals = [
        (dt.datetime(2024, 12, 1, 12), [(1, 10.0), (2, 20.0)]),
        (dt.datetime(2024, 12, 3, 12), [(3, 10.0), (4, 60.0)]),  # a copy, and a late reading within 48 hours
        (dt.datetime(2024, 12, 5, 12), [(5, 99.0)]),  # too late
        (dt.datetime(2024, 12, 9), [(None, None)]),  # a clock tick
    ]
    closed = []
    for at, rows in arrivals:
        _arrive(spark, landing, rows, at)
        rollup_feed(read_feed_stream(spark, landing, 1), checkpoint, out).awaitTermination()
        closed.append([(r["date"], r["n_readings"], r["temperature_2m"]) for r in read_batches(spark, out).collect()])
    day = (dt.date(2024, 12, 1), 3, 30.0)
    assert closed == [[], [], [day], [day]]


def test_copies_are_known_by_day(spark, workdir):
    landing, out, checkpoint = f"{workdir}/landing", f"{workdir}/out", f"{workdir}/checkpoint"
    for rows in ([(1, 10.0)], [(2, 10.0), (3, 11.0)]):
        _arrive(spark, landing, rows)
        append_feed(read_feed_stream(spark, landing, 1), checkpoint, readings_path=out).awaitTermination()
    notes = spark.read.parquet(f"{checkpoint}/_feed_days")
    assert sorted((str(r["day"]), r["batch_id"]) for r in notes.collect()) == [("2024-12-01", 0), ("2024-12-01", 1)]


def test_latest_alerts_and_arrivals_go_on_after_a_stop(spark, workdir):
    landing, start = f"{workdir}/landing", dt.datetime(2024, 12, 1, 0, 30)
    arrivals = [(start, [(1, 10.0), (2, 36.0)]), (start + dt.timedelta(hours=1), [(3, 36.0), (4, 40.0)]), (start + dt.timedelta(days=1), [(None, None)])]
    for at, rows in arrivals:  # each run ends, and the next one resumes from its checkpoint
        _arrive(spark, landing, rows, at)
        upsert_latest(read_feed_stream(spark, landing, 1), f"{workdir}/c1", f"{workdir}/latest").awaitTermination()
        append_feed(read_feed_stream(spark, landing, 1), f"{workdir}/c2", alerts_path=f"{workdir}/alerts").awaitTermination()
        monitor_arrivals(read_feed_stream(spark, landing, 1), f"{workdir}/c3", f"{workdir}/arrivals").awaitTermination()
    assert [(r["city"], r["feed_seq"], r["temperature_2m"]) for r in current_table(spark, f"{workdir}/latest").collect()] == [("Aro", 4, 40.0)]
    assert sorted((r["feed_seq"], r["kind"], r["value"]) for r in read_batches(spark, f"{workdir}/alerts").collect()) == [(2, "heat", 36.0), (4, "heat", 40.0)]
    assert [r["n_rows"] for r in spark.read.parquet(f"{workdir}/arrivals").orderBy("window_start").collect()] == [2, 2]


def test_thresholds_follow_the_feed_within_their_rank_error(spark, odd_dir, workdir):
    readings, feed = read_observations(spark, f"{odd_dir}/readings.parquet"), read_feed(spark, f"{odd_dir}/reading_feed.parquet")
    middle = feed.approxQuantile("feed_seq", [0.5], 0.01)[0]
    start_thresholds(readings, f"{workdir}/table")
    for part in (feed.where(F.col("feed_seq") <= middle), feed.where(F.col("feed_seq") > middle), feed.limit(20)):  # the last are copies
        part.coalesce(1).write.mode("append").parquet(f"{workdir}/landing")
        follow_thresholds(read_feed_stream(spark, f"{workdir}/landing", 1), f"{workdir}/checkpoint", f"{workdir}/table", f"{workdir}/beyond").awaitTermination()
    every = readings.unionByName(feed.drop("feed_seq", "arrived_at").distinct()).where("file_only is not null and temperature_2m is not null and not isnan(temperature_2m)")
    values = every.groupBy(city_from_path("file_only").alias("city")).agg(F.collect_list("temperature_2m").alias("t")).where("city <> ''").collect()
    found = {r["city"]: r for r in thresholds(current_table(spark, f"{workdir}/table")).collect()}
    assert found.keys() == {r["city"] for r in values}
    for row in values:
        t, own = np.sort(row["t"]), found[row["city"]]
        assert own["n_values"] == len(t)
        for q, threshold in ((0.05, own["low_threshold"]), (0.95, own["high_threshold"])):
            first, last = np.searchsorted(t, threshold, "left") + 1, np.searchsorted(t, threshold, "right")
            wanted = np.ceil(q * len(t))
            assert first <= last and first - 0.01 * len(t) - 1 <= wanted <= last + 0.01 * len(t) + 1
    assert read_batches(spark, f"{workdir}/beyond").where("temperature_2m between low_threshold and high_threshold").count() == 0


def _many_readings(spark):
    """Feed rows made up for the test: 200 temperatures on each of two days."""
    at = F.lit(dt.datetime(2024, 12, 3)).alias("arrived_at")
    made = {"feed_seq": F.col("id"), "date": F.concat(F.lit("2024-12-0"), F.col("id") % 2 + 1, F.lit(" 00:00:00")), "temperature_2m": F.col("id") / 10, "file_only": F.concat(F.lit("/live/Aro_"), F.col("id") % 2, F.lit(".csv"))}
    return spark.range(400).select(*[at if f.name == "arrived_at" else made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields])


def test_a_batch_notes_each_day_in_one_file(spark, workdir):
    new = unseen_readings(_many_readings(spark), f"{workdir}/notes", 0).repartition(8)
    note_readings(new, f"{workdir}/notes", 0)
    notes = spark.read.parquet(f"{workdir}/notes")
    assert notes.count() == 400 and len(notes.inputFiles()) == 2


def test_readings_are_shuffled_once_to_find_copies(spark, workdir):
    feed = _many_readings(spark)
    note_readings(unseen_readings(feed.limit(100), f"{workdir}/notes", 0), f"{workdir}/notes", 0)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = unseen_readings(feed, f"{workdir}/notes", 1)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 2  # the readings and the notes


def test_a_citys_name_is_read_once_per_file(spark):
    plan = city_sketches(_many_readings(spark))._jdf.queryExecution().executedPlan().toString()
    assert "initcap" in plan and "initcap" not in plan.rsplit("Aggregate", 1)[1]
