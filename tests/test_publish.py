"""Publishing round trips through real files: CSV city list, partitioned output, catalog, upserts."""

from __future__ import annotations

import uuid

import pytest
from compare import assert_matches, duck, same_rows
from pyspark.sql import functions as F

from weatherlens import dashboard, publish, register, reports, versions
from weatherlens.operators.clean import with_city
from weatherlens.operators.daily import build_daily
from weatherlens.publish import feed_as_readings, query_state_daily, run_daily_job, upsert_feed
from weatherlens.schema import DAILY_COLUMNS
from weatherlens.sources import read_city_mapping, read_observations, write_daily


def _csv_mapping(spark, odd_dir, workdir):
    path = f"{workdir}/cities.csv"
    spark.read.parquet(f"{odd_dir}/city_mapping.parquet").coalesce(1).write.option("header", True).csv(path)
    return path


def test_job_reads_csv_list_and_registers_partitions(spark, odd_dir, workdir):
    mapping = _csv_mapping(spark, odd_dir, workdir)
    assert read_city_mapping(spark, mapping).count() == spark.read.parquet(f"{odd_dir}/city_mapping.parquet").count()
    out, name = f"{workdir}/daily", f"weather.t_{uuid.uuid4().hex[:8]}"
    table = run_daily_job(spark, [f"{odd_dir}/readings.parquet"], mapping, out, name)
    assert table.columns == list(DAILY_COLUMNS)
    n = table.count()
    assert n > 0
    state = table.where(F.col("state").isNotNull()).select(F.min("state")).first()[0]
    q = query_state_daily(spark, name, state, "2010-01-01", "2030-12-31")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and state in plan
    assert q.count() == table.where((F.col("state") == state) & F.col("date").isNotNull()).count()
    # A rerun replaces the output with the same table.
    again = run_daily_job(spark, [f"{odd_dir}/readings.parquet"], mapping, out, name)
    assert again.count() == n and again.exceptAll(table).count() == 0


def test_static_overwrite_removes_absent_states(spark, workdir):
    path = f"{workdir}/states"
    rows = spark.createDataFrame([("A", "x"), ("B", "y")], "state string, city string").withColumn("date", F.current_date())
    write_daily(rows, path)
    write_daily(rows.where("state = 'A'"), path)
    assert {r[0] for r in spark.read.parquet(path).select("state").distinct().collect()} == {"A"}
    write_daily(rows.where("state = 'B'"), path, dynamic=True)
    assert {r[0] for r in spark.read.parquet(path).select("state").distinct().collect()} == {"A", "B"}


def test_upsert_rewrites_changed_states_once(spark, sf001, workdir):
    roots, mapping = [f"{sf001}/readings.parquet"], f"{sf001}/city_mapping.parquet"
    out, name = f"{workdir}/daily", f"weather.u_{uuid.uuid4().hex[:8]}"
    before = run_daily_job(spark, roots, mapping, out, name).cache()
    before.count()
    feed = spark.read.parquet(f"{sf001}/reading_feed.parquet")
    changed = upsert_feed(spark, name, roots, mapping, feed)
    assert changed
    after = spark.table(name).select(*DAILY_COLUMNS)
    untouched = before.where(~F.col("state").isin([s for s in changed if s is not None]) & F.col("state").isNotNull())
    assert untouched.exceptAll(after).count() == 0
    # Running it again with the same feed changes nothing.
    assert upsert_feed(spark, name, roots, mapping, feed) == []


def test_feeds_in_turn_equal_one_build_and_a_moved_table_is_read_anew(spark, sf001, workdir):
    mapping, name = f"{sf001}/city_mapping.parquet", f"weather.v_{uuid.uuid4().hex[:8]}"
    roots = [f"{sf001}/readings.parquet"]
    run_daily_job(spark, roots, mapping, f"{workdir}/first", name)
    feed = spark.read.parquet(f"{sf001}/reading_feed.parquet")
    for half in (0, 1):
        upsert_feed(spark, name, roots, mapping, feed.where(F.col("feed_seq") % 2 == half))
    stored = spark.table(name).select(*DAILY_COLUMNS)
    feed_as_readings(feed).write.parquet(f"{workdir}/more")
    whole = build_daily(read_observations(spark, *roots, f"{workdir}/more"), read_city_mapping(spark, mapping))
    rounded = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in whole.dtypes]
    one, other = stored.select(rounded), whole.select(rounded)
    assert one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0

    # The same name with another folder gives the new folder's rows.
    one_city = spark.read.parquet(roots[0]).limit(50)
    one_city.write.parquet(f"{workdir}/few")
    moved = run_daily_job(spark, [f"{workdir}/few"], mapping, f"{workdir}/second", name)
    assert 0 < moved.count() < stored.count() + 1 and moved.count() <= 100


def test_new_file_gets_its_city_and_roots_may_differ_in_types(spark, workdir):
    rows = "date string, file_only string, temperature_2m {}"
    spark.createDataFrame([("2020-01-01 00:00:00", "/a/Aro.csv", 1)], rows.format("int")).write.parquet(f"{workdir}/a")
    spark.createDataFrame([("2020-01-01 00:00:00", "/a/Bel.csv", 2.5)], rows.format("double")).write.parquet(f"{workdir}/b")
    assert with_city(read_observations(spark, f"{workdir}/a")).select("city").collect() == [("Aro",)]
    spark.createDataFrame([("2020-01-01 00:00:00", "/a/Cyr.csv", 3)], rows.format("int")).write.mode("append").parquet(f"{workdir}/a")
    found = with_city(read_observations(spark, f"{workdir}/a", f"{workdir}/b"))
    assert sorted(found.select("city", "temperature_2m").collect()) == [("Aro", 1.0), ("Bel", 2.5), ("Cyr", 3.0)]


def test_dashboard_from_the_published_table_equals_the_reports(spark, odd_dir):
    stored = dashboard.published_dashboard(spark, odd_dir).collect()
    names = "solar_potential climate_trend rainfall_risk average_humidity temperature_anomaly ideal_travel_days precipitation_trend".split()
    assert {row["kpi"] for row in stored} == set(names)
    for name in names:
        rows = [row.asDict() for row in getattr(reports, name)(spark, odd_dir).collect()]
        keys = ("state", "city", "year", "month", "date")
        want = [
            (measure, *(row.get(key) for key in keys), None if value is None else float(value), row.get("year_class"))
            for row in rows for measure, value in row.items() if measure not in (*keys, "year_class") and not isinstance(value, str)
        ]
        got = [tuple(row)[1:] for row in stored if row["kpi"] == name]
        assert same_rows(got, want)[0], name


def _same(one, other) -> bool:
    rounded = [[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in table.dtypes] for table in (one, other)]
    a, b = one.select(rounded[0]), other.select(rounded[1])
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_stopped_upsert_leaves_the_table_and_a_rerun_completes_it(spark, odd_dir, workdir, monkeypatch):
    roots, mapping, name = [f"{odd_dir}/readings.parquet"], f"{odd_dir}/city_mapping.parquet", f"weather.w_{uuid.uuid4().hex[:8]}"
    before = run_daily_job(spark, roots, mapping, f"{workdir}/daily", name)
    feed = spark.read.parquet(f"{odd_dir}/reading_feed.parquet")
    for step in ("write_daily", "publish_version"):
        with monkeypatch.context() as stopped:
            stopped.setattr(publish, step, lambda *args, **kwargs: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                upsert_feed(spark, name, roots, mapping, feed)
        assert _same(spark.table(name), before)
    states = upsert_feed(spark, name, roots, mapping, feed)
    assert_matches(spark.table(name), duck(odd_dir), publish.UPSERT_FEED_INTO_DAILY_SQL)
    assert_matches(publish.latest_changes(spark, name), duck(odd_dir), publish.CHANGED_BY_FEED_SQL)

    # States without changes keep their files, and readers can go back to the version before.
    (first,), version = versions.earlier_versions(spark, name), versions.current_version(spark, name)
    old, new = (versions.partition_folders(spark, table) for table in (first, version))
    assert {state for state in new if old.get(state) != new[state]} == set(states)
    versions.show_version(spark, name, first)
    assert _same(spark.table(name), before)


def test_feed_then_batch_job_over_it_then_next_feed_equal_one_build(spark, odd_dir, workdir):
    mapping, name = f"{odd_dir}/city_mapping.parquet", f"weather.x_{uuid.uuid4().hex[:8]}"
    readings = read_observations(spark, f"{odd_dir}/readings.parquet")
    feed = feed_as_readings(spark.read.parquet(f"{odd_dir}/reading_feed.parquet")).withColumn("half", F.abs(F.hash("date", "file_only")) % 2)
    halves = [feed.where(F.col("half") == half).drop("half") for half in (0, 1)]
    readings.write.parquet(f"{workdir}/readings")
    run_daily_job(spark, [f"{workdir}/readings"], mapping, f"{workdir}/daily", name)
    upsert_feed(spark, name, [f"{workdir}/readings"], mapping, halves[0])
    halves[0].write.mode("append").parquet(f"{workdir}/readings")  # archived by the time of the next batch job
    run_daily_job(spark, [f"{workdir}/readings"], mapping, f"{workdir}/daily", name)
    upsert_feed(spark, name, [f"{workdir}/readings"], mapping, halves[1])
    assert_matches(spark.table(name), duck(odd_dir), publish.UPSERT_FEED_INTO_DAILY_SQL)


def test_only_days_with_new_readings_are_rebuilt_unless_a_second_file_comes(spark, workdir):
    """Readings made up for the test; Aro has two files from the start, Bel gets its second one from the feed."""
    schema = "date string, file_only string, temperature_2m double, precipitation double"
    stamps = [f"2020-01-0{day} 0{hour}:00:00" for day in (1, 2, 3) for hour in (0, 0, 1)] + ["junk"]
    files = ("/a/Aro.csv", "/a/Aro_1.csv", "/a/Bel.csv", "/a/Cyr.csv")
    spark.createDataFrame([(at, file, float(i), 1.0) for i, file in enumerate(files) for at in stamps], schema).write.parquet(f"{workdir}/readings")
    spark.createDataFrame([("aro", "X"), ("bel", "X"), ("cyr", "Y")], "city string, state string").selectExpr("*", *[f"cast(null as string) {c}" for c in ("district", "latitude", "longitude", "region", "population")]).write.parquet(f"{workdir}/cities")
    roots, mapping, name = [f"{workdir}/readings"], f"{workdir}/cities", f"weather.d_{uuid.uuid4().hex[:8]}"
    run_daily_job(spark, roots, mapping, f"{workdir}/daily", name)
    feeds = [
        ([("2020-01-02 00:00:00", "/live/Aro_7.csv", 50.0, 3.0), ("2020-01-03 05:00:00", "/live/Bel_7.csv", 60.0, 0.0)], {("Aro", 2), ("Bel", 1), ("Bel", 2), ("Bel", 3), ("Bel", None)}),
        ([("2020-01-01 07:00:00", "/live/Bel_7.csv", 70.0, 9.0), ("NaT", "/live/Aro_7.csv", 1.0, 1.0), ("2020-01-04 00:00:00", "/live/Dor_7.csv", 5.0, 5.0)], {("Bel", 1), ("Aro", None), ("Dor", 4)}),
    ]
    for number, (rows, days) in enumerate(feeds):
        feed = read_observations(spark, *roots).limit(0).unionByName(spark.createDataFrame(rows, schema), allowMissingColumns=True)
        upsert_feed(spark, name, roots, mapping, feed)
        rebuilt = spark.read.parquet(versions.properties(spark, versions.current_version(spark, name))["changes"].replace("/changes", "/rebuilt"))
        assert {(r["city"], r["date"] and r["date"].day) for r in rebuilt.collect()} == days
        feed.write.parquet(f"{workdir}/feed{number}")
    whole = build_daily(read_observations(spark, *roots, f"{workdir}/feed0", f"{workdir}/feed1"), read_city_mapping(spark, mapping))
    assert _same(spark.table(name).select(*DAILY_COLUMNS), whole)


def test_a_feed_with_many_late_days_does_not_shuffle_all_readings(spark, workdir, caplog):
    """Readings made up for the test: a city with two files gets late readings for each of 600 days and one without a date."""
    fields = ("cast(date_add(date'2020-01-01', cast(id as int)) as string) date", "cast(id % 7 as double) temperature_2m")
    rows = spark.range(700).selectExpr(*fields)
    both = rows.withColumn("file_only", F.explode(F.array(F.lit("/a/Aro.csv"), F.lit("/a/Aro_1.csv"))))
    both.write.parquet(f"{workdir}/readings")
    spark.createDataFrame([("aro", "X")], "city string, state string").write.parquet(f"{workdir}/cities")
    roots, mapping, name = [f"{workdir}/readings"], f"{workdir}/cities", f"weather.l_{uuid.uuid4().hex[:8]}"
    run_daily_job(spark, roots, mapping, f"{workdir}/daily", name)
    late = spark.range(601).selectExpr("if(id < 600, cast(date_add(date'2020-01-01', cast(id as int)) as string), 'junk') date", "9.5D temperature_2m", "'/live/Aro_7.csv' file_only")
    late.write.parquet(f"{workdir}/late")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        with caplog.at_level("INFO", "weatherlens.plans"):
            upsert_feed(spark, name, roots, mapping, read_observations(spark, f"{workdir}/late"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "broadcasting" in caplog.text and "exceeds" not in caplog.text
    whole = build_daily(read_observations(spark, *roots, f"{workdir}/late"), read_city_mapping(spark, mapping))
    assert whole.count() == 701 and _same(spark.table(name).select(*DAILY_COLUMNS), whole)


def test_indicators_follow_the_feed_state_by_state(spark, odd_dir, workdir):
    roots, mapping, name = [f"{odd_dir}/readings.parquet"], f"{odd_dir}/city_mapping.parquet", f"weather.y_{uuid.uuid4().hex[:8]}"
    run_daily_job(spark, roots, mapping, f"{workdir}/daily", name)
    every = dashboard.refresh_dashboard(spark, name, mapping, workdir, f"{name}_kpis")
    assert dashboard.refresh_dashboard(spark, name, mapping, workdir, f"{name}_kpis") == []
    feed = spark.read.parquet(f"{odd_dir}/reading_feed.parquet")
    station = feed.where("file_only is not null").select(F.min("file_only")).first()[0]
    changed = upsert_feed(spark, name, roots, mapping, feed.where(F.col("file_only") == station))
    assert set(dashboard.refresh_dashboard(spark, name, mapping, workdir, f"{name}_kpis")) == set(changed)
    assert 0 < len(changed) < len(every)
    dashboard.refresh_dashboard(spark, name, mapping, workdir, f"{name}_anew")
    assert _same(spark.table(f"{name}_kpis"), spark.table(f"{name}_anew"))


def test_register_grows_by_new_data_files_only(spark, odd_dir, workdir):
    assert_matches(register.source_files(spark, odd_dir), duck(odd_dir), register.SOURCE_FILES_SQL)
    name, schema = f"weather.z_{uuid.uuid4().hex[:8]}", "date string, file_only string"
    for path in ("/a/Aro.csv", "/a/Aro_1.csv"):
        spark.createDataFrame([("2020-01-01", path), ("junk", path)], schema).coalesce(1).write.mode("append").parquet(f"{workdir}/readings")
        assert register.register_files(spark, name, workdir, [f"{workdir}/readings"]) == 1
        assert register.register_files(spark, name, workdir, [f"{workdir}/readings"]) == 0
    assert [(r["city"], r["kind"], r["n_rows"]) for r in register.registered_files(spark, name).collect()] == [("Aro", "multi", 2)] * 2


def test_small_states_share_no_more_files_than_needed(spark, odd_dir, workdir):
    table = run_daily_job(spark, [f"{odd_dir}/readings.parquet"], f"{odd_dir}/city_mapping.parquet", f"{workdir}/daily", f"weather.f_{uuid.uuid4().hex[:8]}")
    assert len(table.inputFiles()) == table.select("state").distinct().count()


def test_state_days_come_in_order(spark, odd_dir, workdir):
    name = f"weather.o_{uuid.uuid4().hex[:8]}"
    run_daily_job(spark, [f"{odd_dir}/readings.parquet"], f"{odd_dir}/city_mapping.parquet", f"{workdir}/daily", name)
    found = [(r["date"], r["city"]) for r in query_state_daily(spark, name, None, "2010-01-01", "2030-12-31").collect()]
    assert len(found) > 10 and found == sorted(found)
