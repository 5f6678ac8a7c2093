"""Ready-made reports over a folder of weather tables.

Each function takes a session and a folder holding `readings.parquet` and
`city_mapping.parquet` (and `reading_feed.parquet`, `csv_lines.parquet` where
named), and returns a DataFrame. They are thin: the work lives in
`weatherlens.operators`, and these only read the tables and choose the input
form each analysis is defined on.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from weatherlens.operators import climate, daily, kpi, patterns, quality, reconcile
from weatherlens.operators.clean import clean_mapping
from weatherlens.plans import scratch_path
from weatherlens.sources import read_city_mapping, read_observations

log = logging.getLogger(__name__)


def readings_of(spark: SparkSession, root: str) -> DataFrame:
    return read_observations(spark, f"{root}/readings.parquet")


def mapping_of(spark: SparkSession, root: str) -> DataFrame:
    return read_city_mapping(spark, f"{root}/city_mapping.parquet")


def _days(spark: SparkSession, root: str) -> DataFrame:
    return daily.city_days(readings_of(spark, root), mapping_of(spark, root))


def _days_any_state(spark: SparkSession, root: str) -> DataFrame:
    return daily.city_days_any_state(readings_of(spark, root))


def daily_weather(spark: SparkSession, root: str, **options) -> DataFrame:
    """The daily table computed in memory (not published)."""
    return daily.build_daily(readings_of(spark, root), mapping_of(spark, root), **options)


def daily_weather_local_days(spark: SparkSession, root: str) -> DataFrame:
    """The daily table with days cut at UTC+05:30."""
    from weatherlens.functions import IST_OFFSET_SECONDS

    return daily_weather(spark, root, offset_seconds=IST_OFFSET_SECONDS)


def daily_weather_circular_wind(spark: SparkSession, root: str) -> DataFrame:
    """The daily table with wind directions averaged as angles."""
    return daily_weather(spark, root, circular_wind=True)


def daily_weather_depth_as_level(spark: SparkSession, root: str) -> DataFrame:
    """The daily table with snow depth as a daily mean."""
    return daily_weather(spark, root, depth_as_level=True)


def daily_weather_unique_mapping(spark: SparkSession, root: str) -> DataFrame:
    """The daily table with one geography per city."""
    return daily_weather(spark, root, on_ambiguous="first")


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    return kpi.seasonal_profile(daily_weather(spark, root))


def region_season_summary(spark: SparkSession, root: str) -> DataFrame:
    days = daily.city_days(
        readings_of(spark, root), mapping_of(spark, root), keys=("state", "region"), include_null_dates=True
    )
    return kpi.region_season_summary(days)


def city_file_profile(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.city_file_profile(readings_of(spark, root))


def merged_hourly_readings(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.merged_hourly_readings(readings_of(spark, root))


def city_day_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.city_day_reconciliation(readings_of(spark, root))


def clean_city_mapping(spark: SparkSession, root: str) -> DataFrame:
    return clean_mapping(mapping_of(spark, root))


def solar_potential(spark: SparkSession, root: str) -> DataFrame:
    return kpi.solar_potential(_days(spark, root))


def climate_trend(spark: SparkSession, root: str) -> DataFrame:
    return kpi.climate_trend(_days_any_state(spark, root))


def rainfall_risk(spark: SparkSession, root: str) -> DataFrame:
    return kpi.rainfall_risk(_days(spark, root))


def average_humidity(spark: SparkSession, root: str) -> DataFrame:
    return kpi.average_humidity(_days_any_state(spark, root))


def temperature_anomaly(spark: SparkSession, root: str) -> DataFrame:
    return kpi.temperature_anomaly(_days(spark, root))


def ideal_travel_days(spark: SparkSession, root: str) -> DataFrame:
    return kpi.ideal_travel_days(_days(spark, root))


def precipitation_trend(spark: SparkSession, root: str) -> DataFrame:
    return kpi.precipitation_trend(_days(spark, root))


def monthly_city_climate(spark: SparkSession, root: str) -> DataFrame:
    return kpi.monthly_city_climate(_days(spark, root))


def city_climate_normals(spark: SparkSession, root: str) -> DataFrame:
    return kpi.city_climate_normals(_days(spark, root))


def state_rainfall_summary(spark: SparkSession, root: str) -> DataFrame:
    return kpi.state_rainfall_summary(_days(spark, root))


def fog_risk_days(spark: SparkSession, root: str) -> DataFrame:
    return kpi.fog_risk_days(_days(spark, root))


def extreme_gust_days(spark: SparkSession, root: str) -> DataFrame:
    return kpi.extreme_gust_days(_days(spark, root))


def state_coverage(spark: SparkSession, root: str) -> DataFrame:
    return kpi.state_coverage(_days(spark, root))


def heavy_rain_months(spark: SparkSession, root: str) -> DataFrame:
    return kpi.heavy_rain_months(_days(spark, root))


def snow_days(spark: SparkSession, root: str) -> DataFrame:
    return kpi.snow_days(_days(spark, root))


def yoy_state_temperature(spark: SparkSession, root: str) -> DataFrame:
    return kpi.yoy_state_temperature(_days(spark, root))


def humidity_shift(spark: SparkSession, root: str) -> DataFrame:
    return kpi.humidity_shift(_days(spark, root))


def rainfall_variability(spark: SparkSession, root: str) -> DataFrame:
    return kpi.rainfall_variability(_days(spark, root))


def temperature_slope(spark: SparkSession, root: str) -> DataFrame:
    return kpi.temperature_slope(_days(spark, root))


def daily_temperature_anomaly(spark: SparkSession, root: str) -> DataFrame:
    return kpi.daily_temperature_anomaly(_days(spark, root))


def approx_cities_per_state(spark: SparkSession, root: str) -> DataFrame:
    return quality.cities_per_state(readings_of(spark, root), mapping_of(spark, root))


def approx_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return kpi.approx_temperature_quantiles(_days(spark, root))


def dry_spells(spark: SparkSession, root: str) -> DataFrame:
    return climate.dry_spells(_days(spark, root))


def wet_spells(spark: SparkSession, root: str) -> DataFrame:
    return climate.wet_spells(_days(spark, root))


def extreme_days(spark: SparkSession, root: str) -> DataFrame:
    return climate.extreme_days(_days(spark, root))


def extreme_spells(spark: SparkSession, root: str) -> DataFrame:
    return climate.extreme_spells(_days(spark, root))


def monsoon_onset(spark: SparkSession, root: str) -> DataFrame:
    return climate.monsoon_onset(_days(spark, root))


def rolling_7day_precipitation(spark: SparkSession, root: str) -> DataFrame:
    return climate.rolling_7day_precipitation(_days(spark, root))


def rolling_30day_temperature(spark: SparkSession, root: str) -> DataFrame:
    return climate.rolling_30day_temperature(_days(spark, root))


def hottest_days_by_state(spark: SparkSession, root: str) -> DataFrame:
    return climate.hottest_days_by_state(_days(spark, root))


def wettest_cities(spark: SparkSession, root: str) -> DataFrame:
    return climate.wettest_cities(_days(spark, root))


def diurnal_temperature_range(spark: SparkSession, root: str) -> DataFrame:
    return quality.diurnal_temperature_range(readings_of(spark, root))


def hourly_climatology(spark: SparkSession, root: str) -> DataFrame:
    return quality.hourly_climatology(readings_of(spark, root))


def city_day_completeness(spark: SparkSession, root: str) -> DataFrame:
    return quality.city_day_completeness(readings_of(spark, root))


def missing_city_days(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_city_days(readings_of(spark, root))


def duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_readings(readings_of(spark, root))


def date_spelling_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.date_spelling_audit(readings_of(spark, root))


def data_freshness(spark: SparkSession, root: str) -> DataFrame:
    return quality.data_freshness(readings_of(spark, root))


def unmapped_cities(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmapped_cities(readings_of(spark, root), mapping_of(spark, root))


def suggest_city_matches(spark: SparkSession, root: str) -> DataFrame:
    return quality.suggest_city_matches(readings_of(spark, root), mapping_of(spark, root))


def ambiguous_city_mappings(spark: SparkSession, root: str) -> DataFrame:
    return quality.ambiguous_city_mappings(mapping_of(spark, root))


def source_agreement(spark: SparkSession, root: str) -> DataFrame:
    return quality.source_agreement(readings_of(spark, root))


def gap_fill_hourly_temperature(spark: SparkSession, root: str) -> DataFrame:
    return quality.gap_fill_hourly_temperature(readings_of(spark, root))


def validate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Split the readings into stored clean rows and quarantined rows, log the counts per reason, and return the quarantined ones."""
    stored = scratch_path(spark, "checked-readings")
    counts = quality.split_readings(readings_of(spark, root), stored)
    log.info("readings per reason: %s", {row["reason"]: row["n_rows"] for row in counts.collect()})
    return quality.quarantined_readings(spark, stored)


def repair_quarantined_readings(spark: SparkSession, root: str) -> DataFrame:
    """Check and store the readings, repair what can be repaired for certain, and return the repaired readings."""
    stored = scratch_path(spark, "checked-readings")
    quality.split_readings(readings_of(spark, root), stored)
    return quality.store_repairs(quality.quarantined_readings(spark, stored), scratch_path(spark, "repaired-readings"))


def seasonal_cycle(spark: SparkSession, root: str) -> DataFrame:
    return patterns.seasonal_cycle(_days(spark, root))


def temperature_breaks(spark: SparkSession, root: str) -> DataFrame:
    return patterns.temperature_breaks(_days(spark, root))


def drought_index(spark: SparkSession, root: str) -> DataFrame:
    return patterns.drought_index(_days(spark, root))


def approx_top_cities_by_readings(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_top_cities_by_readings(readings_of(spark, root))


def wind_rose(spark: SparkSession, root: str) -> DataFrame:
    return quality.wind_rose(readings_of(spark, root))


def ingest_city_csv(spark: SparkSession, root: str) -> DataFrame:
    """Store the raw CSV lines of `csv_lines.parquet` as typed readings, with malformed lines and faulty headers beside them."""
    from weatherlens.sources.csv_ingest import store_lines

    return store_lines(spark.read.parquet(f"{root}/csv_lines.parquet"), scratch_path(spark, "ingested"))


def nearby_city_pairs(spark: SparkSession, root: str) -> DataFrame:
    from weatherlens.operators import spatial

    return spatial.nearby_city_pairs(mapping_of(spark, root))


def monthly_weather_grid(spark: SparkSession, root: str) -> DataFrame:
    from weatherlens.operators import spatial

    return spatial.monthly_weather_grid(daily_weather_unique_mapping(spark, root))


def similar_climate_cities(spark: SparkSession, root: str) -> DataFrame:
    from weatherlens.operators import spatial

    return spatial.similar_climate_cities(kpi.city_climate_normals(_days(spark, root)))


def climate_zone_clusters(spark: SparkSession, root: str) -> DataFrame:
    from weatherlens.operators import models

    return models.climate_zone_clusters(kpi.city_climate_normals(_days(spark, root))).drop("raw")


def next_day_rain_model(spark: SparkSession, root: str) -> DataFrame:
    from weatherlens.operators import models

    return models.next_day_rain_model(_days(spark, root))


def temperature_forecast(spark: SparkSession, root: str) -> DataFrame:
    from weatherlens.operators import models

    return models.temperature_forecast(_days(spark, root))


def sensor_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    from weatherlens.operators import models

    return models.sensor_anomaly_model(readings_of(spark, root))


def fill_missing_days_model(spark: SparkSession, root: str) -> DataFrame:
    from weatherlens.operators import models

    return models.fill_missing_days_model(_days(spark, root), mapping_of(spark, root))


def heat_stress_days(spark: SparkSession, root: str) -> DataFrame:
    return kpi.heat_stress_days(_days(spark, root))


def daily_pressure_profile(spark: SparkSession, root: str) -> DataFrame:
    """Daily air pressure per city, for storm and fog analyses."""
    return climate.daily_pressure_profile(readings_of(spark, root))


def rainfall_return_levels(spark: SparkSession, root: str) -> DataFrame:
    """Daily precipitation expected once in 2, 10, 50 and 100 years per city."""
    return climate.rainfall_return_levels(_days(spark, root))


def heavy_rain_events(spark: SparkSession, root: str) -> DataFrame:
    """Heavy rain joined into events across neighbouring cities and days, for flood analysis."""
    from weatherlens.operators import events

    return events.heavy_rain_events(daily_weather_unique_mapping(spark, root))
