"""Jobs over a landing folder of raw tables: each takes (spark, source_dir), returns a DataFrame.

``WarehouseInputs`` derives the warehouse tables from the raw tables lazily; every job
composes only what it needs. Loads are stamped with ``FIXED_LOAD_TIME`` so that reruns
over the same folder give identical tables; library callers pass their own clock. Jobs that
write (sinks, loads, retention) write into a fresh run folder below the session's shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.text import title_case
from furrow.operators.lookup import attach_region_name, resolve_region
from furrow.plans import advice as adv
from furrow.plans import dashboard as db
from furrow.plans import incidents as inc
from furrow.plans import outcomes as oc
from furrow.plans import quality as qc
from furrow.plans import readings as rd
from furrow.plans import survey as sv
from furrow.plans import views as vw
from furrow.plans import weather as wx
from furrow.plans.nightly import NightlyLoad
from furrow.plans.recommender import recommend_held_out
from furrow.plans.sqltext import FIXED_LOAD_TIME
from furrow.plans.survey_loads import SurveyLoads
from furrow.plans.yield_forecast import forecast_yields
from furrow.schemas import ENRICHED_READINGS, column_names
from furrow.session import run_folder
from furrow.sources import csv as csvio
from furrow.sources.tables import RAW_TABLES, SourceTables
from furrow.sources.warehouse import Warehouse
from furrow.streaming.ingest import MESSAGE_SCHEMA, FeedStore, ReadingFeedIngest


class WarehouseInputs:
    """Warehouse tables derived from one landing folder of raw tables, built on demand."""

    def __init__(self, spark: SparkSession, source_dir: str, loaded_at=FIXED_LOAD_TIME):
        self.spark = spark
        self.src = SourceTables(spark, source_dir)
        self.loaded_at = loaded_at

    @property
    def regions(self) -> DataFrame:
        return self.src.farm_regions

    @cached_property
    def readings(self) -> DataFrame:
        """enrich_readings with reading ids."""
        return rd.enrich_readings(self.src.sensor_readings, self.regions, self.loaded_at)

    @cached_property
    def readings_unnumbered(self) -> DataFrame:
        """enrich_readings without the numbering passes, for jobs that never show reading_id."""
        return rd.enrich_readings(self.src.sensor_readings, self.regions, self.loaded_at, with_ids=False)

    @cached_property
    def clean_survey(self) -> DataFrame:
        return sv.clean_farm_survey(self.src.farm_survey)

    @cached_property
    def clean_samples(self) -> DataFrame:
        return sv.clean_crop_samples(self.src.crop_samples)

    @cached_property
    def dim_regions(self) -> DataFrame:
        return sv.seed_dim_regions(self.regions)

    @cached_property
    def dim_farms(self) -> DataFrame:
        return sv.build_dim_farms(self.clean_survey, self.regions, self.loaded_at)

    @cached_property
    def dim_crops(self) -> DataFrame:
        return sv.build_dim_crops(self.clean_samples, self.regions, self.loaded_at)

    @cached_property
    def fact_yield(self) -> DataFrame:
        return sv.build_fact_yield(self.clean_survey, self.regions, loaded_at=self.loaded_at)

    @cached_property
    def yields_unnumbered(self) -> DataFrame:
        """build_fact_yield without ids, for jobs that never show yield_id."""
        return sv.build_fact_yield(self.clean_survey, self.regions, loaded_at=self.loaded_at, with_ids=False)

    @cached_property
    def slots_unnumbered(self) -> DataFrame:
        """Forecast slots without ids, for jobs that never show weather_id."""
        return wx.forecast_slots(self.src.weather_responses, self.regions, loaded_at=self.loaded_at, with_ids=False)

    @cached_property
    def fact_weather(self) -> DataFrame:
        return wx.build_fact_weather(self.src.weather_responses, self.regions, loaded_at=self.loaded_at)

    @cached_property
    def latest_forecasts(self) -> DataFrame:
        return wx.latest_forecast_per_slot(self.slots_unnumbered)

    @cached_property
    def anomaly_log(self) -> DataFrame:
        return vw.anomaly_log(self.readings, self.regions)

    @cached_property
    def latest_readings(self) -> DataFrame:
        return vw.latest_readings(self.readings, self.dim_farms, self.regions)

    @cached_property
    def yield_analysis(self) -> DataFrame:
        return vw.yield_analysis(self.fact_yield, self.dim_farms, self.dim_crops, self.regions)

    @cached_property
    def yield_analysis_unnumbered(self) -> DataFrame:
        return vw.yield_analysis(self.yields_unnumbered, self.dim_farms, self.dim_crops, self.regions)


# Readings ----------------------------------------------------------------------------


def run_enrich_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return WarehouseInputs(spark, source_dir).readings


def run_daily_farm_means(spark: SparkSession, source_dir: str) -> DataFrame:
    return rd.daily_farm_means(WarehouseInputs(spark, source_dir).readings_unnumbered)


def run_irrigation_deficit(spark: SparkSession, source_dir: str) -> DataFrame:
    return rd.irrigation_deficit(WarehouseInputs(spark, source_dir).readings_unnumbered)


def run_crop_band_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    return rd.crop_band_fit(w.readings_unnumbered, w.dim_crops, w.regions)


def run_iqr_anomaly_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return rd.iqr_anomaly_flags(WarehouseInputs(spark, source_dir).readings_unnumbered)


def run_iqr_bounds_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return rd.iqr_bounds_approx(WarehouseInputs(spark, source_dir).readings_unnumbered)


def run_approx_active_sensors(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    return rd.approx_active_sensors(w.readings_unnumbered, w.regions)


def run_approx_daily_moisture_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    return rd.approx_daily_moisture_quantiles(w.readings_unnumbered, w.regions)


def run_farm_anomaly_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return rd.farm_anomaly_rates(WarehouseInputs(spark, source_dir).readings_unnumbered)


def run_sensor_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return qc.sensor_gaps(WarehouseInputs(spark, source_dir).readings_unnumbered)


def run_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return qc.late_arrivals(SourceTables(spark, source_dir).sensor_readings)


def run_readings_dedup_resent(spark: SparkSession, source_dir: str) -> DataFrame:
    return qc.readings_dedup_resent(SourceTables(spark, source_dir).sensor_readings)


def run_sensor_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return qc.sensor_activity(SourceTables(spark, source_dir).sensor_readings)


def run_reading_range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return qc.reading_range_violations(SourceTables(spark, source_dir).sensor_readings)


def run_reading_farm_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    return qc.reading_farm_mismatch(w.readings_unnumbered, w.dim_farms, w.clean_survey)


def run_orphan_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    return qc.orphan_readings(w.readings_unnumbered, w.dim_farms)


def run_recent_readings_top10(spark: SparkSession, source_dir: str) -> DataFrame:
    return vw.newest(WarehouseInputs(spark, source_dir).readings, 10, position="position")


def run_anomaly_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    return inc.anomaly_incidents(WarehouseInputs(spark, source_dir).readings_unnumbered)


def run_forecast_skill_by_lead(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    return oc.forecast_skill_by_lead(w.slots_unnumbered, w.readings_unnumbered)


def run_yield_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    return oc.yield_drivers(w.fact_yield, w.readings_unnumbered)


def run_farm_weather_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    return adv.farm_weather_outlook(w.dim_farms, w.clean_survey, w.dim_crops, w.slots_unnumbered)


def run_farm_peer_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    return adv.farm_peer_benchmark(WarehouseInputs(spark, source_dir).clean_survey)


# Survey, samples and dimensions ---------------------------------------------------------


def run_clean_farm_survey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the survey and write it as a headed CSV data set in a run folder, with a report of
    its missing values."""
    w = WarehouseInputs(spark, source_dir)
    folder = run_folder(spark, "clean_farm_survey")
    csvio.write_csv(w.clean_survey, folder)
    Warehouse(spark, folder).write_report("missing_values", sv.missing_values(w.src.farm_survey, w.clean_survey))
    return w.clean_survey


def run_clean_crop_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = WarehouseInputs(spark, source_dir).clean_samples
    csvio.write_csv(clean, run_folder(spark, "clean_crop_samples"))
    return clean


def run_survey_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = WarehouseInputs(spark, source_dir).clean_survey
    folder = run_folder(spark, "survey_csv")
    csvio.write_csv(clean, folder)
    schema = clean.schema
    return csvio.read_csv_back(spark, folder, schema)


def run_crop_recommender(spark: SparkSession, source_dir: str) -> DataFrame:
    return recommend_held_out(WarehouseInputs(spark, source_dir).clean_samples, Warehouse(spark, run_folder(spark, "warehouse")))


def run_yield_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_yields(WarehouseInputs(spark, source_dir).clean_survey, Warehouse(spark, run_folder(spark, "warehouse")))


def run_load_next_survey(spark: SparkSession, source_dir: str, since: str = "2024-01-01 00:00:00") -> DataFrame:
    """Load the survey rows from before ``since`` or without a time, then all others."""
    w = WarehouseInputs(spark, source_dir)
    loads = SurveyLoads(Warehouse(spark, run_folder(spark, "warehouse")), w.regions, w.loaded_at)
    loads.run(w.clean_survey.where(F.col("timestamp").isNull() | (F.col("timestamp") < F.lit(since).cast("timestamp"))))
    return loads.run(w.clean_survey)


def run_seed_dim_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, run_folder(spark, "warehouse"))
    sv.load_dim_regions(wh, WarehouseInputs(spark, source_dir).regions)
    return wh.read("dim_regions")


def run_build_dim_farms(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, run_folder(spark, "warehouse"))
    wh.append("dim_farms", WarehouseInputs(spark, source_dir).dim_farms)
    return wh.read("dim_farms")


def run_build_dim_crops(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, run_folder(spark, "warehouse"))
    wh.overwrite("dim_crops", WarehouseInputs(spark, source_dir).dim_crops)
    return wh.read("dim_crops")


def run_build_fact_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    wh = Warehouse(spark, run_folder(spark, "warehouse"))
    sv.load_fact_yield(wh, w.clean_survey, w.regions, w.loaded_at)
    return wh.read("fact_yield")


def run_load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    root = run_folder(spark, "warehouse")
    return sv.load_warehouse(Warehouse(spark, root), w.src.farm_survey, w.src.crop_samples, w.regions, f"{root}/files", w.loaded_at)


def run_backfill_spread_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    return rd.backfill_spread_timestamps(WarehouseInputs(spark, source_dir).clean_survey)


def run_survey_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    return sv.missing_values(w.src.farm_survey, w.clean_survey)


def run_category_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return qc.category_values(SourceTables(spark, source_dir).farm_survey)


def run_describe_survey_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return qc.describe_numeric(WarehouseInputs(spark, source_dir).clean_survey)


def run_schema_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return qc.schema_profile({t: src.table(t) for t in RAW_TABLES})


def run_survey_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return qc.survey_duplicate_rows(SourceTables(spark, source_dir).farm_survey)


def run_farm_survey_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return qc.farm_survey_conflicts(WarehouseInputs(spark, source_dir).clean_survey)


def run_harvest_days_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return qc.harvest_days_check(WarehouseInputs(spark, source_dir).fact_yield)


def run_yield_ndvi_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return qc.yield_ndvi_correlation(WarehouseInputs(spark, source_dir).yields_unnumbered)


def run_unmatched_region_names(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    sources = {"farm_survey": src.farm_survey, "crop_samples": src.crop_samples, "sensor_readings": src.sensor_readings}
    return qc.unmatched_region_names(sources, src.farm_regions)


def run_canonical_crop_names(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    sources = {
        "farm_survey": (src.farm_survey, "crop_type"),
        "crop_samples": (src.crop_samples, "label"),
        "sensor_readings": (src.sensor_readings, "crop_type"),
    }
    return qc.canonical_crop_names(sources)


def run_farms_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    farms = attach_region_name(w.dim_farms, w.regions)
    return farms.groupBy("region_name").agg(F.count(F.lit(1)).alias("farms")).orderBy("region_name")


def run_regions_per_crop(spark: SparkSession, source_dir: str) -> DataFrame:
    crops = WarehouseInputs(spark, source_dir).dim_crops
    return crops.groupBy("crop_type").agg(F.count(F.lit(1)).alias("profiles")).orderBy("crop_type")


def run_table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    tables = {
        "dim_regions": w.dim_regions,
        "dim_farms": w.dim_farms,
        "dim_crops": w.dim_crops,
        "fact_sensor_readings": w.readings_unnumbered,
        "fact_yield": w.yields_unnumbered,
    }
    return sv.table_counts(tables)


def run_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    tables = {
        "dim_regions": w.dim_regions,
        "dim_farms": w.dim_farms,
        "dim_crops": w.dim_crops,
        "fact_sensor_readings": w.readings,
        "fact_yield": w.fact_yield,
        "fact_weather_api": w.fact_weather,
    }
    return qc.key_checks(tables)


# Views and dashboard --------------------------------------------------------------------


def run_zone_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    return vw.zone_summary(w.readings_unnumbered, w.yields_unnumbered, w.regions)


def run_latest_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return WarehouseInputs(spark, source_dir).latest_readings


def run_anomaly_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return WarehouseInputs(spark, source_dir).anomaly_log


def run_anomaly_log_recent(spark: SparkSession, source_dir: str) -> DataFrame:
    return vw.anomaly_log_recent(WarehouseInputs(spark, source_dir).anomaly_log)


def run_yield_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    return WarehouseInputs(spark, source_dir).yield_analysis


def run_sensor_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    return vw.sensor_weather(w.readings_unnumbered, w.fact_weather, w.regions)


def loaded_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """A new warehouse with all six tables loaded from the raw tables."""
    w = WarehouseInputs(spark, source_dir)
    root = run_folder(spark, "warehouse")
    wh = Warehouse(spark, root)
    sv.load_warehouse(wh, w.src.farm_survey, w.src.crop_samples, w.regions, f"{root}/files", w.loaded_at)
    rd.load_fact_readings(wh, w.src.sensor_readings, w.regions, w.loaded_at)
    wx.load_fact_weather(wh, w.src.weather_responses, w.regions, w.loaded_at)
    return wh


def run_register_views(spark: SparkSession, source_dir: str) -> DataFrame:
    return vw.register_views(spark, loaded_warehouse(spark, source_dir))


def run_kpi_strip(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    latest = vw.latest_readings(w.readings_unnumbered, w.dim_farms, w.regions)
    return db.kpi_strip(w.yields_unnumbered, latest, w.readings_unnumbered)


def run_zone_health(spark: SparkSession, source_dir: str) -> DataFrame:
    return db.zone_health(run_zone_summary(spark, source_dir))


def run_sensor_series(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    return db.sensor_series(w.readings_unnumbered, w.regions)


def run_yield_by_crop_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return db.yield_by_crop_region(WarehouseInputs(spark, source_dir).yield_analysis_unnumbered)


def run_yield_by_crop(spark: SparkSession, source_dir: str) -> DataFrame:
    return db.yield_by_crop(WarehouseInputs(spark, source_dir).yield_analysis_unnumbered)


def run_yield_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return db.yield_by_region(WarehouseInputs(spark, source_dir).yield_analysis_unnumbered)


def run_moisture_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return db.moisture_grid(WarehouseInputs(spark, source_dir).readings)


def run_alert_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return db.alert_feed(WarehouseInputs(spark, source_dir).anomaly_log)


def run_zone_sensor_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    return db.zone_sensor_summary(w.readings_unnumbered, w.regions)


def run_region_filtered_zone_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    return db.region_filtered_zone_summary(w.readings_unnumbered, w.yields_unnumbered, w.regions)


def run_anomaly_severity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    return qc.anomaly_severity_counts(vw.anomaly_log(w.readings_unnumbered, w.regions))


def run_npk_vs_optimal(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    measured = resolve_region(w.clean_samples, "region", w.regions).withColumn("crop_type", title_case("label"))
    return db.npk_vs_optimal(w.dim_crops, measured)


# Weather ---------------------------------------------------------------------------------


def run_build_fact_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    wh = Warehouse(spark, run_folder(spark, "warehouse"))
    wx.load_fact_weather(wh, w.src.weather_responses, w.regions, w.loaded_at)
    return wh.read("fact_weather_api").drop("fetch_date")


def run_forecast_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    return wx.forecast_errors(SourceTables(spark, source_dir).weather_responses)


def run_weather_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    return wx.weather_load_audit(w.slots_unnumbered, w.src.weather_responses, w.regions)


def run_forecast_slot_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return wx.forecast_slot_counts(SourceTables(spark, source_dir).weather_responses)


def run_latest_forecast_per_slot(spark: SparkSession, source_dir: str) -> DataFrame:
    return WarehouseInputs(spark, source_dir).latest_forecasts


def run_weather_daily_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return wx.weather_daily_region(WarehouseInputs(spark, source_dir).latest_forecasts)


def run_recent_forecasts_top10(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = WarehouseInputs(spark, source_dir).fact_weather
    top = vw.newest(fact, 10, ts="fetch_ts", tie="weather_id", position="position")
    return top.select("position", "weather_id", "region_name", "fetch_ts", "temperature_C", "humidity_pct", "rainfall_mm", "uv_index")


def run_uv_index_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return wx.uv_index_quality(SourceTables(spark, source_dir).weather_responses)


def run_sensor_vs_forecast_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    return wx.sensor_vs_forecast_daily(w.readings_unnumbered, w.latest_forecasts, w.regions)


# Sensor fact loads --------------------------------------------------------------------------


def run_load_fact_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    wh = Warehouse(spark, run_folder(spark, "warehouse"))
    rd.load_fact_readings(wh, w.src.sensor_readings, w.regions, w.loaded_at)
    return wh.read("fact_sensor_readings")


def run_readings_in_range(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    wh = Warehouse(spark, run_folder(spark, "warehouse"))
    rd.load_fact_readings(wh, w.src.sensor_readings, w.regions, w.loaded_at)
    return rd.readings_in_range(wh)


def run_readings_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    wh = Warehouse(spark, run_folder(spark, "warehouse"))
    rd.load_fact_readings(wh, w.src.sensor_readings, w.regions, w.loaded_at)
    rd.expire_readings(wh, dt.datetime(2024, 5, 30))
    return wh.read("fact_sensor_readings").select(*column_names(ENRICHED_READINGS))


def run_nightly_readings_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load everything that arrived before the last night, then that night's arrivals."""
    w = WarehouseInputs(spark, source_dir)
    nightly = NightlyLoad(Warehouse(spark, run_folder(spark, "warehouse")), w.regions, w.loaded_at)
    nightly.run(w.src.sensor_readings, until=dt.datetime(2024, 5, 29, tzinfo=dt.timezone.utc))
    return nightly.run(w.src.sensor_readings)


def run_json_load_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    wh = Warehouse(spark, run_folder(spark, "warehouse"))
    return rd.load_messages(wh, w.src.reading_messages, w.regions, w.loaded_at)


def run_retry_rejected_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the whole feed as one micro-batch, then load what its rejected deliveries hold of good messages."""
    w = WarehouseInputs(spark, source_dir)
    ingest = ReadingFeedIngest(spark, w.regions, FeedStore(spark, run_folder(spark, "feed")), w.loaded_at)
    ingest.process(w.src.reading_messages.select(*column_names(MESSAGE_SCHEMA)), 0)
    return ingest.retry_rejected()
