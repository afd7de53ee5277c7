"""Datasets behind the dashboard panels: KPI strip, zone health, trends, grids and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.numeric import exact_count, exact_mean_rounded
from furrow.operators.latest import newest_per_key
from furrow.operators.lookup import attach_region_name
from furrow.plans.views import newest, zone_summary

DEFAULT_REGION_CHOICE = ("Northern Plains", "Gulf Lowlands")


def kpi_strip(yields: DataFrame, latest: DataFrame, readings: DataFrame) -> DataFrame:
    """One row: mean yield over harvests, current means over the latest readings, and the
    number of flagged readings. Three one-row aggregates joined side by side."""
    y = yields.agg(exact_mean_rounded("yield_kg_per_ha", 1).alias("avg_yield"))
    now = latest.agg(
        exact_mean_rounded("soil_moisture_pct", 2).alias("avg_moisture"),
        exact_mean_rounded("NDVI_index", 3).alias("avg_ndvi"),
        exact_mean_rounded("temperature_C", 2).alias("avg_temp"),
        exact_mean_rounded("humidity_pct", 2).alias("avg_humidity"),
        exact_mean_rounded("soil_pH", 2).alias("avg_ph"),
    )
    flagged = readings.agg(F.count_if(F.col("anomaly_flag") == 1).alias("anomaly_count"))
    return y.crossJoin(now).crossJoin(flagged)


def zone_health(summary: DataFrame) -> DataFrame:
    return summary.select("region_name", "avg_yield", "avg_ndvi", "avg_moisture")


def sensor_series(readings: DataFrame, regions: DataFrame, interval: str = "1 hour") -> DataFrame:
    """Mean temperature and humidity per region and fixed interval aligned to the epoch."""
    named = attach_region_name(readings, regions)
    agg = named.groupBy("region_name", F.window("reading_ts", interval).alias("w")).agg(
        F.count(F.lit(1)).alias("readings"),
        exact_mean_rounded("temperature_C", 2).alias("avg_temp"),
        exact_mean_rounded("humidity_pct", 2).alias("avg_humidity"),
    )
    return agg.select(
        "region_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "readings", "avg_temp", "avg_humidity",
    )


def _yield_groups(analysis: DataFrame, keys: Sequence[str]) -> DataFrame:
    return analysis.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("harvests"), exact_mean_rounded("yield_kg_per_ha", 1).alias("avg_yield")
    )


def yield_by_crop_region(analysis: DataFrame) -> DataFrame:
    return _yield_groups(analysis, ["crop_type", "region_name"])


def _ranked(groups: DataFrame, key: str) -> DataFrame:
    # One row per crop or region: a small table, ranked in a single window.
    w = Window.orderBy(F.col("avg_yield").desc_nulls_last())
    return groups.select(key, "harvests", "avg_yield", F.rank().over(w).cast("int").alias("yield_rank"))


def yield_by_crop(analysis: DataFrame) -> DataFrame:
    return _ranked(_yield_groups(analysis, ["crop_type"]), "crop_type")


def yield_by_region(analysis: DataFrame) -> DataFrame:
    return _ranked(_yield_groups(analysis, ["region_name"]), "region_name")


def moisture_grid(readings: DataFrame, nodes: int = 50) -> DataFrame:
    """Current moisture of the ``nodes`` sensors with the smallest ids, one cell each."""
    current = newest_per_key(
        readings.select("sensor_id", "reading_ts", "reading_id", "farm_id", "region_name", "soil_moisture_pct", "anomaly_moisture"),
        "sensor_id",
        ["reading_ts", "reading_id"],
    )
    first = current.orderBy("sensor_id").limit(nodes)
    w = Window.orderBy("sensor_id")
    return first.select(
        F.row_number().over(w).cast("int").alias("cell"),
        "sensor_id", "farm_id", "region_name", "reading_ts", "soil_moisture_pct", "anomaly_moisture",
    )


def alert_feed(log: DataFrame, k: int = 20) -> DataFrame:
    return newest(log, k, position="position")


def zone_sensor_summary(readings: DataFrame, regions: DataFrame) -> DataFrame:
    named = attach_region_name(readings, regions)
    return named.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("readings"),
        exact_mean_rounded("temperature_C", 2).alias("avg_temp"),
        exact_mean_rounded("humidity_pct", 2).alias("avg_humidity"),
        exact_mean_rounded("soil_moisture_pct", 2).alias("avg_moisture"),
        exact_mean_rounded("rainfall_mm", 2).alias("avg_rainfall"),
    )


def region_filtered_zone_summary(
    readings: DataFrame, yields: DataFrame, regions: DataFrame, names: Sequence[str] = DEFAULT_REGION_CHOICE
) -> DataFrame:
    """The zone summary of the chosen regions only; the filter runs before any join."""
    chosen = regions.where(F.col("region_name").isin(list(names))) if names else regions.limit(0)
    return zone_summary(readings.join(chosen.select("region_id"), "region_id", "left_semi"), yields, chosen)


def npk_vs_optimal(crops: DataFrame, measured: DataFrame) -> DataFrame:
    """Per crop, region and nutrient: the region's measured level next to the ideal profile that the
    crop has in all other regions.

    ``crops`` is the crop dimension; ``measured`` has columns crop_type, region_id, N, P and K. The
    ideal is the mean of the other regions' profile means. Its band runs from the least to the
    greatest of these, so a region that feeds its crop differently from all others lies outside. gap is
    measured minus ideal. Without a profile elsewhere, the ideal, gap and within_band are NULL.
    """
    nutrients = ("N", "P", "K")

    def by_nutrient(df: DataFrame, column: str) -> DataFrame:
        levels = F.array(*[F.struct(F.lit(n).alias("nutrient"), F.col(column.format(n)).alias("level")) for n in nutrients])
        known = df.where("crop_type IS NOT NULL AND region_id IS NOT NULL")
        return known.select("crop_type", "region_id", F.explode(levels).alias("v")).select("crop_type", "region_id", "v.*")

    actual = by_nutrient(measured, "{}").groupBy("crop_type", "region_id", "nutrient").agg(
        exact_mean_rounded("level", 2).alias("measured_avg"), exact_count("level").alias("measured_samples")
    )
    profiles = by_nutrient(crops, "{}_avg").withColumnRenamed("region_id", "profile_region")
    # Both sides hold a few rows per crop and region.
    elsewhere = actual.join(profiles, ["crop_type", "nutrient"], "left").withColumn(
        "level", F.when(F.col("profile_region") != F.col("region_id"), F.col("level"))
    )
    out = elsewhere.groupBy("crop_type", "region_id", "nutrient", "measured_avg", "measured_samples").agg(
        exact_count("level").alias("profiles"), exact_mean_rounded("level", 2).alias("ideal_avg"),
        F.min("level").alias("ideal_min"), F.max("level").alias("ideal_max"),
    )
    return out.select(
        "crop_type", "region_id", "nutrient", "profiles", "ideal_avg", "ideal_min", "ideal_max", "measured_avg", "measured_samples",
        F.round(F.col("measured_avg") - F.col("ideal_avg"), 2).alias("gap"),
        F.col("measured_avg").between(F.col("ideal_min"), F.col("ideal_max")).alias("within_band"),
    )


def _dashboard_sql() -> dict[str, str]:
    from furrow.plans import sqltext as q
    from furrow.plans.views import VIEWS_CTE, _zone_summary_sql

    w = f"WITH {VIEWS_CTE}\n"
    rank = "CAST(rank() OVER (ORDER BY avg_yield DESC NULLS LAST) AS INTEGER) AS yield_rank"
    names = ", ".join(f"'{n}'" for n in DEFAULT_REGION_CHOICE)
    return {
        "kpi_strip": w + f"""SELECT (SELECT {q.mean_rounded('yield_kg_per_ha', 1)} FROM fact_yield) AS avg_yield,
  {q.mean_rounded('soil_moisture_pct', 2)} AS avg_moisture, {q.mean_rounded('NDVI_index', 3)} AS avg_ndvi,
  {q.mean_rounded('temperature_C', 2)} AS avg_temp, {q.mean_rounded('humidity_pct', 2)} AS avg_humidity,
  {q.mean_rounded('soil_pH', 2)} AS avg_ph,
  (SELECT count(*) FROM enriched WHERE anomaly_flag = 1) AS anomaly_count
FROM latest_readings""",
        "zone_health": f"SELECT region_name, avg_yield, avg_ndvi, avg_moisture FROM ({_zone_summary_sql()})",
        "sensor_series": w + f"""SELECT g.region_name, time_bucket(INTERVAL 1 HOUR, e.reading_ts) AS window_start,
  time_bucket(INTERVAL 1 HOUR, e.reading_ts) + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
  {q.mean_rounded('e.temperature_C', 2)} AS avg_temp, {q.mean_rounded('e.humidity_pct', 2)} AS avg_humidity
FROM enriched e JOIN farm_regions g ON e.region_id = g.region_id GROUP BY 1, 2, 3""",
        "yield_by_crop_region": w + f"""SELECT crop_type, region_name, count(*) AS harvests,
  {q.mean_rounded('yield_kg_per_ha', 1)} AS avg_yield FROM yield_analysis GROUP BY 1, 2""",
        "yield_by_crop": w + f"""SELECT crop_type, harvests, avg_yield, {rank} FROM (
  SELECT crop_type, count(*) AS harvests, {q.mean_rounded('yield_kg_per_ha', 1)} AS avg_yield FROM yield_analysis GROUP BY 1)""",
        "yield_by_region": w + f"""SELECT region_name, harvests, avg_yield, {rank} FROM (
  SELECT region_name, count(*) AS harvests, {q.mean_rounded('yield_kg_per_ha', 1)} AS avg_yield FROM yield_analysis GROUP BY 1)""",
        "moisture_grid": w + """SELECT CAST(row_number() OVER (ORDER BY sensor_id) AS INTEGER) AS cell, sensor_id, farm_id,
  region_name, reading_ts, soil_moisture_pct, anomaly_moisture
FROM (SELECT * FROM enriched QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY reading_ts DESC, reading_id DESC) = 1)
ORDER BY sensor_id LIMIT 50""",
        "alert_feed": w + """SELECT CAST(row_number() OVER (ORDER BY reading_ts DESC, reading_id DESC) AS INTEGER) AS position, *
FROM anomaly_log ORDER BY reading_ts DESC, reading_id DESC LIMIT 20""",
        "zone_sensor_summary": w + f"""SELECT g.region_name, count(*) AS readings, {q.mean_rounded('e.temperature_C', 2)} AS avg_temp,
  {q.mean_rounded('e.humidity_pct', 2)} AS avg_humidity, {q.mean_rounded('e.soil_moisture_pct', 2)} AS avg_moisture,
  {q.mean_rounded('e.rainfall_mm', 2)} AS avg_rainfall
FROM enriched e JOIN farm_regions g ON e.region_id = g.region_id GROUP BY 1""",
        "region_filtered_zone_summary": _zone_summary_sql(f"WHERE g.region_name IN ({names})"),
    }


DASHBOARD_SQL = _dashboard_sql()
KPI_STRIP_SQL = DASHBOARD_SQL["kpi_strip"]
ZONE_HEALTH_SQL = DASHBOARD_SQL["zone_health"]
SENSOR_SERIES_SQL = DASHBOARD_SQL["sensor_series"]
YIELD_BY_CROP_REGION_SQL = DASHBOARD_SQL["yield_by_crop_region"]
YIELD_BY_CROP_SQL = DASHBOARD_SQL["yield_by_crop"]
YIELD_BY_REGION_SQL = DASHBOARD_SQL["yield_by_region"]
MOISTURE_GRID_SQL = DASHBOARD_SQL["moisture_grid"]
ALERT_FEED_SQL = DASHBOARD_SQL["alert_feed"]
ZONE_SENSOR_SUMMARY_SQL = DASHBOARD_SQL["zone_sensor_summary"]
REGION_FILTERED_ZONE_SUMMARY_SQL = DASHBOARD_SQL["region_filtered_zone_summary"]
