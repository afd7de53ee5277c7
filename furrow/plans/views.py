"""The five analytical views behind the dashboard, and their registration for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.flags import DEFAULT_SEVERITY, SeverityRule, severity
from furrow.functions.numeric import EXACT_SCALE, exact_count, exact_sum, rounded_ratio, sum_parts
from furrow.operators.latest import latest_rows
from furrow.operators.lookup import attach_region_name, region_names
from furrow.schemas import ENRICHED_READINGS, column_names

ANOMALY_LOG_COLUMNS = (
    "reading_id", "reading_ts", "region_name", "crop_type", "sensor_id", "farm_id",
    "soil_moisture_pct", "temperature_C", "humidity_pct", "anomaly_moisture", "anomaly_temp",
    "anomaly_humidity", "severity",
)
ZONE_MEASURES = (
    ("avg_moisture", "soil_moisture_pct", 2),
    ("avg_temp", "temperature_C", 2),
    ("avg_humidity", "humidity_pct", 2),
    ("avg_ndvi", "NDVI_index", 3),
)
# Exact partial sums are narrowed to this type before being scaled by a row multiplicity.
_SUM = f"decimal(38,{EXACT_SCALE})"
# Forecast slots whose ids fall into the same range of this length are paired with readings together.
SLOT_BLOCK_IDS = 1024


def latest_readings(readings: DataFrame, farms: DataFrame, regions: DataFrame) -> DataFrame:
    """Newest reading(s) of each farm, ties kept, then restricted to known farms and regions.

    The newest rows are taken before the joins, so a farm whose newest reading has an unknown
    region or farm is absent even when older readings are valid.
    """
    newest = latest_rows(readings, "farm_id", "reading_ts")
    known = newest.join(region_names(regions).select("region_id"), "region_id", "left_semi")
    practices = farms.select("farm_id", "irrigation_type", "fertilizer_type")
    return known.join(practices, "farm_id", "inner").select(*readings.columns, "irrigation_type", "fertilizer_type")


def zone_partials(readings: DataFrame, regions: DataFrame, *more_keys: str) -> DataFrame:
    """Exact partial sums per (region_name, farm_id) and ``more_keys`` of the readings of known regions.

    Partials add up: the partials of two sets of readings, summed per key, are the partials
    of their union, which lets a stream keep the zone summary current from per-batch deltas.
    """
    named = attach_region_name(readings, regions)
    sums = [x for _, c, _ in ZONE_MEASURES for x in (exact_sum(c).alias(f"_s_{c}"), exact_count(c).alias(f"_n_{c}"))]
    return named.groupBy("region_name", "farm_id", *more_keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("anomaly_flag").cast("long").alias("_anomalies"), *sums
    )


def merge_zone_partials(partials: DataFrame) -> DataFrame:
    """Sum partials that share a (region_name, farm_id) key."""
    cols = [c for c in partials.columns if c.startswith("_")]
    return partials.groupBy("region_name", "farm_id").agg(*[F.sum(c).alias(c) for c in cols])


def zone_from_partials(per_farm: DataFrame, yields: DataFrame) -> DataFrame:
    """The zone summary from per-farm partials and the harvest rows of each farm."""
    yield_total, large_yields = sum_parts("yield_kg_per_ha")
    harvests = (
        yields.where(F.col("farm_id").isNotNull())
        .groupBy("farm_id")
        .agg(
            F.count(F.lit(1)).alias("_harvests"),
            yield_total.alias("_s_yield"),
            large_yields.alias("_l_yield"),
            exact_count("yield_kg_per_ha").alias("_n_yield"),
        )
    )
    joined = per_farm.join(harvests, "farm_id", "left")
    # A sum times a count keeps six decimals, which leaves room for any count.
    times = F.coalesce(F.col("_harvests"), F.lit(1)).cast("decimal(19,0)")
    rows = F.col("_rows").cast("decimal(19,0)")
    scaled = {
        **{f"_s_{c}": F.col(f"_s_{c}").cast(_SUM) * times for _, c, _ in ZONE_MEASURES},
        **{f"_n_{c}": F.col(f"_n_{c}") * F.coalesce(F.col("_harvests"), F.lit(1)) for _, c, _ in ZONE_MEASURES},
        "_anomalies": F.col("_anomalies") * F.coalesce(F.col("_harvests"), F.lit(1)),
        "_s_yield": F.coalesce(F.col("_s_yield").cast(_SUM) * rows, F.lit(0).cast("decimal(38,6)")),
        "_l_yield": F.col("_l_yield") * F.col("_rows"),
        "_n_yield": F.coalesce(F.col("_n_yield") * F.col("_rows"), F.lit(0)),
    }
    regional = joined.withColumns(scaled).groupBy("region_name").agg(
        F.count("farm_id").alias("active_farms"),
        F.sum("_anomalies").cast("long").alias("anomaly_count"),
        F.sum("_s_yield").alias("_s_yield"),
        F.sum("_l_yield").alias("_l_yield"),
        F.sum("_n_yield").alias("_n_yield"),
        *[F.sum(f"_s_{c}").alias(f"_s_{c}") for _, c, _ in ZONE_MEASURES],
        *[F.sum(f"_n_{c}").alias(f"_n_{c}") for _, c, _ in ZONE_MEASURES],
    )
    return regional.select(
        "region_name",
        F.col("active_farms").cast("long"),
        *[rounded_ratio(F.col(f"_s_{c}"), F.col(f"_n_{c}"), p).alias(out) for out, c, p in ZONE_MEASURES],
        "anomaly_count",
        rounded_ratio(F.col("_s_yield"), F.col("_n_yield"), 1, F.col("_l_yield")).alias("avg_yield"),
    )


def zone_summary(readings: DataFrame, yields: DataFrame, regions: DataFrame) -> DataFrame:
    """Per-region zone health over readings joined to every harvest row of their farm.

    The join multiplies a farm's readings by its number of harvest rows. Instead of
    materialising that fan-out (a hot farm times its harvests), readings are first reduced
    to exact partial sums per (region, farm), combined map-side, and each partial is scaled by
    the farm's harvest count; the result is identical to aggregating the joined rows.
    """
    return zone_from_partials(zone_partials(readings, regions), yields)


def anomaly_log(
    readings: DataFrame, regions: DataFrame, rule: SeverityRule = DEFAULT_SEVERITY, id_col: str = "source_id"
) -> DataFrame:
    """Every flagged reading of a known region, with its three flags and a severity grade."""
    flagged = attach_region_name(readings.where(F.col("anomaly_flag") == 1), regions)
    graded = flagged.withColumn("severity", severity("soil_moisture_pct", "temperature_C", rule))
    return graded.select(*ANOMALY_LOG_COLUMNS, id_col)


def newest(df: DataFrame, k: int, ts: str = "reading_ts", tie: str = "reading_id", position: str | None = None) -> DataFrame:
    """The ``k`` rows with the greatest ``ts``, ties going to the greater ``tie``.

    Planned as a top-k (each task keeps its own k best, the driver merges k per task), so it
    never sorts the whole input. ``position`` numbers the k rows from 1 for the newest.
    """
    top = df.orderBy(F.col(ts).desc_nulls_last(), F.col(tie).desc_nulls_last()).limit(k)
    if position is None:
        return top
    w = Window.orderBy(F.col(ts).desc_nulls_last(), F.col(tie).desc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias(position), *df.columns)


def anomaly_log_recent(log: DataFrame, k: int = 500) -> DataFrame:
    return newest(log, k)


def yield_analysis(yields: DataFrame, farms: DataFrame, crops: DataFrame, regions: DataFrame) -> DataFrame:
    """Each harvest of a known region and farm with the ideal profile of its crop and region."""
    named = attach_region_name(yields, regions)
    practices = farms.select("farm_id", "irrigation_type", "fertilizer_type")
    ideals = crops.select(
        "crop_type", "region_id",
        F.col("N_avg").alias("ideal_N"), F.col("P_avg").alias("ideal_P"), F.col("K_avg").alias("ideal_K"),
        "ideal_ph_min", "ideal_ph_max",
    )
    joined = named.join(practices, "farm_id", "inner").join(ideals, ["crop_type", "region_id"], "left")
    return joined.select(
        "yield_id", "farm_id", "region_name", "crop_type", "sowing_date", "harvest_date", "total_days",
        "yield_kg_per_ha", "NDVI_index", "irrigation_type", "fertilizer_type",
        "ideal_N", "ideal_P", "ideal_K", "ideal_ph_min", "ideal_ph_max",
    )


def sensor_weather(readings: DataFrame, weather: DataFrame, regions: DataFrame) -> DataFrame:
    """Each reading of a known region paired with every forecast slot of its region and UTC day, and
    once with NULL weather when there is none.

    The pairs grow with the product of both tables, so their order decides how much room they take
    when stored. Slots are packed into blocks; each block meets all readings of its region and day
    before the next one does. A reading then repeats in runs and the slots repeat in short cycles,
    which columnar files store in a fraction of the space.
    """
    key = ["region_id", "_day"]
    named = attach_region_name(readings, regions).select(
        "region_id", F.to_date("reading_ts").alias("_day"), "source_id", "reading_ts", "region_name", "crop_type",
        F.col("temperature_C").alias("sensor_temp"), F.col("humidity_pct").alias("sensor_humidity"),
        F.col("rainfall_mm").alias("sensor_rainfall"),
    )
    slots = weather.select(
        "region_id", F.to_date("fetch_ts").alias("_day"), F.floor(F.col("weather_id") / SLOT_BLOCK_IDS).alias("_block"),
        F.struct(
            "weather_id", F.col("temperature_C").alias("api_temp"), F.col("humidity_pct").alias("api_humidity"),
            F.col("rainfall_mm").alias("api_rainfall_hourly"), "wind_speed_ms",
        ).alias("_slot"),
    )
    blocks = slots.groupBy(*key, "_block").agg(F.collect_list("_slot").alias("_slots"))
    # A merge join goes through its left side once and repeats the right side for each left row.
    met = blocks.hint("merge").join(named, key, "inner").select(*named.columns, F.inline("_slots"))
    unmet = named.join(slots.select(*key).distinct(), key, "left_anti")
    return met.unionByName(unmet, allowMissingColumns=True).select(
        "source_id", "weather_id", "reading_ts", "region_name", "crop_type", "sensor_temp", "api_temp",
        "sensor_humidity", "api_humidity", "sensor_rainfall", "api_rainfall_hourly", "wind_speed_ms",
    )


VIEW_NAMES = ("vw_latest_readings", "vw_zone_summary", "vw_anomaly_log", "vw_yield_analysis", "vw_sensor_weather")


def register_views(spark: SparkSession, warehouse) -> DataFrame:
    """Register or replace the five views over the current tables of a warehouse; one row per view
    with its row count.

    A view is stored as SQL text that finds the tables' files each time it is read. So it
    shows rows that were appended after its registration, also by another session.
    """
    for name, sql in live_view_sql(warehouse).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")
    counts = [spark.table(name).agg(F.count(F.lit(1)).alias("rows")) for name in VIEW_NAMES[:-1]] + [spark.sql(_pair_count_sql(warehouse))]
    counts = [rows.select(F.lit(name).alias("view_name"), "rows") for name, rows in zip(VIEW_NAMES, counts)]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _pair_count_sql(warehouse) -> str:
    """The row count of vw_sensor_weather. Readings and slots are counted per region and day before they
    meet: the pairs themselves grow with the product of both tables."""
    readings, regions, weather = (f"({warehouse.live_sql(t)})" for t in ("fact_sensor_readings", "dim_regions", "fact_weather_api"))
    return f"""WITH measured AS (
  SELECT r.region_id, r.reading_date, count(*) AS readings FROM {readings} r JOIN {regions} g ON r.region_id = g.region_id
  GROUP BY r.region_id, r.reading_date
), forecast AS (SELECT region_id, fetch_date, count(*) AS slots FROM {weather} GROUP BY region_id, fetch_date)
SELECT coalesce(sum(m.readings * coalesce(w.slots, 1)), 0) AS rows
FROM measured m LEFT JOIN forecast w ON m.region_id = w.region_id AND m.reading_date = w.fetch_date"""


def _rounded_sql(total: str, count: str, places: int) -> str:
    """An exact sum over a count, rounded half away from zero without an intermediate rounding."""
    units = f"(CAST(abs({total}) AS DECIMAL(31,12)) * {2 * 10**places} + {count}) DIV (2 * {count})"
    return f"CASE WHEN {count} > 0 THEN sign({total}) * ({units}) / {10**places}D END"


def live_view_sql(warehouse, rule: SeverityRule = DEFAULT_SEVERITY) -> dict[str, str]:
    """The five views as Spark SQL over the live tables of a warehouse, by the same rules as the
    functions of this module."""
    readings, regions, farms, yields, crops, weather = (
        f"({warehouse.live_sql(t)})" for t in ("fact_sensor_readings", "dim_regions", "dim_farms", "fact_yield", "dim_crops", "fact_weather_api")
    )
    own = ", ".join(f"r.{c}" for c in column_names(ENRICHED_READINGS))
    latest = f"""WITH newest AS (SELECT farm_id, max(reading_ts) AS reading_ts FROM {readings} WHERE farm_id IS NOT NULL GROUP BY farm_id)
SELECT {own}, f.irrigation_type, f.fertilizer_type FROM {readings} r JOIN newest USING (farm_id, reading_ts)
JOIN {regions} g ON r.region_id = g.region_id JOIN {farms} f ON r.farm_id = f.farm_id"""

    exact = lambda c: f"CAST(nullif({c}, double('NaN')) AS DECIMAL(28,12))"
    partials = ", ".join(f"sum({exact('r.' + c)}) AS s_{out}, count({exact('r.' + c)}) AS n_{out}" for out, c, _ in ZONE_MEASURES)
    times = "coalesce(h.harvests, 1)"
    scaled = ", ".join(f"sum(CAST(s_{out} AS DECIMAL(38,12)) * {times}) AS s_{out}, sum(n_{out} * {times}) AS n_{out}" for out, _, _ in ZONE_MEASURES)
    means = ", ".join(f"{_rounded_sql(f's_{out}', f'n_{out}', p)} AS {out}" for out, _, p in ZONE_MEASURES)
    zone = f"""WITH per_farm AS (
  SELECT g.region_name, r.farm_id, count(*) AS readings, sum(r.anomaly_flag) AS anomalies, {partials}
  FROM {readings} r JOIN {regions} g ON r.region_id = g.region_id GROUP BY g.region_name, r.farm_id
), per_harvest AS (
  SELECT farm_id, count(*) AS harvests, sum({exact('yield_kg_per_ha')}) AS s_yield, count({exact('yield_kg_per_ha')}) AS n_yield
  FROM {yields} WHERE farm_id IS NOT NULL GROUP BY farm_id
), regional AS (
  SELECT region_name, count(p.farm_id) AS active_farms, sum(anomalies * {times}) AS anomaly_count, {scaled},
    sum(CAST(s_yield AS DECIMAL(38,12)) * readings) AS s_yield, sum(coalesce(n_yield, 0) * readings) AS n_yield
  FROM per_farm p LEFT JOIN per_harvest h ON p.farm_id = h.farm_id GROUP BY region_name
)
SELECT region_name, active_farms, {means}, anomaly_count, {_rounded_sql('s_yield', 'n_yield', 1)} AS avg_yield FROM regional"""

    grade = f"""CASE WHEN soil_moisture_pct < {rule.critical_moisture} OR temperature_C > {rule.critical_temp} THEN 'Critical'
  WHEN soil_moisture_pct < {rule.warning_moisture} OR temperature_C > {rule.warning_temp} THEN 'Warning' ELSE 'Normal' END AS severity"""
    logged = ", ".join({"region_name": "g.region_name", "severity": grade}.get(c, c) for c in ANOMALY_LOG_COLUMNS)
    anomalies = f"""SELECT {logged}, source_id FROM {readings} r JOIN {regions} g ON r.region_id = g.region_id
WHERE anomaly_flag = 1 ORDER BY reading_ts DESC NULLS LAST, reading_id DESC NULLS LAST LIMIT 500"""

    analysis = f"""SELECT y.yield_id, y.farm_id, g.region_name, y.crop_type, y.sowing_date, y.harvest_date, y.total_days, y.yield_kg_per_ha,
  y.NDVI_index, f.irrigation_type, f.fertilizer_type, c.N_avg AS ideal_N, c.P_avg AS ideal_P, c.K_avg AS ideal_K, c.ideal_ph_min, c.ideal_ph_max
FROM {yields} y JOIN {regions} g ON y.region_id = g.region_id JOIN {farms} f ON y.farm_id = f.farm_id
LEFT JOIN {crops} c ON y.crop_type = c.crop_type AND y.region_id = c.region_id"""

    paired = f"""SELECT r.source_id, w.weather_id, r.reading_ts, g.region_name, r.crop_type, r.temperature_C AS sensor_temp,
  w.temperature_C AS api_temp, r.humidity_pct AS sensor_humidity, w.humidity_pct AS api_humidity, r.rainfall_mm AS sensor_rainfall,
  w.rainfall_mm AS api_rainfall_hourly, w.wind_speed_ms
FROM {readings} r JOIN {regions} g ON r.region_id = g.region_id
LEFT JOIN {weather} w ON r.region_id = w.region_id AND r.reading_date = w.fetch_date"""
    return dict(zip(VIEW_NAMES, (latest, zone, anomalies, analysis, paired)))


def _zone_summary_sql(where: str = "") -> str:
    from furrow.plans import sqltext as q
    from furrow.plans.readings import ENRICHED_CTE
    from furrow.plans.survey import FACT_YIELD_CTE

    means = ", ".join(f"{q.mean_rounded('e.' + c, p)} AS {out}" for out, c, p in ZONE_MEASURES)
    return f"""WITH {ENRICHED_CTE}, {FACT_YIELD_CTE}
SELECT g.region_name, count(DISTINCT e.farm_id) AS active_farms, {means},
  CAST(sum(e.anomaly_flag) AS BIGINT) AS anomaly_count, {q.mean_rounded('y.yield_kg_per_ha', 1)} AS avg_yield
FROM enriched e JOIN farm_regions g ON e.region_id = g.region_id
LEFT JOIN fact_yield y ON e.farm_id = y.farm_id
{where}
GROUP BY g.region_name"""


ZONE_SUMMARY_SQL = _zone_summary_sql()


def _views_cte() -> str:
    from furrow.plans import sqltext as q
    from furrow.plans.readings import ENRICHED_CTE
    from furrow.plans.survey import DIMENSIONS_CTE
    from furrow.plans.weather import WEATHER_CTE

    return f"""{ENRICHED_CTE}, {DIMENSIONS_CTE}, {WEATHER_CTE},
latest_readings AS (
  SELECT e.*, f.irrigation_type, f.fertilizer_type
  FROM (SELECT * FROM enriched WHERE farm_id IS NOT NULL AND reading_ts IS NOT NULL
        QUALIFY reading_ts = max(reading_ts) OVER (PARTITION BY farm_id)) e
  JOIN farm_regions g ON e.region_id = g.region_id
  JOIN dim_farms f ON e.farm_id = f.farm_id
),
anomaly_log AS (
  SELECT e.reading_id, e.reading_ts, g.region_name, e.crop_type, e.sensor_id, e.farm_id, e.soil_moisture_pct,
    e.temperature_C, e.humidity_pct, e.anomaly_moisture, e.anomaly_temp, e.anomaly_humidity,
    (CASE WHEN e.soil_moisture_pct < {DEFAULT_SEVERITY.critical_moisture} OR e.temperature_C > {DEFAULT_SEVERITY.critical_temp} THEN 'Critical'
          WHEN e.soil_moisture_pct < {DEFAULT_SEVERITY.warning_moisture} OR e.temperature_C > {DEFAULT_SEVERITY.warning_temp} THEN 'Warning'
          ELSE 'Normal' END) AS severity,
    e.source_id
  FROM enriched e JOIN farm_regions g ON e.region_id = g.region_id WHERE e.anomaly_flag = 1
),
yield_analysis AS (
  SELECT y.yield_id, y.farm_id, g.region_name, y.crop_type, y.sowing_date, y.harvest_date, y.total_days,
    y.yield_kg_per_ha, y.NDVI_index, f.irrigation_type, f.fertilizer_type, c.N_avg AS ideal_N, c.P_avg AS ideal_P,
    c.K_avg AS ideal_K, c.ideal_ph_min, c.ideal_ph_max
  FROM fact_yield y JOIN farm_regions g ON y.region_id = g.region_id JOIN dim_farms f ON y.farm_id = f.farm_id
  LEFT JOIN dim_crops c ON y.crop_type = c.crop_type AND y.region_id = c.region_id
),
sensor_weather AS (
  SELECT e.source_id, w.weather_id, e.reading_ts, g.region_name, e.crop_type, e.temperature_C AS sensor_temp,
    w.temperature_C AS api_temp, e.humidity_pct AS sensor_humidity, w.humidity_pct AS api_humidity,
    e.rainfall_mm AS sensor_rainfall, w.rainfall_mm AS api_rainfall_hourly, w.wind_speed_ms
  FROM enriched e JOIN farm_regions g ON e.region_id = g.region_id
  LEFT JOIN fact_weather w ON e.region_id = w.region_id AND CAST(e.reading_ts AS DATE) = CAST(w.fetch_ts AS DATE)
)"""


# CTEs of all warehouse tables and the five views.
VIEWS_CTE = _views_cte()
LATEST_READINGS_SQL = f"WITH {VIEWS_CTE}\nSELECT * FROM latest_readings"
ANOMALY_LOG_SQL = f"WITH {VIEWS_CTE}\nSELECT * FROM anomaly_log"
ANOMALY_LOG_RECENT_SQL = f"WITH {VIEWS_CTE}\nSELECT * FROM anomaly_log ORDER BY reading_ts DESC, reading_id DESC LIMIT 500"
YIELD_ANALYSIS_SQL = f"WITH {VIEWS_CTE}\nSELECT * FROM yield_analysis"
SENSOR_WEATHER_SQL = f"WITH {VIEWS_CTE}\nSELECT * FROM sensor_weather"
REGISTER_VIEWS_SQL = f"""WITH {VIEWS_CTE}
SELECT 'vw_latest_readings' AS view_name, (SELECT count(*) FROM latest_readings) AS rows
UNION ALL SELECT 'vw_zone_summary', (SELECT count(DISTINCT g.region_name) FROM enriched e JOIN farm_regions g ON e.region_id = g.region_id)
UNION ALL SELECT 'vw_anomaly_log', (SELECT least(count(*), 500) FROM anomaly_log)
UNION ALL SELECT 'vw_yield_analysis', (SELECT count(*) FROM yield_analysis)
UNION ALL SELECT 'vw_sensor_weather', (SELECT count(*) FROM sensor_weather)"""
RECENT_READINGS_TOP10_SQL = f"""WITH {VIEWS_CTE}
SELECT CAST(row_number() OVER (ORDER BY reading_ts DESC, reading_id DESC) AS INTEGER) AS position, *
FROM enriched ORDER BY reading_ts DESC, reading_id DESC LIMIT 10"""
