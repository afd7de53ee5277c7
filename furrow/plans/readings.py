"""Sensor readings: enrichment into warehouse rows and per-farm and per-day reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.flags import HUMIDITY_BAND, MOISTURE_BAND, TEMPERATURE_BAND, outside
from furrow.functions.numeric import clamp, et0, exact_count, exact_mean_rounded, exact_sum, nan_to_null, ratio
from furrow.functions.text import canonical_crop
from furrow.operators.ids import dense_ids
from furrow.operators.lookup import resolve_region
from furrow.plans.clock import Clock, load_time
from furrow.schemas import ENRICHED_READINGS, column_names
from furrow.session import run_folder

# Clamp bands applied before rounding to 2 places: (raw column, warehouse column, low, high).
CLAMP_BANDS = (
    ("soil_moisture_pct", "soil_moisture_pct", 10.0, 45.0),
    ("temperature_c", "temperature_C", 15.0, 35.0),
    ("humidity_pct", "humidity_pct", 40.0, 90.0),
    ("soil_ph", "soil_pH", 5.5, 7.5),
    ("ndvi_index", "NDVI_index", 0.30, 0.90),
)
# Measures that are only rounded to 2 places.
ROUNDED_ONLY = (
    ("sunlight_hours", "sunlight_hours"),
    ("rainfall_mm", "rainfall_mm"),
    ("pesticide_usage_ml", "pesticide_usage_ml"),
)
RAW_MEASURES = tuple(r for r, *_ in CLAMP_BANDS) + tuple(r for r, _ in ROUNDED_ONLY)
# Order in which reading ids are handed out.
READING_ORDER = ("received_at", "event_id")


def enrich_measures(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One projection from raw measures to warehouse measures, ET0 and anomaly flags.

    NaN counts as NULL and NULL stays NULL. Metrics are clamped to their bands, then rounded
    to 2 places; ET0 and the flags are computed from those cleaned values.
    """
    cleaned: dict[str, Column] = {}
    for src, dst, lo, hi in CLAMP_BANDS:
        cleaned[dst] = F.round(clamp(nan_to_null(src), lo, hi), 2)
    for src, dst in ROUNDED_ONLY:
        cleaned[dst] = F.round(nan_to_null(src), 2)
    base = raw.select(
        "farm_id", "sensor_id", "crop_type", "region", *keep, *[v.alias(k) for k, v in cleaned.items()]
    )
    m, t, h = F.col("soil_moisture_pct"), F.col("temperature_C"), F.col("humidity_pct")
    flagged = base.select(
        "*",
        et0(t, F.col("sunlight_hours")).alias("ET0_computed"),
        outside(m, *MOISTURE_BAND).alias("anomaly_moisture"),
        outside(t, *TEMPERATURE_BAND).alias("anomaly_temp"),
        outside(h, *HUMIDITY_BAND).alias("anomaly_humidity"),
    )
    return flagged.withColumn(
        "anomaly_flag", F.greatest("anomaly_moisture", "anomaly_temp", "anomaly_humidity")
    )


def enrich_readings(
    raw: DataFrame,
    regions: DataFrame,
    loaded_at: Clock = None,
    start_id: int = 1,
    with_ids: bool = True,
) -> DataFrame:
    """Raw sensor rows to sensor-fact rows, one per raw row, repeats included.

    region_id is the id of the region named exactly by the raw ``region`` text, else 0;
    region_name keeps the raw text. reading_id numbers rows from ``start_id`` in
    (received_at, event_id) order; ``with_ids=False`` leaves it NULL for jobs that do not
    need it, which saves the numbering passes.
    """
    measured = enrich_measures(raw, keep=("event_id", "event_ts", "received_at"))
    resolved = resolve_region(measured, "region", regions, default=0)
    shaped = resolved.withColumnsRenamed({"region": "region_name", "event_ts": "reading_ts"}).withColumns(
        {"source_id": F.col("event_id"), "ingested_at": load_time(loaded_at)}
    )
    if with_ids:
        shaped = dense_ids(shaped, READING_ORDER, "reading_id", start=start_id)
    else:
        shaped = shaped.withColumn("reading_id", F.lit(None).cast("long"))
    return shaped.select(*column_names(ENRICHED_READINGS))


def in_dimension(readings: DataFrame, regions: DataFrame) -> DataFrame:
    """Readings whose region_id is a region of the dimension, named by the dimension."""
    from furrow.operators.lookup import attach_region_name

    return attach_region_name(readings, regions)


# Measures averaged per farm and day: (output name, reading column).
DAILY_MEASURES = (("moisture", "soil_moisture_pct"), ("temp", "temperature_C"), ("humidity", "humidity_pct"), ("ndvi", "NDVI_index"))


def farm_day_totals(readings: DataFrame) -> DataFrame:
    """Counts and exact sums per farm and UTC day of reading_ts. Totals of two sets of readings,
    added per key, are the totals of their union.

    Grouping keys (farm, day) spread a hot farm over its days, and the aggregate is combined
    on the map side before the shuffle.
    """
    sums = {f"_s_{n}": exact_sum(c) for n, c in DAILY_MEASURES} | {f"_n_{n}": exact_count(c) for n, c in DAILY_MEASURES}
    return readings.where(F.col("farm_id").isNotNull()).groupBy("farm_id", F.to_date("reading_ts").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[v.alias(k) for k, v in sums.items()],
        F.sum("anomaly_flag").cast("long").alias("anomalies"),
        exact_sum("ET0_computed").alias("_et0"),
    )


def farm_day_means(totals: DataFrame, *more: str) -> DataFrame:
    """Means and totals per farm and day from ``farm_day_totals``, with ``more`` columns after the keys."""
    return totals.select(
        "farm_id",
        "reading_date",
        *more,
        "readings",
        *[ratio(F.col(f"_s_{n}"), F.col(f"_n_{n}")).alias(f"avg_{n}") for n, _ in DAILY_MEASURES],
        "anomalies",
        F.col("_et0").cast("double").alias("et0_total"),
    )


def daily_farm_means(readings: DataFrame) -> DataFrame:
    """Per farm and UTC day of reading_ts: counts, exact means, anomalies and ET0 total."""
    return farm_day_means(farm_day_totals(readings))


def irrigation_deficit(readings: DataFrame, days: int = 7) -> DataFrame:
    """Per farm and UTC day: ET0 total, rainfall total, their difference (water the crop
    used beyond what fell; negative when rain exceeded it) and the running difference over
    the last ``days`` calendar days, the figure an irrigation plan works from.

    ET0 is a daily rate, and each rainfall value is taken as a measurement of the whole day's
    rain. A day's total is therefore the mean of its readings, to two decimals, and 0 without
    values. It does not grow with the number of readings, and a message sent again counts once.

    Means are exact, so they do not depend on partitioning. The daily aggregate is
    combined map-side and has one row per farm and day, so the window partitioned by farm
    holds at most one row per day of the farm's span, however busy the farm is.
    """
    from pyspark.sql import Window

    def of_day(measure: str) -> Column:
        return F.coalesce(exact_mean_rounded(measure, 2), F.lit(0.0)).cast("decimal(20,2)")

    daily = (
        readings.where(F.col("farm_id").isNotNull() & F.col("reading_ts").isNotNull())
        .select("source_id", "farm_id", "reading_ts", "ET0_computed", "rainfall_mm")
        .distinct()
        .groupBy("farm_id", F.to_date("reading_ts").alias("reading_date"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            of_day("ET0_computed").alias("_et0"),
            of_day("rainfall_mm").alias("_rain"),
        )
    )
    deficit = F.col("_et0") - F.col("_rain")
    recent = Window.partitionBy("farm_id").orderBy(F.unix_date("reading_date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "farm_id",
        "reading_date",
        "readings",
        F.col("_et0").cast("double").alias("et0_total"),
        F.col("_rain").cast("double").alias("rainfall_total"),
        deficit.cast("double").alias("deficit"),
        F.sum(deficit).over(recent).cast("double").alias("running_deficit"),
    )


# Measures compared with a crop profile's ideal band: (band name, reading column).
BAND_MEASURES = (("temp", "temperature_C"), ("humidity", "humidity_pct"), ("ph", "soil_pH"))


def crop_band_fit(readings: DataFrame, crops: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region and crop: how many readings lie inside the ideal temperature, humidity and
    pH bands of the crop's profile for that region, each alone and all three together.

    Readings join the profile on crop and region_id, with crop names trimmed and folded to their
    canonical form on both sides; a value inside a band is non-NULL and
    between the band's ends, both included. When a crop has several profiles in one region
    the band runs from the least minimum to the greatest maximum. The bands table has one row
    per crop and region, a bounded table that is broadcast behind a size check.
    """
    from furrow.operators.broadcast import bounded_broadcast
    from furrow.operators.lookup import attach_region_name

    crop = canonical_crop(F.trim("crop_type"))
    bands = (
        crops.withColumn("crop_type", crop)
        .where(F.col("crop_type").isNotNull() & F.col("region_id").isNotNull())
        .groupBy("crop_type", "region_id")
        .agg(*[x for m, _ in BAND_MEASURES for x in (F.min(f"ideal_{m}_min").alias(f"_lo_{m}"), F.max(f"ideal_{m}_max").alias(f"_hi_{m}"))])
    )
    named = attach_region_name(readings.select(crop.alias("crop_type"), "region_id", *[c for _, c in BAND_MEASURES]), regions)
    joined = named.join(bounded_broadcast(bands), ["crop_type", "region_id"], "inner")
    inside = {m: F.coalesce(F.col(c).between(F.col(f"_lo_{m}"), F.col(f"_hi_{m}")), F.lit(False)) for m, c in BAND_MEASURES}
    every = inside["temp"] & inside["humidity"] & inside["ph"]
    agg = joined.groupBy("region_name", "crop_type").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.count_if(v).alias(f"in_{m}_band") for m, v in inside.items()],
        F.count_if(every).alias("in_all_bands"),
    )
    return agg.withColumn("share_in_all_bands", F.col("in_all_bands").cast("double") / F.col("readings").cast("double"))


def _enriched_cte() -> str:
    from furrow.plans import sqltext as q

    raw = ", ".join(f"{q.nan(c)} AS raw_{c}" for c in RAW_MEASURES)
    cl = ", ".join(f"{q.rnd(q.clamp('raw_' + s, lo, hi), 2)} AS {d}" for s, d, lo, hi in CLAMP_BANDS)
    ro = ", ".join(f"{q.rnd('raw_' + s, 2)} AS {d}" for s, d in ROUNDED_ONLY)
    et0_raw = "0.0023::DOUBLE * (temperature_C + 17.8::DOUBLE) * sqrt(sunlight_hours) * 0.408::DOUBLE"
    flags = ", ".join(
        f"(CASE WHEN {c} < {lo}::DOUBLE OR {c} > {hi}::DOUBLE THEN 1 ELSE 0 END)::BIGINT AS {name}"
        for c, (lo, hi), name in (
            ("soil_moisture_pct", MOISTURE_BAND, "anomaly_moisture"),
            ("temperature_C", TEMPERATURE_BAND, "anomaly_temp"),
            ("humidity_pct", HUMIDITY_BAND, "anomaly_humidity"),
        )
    )
    return f"""raw_readings AS (
  SELECT event_id, farm_id, sensor_id, crop_type, region, event_ts, received_at, {raw}
  FROM sensor_readings
),
cleaned_readings AS (SELECT *, {cl}, {ro} FROM raw_readings),
flagged_readings AS (
  SELECT *, (CASE WHEN temperature_C IS NULL OR sunlight_hours IS NULL OR sunlight_hours < 0 THEN NULL
    ELSE {q.rnd(et0_raw, 3)} END) AS ET0_computed, {flags}
  FROM cleaned_readings
),
enriched AS (
  SELECT row_number() OVER (ORDER BY received_at, event_id) AS reading_id, farm_id, sensor_id,
    crop_type, coalesce(g.region_id, 0)::BIGINT AS region_id, region AS region_name,
    {q.utc('event_ts')} AS reading_ts, soil_moisture_pct, soil_pH, temperature_C, humidity_pct,
    rainfall_mm, sunlight_hours, pesticide_usage_ml, NDVI_index, ET0_computed, anomaly_moisture,
    anomaly_temp, anomaly_humidity, greatest(anomaly_moisture, anomaly_temp, anomaly_humidity) AS anomaly_flag,
    TIMESTAMP '{q.FIXED_LOAD_TIME}' AS ingested_at, event_id AS source_id
  FROM flagged_readings f LEFT JOIN farm_regions g ON f.region = g.region_name
)"""


# CTE ``enriched``: enrich_readings over the raw sensor table.
ENRICHED_CTE = _enriched_cte()
ENRICH_READINGS_SQL = f"WITH {ENRICHED_CTE}\nSELECT * FROM enriched"


def _daily_farm_means_sql() -> str:
    from furrow.plans import sqltext as q

    means = ", ".join(
        f"{q.mean(c)} AS avg_{n}"
        for n, c in (("moisture", "soil_moisture_pct"), ("temp", "temperature_C"), ("humidity", "humidity_pct"), ("ndvi", "NDVI_index"))
    )
    return f"""WITH {ENRICHED_CTE}
SELECT farm_id, CAST(reading_ts AS DATE) AS reading_date, count(*) AS readings, {means},
  CAST(sum(anomaly_flag) AS BIGINT) AS anomalies, {q.exact_total('ET0_computed')} AS et0_total
FROM enriched WHERE farm_id IS NOT NULL GROUP BY 1, 2"""


DAILY_FARM_MEANS_SQL = _daily_farm_means_sql()

def _irrigation_deficit_sql() -> str:
    from furrow.plans import sqltext as q

    return f"""WITH {ENRICHED_CTE},
daily AS (
  SELECT farm_id, CAST(reading_ts AS DATE) AS reading_date, count(*) AS readings,
    CAST(coalesce({q.mean_rounded('ET0_computed', 2)}, 0) AS DECIMAL(20,2)) AS et0,
    CAST(coalesce({q.mean_rounded('rainfall_mm', 2)}, 0) AS DECIMAL(20,2)) AS rain
  FROM (SELECT DISTINCT source_id, farm_id, reading_ts, ET0_computed, rainfall_mm FROM enriched)
  WHERE farm_id IS NOT NULL AND reading_ts IS NOT NULL GROUP BY 1, 2
)
SELECT farm_id, reading_date, readings, CAST(et0 AS DOUBLE) AS et0_total, CAST(rain AS DOUBLE) AS rainfall_total,
  CAST(et0 - rain AS DOUBLE) AS deficit,
  CAST(sum(et0 - rain) OVER (PARTITION BY farm_id ORDER BY reading_date
    RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_deficit
FROM daily"""


# Reference SQL of irrigation_deficit with its default seven-day window.
IRRIGATION_DEFICIT_SQL = _irrigation_deficit_sql()


def _crop_band_fit_sql() -> str:
    from furrow.plans import sqltext as q
    from furrow.plans.survey import DIMENSIONS_CTE

    title = q.title_case("trim(crop_type)")
    crop = f"CASE {title} WHEN 'Corn' THEN 'Maize' ELSE {title} END AS crop_type"
    bands = ", ".join(f"min(ideal_{m}_min) AS lo_{m}, max(ideal_{m}_max) AS hi_{m}" for m, _ in BAND_MEASURES)
    inside = {m: f"coalesce(e.{c} BETWEEN b.lo_{m} AND b.hi_{m}, false)" for m, c in BAND_MEASURES}
    counts = ", ".join(f"count_if({v}) AS in_{m}_band" for m, v in inside.items())
    every = " AND ".join(inside.values())
    return f"""WITH {ENRICHED_CTE}, {DIMENSIONS_CTE},
named_readings AS (SELECT * REPLACE ({crop}) FROM enriched),
named_crops AS (SELECT * REPLACE ({crop}) FROM dim_crops),
bands AS (SELECT crop_type, region_id, {bands} FROM named_crops
          WHERE crop_type IS NOT NULL AND region_id IS NOT NULL GROUP BY 1, 2),
counted AS (
  SELECT g.region_name, e.crop_type, count(*) AS readings, {counts}, count_if({every}) AS in_all_bands
  FROM named_readings e JOIN farm_regions g ON e.region_id = g.region_id
  JOIN bands b ON e.crop_type = b.crop_type AND e.region_id = b.region_id
  GROUP BY 1, 2
)
SELECT *, CAST(in_all_bands AS DOUBLE) / CAST(readings AS DOUBLE) AS share_in_all_bands FROM counted"""


CROP_BAND_FIT_SQL = _crop_band_fit_sql()


IQR_METRICS = (("soil_moisture_pct", "iqr_moisture"), ("temperature_C", "iqr_temp"), ("humidity_pct", "iqr_humidity"))


def iqr_bounds(readings: DataFrame, k: float = 1.5) -> DataFrame:
    """One row with exact q1/q3 and the k x IQR bounds of each tested metric."""
    from furrow.operators.quantiles import exact_quantiles

    quartiles = exact_quantiles(readings, [m for m, _ in IQR_METRICS], [0.25, 0.75])
    row = quartiles.agg(*[
        F.max(F.when(F.col("column_name") == m, F.col("q")[i])).alias(f"_{q}_{m}") for m, _ in IQR_METRICS for i, q in enumerate(("q1", "q3"))
    ])
    bounds = {}
    for metric, _ in IQR_METRICS:
        q1, q3 = F.col(f"_q1_{metric}"), F.col(f"_q3_{metric}")
        bounds[f"_lo_{metric}"] = q1 - F.lit(k) * (q3 - q1)
        bounds[f"_hi_{metric}"] = q3 + F.lit(k) * (q3 - q1)
    return row.withColumns(bounds)


def iqr_anomaly_flags(readings: DataFrame, k: float = 1.5) -> DataFrame:
    """Flag readings strictly outside their metric's interquartile bounds (NULL gives 0).

    The bounds are one row, broadcast to every task; the flags are a narrow projection.
    """
    bounds = F.broadcast(iqr_bounds(readings, k))
    joined = readings.select("source_id", "farm_id", "reading_ts", *[m for m, _ in IQR_METRICS]).crossJoin(bounds)
    flags = {
        name: F.when((F.col(m) < F.col(f"_lo_{m}")) | (F.col(m) > F.col(f"_hi_{m}")), F.lit(1)).otherwise(F.lit(0)).cast("long")
        for m, name in IQR_METRICS
    }
    out = joined.withColumns(flags).withColumn("iqr_flag", F.greatest(*flags.keys()))
    return out.select("source_id", "farm_id", "reading_ts", *[m for m, _ in IQR_METRICS], *flags.keys(), "iqr_flag")


def iqr_bounds_approx(readings: DataFrame, k: float = 1.5) -> DataFrame:
    """Per metric: exact n, sketch q1 and q3, and the outlier bounds from them."""
    from furrow.operators.quantiles import approx_quantiles

    aggs = []
    for i, (m, _) in enumerate(IQR_METRICS):
        aggs += [F.count(m).alias(f"n__{i}"), approx_quantiles(m, [0.25, 0.75]).alias(f"_q__{i}")]
    wide = readings.agg(*aggs)
    rows = [
        F.struct(
            F.lit(m).alias("metric"),
            F.col(f"n__{i}").alias("n"),
            F.col(f"_q__{i}")[0].alias("q1"),
            F.col(f"_q__{i}")[1].alias("q3"),
        )
        for i, (m, _) in enumerate(IQR_METRICS)
    ]
    flat = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    spread = F.col("q3") - F.col("q1")
    return flat.withColumns({"lower": F.col("q1") - F.lit(k) * spread, "upper": F.col("q3") + F.lit(k) * spread})


def approx_active_sensors(readings: DataFrame, regions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per region and UTC day: exact readings, and a HyperLogLog++ estimate of sensors."""
    named = in_dimension(readings, regions)
    return named.groupBy("region_name", F.to_date("reading_ts").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("readings"), F.approx_count_distinct("sensor_id", rsd).alias("sensors")
    )


def approx_daily_moisture_quantiles(readings: DataFrame, regions: DataFrame) -> DataFrame:
    from furrow.operators.quantiles import approx_quantiles

    named = in_dimension(readings, regions).where(F.col("soil_moisture_pct").isNotNull())
    agg = named.groupBy("region_name", F.to_date("reading_ts").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("n"), approx_quantiles("soil_moisture_pct", [0.1, 0.5, 0.9]).alias("_q")
    )
    return agg.select("region_name", "reading_date", "n", *[F.col("_q")[i].alias(p) for i, p in enumerate(("p10", "p50", "p90"))])


def farm_anomaly_rates(readings: DataFrame, k: int = 20, min_readings: int = 100) -> DataFrame:
    """The k farms with the highest share of flagged readings among farms with enough rows."""
    from pyspark.sql import Window

    per_farm = (
        readings.where(F.col("farm_id").isNotNull())
        .groupBy("farm_id")
        .agg(F.count(F.lit(1)).alias("readings"), F.sum("anomaly_flag").cast("long").alias("anomalies"))
        .where(F.col("readings") >= min_readings)
        .withColumn("anomaly_rate", F.col("anomalies") / F.col("readings"))
    )
    order = [F.col("anomaly_rate").desc(), F.col("farm_id").asc()]
    top = per_farm.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "farm_id", "readings", "anomalies", "anomaly_rate")


def backfill_spread_timestamps(clean_survey: DataFrame, start: str = "2024-03-01 00:00:00", step_minutes: int = 20) -> DataFrame:
    """Give survey rows used as history consecutive times ``step_minutes`` apart, in file order."""
    numbered = dense_ids(clean_survey.select("source_row", "farm_id"), ["source_row"], "seq")
    ts = F.timestamp_add("MINUTE", (F.col("seq") - 1) * F.lit(step_minutes), F.lit(start).cast("timestamp"))
    return numbered.select("source_row", "farm_id", "seq", ts.alias("reading_ts"))


MESSAGE_ORDER = ("batch_no", "message_id")


def enrich_messages(loaded: DataFrame, regions: DataFrame, loaded_at: Clock = None, start_id: int | Column = 1) -> DataFrame:
    """Loaded payload rows to sensor-fact rows, enriched exactly like raw readings; ids from
    ``start_id`` in (batch_no, message_id) order."""
    from furrow.schemas import MESSAGE_READINGS

    measured = enrich_measures(loaded, keep=("message_id", "batch_no", "event_ts"))
    resolved = resolve_region(measured, "region", regions, default=0)
    shaped = resolved.withColumnsRenamed({"region": "region_name", "event_ts": "reading_ts"}).withColumn(
        "ingested_at", load_time(loaded_at)
    )
    numbered = dense_ids(shaped, MESSAGE_ORDER, "reading_id", start=start_id)
    return numbered.select(*column_names(MESSAGE_READINGS))


# Days of sensor rows kept by the retention job.
RETENTION_DAYS = 60


def load_fact_readings(warehouse, raw: DataFrame, regions: DataFrame, loaded_at: Clock = None) -> None:
    """Append enriched readings, ids continuing after the table's greatest reading_id.

    The table is laid out in one part per UTC day of reading_ts, sorted within a day by
    region_id, crop_type and anomaly_flag (see ``Warehouse``).
    """
    start = warehouse.next_id("fact_sensor_readings", "reading_id")
    warehouse.append("fact_sensor_readings", enrich_readings(raw, regions, loaded_at, start_id=start))


def load_messages(warehouse, messages: DataFrame, regions: DataFrame, loaded_at: Clock = None) -> DataFrame:
    """Append the readings of landed JSON messages to the sensor fact, by the rules of
    ``furrow.sources.messages``, ids continuing after the table's greatest. Returns the rows
    that this call added, read back, with their message_id and batch_no."""
    from furrow.schemas import MESSAGE_READINGS
    from furrow.sources import messages as msg

    # Written once and read back: the load takes several passes, and parsing JSON is its costliest step.
    parsed = msg.classify(msg.distinct_messages(messages))
    folder = run_folder(messages.sparkSession, "parsed-messages")
    parsed.write.parquet(folder)
    parsed = messages.sparkSession.read.schema(parsed.schema).parquet(folder)
    loaded, _, _ = msg.split_deliveries(parsed)
    start = warehouse.next_id("fact_sensor_readings", "reading_id")
    rows = enrich_messages(loaded, regions, loaded_at, start_id=start)
    warehouse.append("fact_sensor_readings", rows.withColumn("source_id", F.col("message_id")))
    added = warehouse.read("fact_sensor_readings").where(F.col("reading_id") >= start).withColumnRenamed("source_id", "message_id")
    return added.join(loaded.select("message_id", "batch_no"), "message_id").select(*column_names(MESSAGE_READINGS))


def readings_in_range(warehouse, from_date: str = "2024-04-01", to_date: str = "2024-04-07") -> DataFrame:
    """Rows of the sensor fact whose reading_date lies in the range; a partition filter, so
    only those days' files are listed and read."""
    return warehouse.read_days("fact_sensor_readings", from_date, to_date)


def expire_readings(warehouse, as_of, keep_days: int = RETENTION_DAYS) -> None:
    """Expire whole days older than ``keep_days`` before the UTC day of ``as_of``."""
    import datetime as dt

    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    warehouse.expire_days_before("fact_sensor_readings", day - dt.timedelta(days=keep_days))


def _reading_reports_sql() -> dict[str, str]:
    from furrow.plans.survey import FACT_YIELD_CTE

    w = f"WITH {ENRICHED_CTE}, {FACT_YIELD_CTE}\n"
    bounds = ", ".join(
        f"quantile_cont({m}, 0.25) AS q1_{m}, quantile_cont({m}, 0.75) AS q3_{m}" for m, _ in IQR_METRICS
    )
    flags = ", ".join(
        f"(CASE WHEN {m} < q1_{m} - 1.5 * (q3_{m} - q1_{m}) OR {m} > q3_{m} + 1.5 * (q3_{m} - q1_{m}) THEN 1 ELSE 0 END)::BIGINT AS {n}"
        for m, n in IQR_METRICS
    )
    return {
        "iqr_anomaly_flags": w + f"""SELECT source_id, farm_id, reading_ts, soil_moisture_pct, temperature_C, humidity_pct,
  iqr_moisture, iqr_temp, iqr_humidity, greatest(iqr_moisture, iqr_temp, iqr_humidity) AS iqr_flag
FROM (SELECT e.*, {flags} FROM enriched e, (SELECT {bounds} FROM enriched) b)""",
        "farm_anomaly_rates": w + """SELECT CAST(row_number() OVER (ORDER BY anomaly_rate DESC, farm_id) AS INTEGER) AS position, *
FROM (SELECT farm_id, count(*) AS readings, CAST(sum(anomaly_flag) AS BIGINT) AS anomalies,
  sum(anomaly_flag) / count(*) AS anomaly_rate FROM enriched WHERE farm_id IS NOT NULL GROUP BY farm_id HAVING count(*) >= 100)
ORDER BY anomaly_rate DESC, farm_id LIMIT 20""",
        "backfill_spread_timestamps": w + """SELECT source_row, farm_id, row_number() OVER (ORDER BY source_row) AS seq,
  TIMESTAMP '2024-03-01 00:00:00' + INTERVAL 20 MINUTE * (row_number() OVER (ORDER BY source_row) - 1) AS reading_ts
FROM clean_survey""",
    }


READING_REPORTS_SQL = _reading_reports_sql()
IQR_ANOMALY_FLAGS_SQL = READING_REPORTS_SQL["iqr_anomaly_flags"]
FARM_ANOMALY_RATES_SQL = READING_REPORTS_SQL["farm_anomaly_rates"]
BACKFILL_SPREAD_TIMESTAMPS_SQL = READING_REPORTS_SQL["backfill_spread_timestamps"]
LOAD_FACT_READINGS_SQL = f"WITH {ENRICHED_CTE}\nSELECT *, CAST(reading_ts AS DATE) AS reading_date FROM enriched"
READINGS_IN_RANGE_SQL = LOAD_FACT_READINGS_SQL.replace(
    "FROM enriched", "FROM enriched WHERE CAST(reading_ts AS DATE) BETWEEN DATE '2024-04-01' AND DATE '2024-04-07'"
)
READINGS_RETENTION_SQL = f"""WITH {ENRICHED_CTE}
SELECT * FROM enriched WHERE CAST(reading_ts AS DATE) >= DATE '2024-05-30' - INTERVAL 60 DAY"""


def _messages_cte() -> str:
    from furrow.plans import sqltext as q
    from furrow.sources.messages import MAX_BAD_RECORDS, PAYLOAD_MEASURES, PAYLOAD_TEXT

    def p(key: str) -> str:
        return '$."' + key + '"'

    wrong = " OR ".join(f"coalesce(json_type(doc, '{p(k)}') IN ('VARCHAR', 'ARRAY', 'OBJECT'), false)" for k, _ in PAYLOAD_MEASURES)
    ts_text = "json_extract_string(doc, '$.event_ts')"
    ts = (
        f"(CASE WHEN json_type(doc, '$.event_ts') = 'VARCHAR' AND regexp_full_match({ts_text}, "
        f"'\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}} UTC') THEN try_strptime({ts_text}, '%Y-%m-%d %H:%M:%S UTC') END)"
    )
    values = ", ".join(f"{q.json_number('doc', p(k))} AS raw_{raw}" for k, raw in PAYLOAD_MEASURES)
    text = ", ".join(f"json_extract_string(doc, '{p(k)}') AS {k}" for k in PAYLOAD_TEXT)
    cl = ", ".join(f"{q.rnd(q.clamp('raw_' + s, lo, hi), 2)} AS {d}" for s, d, lo, hi in CLAMP_BANDS)
    ro = ", ".join(f"{q.rnd('raw_' + s, 2)} AS {d}" for s, d in ROUNDED_ONLY)
    et0_raw = "0.0023::DOUBLE * (temperature_C + 17.8::DOUBLE) * sqrt(sunlight_hours) * 0.408::DOUBLE"
    flags = ", ".join(
        f"(CASE WHEN {c} < {lo}::DOUBLE OR {c} > {hi}::DOUBLE THEN 1 ELSE 0 END)::BIGINT AS {name}"
        for c, (lo, hi), name in (
            ("soil_moisture_pct", MOISTURE_BAND, "anomaly_moisture"),
            ("temperature_C", TEMPERATURE_BAND, "anomaly_temp"),
            ("humidity_pct", HUMIDITY_BAND, "anomaly_humidity"),
        )
    )
    return f"""distinct_messages AS (
  SELECT message_id, any_value(batch_no) AS batch_no, any_value(arrived_at) AS arrived_at, any_value(payload) AS payload
  FROM reading_messages GROUP BY message_id
),
classified AS (
  SELECT message_id, batch_no, arrived_at, payload,
    (NOT {q.json_object('payload')}) AS not_object,
    (CASE WHEN {q.json_object('payload')} THEN payload END) AS doc
  FROM distinct_messages
),
parsed AS (
  SELECT c.*, (not_object OR ({wrong}) OR ts IS NULL) AS bad, ts AS event_ts, {text}, {values}
  FROM (SELECT *, (CASE WHEN NOT not_object THEN {ts} END) AS ts FROM classified) c
),
budget AS (SELECT batch_no, count(*) AS messages, count_if(bad) AS bad_count, count_if(bad) <= {MAX_BAD_RECORDS} AS accepted FROM parsed GROUP BY batch_no),
marked AS (SELECT p.*, b.accepted FROM parsed p JOIN budget b USING (batch_no)),
loaded_raw AS (SELECT * FROM marked WHERE NOT bad AND accepted),
loaded_clean AS (SELECT *, {cl}, {ro} FROM loaded_raw),
loaded_flagged AS (
  SELECT *, (CASE WHEN temperature_C IS NULL OR sunlight_hours IS NULL OR sunlight_hours < 0 THEN NULL
    ELSE {q.rnd(et0_raw, 3)} END) AS ET0_computed, {flags} FROM loaded_clean
),
message_readings AS (
  SELECT row_number() OVER (ORDER BY batch_no, message_id) AS reading_id, farm_id, sensor_id, crop_type,
    coalesce(g.region_id, 0)::BIGINT AS region_id, region AS region_name, event_ts AS reading_ts,
    soil_moisture_pct, soil_pH, temperature_C, humidity_pct, rainfall_mm, sunlight_hours, pesticide_usage_ml,
    NDVI_index, ET0_computed, anomaly_moisture, anomaly_temp, anomaly_humidity,
    greatest(anomaly_moisture, anomaly_temp, anomaly_humidity) AS anomaly_flag,
    TIMESTAMP '{q.FIXED_LOAD_TIME}' AS ingested_at, message_id, batch_no
  FROM loaded_flagged f LEFT JOIN farm_regions g ON f.region = g.region_name
),
quarantine AS (
  SELECT message_id, batch_no, {q.utc('arrived_at')} AS arrived_at, payload,
    (CASE WHEN bad THEN 'bad_record' ELSE 'batch_rejected' END) AS reason
  FROM marked WHERE bad OR NOT accepted
)"""


# CTEs distinct_messages ... message_readings and quarantine: the JSON feed load.
MESSAGES_CTE = _messages_cte()
JSON_LOAD_READINGS_SQL = f"WITH {MESSAGES_CTE}\nSELECT * FROM message_readings"
# The good messages of rejected deliveries, numbered after all others.
RETRY_REJECTED_BATCHES_SQL = JSON_LOAD_READINGS_SQL.replace("WHERE NOT bad AND accepted)", "WHERE NOT bad AND NOT accepted)").replace(
    "SELECT row_number() OVER (ORDER BY batch_no, message_id) AS reading_id",
    "SELECT (SELECT count(*) FROM marked WHERE NOT bad AND accepted) + row_number() OVER (ORDER BY batch_no, message_id) AS reading_id",
)
