"""Weather forecasts: flatten service responses into slot rows and report on their quality.

A response is one forecast document (a list of 3-hour slots) plus one UV document for a
region. Each row of ``weather_responses`` is independent, so parsing is a narrow projection;
only the id numbering and the latest-version resolution shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions import jsonvals as js
from furrow.functions.numeric import exact_mean, exact_total
from furrow.functions.timefmt import parse_timestamp
from furrow.operators.broadcast import bounded_broadcast
from furrow.operators.ids import dense_ids
from furrow.operators.latest import newest_per_key
from furrow.plans.clock import Clock, load_time
from furrow.schemas import conform, table_schema

# Slots in a complete five-day forecast.
FULL_FORECAST_SLOTS = 40


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed forecast (``_doc``), its slot array (``_slots``, NULL without a list
    array) and the UV reading (``uv_index``, number or numeric text)."""
    doc = js.parse("forecast_json")
    uv = js.parse("uv_json")
    slots = F.try_variant_get(doc, "$.list", "array<variant>")
    return responses.withColumns(
        {
            "_doc": doc,
            "_slots": F.when(js.is_object(doc), slots),
            "uv_index": F.when(js.is_object(uv), js.number_or_numeric_text(uv, "$.value")),
        }
    )


def forecast_errors(responses: DataFrame) -> DataFrame:
    """Responses without a forecast list array, with the service's code and message."""
    parsed = parse_responses(responses).where(F.col("_slots").isNull())
    doc = F.col("_doc")
    return parsed.select(
        "response_id",
        "region_id",
        "requested_at",
        js.as_text(doc, "$.cod").alias("cod"),
        F.coalesce(js.as_text(doc, "$.message"), F.lit("unknown")).alias("message"),
    )


def forecast_slots(
    responses: DataFrame, regions: DataFrame, start_id: int = 1, loaded_at: Clock = None, with_ids: bool = True
) -> DataFrame:
    """One row per slot of each response that has a list, numbered in (region_id,
    requested_at, response_id, slot position) order; keeps requested_at for later steps.

    Ids are reserved per response (one per slot) before the slots are exploded, so the
    numbering shuffles one row per response, not one per slot. ``with_ids=False`` leaves weather_id
    NULL for reports that do not show it.
    """
    place = bounded_broadcast(
        regions.select("region_id", "region_name", F.col("latitude").alias("api_lat"), F.col("longitude").alias("api_lon"))
    )
    listed = parse_responses(responses).where(F.col("_slots").isNotNull()).join(place, "region_id", "inner")
    sized = listed.select(
        "response_id", "region_id", "requested_at", "region_name", "api_lat", "api_lon", "uv_index", "_slots",
        F.size("_slots").cast("long").alias("_n"),
    )
    if with_ids:
        numbered = dense_ids(sized, ["region_id", "requested_at", "response_id"], "_first_id", start=start_id, weight="_n")
    else:
        numbered = sized.withColumn("_first_id", F.lit(None).cast("long"))
    slots = numbered.select("*", F.posexplode("_slots").alias("_pos", "_slot"))
    s = F.col("_slot")
    return slots.select(
        (F.col("_first_id") + F.col("_pos")).alias("weather_id"),
        "region_id",
        "region_name",
        parse_timestamp(F.try_variant_get(s, "$.dt_txt", "string")).alias("fetch_ts"),
        js.as_double(s, "$.main.temp").alias("temperature_C"),
        js.as_double(s, "$.main.humidity").alias("humidity_pct"),
        F.coalesce(js.as_double(s, "$.wind.speed"), F.lit(0.0)).alias("wind_speed_ms"),
        F.coalesce(js.as_double(s, "$.rain['3h']"), F.lit(0.0)).alias("rainfall_mm"),
        "uv_index",
        "api_lat",
        "api_lon",
        load_time(loaded_at).alias("ingested_at"),
        "response_id",
        "requested_at",
    )


def build_fact_weather(responses: DataFrame, regions: DataFrame, start_id: int = 1, loaded_at: Clock = None) -> DataFrame:
    """Rows of the weather fact: one per region and forecast slot, overlapping loads kept."""
    fact = table_schema("fact_weather_api")
    rows = forecast_slots(responses, regions, start_id, loaded_at)
    return conform(rows, fact).drop("fetch_date")


def forecast_slot_counts(responses: DataFrame) -> DataFrame:
    parsed = parse_responses(responses)
    slots = F.size("_slots").cast("long")
    n = F.when(F.col("_slots").isNotNull(), slots)
    return parsed.select(
        "response_id", "region_id", n.alias("slots"), F.when(n.isNotNull(), n == FULL_FORECAST_SLOTS).alias("complete")
    )


def weather_load_audit(slots: DataFrame, responses: DataFrame, regions: DataFrame) -> DataFrame:
    """One row over the loaded slot rows; expected_rows counts 40 per contributing response."""
    known = regions.select("region_id")
    contributing = (
        parse_responses(responses).where(F.col("_slots").isNotNull()).join(known, "region_id", "left_semi")
        .agg((F.count(F.lit(1)) * FULL_FORECAST_SLOTS).cast("long").alias("expected_rows"))
    )
    audit = slots.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("fetch_ts").alias("earliest_forecast"),
        F.max("fetch_ts").alias("latest_forecast"),
        F.max("ingested_at").alias("last_ingested"),
        F.count_distinct(F.to_date("fetch_ts")).alias("forecast_days"),
        F.count_distinct("region_name").alias("regions"),
    )
    return audit.crossJoin(contributing)


def latest_forecast_per_slot(slots: DataFrame) -> DataFrame:
    """Per (region_id, fetch_ts): the values of the most recent request, and the number of
    versions loaded. An aggregate, so a slot loaded many times is combined map-side."""
    picked = newest_per_key(
        slots.select(
            "region_id", "fetch_ts", "region_name", "temperature_C", "humidity_pct", "wind_speed_ms", "rainfall_mm",
            "uv_index", "requested_at", "response_id",
        ),
        ["region_id", "fetch_ts"],
        ["requested_at", "response_id"],
    )
    versions = slots.groupBy("region_id", "fetch_ts").agg(F.count(F.lit(1)).alias("versions"))
    cond = [picked["region_id"].eqNullSafe(versions["region_id"]), picked["fetch_ts"].eqNullSafe(versions["fetch_ts"])]
    joined = picked.join(versions, cond, "inner").drop(versions["region_id"]).drop(versions["fetch_ts"])
    return joined.select(
        "region_id", "region_name", "fetch_ts", "temperature_C", "humidity_pct", "wind_speed_ms", "rainfall_mm",
        "uv_index", "requested_at", "response_id", "versions",
    )


def weather_daily_region(latest: DataFrame) -> DataFrame:
    day = F.to_date("fetch_ts").alias("forecast_date")
    return latest.groupBy("region_name", day).agg(
        F.count(F.lit(1)).alias("slots"),
        F.min("temperature_C").alias("temp_min"),
        F.max("temperature_C").alias("temp_max"),
        exact_mean("temperature_C").alias("temp_avg"),
        exact_mean("humidity_pct").alias("humidity_avg"),
        exact_total("rainfall_mm").alias("rain_total"),
        F.max("wind_speed_ms").alias("wind_max"),
    )


def uv_index_quality(responses: DataFrame) -> DataFrame:
    """Per region: responses whose UV value is usable, missing or unparsable."""
    uv = js.parse("uv_json")
    value = js.field(uv, "$.value")
    k = F.when(js.is_object(uv), js.kind(value)).otherwise(F.lit("absent"))
    numeric = F.when(k == "string", F.try_variant_get(value, "$", "string").try_cast("double"))
    ok = (k == "number") | ((k == "string") & numeric.isNotNull())
    missing = k.isin("absent", "null")
    return responses.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(ok).alias("uv_ok"),
        F.count_if(missing).alias("uv_missing"),
        F.count_if(~ok & ~missing).alias("uv_unparsable"),
    )


def load_fact_weather(warehouse, responses: DataFrame, regions: DataFrame, loaded_at: Clock = None) -> DataFrame:
    """Append the slot rows, ids continuing after the table's greatest weather_id, laid out
    by UTC day of fetch_ts. Returns the rejected responses (see ``forecast_errors``), which
    are also kept as the report rejected_forecasts."""
    start = warehouse.next_id("fact_weather_api", "weather_id")
    warehouse.append("fact_weather_api", build_fact_weather(responses, regions, start, loaded_at))
    warehouse.write_report("rejected_forecasts", forecast_errors(responses))
    return warehouse.read_report("rejected_forecasts")


def sensor_vs_forecast_daily(readings: DataFrame, latest: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region and UTC day present on both sides: measured minus forecast means."""
    from furrow.operators.lookup import attach_region_name

    sensor = attach_region_name(readings, regions).groupBy("region_name", F.to_date("reading_ts").alias("reading_date")).agg(
        exact_mean("temperature_C").alias("sensor_temp_avg"), exact_mean("humidity_pct").alias("sensor_humidity_avg")
    )
    forecast = latest.groupBy("region_name", F.to_date("fetch_ts").alias("reading_date")).agg(
        exact_mean("temperature_C").alias("forecast_temp_avg"), exact_mean("humidity_pct").alias("forecast_humidity_avg")
    )
    return sensor.join(forecast, ["region_name", "reading_date"], "inner").select(
        "region_name", "reading_date",
        "sensor_temp_avg", "forecast_temp_avg", (F.col("sensor_temp_avg") - F.col("forecast_temp_avg")).alias("temp_gap"),
        "sensor_humidity_avg", "forecast_humidity_avg",
        (F.col("sensor_humidity_avg") - F.col("forecast_humidity_avg")).alias("humidity_gap"),
    )


def _weather_cte() -> str:
    from furrow.plans import sqltext as q

    uv = (
        f"(CASE WHEN {q.json_object('uv_json')} THEN (CASE "
        "WHEN json_type(uv_json, '$.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(uv_json, '$.value') AS DOUBLE) "
        "WHEN json_type(uv_json, '$.value') = 'VARCHAR' THEN TRY_CAST(json_extract_string(uv_json, '$.value') AS DOUBLE) END) END)"
    )
    return f"""responses AS (
  SELECT response_id, region_id, requested_at, forecast_json, uv_json,
    {q.json_object('forecast_json')} AS is_doc,
    (CASE WHEN {q.json_object('forecast_json')} AND json_type(forecast_json, '$.list') = 'ARRAY'
      THEN json_extract(forecast_json, '$.list[*]') END) AS slots,
    {uv} AS uv_index
  FROM weather_responses
),
slot_rows AS (
  SELECT r.response_id, r.region_id, r.requested_at, r.uv_index, u.slot, u.pos
  FROM responses r, LATERAL (SELECT unnest(r.slots) AS slot, unnest(range(len(r.slots))) AS pos) u
  WHERE r.slots IS NOT NULL
),
weather_slots AS (
  SELECT row_number() OVER (ORDER BY s.region_id, s.requested_at, s.response_id, s.pos) AS weather_id,
    s.region_id, g.region_name,
    (CASE WHEN regexp_full_match(json_extract_string(s.slot, '$.dt_txt'), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
      THEN try_strptime(json_extract_string(s.slot, '$.dt_txt'), '%Y-%m-%d %H:%M:%S') END) AS fetch_ts,
    {q.json_number('s.slot', '$.main.temp')} AS temperature_C,
    {q.json_number('s.slot', '$.main.humidity')} AS humidity_pct,
    coalesce({q.json_number('s.slot', '$.wind.speed')}, 0.0) AS wind_speed_ms,
    coalesce({q.json_number('s.slot', '$.rain."3h"')}, 0.0) AS rainfall_mm,
    s.uv_index, g.latitude AS api_lat, g.longitude AS api_lon,
    TIMESTAMP '{q.FIXED_LOAD_TIME}' AS ingested_at, s.response_id, {q.utc('s.requested_at')} AS requested_at
  FROM slot_rows s JOIN farm_regions g ON s.region_id = g.region_id
),
fact_weather AS (
  SELECT weather_id, region_id, region_name, fetch_ts, temperature_C, humidity_pct, wind_speed_ms,
    rainfall_mm, uv_index, api_lat, api_lon, ingested_at, response_id
  FROM weather_slots
),
latest_forecast AS (
  SELECT region_id, region_name, fetch_ts, temperature_C, humidity_pct, wind_speed_ms, rainfall_mm, uv_index,
    requested_at, response_id, versions
  FROM (
    SELECT *, count(*) OVER (PARTITION BY region_id, fetch_ts) AS versions,
      row_number() OVER (PARTITION BY region_id, fetch_ts ORDER BY requested_at DESC, response_id DESC) AS rn
    FROM weather_slots
  ) WHERE rn = 1
)"""


# CTEs responses, slot_rows, weather_slots, fact_weather and latest_forecast.
WEATHER_CTE = _weather_cte()
BUILD_FACT_WEATHER_SQL = f"WITH {WEATHER_CTE}\nSELECT * FROM fact_weather"
LATEST_FORECAST_PER_SLOT_SQL = f"WITH {WEATHER_CTE}\nSELECT * FROM latest_forecast"
FORECAST_ERRORS_SQL = f"""WITH {WEATHER_CTE}
SELECT response_id, region_id, timezone('UTC', requested_at) AS requested_at,
  (CASE WHEN is_doc THEN json_extract_string(forecast_json, '$.cod') END) AS cod,
  coalesce(CASE WHEN is_doc THEN json_extract_string(forecast_json, '$.message') END, 'unknown') AS message
FROM responses WHERE slots IS NULL"""
FORECAST_SLOT_COUNTS_SQL = f"""WITH {WEATHER_CTE}
SELECT response_id, region_id, CAST(len(slots) AS BIGINT) AS slots, (len(slots) = {FULL_FORECAST_SLOTS}) AS complete
FROM responses"""
WEATHER_LOAD_AUDIT_SQL = f"""WITH {WEATHER_CTE}
SELECT count(*) AS total_rows, min(fetch_ts) AS earliest_forecast, max(fetch_ts) AS latest_forecast,
  max(ingested_at) AS last_ingested, count(DISTINCT CAST(fetch_ts AS DATE)) AS forecast_days,
  count(DISTINCT region_name) AS regions,
  (SELECT {FULL_FORECAST_SLOTS} * count(*) FROM responses r WHERE r.slots IS NOT NULL
     AND r.region_id IN (SELECT region_id FROM farm_regions)) AS expected_rows
FROM fact_weather"""


def _weather_daily_sql() -> str:
    from furrow.plans import sqltext as q

    return f"""WITH {WEATHER_CTE}
SELECT region_name, CAST(fetch_ts AS DATE) AS forecast_date, count(*) AS slots, min(temperature_C) AS temp_min,
  max(temperature_C) AS temp_max, {q.mean('temperature_C')} AS temp_avg, {q.mean('humidity_pct')} AS humidity_avg,
  {q.exact_total('rainfall_mm')} AS rain_total, max(wind_speed_ms) AS wind_max
FROM latest_forecast GROUP BY 1, 2"""


WEATHER_DAILY_REGION_SQL = _weather_daily_sql()
RECENT_FORECASTS_TOP10_SQL = f"""WITH {WEATHER_CTE}
SELECT CAST(row_number() OVER (ORDER BY fetch_ts DESC NULLS LAST, weather_id DESC) AS INTEGER) AS position,
  weather_id, region_name, fetch_ts, temperature_C, humidity_pct, rainfall_mm, uv_index
FROM fact_weather ORDER BY fetch_ts DESC NULLS LAST, weather_id DESC LIMIT 10"""


def _uv_quality_sql() -> str:
    from furrow.plans import sqltext as q

    kind = (
        f"(CASE WHEN NOT {q.json_object('uv_json')} THEN 'absent' "
        "WHEN json_type(uv_json, '$.value') IS NULL OR json_type(uv_json, '$.value') = 'NULL' THEN 'absent' "
        "WHEN json_type(uv_json, '$.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN 'ok' "
        "WHEN json_type(uv_json, '$.value') = 'VARCHAR' AND TRY_CAST(json_extract_string(uv_json, '$.value') AS DOUBLE) IS NOT NULL THEN 'ok' "
        "ELSE 'bad' END)"
    )
    return f"""SELECT region_id, count(*) AS responses, count_if(k = 'ok') AS uv_ok, count_if(k = 'absent') AS uv_missing,
  count_if(k = 'bad') AS uv_unparsable
FROM (SELECT region_id, {kind} AS k FROM weather_responses) GROUP BY region_id"""


UV_INDEX_QUALITY_SQL = _uv_quality_sql()


def _sensor_vs_forecast_sql() -> str:
    from furrow.plans import sqltext as q
    from furrow.plans.readings import ENRICHED_CTE

    return f"""WITH {ENRICHED_CTE}, {WEATHER_CTE},
s AS (SELECT g.region_name, CAST(e.reading_ts AS DATE) AS reading_date, {q.mean('e.temperature_C')} AS t, {q.mean('e.humidity_pct')} AS h
      FROM enriched e JOIN farm_regions g ON e.region_id = g.region_id GROUP BY 1, 2),
f AS (SELECT region_name, CAST(fetch_ts AS DATE) AS reading_date, {q.mean('temperature_C')} AS t, {q.mean('humidity_pct')} AS h
      FROM latest_forecast GROUP BY 1, 2)
SELECT s.region_name, s.reading_date, s.t AS sensor_temp_avg, f.t AS forecast_temp_avg, s.t - f.t AS temp_gap,
  s.h AS sensor_humidity_avg, f.h AS forecast_humidity_avg, s.h - f.h AS humidity_gap
FROM s JOIN f ON s.region_name = f.region_name AND s.reading_date = f.reading_date"""


SENSOR_VS_FORECAST_DAILY_SQL = _sensor_vs_forecast_sql()
