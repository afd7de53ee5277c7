"""Building blocks of the DuckDB reference SQL that tests compare the Spark jobs with.

Each job that can state its result in SQL has a top-level ``*_SQL`` constant beside it,
written over the raw tables registered as views under their own names. These helpers keep
the shared rules (NaN as NULL, clamping, half-up rounding of the exact decimal, exact means)
identical across all of them.
"""

from __future__ import annotations

# Instant used as the load time by reproducible runs and by the reference SQL.
FIXED_LOAD_TIME = "2024-06-01 00:00:00"
_SCALE = 10**12


def nan(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def clamp(x: str, lo: float, hi: float) -> str:
    return f"(CASE WHEN {x} IS NULL THEN NULL ELSE least(greatest({x}, {lo}::DOUBLE), {hi}::DOUBLE) END)"


def exact(x: str) -> str:
    """The double as the exact decimal of its shortest text form (x must not be NaN)."""
    return f"CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,12))"


def rnd(x: str, n: int) -> str:
    """Half away from zero on the shortest decimal form of a double."""
    return f"CAST(round({exact(x)}, {n}) AS DOUBLE)"


def rounded_ratio(total: str, count: str, n: int) -> str:
    """Exact ``total / count`` rounded half away from zero, by integer division."""
    units = (
        f"((CAST(abs({total}) * {_SCALE} AS HUGEINT) * {2 * 10**n} + ({count}) * {_SCALE}) "
        f"// (2 * ({count}) * {_SCALE}))"
    )
    return (
        f"(CASE WHEN ({count}) = 0 THEN NULL ELSE "
        f"(CASE WHEN {total} < 0 THEN -1 ELSE 1 END) * CAST({units} AS DOUBLE) / {float(10**n)} END)"
    )


def mean_rounded(x: str, n: int) -> str:
    """Aggregate: exact mean of non-NULL, non-NaN x, rounded half away from zero."""
    e = exact(nan(x))
    return rounded_ratio(f"sum({e})", f"count({e})", n)


def mean(x: str) -> str:
    """Aggregate: exact mean as a double, NULL without values."""
    e = exact(nan(x))
    return f"(CAST(sum({e}) AS DOUBLE) / nullif(count({e}), 0))"


def exact_total(x: str) -> str:
    """Aggregate: exact sum as a double, NULL without values."""
    return f"CAST(sum({exact(nan(x))}) AS DOUBLE)"


def utc(ts: str) -> str:
    """A TIMESTAMPTZ as the naive UTC timestamp Spark reports."""
    return f"timezone('UTC', {ts})"


def region_match(table_alias: str, name_expr: str) -> str:
    return f"LEFT JOIN farm_regions {table_alias} ON {name_expr} = {table_alias}.region_name"


def clean_survey_cte() -> str:
    """CTE ``clean_survey``: the cleaned farm survey."""
    cols = (
        "farm_id, sensor_id, region, crop_type, soil_moisture_pct, soil_ph, temperature_c, "
        "humidity_pct, rainfall_mm, sunlight_hours, ndvi_index, yield_kg_per_hectare, sowing_date, "
        "harvest_date, total_days, irrigation_type, fertilizer_type, pesticide_usage_ml, timestamp, "
        "latitude, longitude, crop_disease_status"
    )
    def as_date(c: str) -> str:
        return (
            f"(CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d')::DATE END)"
        )
    return f"""survey_distinct AS (
  SELECT min(source_row) AS source_row, {cols} FROM farm_survey GROUP BY {cols}
),
clean_survey AS (
  SELECT source_row, farm_id, sensor_id, region, crop_type, soil_moisture_pct, soil_ph,
    temperature_c, humidity_pct, rainfall_mm, sunlight_hours, ndvi_index, yield_kg_per_hectare,
    {as_date('sowing_date')} AS sowing_date, {as_date('harvest_date')} AS harvest_date, total_days,
    coalesce(irrigation_type, 'Unknown') AS irrigation_type, fertilizer_type, pesticide_usage_ml,
    (CASE WHEN regexp_full_match(timestamp, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
      THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END) AS timestamp,
    latitude, longitude, coalesce(crop_disease_status, 'None') AS crop_disease_status
  FROM survey_distinct
)"""


def title_case(x: str) -> str:
    """Upper-case the first letter of each run of letters, lower-case the rest."""
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
        f"lambda t: CASE WHEN regexp_matches(t, '^\\p{{L}}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') END)"
    )


def capitalize(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL THEN NULL ELSE upper({x}[1]) || lower({x}[2:]) END)"


def json_number(doc: str, path: str) -> str:
    """The number at ``path`` as a double; NULL when absent, null or not a number."""
    return f"(CASE WHEN json_type({doc}, '{path}') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract({doc}, '{path}') AS DOUBLE) END)"


def json_object(doc: str) -> str:
    return f"(coalesce(json_valid({doc}), false) AND json_type(CASE WHEN json_valid({doc}) THEN {doc} END) = 'OBJECT')"
