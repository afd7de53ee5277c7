"""Farm survey and crop samples: cleaning, and the dimensions and harvest fact built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from furrow.functions.numeric import exact_mean_rounded, nan_to_null
from furrow.functions.text import capitalize, title_case
from furrow.functions.timefmt import parse_date, parse_timestamp
from furrow.operators.ids import dense_ids
from furrow.operators.latest import first_per_key
from furrow.operators.lookup import resolve_region
from furrow.plans.clock import Clock, load_time
from furrow.schemas import conform, table_schema

SURVEY_COLUMNS = (
    "farm_id", "sensor_id", "region", "crop_type", "soil_moisture_pct", "soil_ph", "temperature_c",
    "humidity_pct", "rainfall_mm", "sunlight_hours", "ndvi_index", "yield_kg_per_hectare",
    "sowing_date", "harvest_date", "total_days", "irrigation_type", "fertilizer_type",
    "pesticide_usage_ml", "timestamp", "latitude", "longitude", "crop_disease_status",
)
# Fill values for missing categories of the cleaned survey.
SURVEY_FILLS = {"irrigation_type": "Unknown", "crop_disease_status": "None"}
SAMPLE_MEASURES = ("N", "P", "K", "temperature", "humidity", "ph", "rainfall")


# Types of the raw survey and sample files; every other survey column is text.
_SURVEY_TYPES = dict.fromkeys(
    """soil_moisture_pct soil_ph temperature_c humidity_pct rainfall_mm sunlight_hours ndvi_index yield_kg_per_hectare
    pesticide_usage_ml latitude longitude""".split(),
    "double",
) | {"total_days": "bigint"}
RAW_SURVEY = "source_row bigint, " + ", ".join(f"{c} {_SURVEY_TYPES.get(c, 'string')}" for c in SURVEY_COLUMNS)
RAW_SAMPLES = "source_row bigint, " + ", ".join(f"{m} double" for m in SAMPLE_MEASURES) + ", label string, region string"


def dedup_rows(df: DataFrame, position: str) -> DataFrame:
    """One row per group of rows equal in every column but ``position`` (NULL equals NULL);
    the kept row is the one with the smallest ``position``.

    A grouping aggregate: a group holding a third of all rows is still combined map-side.
    """
    values = [c for c in df.columns if c != position]
    return df.groupBy(*values).agg(F.min(position).alias(position)).select(*df.columns)


def clean_farm_survey(survey: DataFrame) -> DataFrame:
    """Drop exact repeats first, then fill two categories and parse the date and time text.

    Other columns keep their names and values: no trimming, no case change, NaN as stored.
    Cleaning the output again returns it unchanged.
    """
    distinct = dedup_rows(survey.select("source_row", *SURVEY_COLUMNS), "source_row")
    parsed = {
        "sowing_date": parse_date(F.col("sowing_date").cast("string")),
        "harvest_date": parse_date(F.col("harvest_date").cast("string")),
        "timestamp": parse_timestamp(F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss"))
        if dict(survey.dtypes).get("timestamp") == "timestamp"
        else parse_timestamp("timestamp"),
    }
    filled = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in SURVEY_FILLS.items()}
    return distinct.withColumns({**parsed, **filled})


def clean_crop_samples(samples: DataFrame, dedup: bool = False) -> DataFrame:
    """Capitalise the label and turn NaN measures into NULL; repeats stay unless ``dedup``."""
    out = samples.withColumns({"label": capitalize("label"), **{m: nan_to_null(m) for m in SAMPLE_MEASURES}})
    return dedup_rows(out, "source_row") if dedup else out


def seed_dim_regions(seed: DataFrame) -> DataFrame:
    """The region dimension rows of a seed table; NOT NULL columns are checked by the loader."""
    return conform(seed, table_schema("dim_regions"))


def build_dim_farms(clean_survey: DataFrame, regions: DataFrame, loaded_at: Clock = None) -> DataFrame:
    """One row per non-NULL farm_id, from the farm's row with the smallest source_row."""
    first = first_per_key(
        clean_survey.select("farm_id", "source_row", "region", "latitude", "longitude", "irrigation_type", "fertilizer_type"),
        "farm_id",
        ["source_row"],
    )
    resolved = resolve_region(first, "region", regions)
    return conform(resolved.withColumn("created_at", load_time(loaded_at)), table_schema("dim_farms"))


def _rounded(c: Column, places: int = 2) -> Column:
    return F.round(c, places)


def build_dim_crops(clean_samples: DataFrame, regions: DataFrame, loaded_at: Clock = None) -> DataFrame:
    """Ideal-condition profiles per (label, region), numbered in code-point order.

    Means are exact and every figure is rounded to 2 places. The label is title-cased only
    after grouping, so case variants stay separate profiles.
    """
    named = {"temperature": "ideal_temp", "humidity": "ideal_humidity", "ph": "ideal_ph", "rainfall": "ideal_rainfall"}
    aggs = []
    for m in ("N", "P", "K"):
        aggs += [
            exact_mean_rounded(m, 2).alias(f"{m}_avg"),
            _rounded(F.min(m)).alias(f"{m}_min"),
            _rounded(F.max(m)).alias(f"{m}_max"),
        ]
    for m, prefix in named.items():
        aggs += [_rounded(F.min(m)).alias(f"{prefix}_min"), _rounded(F.max(m)).alias(f"{prefix}_max")]
    profiles = (
        clean_samples.where(F.col("label").isNotNull() & F.col("region").isNotNull())
        .groupBy("label", "region")
        .agg(*aggs)
    )
    numbered = dense_ids(profiles, ["label", "region"], "crop_id")
    resolved = resolve_region(numbered, "region", regions)
    shaped = resolved.withColumns({"crop_type": title_case("label"), "created_at": load_time(loaded_at)})
    return conform(shaped, table_schema("dim_crops"))


def build_fact_yield(
    clean_survey: DataFrame, regions: DataFrame, start_id: int = 1, loaded_at: Clock = None, with_ids: bool = True
) -> DataFrame:
    """One harvest row per cleaned survey row, yield ids from ``start_id`` in source_row order.
    ``with_ids=False`` leaves them NULL for reports that do not show them."""
    days = F.datediff("harvest_date", "sowing_date")
    shaped = clean_survey.select(
        "source_row", "farm_id", "crop_type", "region", "sowing_date", "harvest_date", "total_days",
        F.col("yield_kg_per_hectare").alias("yield_kg_per_ha"), F.col("ndvi_index").alias("NDVI_index"),
    ).withColumns(
        {
            "region_name": F.col("region"),
            "days_check": F.when(days == F.col("total_days"), F.lit(1)).otherwise(F.lit(0)).cast("long"),
            "created_at": load_time(loaded_at),
        }
    )
    resolved = resolve_region(shaped, "region", regions)
    numbered = dense_ids(resolved, ["source_row"], "yield_id", start=start_id) if with_ids else resolved
    return conform(numbered, table_schema("fact_yield"))


def is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def _fact_yield_cte() -> str:
    from furrow.plans import sqltext as q

    return f"""{q.clean_survey_cte()},
fact_yield AS (
  SELECT row_number() OVER (ORDER BY source_row) AS yield_id, farm_id, crop_type, g.region_id,
    region AS region_name, sowing_date, harvest_date, total_days,
    yield_kg_per_hectare AS yield_kg_per_ha, ndvi_index AS NDVI_index,
    (CASE WHEN date_diff('day', sowing_date, harvest_date) = total_days THEN 1 ELSE 0 END)::BIGINT AS days_check,
    TIMESTAMP '{q.FIXED_LOAD_TIME}' AS created_at
  FROM clean_survey s LEFT JOIN farm_regions g ON s.region = g.region_name
)"""


# CTEs ``clean_survey`` and ``fact_yield``: the cleaned survey and build_fact_yield over it.
FACT_YIELD_CTE = _fact_yield_cte()
BUILD_FACT_YIELD_SQL = f"WITH {FACT_YIELD_CTE}\nSELECT * FROM fact_yield"


def load_dim_regions(warehouse, seed: DataFrame) -> DataFrame:
    """Create dim_regions if absent and append the seed rows whose region_id is new.

    A second run with the same seed adds nothing. NULL in a NOT NULL column fails the load,
    also in a row whose region_id is known.
    """
    warehouse.create_if_absent("dim_regions")
    rows = seed_dim_regions(seed)
    warehouse.check_not_null("dim_regions", rows)
    present = warehouse.read("dim_regions").select("region_id")
    fresh = rows.join(present, "region_id", "left_anti")
    warehouse.append("dim_regions", fresh)
    return warehouse.read("dim_regions")


def load_fact_yield(warehouse, clean_survey: DataFrame, regions: DataFrame, loaded_at: Clock = None) -> int:
    """Append the harvest rows with ids continuing after the table's greatest id; returns the
    table's row count after the load."""
    start = warehouse.next_id("fact_yield", "yield_id")
    warehouse.append("fact_yield", build_fact_yield(clean_survey, regions, start, loaded_at))
    warehouse.write_report("fact_yield_rows", table_counts({"fact_yield": warehouse.read("fact_yield")}))
    return warehouse.read_report("fact_yield_rows").first()["total_rows"]


WAREHOUSE_TABLES = ("dim_regions", "dim_farms", "dim_crops", "fact_sensor_readings", "fact_yield", "fact_weather_api")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(tbl, total_rows) for each named table, one labelled count each."""
    parts = [df.select(F.lit(name).alias("tbl"), F.count(F.lit(1)).alias("total_rows")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_values(survey: DataFrame, clean_survey: DataFrame) -> DataFrame:
    """Missing values per survey column before and after cleaning."""
    from furrow.plans.quality import null_profile

    columns = list(SURVEY_COLUMNS)
    return null_profile(survey, columns, "raw").unionByName(null_profile(clean_survey, columns, "clean"))


def load_warehouse(
    warehouse, survey: DataFrame, samples: DataFrame, seed: DataFrame, files_folder: str, loaded_at: Clock = None
) -> DataFrame:
    """Load the star schema in key order from the raw survey and samples; report counts.

    Creates the six tables if absent, writes the cleaned survey and samples as CSV, then
    loads regions, farms, crops and harvests in that order. A failing load raises before any
    later table is touched. The counts and the survey's missing values are also kept as reports.
    """
    from furrow.sources.csv import write_csv

    for name in WAREHOUSE_TABLES:
        warehouse.create_if_absent(name)
    clean_survey = clean_farm_survey(survey)
    clean_samples = clean_crop_samples(samples)
    write_csv(clean_survey, f"{files_folder}/clean_farm_survey")
    write_csv(clean_samples, f"{files_folder}/clean_crop_samples")
    load_dim_regions(warehouse, seed)
    warehouse.append("dim_farms", build_dim_farms(clean_survey, seed, loaded_at))
    warehouse.overwrite("dim_crops", build_dim_crops(clean_samples, seed, loaded_at))
    load_fact_yield(warehouse, clean_survey, seed, loaded_at)
    loaded = ("dim_regions", "dim_farms", "dim_crops", "fact_yield")
    warehouse.write_report("missing_values", missing_values(survey, clean_survey))
    warehouse.write_report("row_counts", table_counts({name: warehouse.read(name) for name in loaded}))
    return warehouse.read_report("row_counts")


def load_warehouse_from_csv(
    warehouse, survey_file: str, samples_file: str, seed: DataFrame, files_folder: str, loaded_at: Clock = None
) -> DataFrame:
    """Load an empty warehouse from the raw survey and sample CSV files, read by header name.

    Returns the harvest analysis over the loaded tables. Fields that are empty or hold a word for
    a missing value are NULL (see ``furrow.sources.csv.scan_csv``).
    """
    from furrow.plans.views import yield_analysis
    from furrow.sources.csv import scan_csv

    survey = scan_csv(warehouse.spark, survey_file, RAW_SURVEY)
    load_warehouse(warehouse, survey, scan_csv(warehouse.spark, samples_file, RAW_SAMPLES), seed, files_folder, loaded_at)
    return yield_analysis(*[warehouse.read(t) for t in ("fact_yield", "dim_farms", "dim_crops", "dim_regions")])


def _dims_cte() -> str:
    from furrow.plans import sqltext as q

    measures = ", ".join(f"{q.nan(m)} AS {m}" for m in SAMPLE_MEASURES)
    named = {"temperature": "ideal_temp", "humidity": "ideal_humidity", "ph": "ideal_ph", "rainfall": "ideal_rainfall"}
    aggs = []
    for m in ("N", "P", "K"):
        aggs += [f"{q.mean_rounded(m, 2)} AS {m}_avg", f"{q.rnd(f'min({m})', 2)} AS {m}_min", f"{q.rnd(f'max({m})', 2)} AS {m}_max"]
    for m, p in named.items():
        aggs += [f"{q.rnd(f'min({m})', 2)} AS {p}_min", f"{q.rnd(f'max({m})', 2)} AS {p}_max"]
    cols = ", ".join(c for c in (
        "N_avg", "N_min", "N_max", "P_avg", "P_min", "P_max", "K_avg", "K_min", "K_max", "ideal_temp_min",
        "ideal_temp_max", "ideal_humidity_min", "ideal_humidity_max", "ideal_ph_min", "ideal_ph_max",
        "ideal_rainfall_min", "ideal_rainfall_max",
    ))
    return f"""{FACT_YIELD_CTE},
dim_farms AS (
  SELECT f.farm_id, g.region_id, f.latitude, f.longitude, f.irrigation_type, f.fertilizer_type,
    TIMESTAMP '{q.FIXED_LOAD_TIME}' AS created_at
  FROM (SELECT * FROM clean_survey WHERE farm_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY farm_id ORDER BY source_row) = 1) f
  LEFT JOIN farm_regions g ON f.region = g.region_name
),
clean_samples AS (
  SELECT source_row, {measures}, {q.capitalize('label')} AS label, region FROM crop_samples
),
crop_groups AS (
  SELECT label, region, {", ".join(aggs)}
  FROM clean_samples WHERE label IS NOT NULL AND region IS NOT NULL GROUP BY label, region
),
dim_crops AS (
  SELECT row_number() OVER (ORDER BY c.label, c.region) AS crop_id, {q.title_case('c.label')} AS crop_type,
    g.region_id, {cols}, CAST(NULL AS DOUBLE) AS kc_mid_season, TIMESTAMP '{q.FIXED_LOAD_TIME}' AS created_at
  FROM crop_groups c LEFT JOIN farm_regions g ON c.region = g.region_name
)"""


# CTEs clean_survey, fact_yield, dim_farms, clean_samples, crop_groups and dim_crops.
DIMENSIONS_CTE = _dims_cte()
CLEAN_FARM_SURVEY_SQL = f"WITH {FACT_YIELD_CTE}\nSELECT * FROM clean_survey"
CLEAN_CROP_SAMPLES_SQL = f"WITH {DIMENSIONS_CTE}\nSELECT * FROM clean_samples"
SURVEY_CSV_ROUNDTRIP_SQL = CLEAN_FARM_SURVEY_SQL
BUILD_DIM_FARMS_SQL = f"WITH {DIMENSIONS_CTE}\nSELECT * FROM dim_farms"
BUILD_DIM_CROPS_SQL = f"WITH {DIMENSIONS_CTE}\nSELECT * FROM dim_crops"
SEED_DIM_REGIONS_SQL = (
    "SELECT region_id, region_name, latitude, longitude, climate_zone, timezone('UTC', created_at) AS created_at FROM farm_regions"
)
FARMS_PER_REGION_SQL = f"""WITH {DIMENSIONS_CTE}
SELECT g.region_name, count(*) AS farms FROM dim_farms f JOIN farm_regions g ON f.region_id = g.region_id
GROUP BY g.region_name ORDER BY g.region_name"""
REGIONS_PER_CROP_SQL = f"""WITH {DIMENSIONS_CTE}
SELECT crop_type, count(*) AS profiles FROM dim_crops GROUP BY crop_type ORDER BY crop_type"""
LOAD_WAREHOUSE_SQL = f"""WITH {DIMENSIONS_CTE}
SELECT 'dim_regions' AS tbl, (SELECT count(*) FROM farm_regions) AS total_rows
UNION ALL SELECT 'dim_farms', (SELECT count(*) FROM dim_farms)
UNION ALL SELECT 'dim_crops', (SELECT count(*) FROM dim_crops)
UNION ALL SELECT 'fact_yield', (SELECT count(*) FROM fact_yield)"""


def _table_counts_sql() -> str:
    from furrow.plans.readings import ENRICHED_CTE

    return f"""WITH {ENRICHED_CTE}, {DIMENSIONS_CTE}
SELECT 'dim_regions' AS tbl, (SELECT count(*) FROM farm_regions) AS total_rows
UNION ALL SELECT 'dim_farms', (SELECT count(*) FROM dim_farms)
UNION ALL SELECT 'dim_crops', (SELECT count(*) FROM dim_crops)
UNION ALL SELECT 'fact_sensor_readings', (SELECT count(*) FROM enriched)
UNION ALL SELECT 'fact_yield', (SELECT count(*) FROM fact_yield)"""


TABLE_COUNTS_SQL = _table_counts_sql()
