"""Warehouse schemas: the six star-schema tables, their keys and NOT NULL columns.

Schemas are declared, never inferred; ``conform`` casts a frame to a declared schema by
column name, so loaders may omit nullable columns (they come out NULL) and extra columns are
dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

READING_COLUMNS = (
    "reading_id bigint, farm_id string, sensor_id string, crop_type string, region_id bigint, "
    "region_name string, reading_ts timestamp, soil_moisture_pct double, soil_pH double, "
    "temperature_C double, humidity_pct double, rainfall_mm double, sunlight_hours double, "
    "pesticide_usage_ml double, NDVI_index double, ET0_computed double, anomaly_moisture bigint, "
    "anomaly_temp bigint, anomaly_humidity bigint, anomaly_flag bigint, ingested_at timestamp"
)

DDL = {
    "dim_regions": "region_id bigint, region_name string, latitude double, longitude double, "
    "climate_zone string, created_at timestamp",
    "dim_farms": "farm_id string, region_id bigint, latitude double, longitude double, "
    "irrigation_type string, fertilizer_type string, created_at timestamp",
    "dim_crops": "crop_id bigint, crop_type string, region_id bigint, N_avg double, N_min double, "
    "N_max double, P_avg double, P_min double, P_max double, K_avg double, K_min double, "
    "K_max double, ideal_temp_min double, ideal_temp_max double, ideal_humidity_min double, "
    "ideal_humidity_max double, ideal_ph_min double, ideal_ph_max double, "
    "ideal_rainfall_min double, ideal_rainfall_max double, kc_mid_season double, "
    "created_at timestamp",
    "fact_sensor_readings": READING_COLUMNS + ", source_id bigint, reading_date date",
    "fact_yield": "yield_id bigint, farm_id string, crop_type string, region_id bigint, "
    "region_name string, sowing_date date, harvest_date date, total_days bigint, "
    "yield_kg_per_ha double, NDVI_index double, days_check bigint, created_at timestamp",
    "fact_weather_api": "weather_id bigint, region_id bigint, region_name string, "
    "fetch_ts timestamp, temperature_C double, humidity_pct double, wind_speed_ms double, "
    "rainfall_mm double, uv_index double, api_lat double, api_lon double, "
    "ingested_at timestamp, response_id bigint, fetch_date date",
}

# Rows of the sensor fact as the enrichment produces them (no layout column yet).
ENRICHED_READINGS = READING_COLUMNS + ", source_id bigint"
# Rows of the sensor fact loaded from the JSON message feed.
MESSAGE_READINGS = READING_COLUMNS + ", message_id bigint, batch_no bigint"

PRIMARY_KEYS = {
    "dim_regions": "region_id",
    "dim_crops": "crop_id",
    "dim_farms": "farm_id",
    "fact_sensor_readings": "reading_id",
    "fact_yield": "yield_id",
    "fact_weather_api": "weather_id",
}

# (table, column, referenced table, referenced column)
FOREIGN_KEYS = (
    ("dim_crops", "region_id", "dim_regions", "region_id"),
    ("dim_farms", "region_id", "dim_regions", "region_id"),
    ("fact_sensor_readings", "farm_id", "dim_farms", "farm_id"),
    ("fact_sensor_readings", "region_id", "dim_regions", "region_id"),
    ("fact_yield", "farm_id", "dim_farms", "farm_id"),
    ("fact_yield", "region_id", "dim_regions", "region_id"),
    ("fact_weather_api", "region_id", "dim_regions", "region_id"),
)

NOT_NULL = {
    "dim_regions": ("region_id", "region_name", "latitude", "longitude"),
    "dim_crops": ("crop_id", "crop_type"),
    "dim_farms": ("farm_id",),
}

# Day-partitioned tables and the column their layout is derived from.
PARTITIONS = {"fact_sensor_readings": ("reading_date", "reading_ts"), "fact_weather_api": ("fetch_date", "fetch_ts")}
# Sort keys within a day of the sensor fact, which keeps row-group statistics selective.
READING_CLUSTER = ("region_id", "crop_type", "anomaly_flag")


# What the columns of the warehouse tables hold, for people who query them.
DESCRIPTIONS = {
    "region_id": "Region; 0 or NULL when the region text is unknown",
    "region_name": "Region name, in facts as it was sent or typed",
    "latitude": "Latitude in degrees",
    "longitude": "Longitude in degrees",
    "climate_zone": "Climate zone of the region",
    "created_at": "Load time, UTC",
    "ingested_at": "Load time, UTC",
    "farm_id": "Farm",
    "sensor_id": "Sensor that sent the reading",
    "irrigation_type": "Irrigation practice of the farm",
    "fertilizer_type": "Fertilizer practice of the farm",
    "crop_id": "Crop profile",
    "crop_type": "Crop name",
    "kc_mid_season": "Crop coefficient in mid season",
    "reading_id": "Reading, numbered in order of arrival",
    "reading_ts": "Time of measurement, UTC",
    "reading_date": "UTC day of the measurement",
    "soil_moisture_pct": "Soil moisture in per cent, 10 to 45",
    "soil_pH": "Soil pH, 5.5 to 7.5",
    "temperature_C": "Air temperature in degrees Celsius",
    "humidity_pct": "Relative humidity in per cent",
    "rainfall_mm": "Rainfall in millimetres",
    "sunlight_hours": "Hours of sunlight",
    "pesticide_usage_ml": "Pesticide used, in millilitres",
    "NDVI_index": "Vegetation index, NDVI",
    "ET0_computed": "Reference evapotranspiration in millimetres a day",
    "anomaly_moisture": "1 when soil moisture is out of its normal range",
    "anomaly_temp": "1 when the temperature is out of its normal range",
    "anomaly_humidity": "1 when the humidity is out of its normal range",
    "anomaly_flag": "1 when any measure is out of its normal range",
    "source_id": "Message that the reading came with",
    "yield_id": "Harvest, numbered in file order",
    "sowing_date": "Day of sowing",
    "harvest_date": "Day of harvest",
    "total_days": "Growing days as reported",
    "yield_kg_per_ha": "Yield in kilograms per hectare",
    "days_check": "1 when the reported growing days agree with the dates",
    "weather_id": "Forecast slot, numbered by region and request",
    "fetch_ts": "Time that the forecast is for, UTC",
    "fetch_date": "UTC day that the forecast is for",
    "wind_speed_ms": "Wind speed in metres per second",
    "uv_index": "UV index at the time of the request",
    "api_lat": "Latitude that the forecast was asked for",
    "api_lon": "Longitude that the forecast was asked for",
    "response_id": "Response that the forecast came with",
}


def describe(column: str) -> str:
    """The description of a warehouse column; profile columns are described by their parts."""
    if column in DESCRIPTIONS:
        return DESCRIPTIONS[column]
    measure, _, kind = column.removeprefix("ideal_").rpartition("_")
    names = {"N": "nitrogen", "P": "phosphorus", "K": "potassium", "temp": "temperature", "ph": "soil pH"}
    return f"{dict(avg='Mean', min='Least', max='Greatest')[kind]} {names.get(measure, measure)} of the crop's samples"


def schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def table_schema(name: str) -> StructType:
    """The declared columns of a warehouse table, each with its description as a comment."""
    return StructType([StructField(f.name, f.dataType, True, {"comment": describe(f.name)}) for f in schema(DDL[name])])


def conform(df: DataFrame, target: StructType | str) -> DataFrame:
    """Select the target's columns in order, cast to its types; absent columns become NULL."""
    target = schema(target) if isinstance(target, str) else target
    present = set(df.columns)
    cols = [
        (F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name, metadata=f.metadata)
        for f in target.fields
    ]
    return df.select(*cols)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in schema(ddl).fields]
