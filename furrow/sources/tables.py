"""Read the raw farm-sensor tables that the jobs receive."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from furrow.session import ensure_settings

RAW_TABLES = ("farm_regions", "farm_survey", "crop_samples", "sensor_readings", "reading_messages", "weather_responses")


class SourceTables:
    """The raw tables of one landing folder, each read lazily as ``<root>/<name>.parquet``.

    Reads are plain Parquet scans, so the projections and filters of a job are pushed into
    the scan by the optimizer.
    """

    def __init__(self, spark: SparkSession, root: str):
        ensure_settings(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    @cached_property
    def farm_regions(self) -> DataFrame:
        return self.table("farm_regions")

    @cached_property
    def farm_survey(self) -> DataFrame:
        return self.table("farm_survey")

    @cached_property
    def crop_samples(self) -> DataFrame:
        return self.table("crop_samples")

    @cached_property
    def sensor_readings(self) -> DataFrame:
        return self.table("sensor_readings")

    @cached_property
    def reading_messages(self) -> DataFrame:
        return self.table("reading_messages")

    @cached_property
    def weather_responses(self) -> DataFrame:
        return self.table("weather_responses")
