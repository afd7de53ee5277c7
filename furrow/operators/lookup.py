"""Small-table lookups: resolve a region name to its id with a checked broadcast join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.broadcast import bounded_broadcast


def resolve_region(
    df: DataFrame, name_col: str, regions: DataFrame, id_col: str = "region_id", default: int | None = None
) -> DataFrame:
    """Add ``id_col``: the id of the region whose name equals ``name_col`` exactly.

    Case and white space count. Without a match (or for a NULL name) the id is ``default``:
    NULL for batch loads, 0 for the sensor feed.
    """
    names = bounded_broadcast(
        regions.select(F.col("region_name").alias("_lookup_name"), F.col("region_id").alias("_lookup_id"))
    )
    joined = df.join(names, df[name_col] == names["_lookup_name"], "left")
    found = F.col("_lookup_id")
    value = found if default is None else F.coalesce(found, F.lit(default))
    return joined.withColumn(id_col, value.cast("long")).drop("_lookup_name", "_lookup_id")


def region_names(regions: DataFrame) -> DataFrame:
    """(region_id, region_name) of the dimension, broadcast behind a size check."""
    return bounded_broadcast(regions.select("region_id", "region_name"))


def attach_region_name(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Inner join on region_id, taking region_name from the dimension; orphans drop out."""
    base = df.drop("region_name") if "region_name" in df.columns else df
    return base.join(region_names(regions), "region_id", "inner")
