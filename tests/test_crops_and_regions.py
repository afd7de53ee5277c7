"""Crop names and region seeds on small hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest

from furrow.functions.text import canonical_crop
from furrow.plans.readings import crop_band_fit
from furrow.plans.survey import load_dim_regions
from furrow.session import run_folder
from furrow.sources.warehouse import NotNullViolation, Warehouse


def test_canonical_crop_is_stable(spark):
    names = ["ßa", "CORN", "pigeon-peas", " wheat", "", None]
    once = spark.createDataFrame([(n,) for n in names], "name string").select("name", canonical_crop("name").alias("c"))
    got = {r[0]: (r[1], r[2]) for r in once.select("name", "c", canonical_crop("c")).collect()}
    assert all(first == second for first, second in got.values())
    assert got["ßa"][0] == "ßa" and got["CORN"][0] == "Maize" and got["pigeon-peas"][0] == "Pigeon-Peas"


def test_crop_band_fit_counts_every_spelling(spark):
    bands = ", ".join(f"ideal_{m}_{e} double" for m in ("temp", "humidity", "ph") for e in ("min", "max"))
    crops = spark.createDataFrame([("Maize", 1, 10.0, 20.0, 40.0, 60.0, 6.0, 7.0)], f"crop_type string, region_id int, {bands}")
    readings = spark.createDataFrame(
        [(" Maize ", 1, 15.0, 50.0, 6.5), ("CORN", 1, 25.0, 50.0, None), ("maize", 1, 20.0, 60.0, 7.0), ("Rice", 1, 1.0, 1.0, 1.0)],
        "crop_type string, region_id int, temperature_C double, humidity_pct double, soil_pH double",
    )
    regions = spark.createDataFrame([(1, "North")], "region_id int, region_name string")
    (row,) = crop_band_fit(readings, crops, regions).collect()
    assert (row.crop_type, row.readings, row.in_temp_band, row.in_humidity_band, row.in_ph_band, row.in_all_bands) == (
        "Maize", 3, 2, 3, 2, 2,
    )


def test_region_seed_with_a_missing_latitude_fails_even_when_known(spark):
    columns = "region_id long, region_name string, latitude double, longitude double, climate_zone string, created_at timestamp"
    at = dt.datetime(2024, 3, 1)
    warehouse = Warehouse(spark, run_folder(spark, "region-seed"))
    seed = spark.createDataFrame([(1, "North", 1.0, 2.0, None, at)], columns)
    assert load_dim_regions(warehouse, seed).count() == 1
    assert load_dim_regions(warehouse, seed).count() == 1
    with pytest.raises(NotNullViolation):
        load_dim_regions(warehouse, spark.createDataFrame([(1, "North", None, 2.0, None, at)], columns))
