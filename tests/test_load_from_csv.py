"""Loads from raw CSV files and JSON messages; the rows are made up for the test."""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime

from furrow.plans import readings as rd
from furrow.plans import survey as sv
from furrow.session import ensure_settings, run_folder
from furrow.sources.csv import scan_csv
from furrow.sources.warehouse import Warehouse

REGIONS = "region_id long, region_name string, latitude double, longitude double, climate_zone string, created_at timestamp"


def _file(spark, header: list[str], rows: list[list[str]]) -> str:
    """A CSV file with every field quoted that needs it, written to the shared folder."""
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows([header, *rows])
    folder = run_folder(spark, "csv-test")
    spark.createDataFrame([(out.getvalue(),)], "value string").coalesce(1).write.option("lineSep", "\n").text(folder)
    return folder


def test_raw_files_survive_awkward_fields(spark):
    path = _file(spark, ["b name", "a.x", "n"], [['x, "y"\nz', " é ", "1.5"], ["NULL", "n/a", "nan"], ["", "None ", "-1e3"], ["null", "none", "#N/A"]])
    got = scan_csv(spark, path, "n double, `b name` string, `a.x` string, absent int")
    assert [tuple(r) for r in got.collect()] == [
        (1.5, 'x, "y"\nz', " é ", None), (None, None, None, None), (-1000.0, None, "None ", None), (None, None, "none", None),
    ]


def test_warehouse_from_files(spark):
    regions = spark.createDataFrame([(1, "North, \"upper\"", 1.0, 2.0, None, datetime(2024, 1, 1))], REGIONS)
    columns = ["source_row", *reversed(sv.SURVEY_COLUMNS)]
    base = dict.fromkeys(columns, "") | {"region": 'North, "upper"', "crop_type": "Maize", "sowing_date": "2024-01-01", "harvest_date": "2024-04-10"}
    survey = [base | {"source_row": "1", "farm_id": "F1", "total_days": "100", "yield_kg_per_hectare": "4000.5", "irrigation_type": "NA"}]
    survey += [base | {"source_row": "2", "farm_id": "F1", "yield_kg_per_hectare": "NaN"}, survey[0] | {"source_row": "3"}]
    samples = [["1", "90", "40", "n/a", "20", "80", "6.5", "200", "maize", 'North, "upper"']]
    files = _file(spark, columns, [[r[c] for c in columns] for r in survey]), _file(spark, ["source_row", *sv.SAMPLE_MEASURES, "label", "region"], samples)
    root = run_folder(spark, "csv-warehouse")
    warehouse = Warehouse(spark, root)
    got = sv.load_warehouse_from_csv(warehouse, *files, regions, f"{root}/files").collect()
    facts = [(r["yield_id"], r["farm_id"], r["total_days"], r["yield_kg_per_ha"], r["irrigation_type"], r["ideal_N"], r["ideal_K"]) for r in got]
    assert sorted(facts) == [(1, "F1", 100, 4000.5, "Unknown", 90.0, None), (2, "F1", None, None, "Unknown", 90.0, None)]
    counts = {r["tbl"]: r["total_rows"] for r in warehouse.read_report("row_counts").collect()}
    assert counts == {"dim_regions": 1, "dim_farms": 1, "dim_crops": 1, "fact_yield": 2}
    missing = {r["stage"]: r["missing"] for r in warehouse.read_report("missing_values").where("column_name = 'irrigation_type'").collect()}
    assert missing == {"raw": 3, "clean": 0}
    comments = {f.name: f.metadata["comment"] for f in warehouse.read("dim_crops").schema}
    assert comments["crop_type"] == "Crop name" and comments["N_avg"] == "Mean nitrogen of the crop's samples"


def test_messages_are_appended_and_may_repeat_unknown_keys(spark):
    ensure_settings(spark)
    fields = json.dumps({"farm_id": "F1", "region": "North", "event_ts": "2025-03-01 10:00:00 UTC", "soil_moisture_%": 30.5})
    twice = fields[:-1] + ', "extra": 1, "extra": 2}'
    rows = [(i, 1, datetime(2025, 3, 1), p) for i, p in enumerate([fields, twice, twice, twice, "["])]
    messages = spark.createDataFrame([*rows, rows[0]], "message_id long, batch_no long, arrived_at timestamp, payload string")
    warehouse = Warehouse(spark, run_folder(spark, "message-test"))
    regions = spark.createDataFrame([(1, "North", 1.0, 2.0, None, None)], REGIONS)
    first = rd.load_messages(warehouse, messages, regions)
    assert sorted((r["reading_id"], r["message_id"]) for r in first.collect()) == [(1, 0), (2, 1), (3, 2), (4, 3)]
    second = rd.load_messages(warehouse, messages.withColumn("message_id", messages["message_id"] + 10), regions)
    assert sorted(r["reading_id"] for r in second.collect()) == [5, 6, 7, 8]
    assert warehouse.row_count("fact_sensor_readings") == 8
