"""The crop recommender on the sample tables and on awkward made-up samples."""

from __future__ import annotations

from collections import Counter

from furrow.plans import jobs
from furrow.plans.recommender import recommend_held_out
from furrow.plans.survey import SAMPLE_MEASURES
from furrow.session import run_folder
from furrow.sources.warehouse import Warehouse


def test_recommends_better_than_the_commonest_crop(spark, sf001):
    warehouse = Warehouse(spark, run_folder(spark, "crop-test"))
    samples = jobs.WarehouseInputs(spark, sf001).clean_samples
    got = recommend_held_out(samples, warehouse).collect()
    assert len(got) == samples.where("source_row % 5 = 0 AND trim(label) != ''").count() >= 100
    commonest = Counter(r["crop"] for r in got).most_common(1)[0][1]
    right = sum(r["crop"] == r["recommended"] for r in got)
    assert right >= 1.5 * commonest and all(r["recommended"] for r in got)
    report = warehouse.read_report("crop_recommender").first()
    assert (report["samples"], round(report["share_right"] * len(got))) == (len(got), right)


def test_missing_measures_and_copies_of_held_out_samples(spark):
    wet, dry, none = [90.0] * 7, [10.0] * 7, [None] * 7
    rows = [(1, *wet, "rice"), (2, *[91.0] * 7, "Rice "), (3, *dry, "maize"), (4, *[11.0] * 7, "corn"), (6, *[12.0] * 7, "corn"), (7, *none, "oats")]
    # The copy of sample 10 would teach a wrong crop; sample 7 has the measures of sample 15.
    held = [(5, *[89.0] * 7, "rice"), (10, *[50.0] * 7, "x"), (15, *none, "y"), (20, *[9.0, None] * 3, 9.0, None), (25, *[9.0, None] * 3, 9.0, "z")]
    schema = "source_row long, " + ", ".join(f"{m} double" for m in SAMPLE_MEASURES) + ", label string"
    samples = spark.createDataFrame([*rows, (11, *[50.0] * 7, "wrong"), *held], schema)
    got = {r["source_row"]: r["recommended"] for r in recommend_held_out(samples, Warehouse(spark, run_folder(spark, "crop-test"))).collect()}
    assert got == {5: "Rice", 10: got[10], 15: "Maize", 25: "Maize"} and got[10] in ("Rice", "Maize")
    alone = recommend_held_out(samples.where("source_row = 5"), Warehouse(spark, run_folder(spark, "crop-test"))).first()
    assert alone["recommended"] is None
