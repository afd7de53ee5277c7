"""The irrigation deficit on a hand-worked example."""

from __future__ import annotations

import datetime as dt

from furrow.plans.readings import irrigation_deficit


def test_deficit_does_not_grow_with_readings(spark):
    first, second = dt.datetime(2024, 3, 1, 8), dt.datetime(2024, 3, 2, 8)
    rows = [
        (1, "F1", first, 4.0, 1.0),
        (1, "F1", first, 4.0, 1.0),  # the same message, sent again
        (2, "F1", first, 6.0, 3.0),
        (3, "F1", second, 5.0, None),
        (4, None, second, 5.0, 1.0),
    ]
    readings = spark.createDataFrame(rows, "source_id long, farm_id string, reading_ts timestamp, ET0_computed double, rainfall_mm double")
    got = irrigation_deficit(readings).orderBy("reading_date").collect()
    assert [tuple(r)[2:] for r in got] == [(2, 5.0, 2.0, 3.0, 3.0), (1, 5.0, 0.0, 5.0, 8.0)]
