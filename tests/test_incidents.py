"""Anomaly incidents of made-up readings equal a walk over each sensor's time line."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby

from furrow.plans.incidents import anomaly_incidents


def test_incidents_of_a_busy_sensor_with_ties_and_copies(spark):
    rng = random.Random(2)
    start, rows = datetime(2024, 3, 1), []
    for sensor, count in (("busy", 900), ("S1", 60), ("S2", 3), (None, 5)):
        hour, flagged = 0, False
        for _ in range(count):
            hour += rng.choice([0, 1, 1, 5, 60])
            flagged ^= rng.random() < 0.2
            moisture = rng.choice([11.0, 44.0]) if flagged else rng.choice([13.0, 30.0])
            hot = int(flagged and rng.random() < 0.5)
            rows.append((sensor, start + timedelta(hours=hour), moisture, 34.0 if hot else 20.0, int(flagged), hot, 0, int(flagged)))
    rows += rng.sample(rows, 100)
    schema = (
        "sensor_id string, reading_ts timestamp, soil_moisture_pct double, temperature_C double, "
        "anomaly_moisture long, anomaly_temp long, anomaly_humidity long, anomaly_flag long"
    )
    want = set()
    for sensor, own in groupby(sorted((r for r in rows if r[0]), key=lambda r: (r[0], r[1])), key=lambda r: r[0]):
        run = []

        def close(after):
            if run:
                grade = ("Normal", "Warning", "Critical")[max(m[4] for m in run)]
                want.add((sensor, run[0][0], run[-1][0], after, len(run), *(sum(m[i] for m in run) for i in (1, 2, 3)), grade))
                run.clear()

        for ts, at in groupby(own, key=lambda r: r[1]):
            at = list(at)
            flagged = [r for r in at if r[7]]
            if flagged:
                worst = max(2 if r[2] < 14 or r[3] > 32 else 1 if r[2] < 18 or r[3] > 30 else 0 for r in flagged)
                run.append((ts, *(max(r[i] for r in at) for i in (4, 5, 6)), worst))
            else:
                close(ts)
        close(None)
    readings = spark.createDataFrame(rows, schema)
    for seconds in (3600, 7 * 3600, 86400):
        got = anomaly_incidents(readings, slice_seconds=seconds)
        assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    assert anomaly_incidents(readings.where("false")).count() == 0
