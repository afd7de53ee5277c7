"""The stream ingest, one delivery at a time. The messages are made up for the test."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from furrow.plans import views as vw
from furrow.session import run_folder
from furrow.streaming import compaction
from furrow.streaming.compaction import compact_readings
from furrow.streaming.ingest import MESSAGE_SCHEMA, FeedStore, ReadingFeedIngest

REGIONS = "region_id long, region_name string, latitude double, longitude double"


def _message(number: int, batch_no: int, day: str = "2025-03-01", payload: str | None = None) -> tuple:
    fields = {"farm_id": "F1", "sensor_id": "S1", "crop_type": "Maize", "region": "North", "event_ts": f"{day} 10:00:00 UTC"}
    good = json.dumps(fields | {"soil_moisture_%": 30.5, "temperature_C": 21.0, "humidity_%": 55.0})
    return number, batch_no, datetime(2025, 3, 1, 11), payload or good


def _feed(spark):
    regions = spark.createDataFrame([(1, "North", 1.0, 2.0)], REGIONS)
    store = FeedStore(spark, run_folder(spark, "stream-test"))
    ingest = ReadingFeedIngest(spark, regions, store)
    # A new object each time, as after a restart.
    return ingest, lambda epoch, *rows: ReadingFeedIngest(spark, regions, store).process(spark.createDataFrame(rows, MESSAGE_SCHEMA), epoch)


def _ids(ingest):
    return {r["message_id"]: r["reading_id"] for r in ingest.fact().collect()}


def _ledger(ingest):
    columns = ("batch_seq", "messages", "bad", "loaded", "first_reading_id", "running_rows", "status")
    return {r["batch_no"]: tuple(r[c] for c in columns) for r in ingest.ledger().collect()}


def test_parts_repeats_and_future_dates(spark):
    ingest, feed = _feed(spark)
    feed(0, _message(1, 2), _message(2, 2, day="2030-01-01"))
    # The rest of the delivery comes with a copy of its first part, and brings the feed's first bad record.
    feed(1, _message(1, 2), _message(3, 2, payload="no json"), _message(4, 2), _message(5, 3))
    feed(2, _message(6, 1))
    assert _ids(ingest) == {1: 1, 2: 2, 4: 3, 5: 4, 6: 5}
    assert _ledger(ingest) == {1: (1, 1, 0, 1, 5, 1, "loaded"), 2: (2, 4, 1, 3, 1, 4, "loaded"), 3: (3, 1, 0, 1, 4, 5, "loaded")}
    assert sorted(r["readings"] for r in ingest.anomaly_windows().collect()) == [1, 4]

    # Two more bad records take delivery 2 over its budget: its earlier rows go too.
    feed(3, _message(7, 2, payload="["), _message(8, 2, payload="["), _message(9, 2))
    feed(4, _message(10, 2), _message(11, 4))
    assert _ids(ingest) == {5: 4, 6: 5, 11: 6}
    held = {r["message_id"]: r["reason"] for r in ingest.quarantine().collect()}
    assert held == {i: "bad_record" if i in (3, 7, 8) else "batch_rejected" for i in (1, 2, 3, 4, 7, 8, 9, 10)}
    assert _ledger(ingest) == {
        1: (1, 1, 0, 1, 5, 1, "loaded"), 2: (2, 8, 3, 0, None, 1, "rejected"), 3: (3, 1, 0, 1, 4, 2, "loaded"), 4: (4, 1, 0, 1, 6, 3, "loaded"),
    }
    assert [r["readings"] for r in ingest.anomaly_windows().collect()] == [3]


def test_good_messages_of_a_rejected_delivery_load_later(spark, monkeypatch):
    ingest, feed = _feed(spark)
    assert ingest.retry_rejected().count() == 0
    bad = [_message(i, 1, payload="no json") for i in (1, 2, 3)]
    feed(0, *bad, _message(4, 1), _message(5, 1, day="2025-03-02"), _message(6, 2))
    # A run that breaks off before its commit has loaded nothing.
    with monkeypatch.context() as patch:
        patch.setattr(ReadingFeedIngest, "_ledger_rows", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest.retry_rejected()
    assert _ids(ingest) == {6: 1} and ingest.quarantine().count() == 5

    assert {r["message_id"]: r["reading_id"] for r in ingest.retry_rejected().collect()} == {4: 2, 5: 3}
    assert ingest.retry_rejected().count() == 0
    assert _ledger(ingest) == {1: (1, 5, 3, 2, 2, 2, "loaded"), 2: (2, 1, 0, 1, 1, 3, "loaded")}
    # A repeated delivery changes nothing. A later part of it waits for the next run.
    feed(1, *bad, _message(4, 1), _message(7, 1), _message(8, 3))
    assert _ids(ingest) == {6: 1, 4: 2, 5: 3, 8: 4}
    compact_readings(ingest.store)
    assert {r["message_id"] for r in ingest.retry_rejected().collect()} == {7}
    assert _ids(ingest) == {6: 1, 4: 2, 5: 3, 8: 4, 7: 5}
    assert {r["message_id"]: r["reason"] for r in ingest.quarantine().collect()} == dict.fromkeys((1, 2, 3), "bad_record")
    assert sum(r["readings"] for r in ingest.anomaly_windows().collect()) == 5


def test_compaction_changes_files_but_no_row(spark, monkeypatch):
    ingest, feed = _feed(spark)
    store = ingest.store
    assert compact_readings(store).count() == 0
    for i in range(3):
        feed(i, _message(10 * i, i), _message(10 * i + 1, i, day="2025-03-02"), _message(10 * i + 2, i, day=f"2025-04-0{i + 1}"))
    before = sorted(ingest.fact().collect())

    # A run that breaks off before the switch leaves files that nobody reads.
    with monkeypatch.context() as patch:
        patch.setattr(compaction, "LAYOUT_DDL", None)
        with pytest.raises(Exception):
            compact_readings(store)
    assert sorted(ingest.fact().collect()) == before
    got = {str(r["reading_date"]): (r["rows"], r["files_before"], r["files_after"]) for r in compact_readings(store).collect()}
    assert got == {"2025-03-01": (3, 3, 1), "2025-03-02": (3, 3, 1)} | {f"2025-04-0{i}": (1, 1, 1) for i in (1, 2, 3)}
    assert sorted(ingest.fact().collect()) == before
    assert all(r["files_before"] == r["files_after"] == 1 for r in compact_readings(store).collect())

    # The stream goes on: a repeated delivery adds nothing, a new one is merged by the next run.
    feed(3, _message(0, 0), _message(30, 3))
    assert set(_ids(ingest)) == {r["message_id"] for r in before} | {30}
    assert {r["rows"]: r["files_before"] for r in compact_readings(store).collect()}[4] == 2
    many = {r["rows"]: r["files_after"] for r in compact_readings(FeedStore(spark, store.root, "other"), target_bytes=9000).collect()}
    assert 1 < many[4] < 4 and len(_ids(ingest)) == 10


def test_zone_summary_of_a_very_busy_farm(spark):
    count = 20_000_000_000
    measures = {f"_{kind}_{c}": (f"CAST({value} AS decimal(38,12))" if kind == "s" else str(count)) + f" AS _{kind}_{c}"
                for _, c, _ in vw.ZONE_MEASURES for kind, value in (("s", f"{count} * 2.5"), ("n", count))}
    columns = ["'North' AS region_name", "'F1' AS farm_id", f"{count} AS _rows", "7L AS _anomalies", *measures.values()]
    partials = spark.range(1).selectExpr(*columns)
    yields = spark.createDataFrame([("F1", 4000.0), ("F1", 5000.0)], "farm_id string, yield_kg_per_ha double")
    row = vw.zone_from_partials(partials, yields).first()
    assert [row[out] for out, _, _ in vw.ZONE_MEASURES] == [2.5] * len(vw.ZONE_MEASURES)
    assert (row["anomaly_count"], row["avg_yield"]) == (14, 4500.0)
    large = spark.createDataFrame([("F1", 1e12)], "farm_id string, yield_kg_per_ha double")
    few = partials.withColumn("_rows", partials["_rows"] * 0 + 3)
    assert vw.zone_from_partials(few, large).first()["avg_yield"] == 1e12
