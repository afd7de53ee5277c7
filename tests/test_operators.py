"""The distributed operators on small hand-built rows, against brute-force answers.

The rows include NULL keys and order values, ties and a hot key holding most rows.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from furrow.functions.text import title_case
from furrow.operators.broadcast import bounded_broadcast
from furrow.operators.ids import dense_ids
from furrow.operators.latest import first_per_key, latest_rows, newest_per_key
from furrow.sources.messages import classify, distinct_messages

T0 = dt.datetime(2024, 3, 1)


def _reading_rows(n: int = 300, seed: int = 7) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # Farm F0 is hot: about 60 % of all rows.
        farm = "F0" if rng.random() < 0.6 else rng.choice(["F1", "F2", "F3", None])
        ts = None if rng.random() < 0.05 else T0 + dt.timedelta(minutes=rng.randrange(0, 50))
        rows.append((i, farm, ts, rng.choice([1, 2, 3])))
    return rows


@pytest.fixture(scope="module")
def readings(spark):
    return spark.createDataFrame(_reading_rows(), "event_id long, farm_id string, ts timestamp, w long")


def _sort_key(ts, event_id):
    return (ts is not None, ts or T0, event_id)


def test_dense_ids_match_sorted_positions(spark, readings):
    got = dense_ids(readings, ["ts", "event_id"], "rid", start=100)
    ids = {r["event_id"]: r["rid"] for r in got.collect()}
    order = sorted(_reading_rows(), key=lambda r: _sort_key(r[2], r[0]))
    assert ids == {r[0]: 100 + i for i, r in enumerate(order)}


def test_dense_ids_with_weight_reserve_ranges(spark, readings):
    got = dense_ids(readings, ["ts", "event_id"], "first", start=1, weight="w")
    firsts = {r["event_id"]: r["first"] for r in got.collect()}
    want, nxt = {}, 1
    for r in sorted(_reading_rows(), key=lambda r: _sort_key(r[2], r[0])):
        want[r[0]] = nxt
        nxt += r[3]
    assert firsts == want


def test_dense_ids_group_columns_before_spread(spark):
    rows = [(g, i, float(i % 13)) for g in (None, 1, 2) for i in range(40)]
    df = spark.createDataFrame(rows, "g long, i long, v double")
    got = dense_ids(df, ["g", "v", "i"], "rid")
    ids = {(r["g"], r["i"]): r["rid"] for r in got.collect()}
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[1]))
    assert ids == {(r[0], r[1]): 1 + k for k, r in enumerate(order)}


def test_dense_ids_string_order_single_bucket(spark):
    rows = [("b", 2), ("a", 1), (None, 3), ("a", 0)]
    df = spark.createDataFrame(rows, "label string, pos long")
    got = {r["pos"]: r["rid"] for r in dense_ids(df, ["label", "pos"], "rid").collect()}
    assert got == {3: 1, 0: 2, 1: 3, 2: 4}


def test_latest_rows_keeps_ties_and_skips_null_keys(spark, readings):
    got = sorted(r["event_id"] for r in latest_rows(readings, "farm_id", "ts").collect())
    newest = {}
    for _, farm, ts, _ in _reading_rows():
        if farm is not None and ts is not None:
            newest[farm] = max(newest.get(farm, ts), ts)
    want = sorted(e for e, farm, ts, _ in _reading_rows() if farm is not None and ts is not None and ts == newest[farm])
    assert got == want


def test_newest_and_first_per_key_pick_one_row(spark, readings):
    rows = [r for r in _reading_rows() if r[2] is not None]
    df = readings.where(F.col("ts").isNotNull())
    newest = {r["farm_id"]: r["event_id"] for r in newest_per_key(df, "farm_id", ["ts", "event_id"]).collect()}
    first = {r["farm_id"]: r["event_id"] for r in first_per_key(df, "farm_id", ["ts", "event_id"]).collect()}
    want_newest, want_first = {}, {}
    for e, farm, ts, _ in rows:
        if farm not in want_newest or (ts, e) > want_newest[farm]:
            want_newest[farm] = (ts, e)
        if farm is not None and (farm not in want_first or (ts, e) < want_first[farm]):
            want_first[farm] = (ts, e)
    assert newest == {k: v[1] for k, v in want_newest.items()}
    assert first == {k: v[1] for k, v in want_first.items()}


def test_bounded_broadcast_keeps_rows_either_side_of_bound(spark):
    df = spark.range(10)
    assert sorted(r.id for r in bounded_broadcast(df, max_rows=100).collect()) == list(range(10))
    assert sorted(r.id for r in bounded_broadcast(df, max_rows=3).collect()) == list(range(10))
    joined = spark.range(20).join(bounded_broadcast(df, max_rows=3), "id")
    assert joined.count() == 10


@pytest.mark.parametrize(
    "text, want",
    [
        ("pigeon-peas", "Pigeon-Peas"),
        ("kidney beans", "Kidney Beans"),
        ("  MAIZE ", "  Maize "),
        ("mungBEAN2x", "Mungbean2X"),
        ("", ""),
        (None, None),
    ],
)
def test_title_case(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(title_case("t").alias("o")).first()["o"] == want


def test_messages_are_parsed_once(spark):
    rows = spark.createDataFrame([(1, 1, T0, '{"farm_id": "F1"}')], "message_id long, batch_no long, arrived_at timestamp, payload string")
    plan = classify(distinct_messages(rows))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") == 1
