"""Centroid clusters and shards on small made-up rows, against brute-force answers."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from furrow.llm import centroids, sharding
from furrow.session import run_folder


def _brute_clusters(rows: list[tuple[int, list[int]]], count: int, rounds: int):
    """Lloyd's rounds in Python integers. Returns {id: (cluster, distance)} and the centroids."""
    ranked = sorted(rows, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    places = [list(v) for _, v in ranked[:count]]

    def assign():
        far = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in places] for _, v in rows]
        return [(d.index(min(d)), min(d)) for d in far]

    for _ in range(rounds):
        members = defaultdict(list)
        for (cluster, _), (_, v) in zip(assign(), rows):
            members[cluster].append(v)
        for cluster, vs in members.items():
            places[cluster] = [sum(x) // len(vs) for x in zip(*vs)]
    return {r[0]: a for r, a in zip(rows, assign())}, places


def test_clusters_equal_exact_rounds(spark):
    rng = random.Random(3)
    points = [[rng.uniform(-1, 1) for _ in range(16)] for _ in range(12)]
    # Many vectors repeat a few points, so ties and clusters without vectors occur.
    good = [(i, [x + rng.choice([0, 0, 0.01]) for x in rng.choice(points)]) for i in range(300)]
    odd = [(900, None), (901, [0.5] * 15), (902, [0.1] * 15 + [None]), (903, [0.1] * 15 + [float("nan")]), (904, [float("inf")] * 16), (905, [])]
    frame = spark.createDataFrame([(*r, "x", "y") for r in good + odd], "vec_id long, v array<double>, cluster string, row string")
    got = centroids.cluster_vectors(frame, "vec_id", "v", centroids=20, rounds=3, size=16)
    want, places = _brute_clusters([(i, [int(np.floor(256 * x)) for x in v]) for i, v in good], 20, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got.assigned.collect()} == want
    assert got.centroids == places
    assert got.assigned.columns == ["vec_id", "row", "cluster", "distance"]


def test_clusters_of_few_null_and_repeated_rows(spark):
    schema = "vec_id long, v array<float>"
    frame = spark.createDataFrame([(None, [1.0] * 8), (4, [2.0] * 8), (4, [2.0] * 8)], schema)
    got = centroids.cluster_vectors(frame, "vec_id", "v", size=8)
    assert sorted((r["vec_id"] or 0, r["distance"]) for r in got.assigned.collect()) == [(0, 0), (4, 0), (4, 0)]
    assert centroids.cluster_vectors(frame.where("false"), "vec_id", "v", size=8).assigned.count() == 0


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_are_gapless_and_near_equal(spark, shards):
    rng = random.Random(4)
    texts = ["ä" * rng.randrange(400) + str(i) for i in range(900)] + ["copy"] * 60 + ["many copies of this text " * 9] * 700
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, None, "x", "y"), (5, "", None, "y"), (5, "", None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, size string")
    got = sharding.assign_shards(docs, shards).collect()
    assert len(got) == len(rows)
    by_shard, copies = defaultdict(list), defaultdict(set)
    for r in got:
        raw = (r["text"] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 1, zlib.crc32(raw))
        by_shard[r["shard"]].append(r)
        copies[r["text"] or ""].add(r["shard"])
    assert sorted(by_shard) == list(range(shards))
    total = sum(r["size"] for r in got)
    for held in by_shard.values():
        assert sorted(r["slot"] for r in held) == list(range(len(held)))
        assert abs(sum(r["size"] for r in held) - total / shards) <= 0.02 * total / shards + 900
    assert all(len(s) == 1 for t, s in copies.items() if len(t) < 200)
    again = {(r["doc_id"], r["shard"], r["slot"]) for r in sharding.assign_shards(docs, shards, keep=["doc_id"]).collect()}
    assert again == {(r["doc_id"], r["shard"], r["slot"]) for r in got}


def test_shards_of_few_rows_and_files(spark):
    docs = spark.createDataFrame([(2, "b" * 5000), (1, "a")], "doc_id long, text string")
    assert sharding.assign_shards(docs.where("false")).count() == 0
    assert {r["slot"] for r in sharding.assign_shards(docs).collect()} == {0} or len({r["shard"] for r in sharding.assign_shards(docs).collect()}) == 1
    back = sharding.write_shards(docs, run_folder(spark, "shard-test"), 2)
    assert {r["doc_id"]: r["text"] for r in back.collect()} == {1: "a", 2: "b" * 5000}
