"""Cluster vectors around centroids in exact integers, with a progressive Walsh-Hadamard search.

The Walsh-Hadamard transform of a vector only adds and subtracts, so integer vectors keep exact
integer coefficients, and squared distances between transforms are the vectors' distances
times the dimension. The first coefficients, in order of their number of sign changes, are the
coarse ones. The search adds up coefficient differences from coarse to fine and drops a centroid
as soon as its partial sum exceeds the full distance of another one; the rest finish all
coefficients. Nothing is estimated, so the nearest centroid is always found.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.components import stored
from furrow.llm.text import without
from furrow.sources.tables import SourceTables

DIMENSION = 64
CENTROIDS = 40
ROUNDS = 5
SCALE = 256
SEED = "2:"
# Coefficients that each step of the search adds.
STEP = 8
ADDED = ("cluster", "distance")


def _coarse_to_fine(size: int) -> np.ndarray:
    """Rows of the Walsh-Hadamard matrix by their number of sign changes."""
    rows = walsh_hadamard(np.eye(size, dtype=np.int64))
    return np.argsort((np.diff(rows, axis=1) != 0).sum(1), kind="stable")


def walsh_hadamard(vectors: np.ndarray) -> np.ndarray:
    """The unscaled transform of each row; its length must be a power of two."""
    count, size = vectors.shape
    out, width = vectors, 1
    while width < size:
        pairs = out.reshape(count, size // (2 * width), 2, width)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        width *= 2
    return out.reshape(count, size)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each transformed vector the number of its nearest transformed centroid, the smallest
    of several, and the squared distance between the two transforms. Coefficients must be in
    coarse-to-fine order."""
    count, size = vectors.shape
    partial = np.zeros((count, len(centroids)), np.int64)
    for i in range(STEP):
        partial += (vectors[:, i, None] - centroids[None, :, i]) ** 2
    # The centroid that looks best so far gives a distance that the nearest one cannot exceed.
    limit = ((vectors - centroids[partial.argmin(1)]) ** 2).sum(1)
    row, number = np.nonzero(partial <= limit[:, None])
    total = partial[row, number]
    for start in range(STEP, size, STEP):
        total = total + ((vectors[row, start : start + STEP] - centroids[number, start : start + STEP]) ** 2).sum(1)
        left = total <= limit[row]
        row, number, total = row[left], number[left], total[left]
    order = np.lexsort((number, total, row))
    first = order[np.unique(row[order], return_index=True)[1]]
    return number[first], total[first]


@dataclass(frozen=True)
class Clustering:
    """The vectors with their ``cluster`` and ``distance``, and the final centroids."""

    assigned: DataFrame
    centroids: list[list[int]]


def _largest(size: int) -> int:
    """The largest scaled component for which every distance between transforms fits 64 bits."""
    return math.isqrt(2**60 // size**3)


def _transformed(vectors: DataFrame, id_col: str, vector_col: str, kept: list[str], size: int, scale: int) -> DataFrame:
    """The usable vectors as transforms of their scaled integers, stored once."""
    order = _coarse_to_fine(size)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            scaled = np.floor(values * scale)
            if np.abs(scaled).max(initial=0) > _largest(size):
                raise ValueError(f"a vector has a component beyond {_largest(size) / scale}")
            found = walsh_hadamard(scaled.astype(np.int64))[:, order].astype(np.int32)
            packed = pa.array([f.tobytes() for f in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), packed], ["row", "id", "coefficients"])

    column = F.col(f"`{vector_col}`").cast("array<double>")
    odd = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    row = F.struct(*[F.col(f"`{c}`") for c in kept])
    rows = vectors.where((F.size(column) == size) & ~odd).select(row.alias("row"), F.col(f"`{id_col}`").alias("id"), column.alias("vector"))
    return stored(rows.mapInArrow(transform, rows.drop("vector").schema.add("coefficients", "binary")), "vector-transforms")


def _coefficients(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("coefficients").to_pylist()), np.int32).reshape(-1, size).astype(np.int64)


def _means(transforms: DataFrame, centroids: np.ndarray) -> dict[int, np.ndarray]:
    """The rounded-down mean vector of every cluster that has vectors. Tasks add up their own
    vectors, so one row per task and cluster is shuffled, and one per cluster reaches the driver."""
    count, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, sums = np.zeros(count, np.int64), np.zeros((count, size), np.int64)
        for batch in batches:
            found = _coefficients(batch, size)
            chosen = (nearest(found, centroids)[0] == np.arange(count)[:, None]).astype(np.int64)
            vectors += chosen.sum(1)
            sums += chosen @ found
        used = np.flatnonzero(vectors)
        values = [pa.array(used), pa.array(vectors[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(values, ["cluster", "vectors", "sums"])

    parts = transforms.select("coefficients").mapInArrow(add_up, "cluster long, vectors long, sums array<long>")
    exact = F.array(*[F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")) for i in range(size)])
    totals = parts.groupBy("cluster").agg(F.sum("vectors").alias("vectors"), exact.alias("sums")).collect()
    back = np.argsort(_coarse_to_fine(size))
    # Transforming twice multiplies by the dimension. Python integers hold sums of any size.
    return {
        r["cluster"]: (walsh_hadamard(np.array([[int(x) for x in r["sums"]]], object)[:, back])[0] // size // r["vectors"]).astype(np.int64)
        for r in totals
    }


def cluster_vectors(
    vectors: DataFrame,
    id_col: str,
    vector_col: str,
    centroids: int = CENTROIDS,
    rounds: int = ROUNDS,
    size: int = DIMENSION,
    scale: int = SCALE,
) -> Clustering:
    """Assign every vector to one of ``centroids`` clusters, by squared Euclidean distance.

    Components are scaled and rounded down to integers first. Vectors of another length than
    ``size`` (a power of two), null ones and those with a null or non-finite component are left
    out. The first centroids are the vectors whose ids come first by a seeded hash, null ids
    last. Each round assigns all vectors and moves every centroid to the rounded-down mean of its
    vectors; a centroid without vectors stays. Ties go to the smaller cluster number. With fewer
    vectors than ``centroids`` there are as many clusters as vectors; repeated rows count each time.

    ``assigned`` has all columns but the vector, with ``cluster`` and ``distance``; columns with
    these two names are replaced. Apart from the centroids, nothing passes through the driver.
    """
    kept = [c for c in without(vectors, *ADDED).columns if c != vector_col]
    transforms = _transformed(vectors, id_col, vector_col, kept, size, scale)
    seeded = F.sha2(F.concat(F.lit(SEED), F.col("id").cast("string")), 256)
    first = transforms.orderBy(seeded.asc_nulls_last(), "coefficients").limit(centroids).select("coefficients").collect()
    places = np.array([np.frombuffer(r[0], np.int32) for r in first], np.int64).reshape(-1, size)
    order = _coarse_to_fine(size)
    back = np.argsort(order)
    for _ in range(rounds if len(places) else 0):
        for cluster, mean in _means(transforms, places).items():
            places[cluster] = walsh_hadamard(mean[None])[0, order]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_coefficients(batch, size), places)
            values = [batch.column("row"), pa.array(cluster.astype(np.int32)), pa.array(distance // size)]
            yield pa.RecordBatch.from_arrays(values, ["row", "cluster", "distance"])

    schema = transforms.select("row").schema.add("cluster", "integer").add("distance", "long")
    assigned = stored(transforms.mapInArrow(assign, schema), "vector-clusters")
    return Clustering(assigned.select("row.*", "cluster", "distance"), (walsh_hadamard(places[:, back]) // size).tolist())


def cluster_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every embedding, its distance, the sums of distances, and a digest of the
    cluster's centroid."""
    vectors = SourceTables(spark, source_dir).table("embeddings").select("vec_id", "embedding")
    found = cluster_vectors(vectors, "vec_id", "embedding")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(found.centroids)]
    # One row per cluster.
    totals = found.assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = totals.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    totals = totals.crossJoin(F.broadcast(totals.agg(F.sum("cluster_inertia").alias("inertia"))))
    return found.assigned.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
