"""Intermediate tables, and connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


class StepTables:
    """The intermediate tables of one run, in a fresh part of the shared folder.

    A table may be dropped once all that is computed from it has been stored too; until then a
    lost executor's work can be done again from it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = run_folder(spark, name)
        self.names: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.root}/{name}")
        self.names.add(name)
        return self.spark.read.parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that this run stored."""
        for name in self.names.intersection(names):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.names.remove(name)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of ``edges``
    (``u``, ``v``, of any orderable type).

    Each step links a node's neighbours to the smallest of them, which halves long chains. Minima
    are taken before rows meet, so a node with very many neighbours is no burden on one task.
    Loops and repeated edges change nothing; edges with a null end are ignored.
    """
    known = edges.where(F.col("u").isNotNull() & F.col("v").isNotNull())
    nodes = known.select(F.col("u").alias("node")).union(known.select("v"))
    current = stored(
        known.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges"
    )
    before = None
    while True:
        both = current.union(current.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = small.union(least).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        current = stored(small.where("u != v").distinct(), "edges")
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    found = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = nodes.distinct().join(found, "node", "left")
    return roots.select("node", F.coalesce("component", "node").alias("component"))
