"""Merge the many small files that live ingestion leaves in the sensor fact.

A day's current rows are written to new files first. One small log file then says which files
they replace, and that switches all readers at once. Until then, or if the job breaks off, readers
keep to the old files, so they always see every row exactly once. Old files stay for readers
that have begun with them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.schemas import READING_CLUSTER, column_names
from furrow.streaming.ingest import FACT_DDL, LAYOUT_DDL, FeedStore

TARGET_BYTES = 128 << 20
_MERGED = "merged-"


def day_files(store: FeedStore) -> DataFrame:
    """Per day of the fact: its current rows, the files that hold them, the size of these, and
    ``pieces``, which is 1 when a single earlier run merged them all."""
    files = store.fact().groupBy("reading_date", "attempt", "file").agg(F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("bytes"))
    return files.groupBy("reading_date").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"),
        (F.count_distinct("attempt") + F.count_if(~F.col("attempt").startswith(_MERGED))).alias("pieces"),
    )


def compact_readings(store: FeedStore, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite each day into as few files as ``target_bytes`` per file allows, sorted by region,
    crop and anomaly flag. Returns ``rows``, ``files_before`` and ``files_after`` per day.

    A day that a single earlier run wrote, or that has one file, is left as it is, so running
    again rewrites nothing.
    """
    spark = store.spark
    # One row per day.
    before = [r.asDict() for r in day_files(store).collect()]
    needed = {r["reading_date"]: max(1, -(-r["bytes"] // target_bytes)) for r in before if r["pieces"] > 1}
    due = {r["reading_date"]: needed[r["reading_date"]] for r in before if r["files"] > needed.get(r["reading_date"], r["files"])}
    if due:
        attempt = _MERGED + uuid.uuid4().hex
        current = store.fact()
        order = ["reading_date", *READING_CLUSTER, "reading_id"]
        small = [d for d, files in due.items() if files == 1]
        parts = [current.where(F.col("reading_date").isin(small)).repartition("reading_date")] if small else []
        parts += [current.where(F.col("reading_date") == d).repartitionByRange(n, *order) for d, n in due.items() if n > 1]
        for part in parts:
            rows = part.select(*column_names(FACT_DDL), F.lit(attempt).alias("attempt")).sortWithinPartitions(*order)
            rows.write.mode("append").partitionBy("reading_date", "attempt").parquet(store.path("fact"))
        replaced = current.where(F.col("reading_date").isin(list(due))).select("reading_date", "attempt").distinct()
        switch = replaced.withColumn("merged_into", F.lit(attempt)).select(*column_names(LAYOUT_DDL))
        switch.coalesce(1).write.mode("append").parquet(store.path(store.layout))
    counts = spark.createDataFrame([(r["reading_date"], r["files"]) for r in before], "reading_date date, files_before long")
    after = day_files(store).select("reading_date", "rows", F.col("files").alias("files_after"))
    return after.join(counts, "reading_date").select("reading_date", "rows", "files_before", "files_after")
