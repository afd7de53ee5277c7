"""Deal documents into contiguous shards of near-equal byte size.

Rows are sorted by range over the cluster and every partition sums its own sizes. Prefix sums of
these totals, one row per partition, place each row on one line of bytes, which is cut at equal
distances. Neither a shard nor the documents of one text ever meet in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.components import stored
from furrow.llm.text import without
from furrow.sources.tables import SourceTables

SHARDS = 8
# Copies of a text stay together unless they fill more than this share of a shard.
WHOLE_GROUP_SHARE = 0.01
ADDED = ("size", "text_crc32", "shard", "slot")


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each row of a partition the rows and bytes before it there."""
    from pyspark import TaskContext

    part, rows, size = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        ends = np.cumsum(batch.column("size").to_numpy())
        added = {
            "part": np.full(len(ends), part, np.int32),
            "row_before": rows + np.arange(len(ends)),
            "size_before": size + ends - batch.column("size").to_numpy(),
        }
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *map(pa.array, added.values())], [*batch.schema.names, *added]
        )
        rows, size = rows + len(ends), size + int(ends[-1]) if len(ends) else size


def _cuts(placed: DataFrame, shards: int, total: int, whole_group_share: float) -> list[int]:
    """The row number at which each shard but the first begins."""
    targets = [total * i // shards for i in range(1, shards)]
    if not targets:
        return []
    end = F.col("start") + F.col("size")
    # Every target lies in exactly one row, since each row has a size of at least 1.
    hit = F.filter(F.lit(targets), lambda t: (t >= F.col("start")) & (t < end))
    at = placed.where(F.size(hit) > 0).select(F.explode(hit).alias("target"), "start", end.alias("end"), "number", "text_hash")
    found = {r["target"]: r for r in at.collect()}
    groups = placed.where(F.col("text_hash").isin(list({r["text_hash"] for r in found.values()}))).groupBy("text_hash")
    groups = groups.agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("rows"), F.min("start").alias("start"), F.sum("size").alias("size"))
    copies = {r["text_hash"]: r for r in groups.collect()}
    cuts = []
    for target in targets:
        row = found[target]
        group = copies[row["text_hash"]]
        whole = group["size"] <= whole_group_share * total / shards
        first, rows, start, size = (group["first"], group["rows"], group["start"], group["size"]) if whole else (
            row["number"], 1, row["start"], row["end"] - row["start"]
        )
        cuts.append(first if 2 * (target - start) < size else first + rows)
    return cuts


def assign_shards(
    docs: DataFrame,
    shards: int = SHARDS,
    keep: Sequence[str] | None = None,
    whole_group_share: float = WHOLE_GROUP_SHARE,
) -> DataFrame:
    """All rows of ``docs`` with their ``shard`` (from 0) and ``slot`` in it (from 0).

    ``keep`` names the columns to carry along, all by default; without the text among them,
    no text is moved.

    Also adds ``size``, the UTF-8 bytes of the text plus 1, and ``text_crc32``, its unsigned
    checksum; columns of ``docs`` with these names are replaced. ``docs`` needs doc_id and text.

    Rows are ordered by a hash of their text, then doc_id, so each shard is one stretch of that
    order and copies of a text are neighbours. Each shard's bytes differ from an equal share by
    at most the text at its ends; copies that together fill at most ``whole_group_share`` of a shard
    are not parted, larger groups of copies are. A null text counts as empty, null ids come
    first, repeated rows get a slot each. With fewer rows than shards some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    kept = [c for c in without(docs, *ADDED).columns if keep is None or c in keep]
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.col("doc_id").alias("id"),
    )
    ordered = keyed.repartitionByRange("text_hash", "id").sortWithinPartitions("text_hash", "id")
    schema = ordered.select("*").schema.add("part", "integer").add("row_before", "long").add("size_before", "long")
    ordered = stored(ordered.mapInArrow(_places, schema), "sharding-order")

    # One row per written partition.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"))
    parts = totals.select("part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_so_far") for c in ("rows", "bytes")])
    placed = ordered.join(F.broadcast(parts), "part").withColumns(
        {"number": F.col("rows_so_far") + F.col("row_before"), "start": F.col("bytes_so_far") + F.col("size_before")}
    )
    total = totals.agg(F.sum("bytes")).first()[0] or 0
    begins = [0, *(_cuts(placed, shards, total, whole_group_share) if total else [0] * (shards - 1))]
    shard = F.size(F.filter(F.lit(begins), lambda b: b <= F.col("number"))) - 1
    return placed.withColumn("shard", shard.cast("int")).select(
        "row.*", "size", "text_crc32", "shard", (F.col("number") - F.get(F.lit(begins), F.col("shard"))).alias("slot")
    )


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS) -> DataFrame:
    """Write the documents as Parquet below ``folder``, one part ``shard=N`` for each shard with
    rows in slot order within its files, and read them back."""
    dealt = assign_shards(docs, shards)
    dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of every document, by equal bytes."""
    docs = SourceTables(spark, source_dir).table("documents").select("doc_id", "text")
    dealt = assign_shards(docs, keep=["doc_id"])
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
