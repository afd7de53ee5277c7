"""Mix document sources to target weights, cut exactly at each source's word budget.

Every document gets a hash-random key. A source is read in key order as often as its budget
needs, and the last pass stops at a cut: a key and the words still taken there. The cut is
found with two-level prefix sums, first over ranges of the key and then inside the one range
that holds it, so no source ever meets in one task. A cut is one row per source, and whether
a document is taken follows from its own key alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.text import without
from furrow.operators.ids import dense_ids
from furrow.session import run_folder
from furrow.sources.tables import SourceTables

WORD = r"[^\x20\x09-\x0D]+"
# Source weights in code-point order of the source names, repeated as often as needed.
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
# A source's keys are cut into 2 to this power ranges for the first level of prefix sums.
RANGE_BITS = 14
# Copies of each source's cut, over which its documents are spread.
COPIES = 64
ADDED = ("size", "source_size", "target", "taken")


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (``_source``, ``source_size``).

    The sources share the total of all sizes in proportion to their weights. A target stops at
    ``max_repeats`` times its source's size; what that leaves is shared again by weight among
    the others, until no target lies above its limit.
    """
    spark = sizes.sparkSession
    ranked = dense_ids(sizes.withColumn("_missing", F.col("_source").isNull()), ["_missing", "_source"], "_rank", start=0)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    table = ranked.withColumn("_weight", F.element_at(cycle, (F.col("_rank") % len(weights) + 1).cast("int")))
    folder = run_folder(spark, "source-weights")
    table.write.parquet(folder)
    table = spark.read.parquet(folder)
    limit = F.col("source_size") * float(max_repeats)
    rate = 0.0
    while True:
        full = limit <= F.col("_weight") * rate
        left, weight = table.agg(
            F.sum(F.col("source_size") - F.when(full, limit).otherwise(0.0)), F.sum(F.when(~full, F.col("_weight")))
        ).first()
        if not weight or left / weight <= rate:
            break
        rate = left / weight
    return table.select("_source", "source_size", F.least(limit, F.col("_weight") * rate).alias("target"))


def _cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: full passes, the key at which the last pass stops, and the share of the
    words under that key which it still takes."""
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    plan = targets.withColumn("_passes", passes).withColumn("_rest", budget - F.col("_passes") * F.col("source_size"))
    bucket = F.shiftright("_key", 64 - RANGE_BITS)
    ranges = sized.groupBy("_source", bucket.alias("_range")).agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
    holds = (F.col("_rest") > F.col("_before")) & (F.col("_rest") <= F.col("_before") + F.col("_words"))
    found = ranges.alias("r").join(plan.alias("p"), F.col("r._source").eqNullSafe(F.col("p._source"))).where(holds)
    found = found.select(F.col("p._source").alias("_s"), F.col("_range").alias("_r"), (F.col("_rest") - F.col("_before")).alias("_in"))
    inside = sized.join(found, sized["_source"].eqNullSafe(found["_s"]) & (bucket == F.col("_r")))
    keys = inside.groupBy("_s", "_in", "_key").agg(F.sum("size").alias("_words"))
    running = Window.partitionBy("_s").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    keys = keys.withColumn("_left", F.col("_in") - F.coalesce(F.sum("_words").over(running), F.lit(0)))
    cut = keys.where((F.col("_left") > 0) & (F.col("_left") <= F.col("_words")))
    cut = cut.select("_s", F.col("_key").alias("_cut"), (F.col("_left") / F.col("_words")).alias("_share"))
    return plan.join(cut, plan["_source"].eqNullSafe(cut["_s"]), "left").drop("_s")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Say how many words of each document a mix to the target weights takes.

    ``docs`` has doc_id, text and source. Returns all its rows and columns with ``size`` (words
    of the text, 0 when null), ``source_size``, ``target`` (words wanted of the source) and
    ``taken`` (words the mix takes of the document, repeats counted, at most ``max_repeats``
    times its size). Columns of ``docs`` with these names are replaced. A source's taken words
    add up to its rounded target, because the document at the cut is taken in part. The null
    source is a source of its own, last in order. Documents without words are never taken.
    Rows that repeat a doc_id and text share one place in the order and are cut in proportion.
    The order depends only on doc_id and text, so reruns agree.
    """
    spark = docs.sparkSession
    own = without(docs, *ADDED)
    key = F.xxhash64("doc_id", "text")
    folder = run_folder(spark, "document-sizes")
    docs.select(F.col("source").alias("_source"), key.alias("_key"), word_count(F.col("text")).alias("size")).write.parquet(folder)
    sized = spark.read.parquet(folder)
    sources = sized.groupBy("_source").agg(F.sum("size").alias("source_size"))
    cuts = _cuts(sized, source_targets(sources, weights, max_repeats))
    last = (
        F.when(F.col("_key") < F.col("_cut"), F.col("size"))
        .when(F.col("_key") == F.col("_cut"), F.round(F.col("size") * F.col("_share")).cast("long"))
        .otherwise(F.lit(0))
    )
    row = F.struct(*[F.col(f"`{c}`") for c in own.columns]).alias("row")
    # A source's one cut row is copied, so that a large source is joined by several tasks.
    measured = docs.select(row, F.col("source").alias("_source"), key.alias("_key"), word_count(F.col("text")).alias("size"))
    measured = measured.withColumn("_copy", F.pmod("_key", F.lit(COPIES)))
    cuts = cuts.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(COPIES - 1).cast("long"))))
    same = measured["_source"].eqNullSafe(cuts["_source"]) & (measured["_copy"] == cuts["_copy"])
    return measured.join(cuts, same, "left").select(
        "row.*", "size", "source_size", "target", (F.col("size") * F.col("_passes") + last).alias("taken")
    )


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words that a mix of all documents by source weight takes of each document."""
    docs = SourceTables(spark, source_dir).table("documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
