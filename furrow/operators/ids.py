"""Dense, gap-free ids in a total order, without moving all rows into one task.

A global ``row_number()`` sorts every row in a single partition. Instead the rows are
range-partitioned and sorted by the whole order and written once, each with its partition and
its position there. A row's id is its position plus the number of rows in the partitions
before it. The written table also cuts the lineage: a lost executor reads it again, and the
ids stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.session import run_folder

_PLACE = "_id_place"
_PART = "_id_part"
_OFFSET = "_id_offset"
# monotonically_increasing_id() keeps the position in the lower 33 bits.
_POSITION_BITS = 33


def dense_ids(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str,
    start: int | Column = 1,
    weight: str | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start+1, ...`` in ascending ``order_by``.

    ``order_by`` must be a total order of the rows (ties may only join identical rows). NULL
    sorts first. Columns of any orderable type will do.

    With ``weight``, a row's id is ``start`` plus the total weight of the rows before it, so
    a row can reserve a range of ids (a forecast response reserves one id per slot).
    """
    order = [F.col(c) for c in order_by]
    folder = run_folder(df.sparkSession, "numbered-rows")
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed.withColumn(_PLACE, F.monotonically_increasing_id()).write.parquet(folder)
    placed = df.sparkSession.read.parquet(folder).withColumn(_PART, F.shiftright(_PLACE, _POSITION_BITS))

    size = F.sum(weight) if weight else F.count(F.lit(1))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per written partition.
    offsets = placed.groupBy(_PART).agg(size.cast("long").alias("_size"))
    offsets = offsets.select(_PART, F.coalesce(F.sum("_size").over(running), F.lit(0)).alias(_OFFSET))
    joined = placed.join(F.broadcast(offsets), _PART)
    if weight:
        earlier = Window.partitionBy(_PART).orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce(F.sum(weight).over(earlier), F.lit(0))
    else:
        before = F.col(_PLACE).bitwiseAND((1 << _POSITION_BITS) - 1)
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    numbered = joined.withColumn(id_col, (start_col + F.col(_OFFSET) + before).cast("long"))
    return numbered.drop(_PLACE, _PART, _OFFSET)
