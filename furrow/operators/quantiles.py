"""Quantiles: exact by sorted position, and approximate by Greenwald-Khanna sketches.

``exact_quantiles`` counts the rows per distinct value, lays the values out in ranges over many
tasks, and numbers them by the rows before them. A quantile is then the value whose rows
cover its position, so no task ever holds all values of a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.numeric import nan_to_null
from furrow.operators.ids import dense_ids

# Sketch accuracy for approximate quantiles: rank error at most n / ACCURACY.
APPROX_ACCURACY = 10_000


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """(column_name, q) per column: the quantiles of its non-NULL, non-NaN values by linear
    interpolation at position p x (n - 1) of the sorted values.

    All columns are read in one pass. A column without values has no row.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("value")) for c in columns])
    values = df.select(F.explode(pairs).alias("v")).select("v.*").where("value IS NOT NULL")
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    placed = dense_ids(counts, ["column_name", "value"], "before", start=0, weight="rows")
    # One row per column.
    sizes = placed.groupBy("column_name").agg(F.min("before").alias("first"), F.sum("rows").alias("n"))
    ranked = placed.join(F.broadcast(sizes), "column_name").withColumn("rank", F.col("before") - F.col("first"))

    def quantile(p: float) -> Column:
        position = F.lit(p) * (F.col("n") - 1)
        low, high = F.floor(position), F.ceil(position)

        def value_at(place: Column) -> Column:
            return F.max(F.when((F.col("rank") <= place) & (place < F.col("rank") + F.col("rows")), F.col("value")))

        between = (high - position) * value_at(low) + (position - low) * value_at(high)
        return F.when(low == high, value_at(low)).otherwise(between)

    return ranked.groupBy("column_name", "n").agg(F.array(*[quantile(p) for p in probs]).alias("q")).select("column_name", "q")


def approx_quantiles(c: Column | str, probs: Sequence[float], accuracy: int = APPROX_ACCURACY) -> Column:
    """Aggregate: sketch quantiles; each result is a value of the column whose rank lies
    within n / accuracy of the requested rank."""
    return F.percentile_approx(c, list(probs), accuracy)
