"""Newest rows per key, safe under key skew.

A window partitioned by the key puts every row of a hot key (one farm may send a tenth of
all readings) into one task. These operators aggregate first, which Spark combines on the
map side, and join back on (key, timestamp), which spreads a hot key by its timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Rows whose ``ts`` equals the greatest ``ts`` of their ``key``, ties all kept.

    Rows with a NULL key or timestamp never qualify.
    """
    newest = (
        df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
        .groupBy(key)
        .agg(F.max(ts).alias("_newest_ts"))
        .withColumnRenamed(key, "_newest_key")
    )
    cond = (df[key] == newest["_newest_key"]) & (df[ts] == newest["_newest_ts"])
    return df.join(newest, cond, "left_semi")


def newest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """Exactly one row per key: the greatest by ``order`` (a tie-breaking column list).

    Done as ``max_by`` over a struct, a plain aggregate with map-side combining.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def first_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Exactly one row per non-NULL key: the smallest by ``order`` (keep-first by position)."""
    rest = [c for c in df.columns if c != key]
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.struct(*rest), F.struct(*[F.col(c) for c in order])).alias("_row"))
    )
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)
