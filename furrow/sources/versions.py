"""Append-only version markers for folders that are replaced as a whole.

Replacing a data set writes it to a fresh sub-folder and appends that folder's name to
``_versions``; readers take the newest. No file is ever deleted or overwritten in place, so
a failed replacement leaves the previous version current.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def current_version(spark: SparkSession, folder: str) -> str | None:
    try:
        marks = spark.read.schema("version string").json(f"{folder}/_versions")
    except AnalysisException:
        return None
    return marks.agg(F.max("version")).first()[0]


def new_version() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"data-{stamp}-{uuid.uuid4().hex[:8]}"


def publish_version(spark: SparkSession, folder: str, version: str) -> None:
    marker = spark.createDataFrame([(version,)], "version string")
    marker.coalesce(1).write.mode("append").json(f"{folder}/_versions")
