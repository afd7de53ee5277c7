"""Session settings the jobs rely on, and where jobs may write scratch tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


# All calendar logic (UTC days, 15-minute windows) assumes a UTC session zone. A key that a JSON
# object repeats doesn't make the object invalid; its last value counts.
SETTINGS = {"spark.sql.session.timeZone": "UTC", "spark.sql.variant.allowDuplicateKeys": "true"}


def ensure_settings(spark: SparkSession) -> None:
    for key, value in SETTINGS.items():
        if spark.conf.get(key) != value:
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must materialise a table (sinks, stream state, checkpoints) write below it, so
    that every executor can read what another one wrote.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder for job output")
    return found.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/furrow-runs/{name}/{uuid.uuid4().hex}"
