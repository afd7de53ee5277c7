"""The nightly load: append new sensor readings and keep the daily farm summary up to date.

A run covers the readings that arrived since the last run, up to a moment that it notes before
it writes anything. If it breaks off, the next run first completes it with the same rows and ids,
so no reading is lost or added twice. The summary keeps exact totals per farm and day. A run
writes new totals only for the farms and days that gained a reading; readers take the newest.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from furrow.plans.clock import Clock
from furrow.plans.readings import enrich_readings, farm_day_means, farm_day_totals

FACT = "fact_sensor_readings"
RUN_LOG = "run long, since long, until long, first_id long, attempt string"


class NightlyLoad:
    """Loads arrivals into ``warehouse`` and its daily farm summary. Arrival times are kept as
    microseconds since 1970, UTC."""

    def __init__(self, warehouse, regions: DataFrame, loaded_at: Clock = None):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.regions = regions
        self.loaded_at = loaded_at
        self.folder = warehouse.location("daily_farm_summary")

    def _log(self) -> list:
        """One row per run begun, and one with its attempt once it is complete."""
        try:
            return self.spark.read.schema(RUN_LOG).json(f"{self.folder}/_runs").collect()
        except AnalysisException:
            return []

    def _note(self, run: int, since: int | None, until: int, first_id: int, attempt: str | None = None) -> None:
        row = self.spark.createDataFrame([(run, since, until, first_id, attempt)], RUN_LOG)
        row.coalesce(1).write.mode("append").json(f"{self.folder}/_runs")

    def run(self, raw: DataFrame, until: dt.datetime | None = None) -> DataFrame:
        """Load the rows of ``raw`` that arrived since the last run and before ``until`` (by default
        all). Returns the summary rows that gained a reading, read back.

        Rows without an arrival time are never loaded. Readings without a farm are loaded, but
        touch no summary row. Without new arrivals nothing changes and no rows are returned.
        """
        log = self._log()
        complete = {r["run"]: r for r in log if r["attempt"]}
        begun = [r for r in log if r["run"] not in complete]
        gained = None
        if begun:
            gained = self._load(raw, begun[0], resumed=True)
            complete[begun[0]["run"]] = begun[0]
        since = max((r["until"] for r in complete.values()), default=None)
        arrived = F.unix_micros("received_at")
        fresh = raw.where(arrived.isNotNull() if since is None else arrived >= since)
        if until is not None:
            fresh = fresh.where(F.col("received_at") < F.lit(until))
        newest = fresh.agg(F.max(arrived)).first()[0]
        if newest is None:
            return gained if gained is not None else self.summary().withColumn("new_readings", F.lit(0).cast("long")).select(*_COLUMNS).limit(0)
        note = {"run": len(complete) + 1, "since": since, "until": newest + 1, "first_id": self.warehouse.next_id(FACT, "reading_id")}
        self._note(**note)
        rows = self._load(raw, note)
        return rows if gained is None else gained.union(rows)

    def _load(self, raw: DataFrame, note, resumed: bool = False) -> DataFrame:
        arrived = F.unix_micros("received_at")
        rows = raw.where(arrived < note["until"])
        if note["since"] is not None:
            rows = rows.where(arrived >= note["since"])
        if not resumed or self.warehouse.next_id(FACT, "reading_id") == note["first_id"]:
            self.warehouse.append(FACT, enrich_readings(rows, self.regions, self.loaded_at, start_id=note["first_id"]))
        attempt = uuid.uuid4().hex
        self._changed_totals(rows).withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("reading_date", "attempt").parquet(
            f"{self.folder}/totals"
        )
        self._note(note["run"], note["since"], note["until"], note["first_id"], attempt)
        return farm_day_means(self._totals().where(F.col("attempt") == attempt), "new_readings")

    def _changed_totals(self, rows: DataFrame) -> DataFrame:
        """The full totals of every farm and day that ``rows`` add to. Of the stored summary only
        the days concerned are read."""
        new = farm_day_totals(enrich_readings(rows, self.regions, self.loaded_at, with_ids=False)).withColumn("new_readings", F.col("readings"))
        stored = self._newest()
        if stored is None:
            return new
        days = new.select("reading_date").distinct()
        old = stored.join(days, "reading_date", "left_semi").join(new.select("farm_id", "reading_date"), ["farm_id", "reading_date"], "left_semi")
        both = new.unionByName(old.withColumn("new_readings", F.lit(0).cast("long")).select(*new.columns))
        sums = [F.sum(c).cast(new.schema[c].dataType).alias(c) for c in new.columns if c not in ("farm_id", "reading_date")]
        return both.groupBy("farm_id", "reading_date").agg(*sums)

    def _totals(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/totals").withColumn("reading_date", F.col("reading_date").cast("date"))

    def _newest(self) -> DataFrame | None:
        """The newest totals of each farm and day, of complete runs only."""
        runs = [(r["run"], r["attempt"]) for r in self._log() if r["attempt"]]
        if not runs:
            return None
        known = self._totals().join(self.spark.createDataFrame(runs, "run long, attempt string"), "attempt")
        values = [c for c in known.columns if c not in ("farm_id", "reading_date", "run", "attempt")]
        newest = known.groupBy("farm_id", "reading_date").agg(F.max_by(F.struct(*values), "run").alias("t"))
        return newest.select("farm_id", "reading_date", "t.*")

    def summary(self) -> DataFrame:
        """The stored summary: per farm and day the same figures as daily_farm_means."""
        stored = self._newest()
        if stored is None:
            stored = farm_day_totals(self.warehouse.read(FACT)).limit(0)
        return farm_day_means(stored)


_COLUMNS = (
    "farm_id", "reading_date", "new_readings", "readings", "avg_moisture", "avg_temp", "avg_humidity", "avg_ndvi", "anomalies", "et0_total",
)


def _nightly_sql() -> str:
    from furrow.plans import sqltext as q
    from furrow.plans.readings import DAILY_MEASURES, ENRICHED_CTE

    means = ", ".join(f"{q.mean(c)} AS avg_{n}" for n, c in DAILY_MEASURES)
    return f"""WITH {ENRICHED_CTE},
earlier AS (SELECT count(*) AS n FROM sensor_readings WHERE {q.utc('received_at')} < TIMESTAMP '2024-05-29 00:00:00')
SELECT farm_id, CAST(reading_ts AS DATE) AS reading_date, count_if(reading_id > n) AS new_readings, count(*) AS readings, {means},
  CAST(sum(anomaly_flag) AS BIGINT) AS anomalies, {q.exact_total('ET0_computed')} AS et0_total
FROM enriched, earlier WHERE farm_id IS NOT NULL GROUP BY 1, 2 HAVING count_if(reading_id > n) > 0"""


# Reference SQL: the daily means over all readings, for farms and days with arrivals of the last night.
NIGHTLY_READINGS_LOAD_SQL = _nightly_sql()
