"""Join consecutive flagged readings of a sensor into incidents.

A sensor's time line is cut into slices, so that one busy sensor is worked on by many tasks. Runs
of flagged moments are found within each slice. Only runs that touch an end of their slice can
go on in the next one; these few are then joined along the sensor's slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.flags import DEFAULT_SEVERITY, SeverityRule, severity

SLICE_SECONDS = 24 * 3600
GRADES = ("Normal", "Warning", "Critical")
FLAGS = {"moisture_moments": "anomaly_moisture", "temp_moments": "anomaly_temp", "humidity_moments": "anomaly_humidity"}


def anomaly_incidents(readings: DataFrame, rule: SeverityRule = DEFAULT_SEVERITY, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row per incident: a longest run of a sensor's moments that all have a flagged reading.

    All readings of a sensor at one time are one moment, so exact copies change nothing. An incident
    has its first and last flagged moment, the moment after it (NULL while it is open), the number
    of its moments in all and per flag, and the worst severity of its flagged readings. Readings
    without a sensor or time are left out.
    """
    flagged = F.col("anomaly_flag") == 1
    grade = F.array_position(F.array(*map(F.lit, GRADES)), severity("soil_moisture_pct", "temperature_C", rule))
    rows = readings.where(F.col("sensor_id").isNotNull() & F.col("reading_ts").isNotNull()).select(
        "sensor_id", F.floor(F.unix_seconds("reading_ts") / slice_seconds).alias("slice"), F.col("reading_ts").alias("ts"),
        flagged.alias("flagged"), F.when(flagged, grade).alias("grade"), *[F.col(c).alias(n) for n, c in FLAGS.items()],
    )
    # One shuffle serves the moments and the windows over them.
    moments = rows.repartition("sensor_id", "slice").groupBy("sensor_id", "slice", "ts").agg(
        F.max("flagged").alias("flagged"), F.max("grade").alias("grade"), *[F.max(n).alias(n) for n in FLAGS]
    )
    in_slice = Window.partitionBy("sensor_id", "slice").orderBy("ts")
    moments = moments.withColumns({"calm": F.sum((~F.col("flagged")).cast("long")).over(in_slice), "next_ts": F.lead("ts").over(in_slice)})

    totals = {"moments": F.count(F.lit(1)), **{n: F.sum(n) for n in FLAGS}, "grade": F.max("grade")}
    runs = moments.where("flagged").groupBy("sensor_id", "slice", "calm").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("last_flagged_at"), F.max_by("next_ts", "ts").alias("recovered_at"),
        *[v.alias(k) for k, v in totals.items()],
    )
    at_edge = (F.col("calm") == 0) | F.col("recovered_at").isNull()
    joined = _across_slices(runs.where(at_edge), moments)
    found = runs.where(~at_edge).select(*joined.columns).union(joined)
    return found.select(
        "sensor_id", "started_at", "last_flagged_at", "recovered_at", "moments", *FLAGS,
        F.element_at(F.array(*map(F.lit, GRADES)), F.col("grade").cast("int")).alias("severity"),
    )


def _across_slices(runs: DataFrame, moments: DataFrame) -> DataFrame:
    """Join runs that touch an end of their slice with those that go on next door."""
    along = Window.partitionBy("sensor_id").orderBy("slice")
    # One row per sensor and slice, however many readings a slice has.
    slices = moments.groupBy("sensor_id", "slice").agg(
        F.min("ts").alias("first_ts"), F.min_by("flagged", "ts").alias("first_flagged"), F.max_by("flagged", "ts").alias("last_flagged")
    )
    slices = slices.select(
        "sensor_id", "slice", F.lag("last_flagged", 1, False).over(along).alias("goes_back"),
        F.lead("first_flagged", 1, False).over(along).alias("goes_on"), F.lead("first_ts").over(along).alias("after"),
    )
    placed = runs.join(slices, ["sensor_id", "slice"]).withColumns(
        {
            "begins": (~(F.col("goes_back") & (F.col("calm") == 0))).cast("long"),
            "recovered_at": F.coalesce("recovered_at", F.when(~F.col("goes_on"), F.col("after"))),
        }
    )
    incident = F.sum("begins").over(Window.partitionBy("sensor_id").orderBy("started_at"))
    return placed.withColumn("incident", incident).groupBy("sensor_id", "incident").agg(
        F.min("started_at").alias("started_at"), F.max("last_flagged_at").alias("last_flagged_at"),
        F.max_by("recovered_at", "started_at").alias("recovered_at"), *[F.sum(c).alias(c) for c in ("moments", *FLAGS)],
        F.max("grade").alias("grade"),
    ).drop("incident")


def _incidents_sql() -> str:
    from furrow.plans.readings import ENRICHED_CTE

    r = DEFAULT_SEVERITY
    return f"""WITH {ENRICHED_CTE},
moments AS (
  SELECT sensor_id, reading_ts, max(anomaly_flag) AS flagged, max(anomaly_moisture) AS m, max(anomaly_temp) AS t, max(anomaly_humidity) AS h,
    max(CASE WHEN anomaly_flag = 0 THEN NULL WHEN soil_moisture_pct < {r.critical_moisture} OR temperature_C > {r.critical_temp} THEN 3
      WHEN soil_moisture_pct < {r.warning_moisture} OR temperature_C > {r.warning_temp} THEN 2 ELSE 1 END) AS grade
  FROM enriched GROUP BY 1, 2
),
placed AS (
  SELECT *, sum(1 - flagged) OVER w AS calm, lead(reading_ts) OVER w AS next_ts
  FROM moments WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_ts)
)
SELECT sensor_id, min(reading_ts) AS started_at, max(reading_ts) AS last_flagged_at,
  CASE WHEN count(next_ts) = count(*) THEN max(next_ts) END AS recovered_at, count(*) AS moments,
  CAST(sum(m) AS BIGINT) AS moisture_moments, CAST(sum(t) AS BIGINT) AS temp_moments, CAST(sum(h) AS BIGINT) AS humidity_moments,
  ['Normal', 'Warning', 'Critical'][max(grade)] AS severity
FROM placed WHERE flagged = 1 GROUP BY sensor_id, calm"""


# Reference SQL of anomaly_incidents: one window per sensor over all its moments.
ANOMALY_INCIDENTS_SQL = _incidents_sql()
