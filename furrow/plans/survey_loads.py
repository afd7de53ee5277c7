"""Load further surveys into a filled warehouse, and keep the history of every farm.

Each load first notes which survey rows it takes and the first harvest id it will give out. If it breaks
off, the next load completes it with the same rows, so no harvest is lost or added twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from furrow.operators.lookup import resolve_region
from furrow.plans.clock import Clock
from furrow.plans.survey import build_dim_farms, build_fact_yield

PRACTICES = ("region_id", "latitude", "longitude", "irrigation_type", "fertilizer_type")
LOAD_LOG = "load string, first_id long, complete boolean"


def farm_history(surveyed: DataFrame) -> DataFrame:
    """One row per version of a farm: its ``PRACTICES`` from valid_from until valid_to, which is NULL for the
    current version.

    ``surveyed`` has these beside farm_id, source_row and timestamp. A survey that changes nothing starts
    no version. Of several rows of a farm with one timestamp, the first counts.
    """
    rest = [c for c in surveyed.columns if c not in ("farm_id", "timestamp")]
    moments = surveyed.where("farm_id IS NOT NULL").groupBy("farm_id", "timestamp").agg(F.min_by(F.struct(*rest), "source_row").alias("r"))
    in_time = Window.partitionBy("farm_id").orderBy(F.col("timestamp").asc_nulls_first())
    now = F.struct(*[F.col(f"r.{c}") for c in PRACTICES])
    marked = moments.select("farm_id", "timestamp", now.alias("now")).withColumn("before", F.lag("now").over(in_time))
    same = F.col("before").isNotNull()
    for c in PRACTICES:
        same = same & F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}"))
    versions = marked.where(~same)
    return versions.select("farm_id", F.col("timestamp").alias("valid_from"), F.lead("timestamp").over(in_time).alias("valid_to"), "now.*")


class SurveyLoads:
    """Adds surveys to the harvests, farms and farm history of ``warehouse``."""

    def __init__(self, warehouse, regions: DataFrame, loaded_at: Clock = None):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.regions = regions
        self.loaded_at = loaded_at
        self.folder = warehouse.location("survey_loads")

    def _log(self) -> dict[str, tuple[int, bool]]:
        """Per load its first harvest id, and whether it is complete."""
        try:
            rows = self.spark.read.schema(LOAD_LOG).json(f"{self.folder}/_loads").collect()
        except AnalysisException:
            return {}
        return {r["load"]: (r["first_id"], any(o["complete"] for o in rows if o["load"] == r["load"])) for r in rows}

    def _note(self, load: str, first_id: int, complete: bool) -> None:
        self.spark.createDataFrame([(load, first_id, complete)], LOAD_LOG).coalesce(1).write.mode("append").json(f"{self.folder}/_loads")

    def _surveyed(self, loads: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.folder}/rows/{load}" for load in loads])

    def run(self, clean_survey: DataFrame) -> DataFrame:
        """Load the rows of ``clean_survey`` that no earlier load took, told by source_row. Returns the
        whole farm history, read back."""
        log = self._log()
        for load, (first_id, complete) in log.items():
            if not complete:
                self._complete(clean_survey, load, first_id, list(log))
        fresh = clean_survey.join(self._surveyed(list(log)).select("source_row"), "source_row", "left_anti") if log else clean_survey
        load = uuid.uuid4().hex
        rows = resolve_region(fresh, "region", self.regions).select("source_row", "farm_id", "timestamp", *PRACTICES)
        rows.write.parquet(f"{self.folder}/rows/{load}")
        if not log or not self._surveyed([load]).isEmpty():
            first_id = self.warehouse.next_id("fact_yield", "yield_id")
            self._note(load, first_id, False)
            self._complete(clean_survey, load, first_id, [*log, load])
        return self.warehouse.read_report("farm_history")

    def _complete(self, clean_survey: DataFrame, load: str, first_id: int, loads: list[str]) -> None:
        rows = clean_survey.join(self._surveyed([load]).select("source_row"), "source_row", "left_semi")
        if self.warehouse.next_id("fact_yield", "yield_id") == first_id:
            self.warehouse.append("fact_yield", build_fact_yield(rows, self.regions, first_id, self.loaded_at))
        known = self.warehouse.read("dim_farms").select("farm_id")
        self.warehouse.append("dim_farms", build_dim_farms(rows, self.regions, self.loaded_at).join(known, "farm_id", "left_anti"))
        self.warehouse.write_report("farm_history", farm_history(self._surveyed(loads)))
        self._note(load, first_id, True)


def _history_sql() -> str:
    from furrow.plans import sqltext as q

    changed = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in PRACTICES)
    order = "PARTITION BY farm_id ORDER BY timestamp NULLS FIRST"
    return f"""WITH {q.clean_survey_cte()},
moments AS (
  SELECT s.farm_id, s.timestamp, g.region_id, s.latitude, s.longitude, s.irrigation_type, s.fertilizer_type
  FROM clean_survey s LEFT JOIN farm_regions g ON s.region = g.region_name WHERE s.farm_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.farm_id, s.timestamp ORDER BY s.source_row) = 1
),
versions AS (SELECT * FROM moments WINDOW w AS ({order}) QUALIFY row_number() OVER w = 1 OR {changed})
SELECT farm_id, timestamp AS valid_from, lead(timestamp) OVER ({order}) AS valid_to, {', '.join(PRACTICES)} FROM versions"""


# Reference SQL: the farm history over all survey rows at once.
LOAD_NEXT_SURVEY_SQL = _history_sql()
