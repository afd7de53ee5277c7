"""Exactly-once ingestion of the JSON reading feed with Structured Streaming.

Each delivery (``batch_no``) of the message stream is validated, numbered and loaded in a
``foreachBatch`` handler. Every micro-batch writes its outputs into a fresh ``attempt``
partition and then appends one ledger row per delivery; the ledger append is the commit.
Readers only see attempts named by the ledger, so:

- a micro-batch that fails halfway leaves files nobody reads, and its retry writes anew;
- messages that came before (a repeated delivery, or a replay after a restart) are skipped, so no
  row is added twice and no id changes;
- a delivery may come in parts, in any order. When all parts together exceed its budget of bad
  records, readers leave out every row of it, those of earlier parts too. Their reading ids stay
  unused, since other readings keep theirs;
- the good messages of such a delivery can be loaded later (``retry_rejected``), under new ids;
- reading ids continue after the greatest one given out, across sessions.

All messages are kept as they came; the quarantine is the part of them that is not loaded.
Derived state (newest reading per farm, zone partial sums, 15-minute anomaly windows) is kept as
append-only deltas per attempt and delivery that readers combine, so nothing is rewritten in
place and a restart resumes from the query checkpoint plus the ledger.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from furrow.functions.flags import DEFAULT_SEVERITY, is_critical
from furrow.operators.ids import dense_ids
from furrow.operators.latest import latest_rows
from furrow.operators.lookup import attach_region_name
from furrow.plans import views as vw
from furrow.plans.clock import Clock
from furrow.plans.readings import enrich_messages
from furrow.schemas import MESSAGE_READINGS, column_names, conform, schema
from furrow.session import ensure_settings
from furrow.sources import messages as msg

MESSAGE_SCHEMA = "message_id bigint, batch_no bigint, arrived_at timestamp, payload string"
LEDGER_SCHEMA = (
    "batch_no bigint, messages bigint, bad bigint, loaded bigint, anomalies bigint, first_reading_id bigint, "
    "last_reading_id bigint, epoch_id bigint, attempt string"
)
LEDGER_COLUMNS = (
    "batch_no", "batch_seq", "messages", "bad", "loaded", "anomalies", "first_reading_id", "running_rows", "status",
)
WINDOW = "15 minutes"
# Attempts that loaded the good messages of rejected deliveries are named with this prefix.
RECOVERED = "recovered-"


@dataclass
class FeedStore:
    """The folders of one ingestion: fact, side outputs, state deltas and the ledger.

    ``layout`` names the log of files that were merged (see ``furrow.streaming.compaction``).
    Another name starts from the files as they were written.
    """

    spark: SparkSession
    root: str
    layout: str = "layout"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def stored(self, name: str, ddl: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema(ddl)).parquet(self.path(name))
        except AnalysisException:
            # An output that no delivery has written yet reads as empty.
            return self.spark.createDataFrame([], schema(ddl))

    def attempts(self) -> DataFrame:
        """The attempts that the ledger has committed."""
        return self.ledger().select("attempt").distinct()

    def messages(self) -> DataFrame:
        """All messages of committed attempts, as they came, marked when they are bad."""
        return self.stored("messages", MESSAGES_DDL + ", attempt string").join(self.attempts(), "attempt", "left_semi").drop("attempt")

    def ledger(self) -> DataFrame:
        return self.stored("ledger", LEDGER_SCHEMA)

    def rejected(self) -> DataFrame:
        """The deliveries whose parts together hold too many bad records."""
        return self.ledger().groupBy("batch_no").agg(F.sum("bad").alias("bad")).where(F.col("bad") > msg.MAX_BAD_RECORDS).select("batch_no")

    def recovered(self) -> DataFrame:
        """The messages of rejected deliveries that were loaded after all."""
        return self.stored("recovered", RECOVERED_DDL + ", attempt string").join(self.attempts(), "attempt", "left_semi").drop("attempt")

    def committed(self, name: str, ddl: str) -> DataFrame:
        """Rows of ``name`` written by committed attempts. Of rejected deliveries, only rows loaded by a retry count."""
        written = self.stored(name, ddl + ", attempt string").join(self.attempts(), "attempt", "left_semi")
        rejected = self.rejected().withColumn("rejected", F.lit(True))
        valid = F.col("rejected").isNull() | F.col("attempt").startswith(RECOVERED)
        return written.join(rejected, "batch_no", "left").where(valid).select(*column_names(ddl))

    def fact(self) -> DataFrame:
        """The current rows of the fact, with the ``attempt``, ``file`` and ``file_size`` that hold them now."""
        merged = self.stored(self.layout, LAYOUT_DDL)
        live = self.attempts().union(merged.select("merged_into")).distinct()
        rows = self.stored("fact", FACT_DDL + ", attempt string")
        files = {"file": "file_path", "file_size": "file_size"}
        if rows.inputFiles():
            rows = rows.select("*", *[F.col(f"_metadata.{field}").alias(name) for name, field in files.items()])
        else:
            rows = rows.selectExpr("*", "'' AS file", "0L AS file_size")
        rows = rows.join(live, "attempt", "left_semi").join(merged, ["reading_date", "attempt"], "left_anti")
        # A merged file may hold rows of any attempt, so retried rows are told by their ids. Every retry
        # gave each delivery one range of ids.
        retried = self.ledger().where(F.col("attempt").startswith(RECOVERED)).groupBy("batch_no").agg(
            F.collect_list(F.struct("first_reading_id", "last_reading_id")).alias("id_ranges")
        )
        rejected = self.rejected().withColumn("rejected", F.lit(True)).join(retried, "batch_no", "left")
        valid = F.col("rejected").isNull() | F.exists(
            "id_ranges", lambda ids: F.col("reading_id").between(ids["first_reading_id"], ids["last_reading_id"])
        )
        return rows.join(rejected, "batch_no", "left").where(valid).drop("rejected", "id_ranges")


FACT_DDL = MESSAGE_READINGS + ", reading_date date"
# For each day, the attempts whose rows were merged into the files of another one.
LAYOUT_DDL = "reading_date date, attempt string, merged_into string"
MESSAGES_DDL = MESSAGE_SCHEMA + ", bad boolean"
RECOVERED_DDL = "message_id bigint, batch_no bigint"
ALERT_DDL = (
    "reading_id bigint, reading_ts timestamp, region_name string, crop_type string, sensor_id string, farm_id string, "
    "soil_moisture_pct double, temperature_C double, humidity_pct double, anomaly_moisture bigint, anomaly_temp bigint, "
    "anomaly_humidity bigint, severity string, message_id bigint, batch_no bigint"
)
LATEST_DDL = MESSAGE_READINGS
ZONE_DDL = (
    "batch_no bigint, region_name string, farm_id string, _rows bigint, _anomalies bigint, "
    + ", ".join(f"_s_{c} decimal(38,12), _n_{c} bigint" for _, c, _ in vw.ZONE_MEASURES)
)
WINDOW_DDL = "batch_no bigint, region_name string, window_start timestamp, window_end timestamp, readings bigint, anomalies bigint, critical bigint"


class ReadingFeedIngest:
    """Loads deliveries of the message stream into a ``FeedStore``.

    ``regions`` is the region dimension; ``loaded_at`` stamps ingested_at (None for now).
    """

    def __init__(self, spark: SparkSession, regions: DataFrame, store: FeedStore, loaded_at: Clock = None):
        ensure_settings(spark)
        self.spark = spark
        self.regions = regions
        self.store = store
        self.loaded_at = loaded_at

    # The micro-batch handler ------------------------------------------------------------

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        store = self.store
        attempt = f"{epoch_id:012d}-{uuid.uuid4().hex[:12]}"
        incoming = msg.distinct_messages(batch)
        # Only deliveries that sent something before can repeat a message.
        seen = store.messages().join(incoming.select("batch_no").distinct(), "batch_no", "left_semi").select(F.col("message_id").alias("seen_id"))
        fresh = msg.classify(incoming.join(seen, F.col("message_id").eqNullSafe(F.col("seen_id")), "left_anti"))
        # Written first and read back: later steps don't depend on what this micro-batch writes, and the
        # fields stay beside the payload, so that it is parsed once.
        target = f"{store.path('messages')}/attempt={attempt}"
        fresh.write.parquet(target)
        messages = self.spark.read.schema(fresh.schema).parquet(target)
        if not messages.isEmpty():
            self._load(messages, epoch_id, attempt)

    def _load(self, messages: DataFrame, epoch_id: int, attempt: str) -> None:
        store = self.store
        earlier = store.ledger().groupBy("batch_no").agg(F.sum("bad").alias("earlier_bad"))
        loaded, _, budget = msg.split_deliveries(messages, earlier=earlier)
        self._write(loaded, budget, epoch_id, attempt)

    def _next_id(self) -> int:
        return (self.store.ledger().agg(F.max("last_reading_id")).first()[0] or 0) + 1

    def _write(self, loaded: DataFrame, budget: DataFrame, epoch_id: int | None, attempt: str) -> None:
        """Number and enrich the messages to load, write all outputs, and commit them with the ledger."""
        store = self.store
        tag = F.lit(attempt).alias("attempt")
        rows = enrich_messages(loaded, self.regions, self.loaded_at, start_id=self._next_id()).persist(StorageLevel.MEMORY_AND_DISK)

        def append(name: str, df: DataFrame, ddl: str, *days: str) -> None:
            df.select(*column_names(ddl), tag).write.mode("append").partitionBy(*days, "attempt").parquet(store.path(name))

        try:
            append("fact", rows.withColumn("reading_date", F.to_date("reading_ts")), FACT_DDL, "reading_date")
            alerts = vw.anomaly_log(rows, self.regions, id_col="message_id")
            append("alerts", alerts.join(rows.select("message_id", "batch_no"), "message_id"), ALERT_DDL)
            of_delivery = F.when(F.col("farm_id").isNotNull(), F.struct("batch_no", "farm_id"))
            append("latest", latest_rows(rows.withColumn("key", of_delivery), "key", "reading_ts"), LATEST_DDL)
            append("zone", vw.zone_partials(rows, self.regions, "batch_no"), ZONE_DDL)
            append("windows", self._window_delta(rows), WINDOW_DDL)
            if attempt.startswith(RECOVERED):
                append("recovered", rows, RECOVERED_DDL)
            self._ledger_rows(rows, budget, epoch_id, attempt).write.mode("append").parquet(store.path("ledger"))
        finally:
            rows.unpersist()

    def retry_rejected(self) -> DataFrame:
        """Load the good messages of deliveries that were rejected for too many bad records.

        They get new ids after all others and leave the quarantine; bad messages stay there. Returns the
        rows that this run added, read back. A second run adds nothing. A run that breaks off has loaded
        nothing, and can be repeated. Must not run at the same time as the stream.
        """
        first_id = self._next_id()
        held = self.quarantine().where("reason = 'batch_rejected'")
        if not held.isEmpty():
            loaded = msg.classify(held)
            # The ledger has counted these messages already.
            budget = loaded.select("batch_no").distinct().withColumns({"messages": F.lit(0), "bad_count": F.lit(0)})
            self._write(loaded, budget, None, RECOVERED + uuid.uuid4().hex)
        return self.fact().where(F.col("reading_id").between(first_id, self._next_id() - 1))

    def _window_delta(self, rows: DataFrame) -> DataFrame:
        named = attach_region_name(rows, self.regions)
        return named.groupBy("batch_no", "region_name", F.window("reading_ts", WINDOW).alias("w")).agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum("anomaly_flag").cast("long").alias("anomalies"),
            F.count_if(is_critical("soil_moisture_pct", "temperature_C", DEFAULT_SEVERITY) & (F.col("anomaly_flag") == 1)).alias("critical"),
        ).select("batch_no", "region_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings", "anomalies", "critical")

    def _ledger_rows(self, rows: DataFrame, budget: DataFrame, epoch_id: int, attempt: str) -> DataFrame:
        per_batch = rows.groupBy("batch_no").agg(
            F.count(F.lit(1)).alias("loaded"),
            F.sum("anomaly_flag").alias("anomalies"),
            F.min("reading_id").alias("first_reading_id"),
            F.max("reading_id").alias("last_reading_id"),
        )
        joined = budget.join(per_batch, "batch_no", "left").fillna(0, ["loaded", "anomalies"])
        tagged = joined.withColumnRenamed("bad_count", "bad").withColumns({"epoch_id": F.lit(epoch_id), "attempt": F.lit(attempt)})
        return conform(tagged, LEDGER_SCHEMA)

    # Running the stream -----------------------------------------------------------------------

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
        """Start the ingest over a streaming DataFrame of messages (message_id, batch_no,
        arrived_at, payload). ``trigger`` defaults to a delivery every 30 seconds."""
        writer = messages.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        if name:
            writer = writer.queryName(name)
        return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()

    # Reading the outputs ----------------------------------------------------------------------

    def fact(self) -> DataFrame:
        return self.store.fact().select(*column_names(MESSAGE_READINGS))

    def quarantine(self) -> DataFrame:
        """Every message that is not loaded: bad ones, and the good ones of rejected deliveries."""
        marked = self.store.messages().join(self.store.rejected().withColumn("rejected", F.lit(True)), "batch_no", "left")
        reason = F.when(F.col("bad"), F.lit("bad_record")).when(F.col("rejected"), F.lit("batch_rejected"))
        held = marked.select(*column_names(MESSAGE_SCHEMA), reason.alias("reason")).where("reason IS NOT NULL")
        return held.join(self.store.recovered(), ["batch_no", "message_id"], "left_anti").select(*column_names(MESSAGE_SCHEMA), "reason")

    def ledger(self) -> DataFrame:
        """One row per delivery over all its parts, in batch_no order."""
        retried = F.col("attempt").startswith(RECOVERED)
        parts = {name: F.struct(
            F.coalesce(F.sum(F.when(own, F.col("loaded"))), F.lit(0)).alias("loaded"),
            F.coalesce(F.sum(F.when(own, F.col("anomalies"))), F.lit(0)).alias("anomalies"),
            F.min(F.when(own, F.col("first_reading_id"))).alias("first_reading_id"),
        ).alias(name) for name, own in (("as_delivered", ~retried), ("retried", retried))}
        merged = self.store.ledger().groupBy("batch_no").agg(F.sum("messages").alias("messages"), F.sum("bad").alias("bad"), *parts.values())
        # Of a rejected delivery only what a retry has loaded counts.
        accepted = F.col("bad") <= msg.MAX_BAD_RECORDS
        final = merged.withColumn("final", F.when(accepted, F.col("as_delivered")).otherwise(F.col("retried")))
        status = F.when(accepted | (F.col("final.loaded") > 0), F.lit("loaded")).otherwise(F.lit("rejected"))
        final = final.select("batch_no", "messages", "bad", "final.*", status.alias("status"))
        placed = dense_ids(dense_ids(final, ["batch_no"], "batch_seq"), ["batch_no"], "rows_before", start=0, weight="loaded")
        return placed.withColumn("running_rows", F.col("rows_before") + F.col("loaded")).select(*LEDGER_COLUMNS)

    def alerts(self) -> DataFrame:
        return self.store.committed("alerts", ALERT_DDL).drop("batch_no")

    def latest(self, farms: DataFrame) -> DataFrame:
        """Newest reading(s) per farm over everything loaded, as the latest-readings view."""
        candidates = self.store.committed("latest", LATEST_DDL)
        return vw.latest_readings(candidates, farms, self.regions)

    def zone_summary(self, yields: DataFrame) -> DataFrame:
        partials = vw.merge_zone_partials(self.store.committed("zone", ZONE_DDL).drop("batch_no"))
        return vw.zone_from_partials(partials, yields)

    def anomaly_windows(self) -> DataFrame:
        deltas = self.store.committed("windows", WINDOW_DDL)
        return deltas.groupBy("region_name", "window_start", "window_end").agg(
            *[F.sum(c).cast("long").alias(c) for c in ("readings", "anomalies", "critical")]
        )
