"""The landed JSON reading feed: validate payloads, apply the per-delivery budget of bad
records, and turn loaded payloads into sensor-fact rows.

A delivery (``batch_no``) loads all its good payloads when it holds at most
``MAX_BAD_RECORDS`` bad ones, and none when it holds more. Redelivered copies of a message
count once. The same functions serve the batch load and each micro-batch of the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions import jsonvals as js
from furrow.functions.timefmt import parse_utc_text
from furrow.operators.broadcast import bounded_broadcast

# Bad payloads a delivery may hold and still load its good ones.
MAX_BAD_RECORDS = 2
# Payload keys of the eight measures, and the raw column each one feeds.
PAYLOAD_MEASURES = (
    ("soil_moisture_%", "soil_moisture_pct"),
    ("soil_pH", "soil_ph"),
    ("temperature_C", "temperature_c"),
    ("humidity_%", "humidity_pct"),
    ("rainfall_mm", "rainfall_mm"),
    ("sunlight_hours", "sunlight_hours"),
    ("pesticide_usage_ml", "pesticide_usage_ml"),
    ("NDVI_index", "ndvi_index"),
)
PAYLOAD_TEXT = ("farm_id", "sensor_id", "crop_type", "region")
MESSAGE_COLUMNS = ("message_id", "batch_no", "arrived_at", "payload")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message: a redelivered message is an exact copy of the whole row, so a
    distinct over all columns keeps one of each. It runs as a hash aggregate combined on the
    map side, where keeping one row per message_id by ``first`` would sort both sides."""
    return messages.select(*MESSAGE_COLUMNS).distinct()


def classify(messages: DataFrame) -> DataFrame:
    """Add the raw reading fields of each payload and ``bad``: the payload is not one JSON
    object, a measure holds text, an array or an object, or event_ts is not
    ``yyyy-MM-dd HH:mm:ss UTC`` text."""
    # A column of its own: Spark would otherwise parse the payload again for every field.
    parsed = messages.select(*MESSAGE_COLUMNS, js.parse("payload").alias("_doc"))
    doc = F.col("_doc")
    fields = {raw: js.field(doc, js.path(key)) for key, raw in PAYLOAD_MEASURES}
    ts_field = js.field(doc, js.path("event_ts"))
    ts = F.when(js.kind(ts_field) == "string", parse_utc_text(F.try_variant_get(ts_field, "$", "string")))
    wrong_measure = F.lit(False)
    for f in fields.values():
        wrong_measure = wrong_measure | js.kind(f).isin("string", "array", "object")
    bad = ~js.is_object(doc) | wrong_measure | ts.isNull()
    values: dict[str, Column] = {raw: F.when(js.kind(f) == "number", F.try_variant_get(f, "$", "double")) for raw, f in fields.items()}
    text = {k: js.as_text(doc, js.path(k)) for k in PAYLOAD_TEXT}
    return parsed.select(*MESSAGE_COLUMNS, bad.alias("bad"), ts.alias("event_ts"), *[v.alias(k) for k, v in {**text, **values}.items()])


def delivery_budget(classified: DataFrame, max_bad: int = MAX_BAD_RECORDS, earlier: DataFrame | None = None) -> DataFrame:
    """Per batch_no: messages, bad payloads and whether the delivery loads. ``earlier`` (batch_no,
    earlier_bad) tells of bad payloads in parts of the delivery that came before."""
    budget = classified.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("bad").alias("bad_count"),
    )
    if earlier is None:
        return budget.withColumn("accepted", F.col("bad_count") <= max_bad)
    bad = F.col("bad_count") + F.coalesce("earlier_bad", F.lit(0))
    return budget.join(earlier, "batch_no", "left").withColumn("accepted", bad <= max_bad).drop("earlier_bad")


def split_deliveries(
    classified: DataFrame, max_bad: int = MAX_BAD_RECORDS, earlier: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(loaded, quarantined, budget): good payloads of accepted deliveries; every other
    message with its reason; and the per-delivery budget table."""
    budget = delivery_budget(classified, max_bad, earlier)
    marked = classified.join(bounded_broadcast(budget.select("batch_no", "accepted")), "batch_no", "inner")
    loaded = marked.where(~F.col("bad") & F.col("accepted")).drop("accepted")
    reason = F.when(F.col("bad"), F.lit("bad_record")).otherwise(F.lit("batch_rejected"))
    quarantined = marked.where(F.col("bad") | ~F.col("accepted")).select(*MESSAGE_COLUMNS, reason.alias("reason"))
    return loaded, quarantined, budget
