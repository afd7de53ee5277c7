"""Profiling and data checks: missing values, categories, statistics, keys and mismatches.

Checks that join a large fact to a dimension first reduce the fact to one row per key
(combined map-side), so a hot key costs one row in the join instead of a skewed task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, IntegerType, NumericType

from furrow.functions.numeric import exact_mean, nan_to_null
from furrow.functions.text import CROP_SYNONYMS, canonical_crop
from furrow.operators.broadcast import bounded_broadcast
from furrow.operators.quantiles import exact_quantiles
from furrow.schemas import FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS

SURVEY_CATEGORIES = ("region", "crop_type", "irrigation_type", "fertilizer_type", "crop_disease_status")
# Valid bands of the raw sensor metrics, checked before clamping.
RAW_BANDS = (
    ("soil_moisture_pct", 10.0, 45.0),
    ("temperature_c", 15.0, 35.0),
    ("humidity_pct", 40.0, 90.0),
    ("soil_ph", 5.5, 7.5),
    ("ndvi_index", 0.30, 0.90),
)


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_float(df, name) else c.isNull()


def _stack(row: DataFrame, labels: Sequence[str], value_names: Sequence[str], label_col: str) -> DataFrame:
    """Turn one wide row into one row per label: (label, value_names...) from columns
    ``<value>__<i>``."""
    structs = [
        F.struct(F.lit(lab).alias(label_col), *[F.col(f"{v}__{i}").alias(v) for v in value_names])
        for i, lab in enumerate(labels)
    ]
    return row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def null_profile(df: DataFrame, columns: Sequence[str], stage: str) -> DataFrame:
    """(stage, column_name, missing, rows): NULLs, and NaN in double columns, per column."""
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(_missing(df, c)).alias(f"missing__{i}") for i, c in enumerate(columns)]
    )
    wide = wide.select("*", *[F.col("_rows").alias(f"rows__{i}") for i in range(len(columns))])
    return _stack(wide, columns, ["missing", "rows"], "column_name").select(F.lit(stage).alias("stage"), "*")


def category_values(df: DataFrame, columns: Sequence[str] = SURVEY_CATEGORIES) -> DataFrame:
    """(column_name, value, rows) for every value occurring, NULL included, compared exactly."""
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_p")
    ).select("_p.*")
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def describe_numeric(df: DataFrame, exclude: Sequence[str] = ("source_row",)) -> DataFrame:
    """count, exact mean, sample deviation, min, interpolated quartiles and max per numeric
    column, over non-NULL, non-NaN values."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]
    aggs = []
    for i, c in enumerate(cols):
        v = nan_to_null(c).cast("double")
        aggs += [
            F.count(v).alias(f"n__{i}"),
            exact_mean(c).alias(f"mean__{i}"),
            F.stddev_samp(v).alias(f"std__{i}"),
            F.min(v).alias(f"min__{i}"),
            F.max(v).alias(f"max__{i}"),
        ]
    basic = _stack(df.agg(*aggs), cols, ["n", "mean", "std", "min", "max"], "column_name")
    quartiles = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    named = [F.col("q")[j].alias(q) for j, q in enumerate(("q25", "q50", "q75"))]
    return basic.join(quartiles, "column_name", "left").select("column_name", "n", "mean", "std", "min", *named, "max")


def schema_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(tbl, position, column_name, data_type, non_null, rows) for every column of each table."""
    parts = []
    for tbl, df in tables.items():
        fields = df.schema.fields
        wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"non_null__{i}") for i, f in enumerate(fields)])
        wide = wide.select(
            "*",
            *[F.lit(i + 1).alias(f"position__{i}") for i in range(len(fields))],
            *[F.lit(f.dataType.simpleString().upper()).alias(f"data_type__{i}") for i, f in enumerate(fields)],
            *[F.col("_rows").alias(f"rows__{i}") for i in range(len(fields))],
        )
        stacked = _stack(wide, [f.name for f in fields], ["position", "data_type", "non_null", "rows"], "column_name")
        parts.append(stacked.select(F.lit(tbl).alias("tbl"), F.col("position").cast("int"), "column_name", "data_type", "non_null", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per key rule: primary keys (NULL or shared), foreign keys (NULL or absent in
    the dimension) and NOT NULL columns, with the number of violating rows.

    Each table is read once for all its rules: a row gives one value per rule, and values are
    counted before they are compared with the keys of the dimensions.
    """
    rules = [("primary", t, key, None) for t, key in PRIMARY_KEYS.items() if t in tables]
    rules += [("foreign", t, c, (dim, key)) for t, c, dim, key in FOREIGN_KEYS if t in tables and dim in tables]
    rules += [("not_null", t, c, None) for t, columns in NOT_NULL.items() if t in tables for c in columns]

    def values(df: DataFrame, columns: list[tuple[int, Column]], key_of_dimension: bool = False) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(i).alias("rule_no"), c.cast("string").alias("value")) for i, c in columns])
        return df.select(F.explode(pairs).alias("v")).select("v.*", F.lit(key_of_dimension).alias("known"))

    # Checked values and dimension keys meet in one aggregate, so the many distinct ids are neither sorted nor joined.
    parts = []
    for table in tables:
        own = [(i, kind, c) for i, (kind, t, c, _) in enumerate(rules) if t == table]
        if own:
            # Of a NOT NULL column only whether it is filled matters.
            parts.append(values(tables[table], [(i, F.when(F.col(c).isNotNull(), "") if kind == "not_null" else F.col(c)) for i, kind, c in own]))
        keys = [(i, F.col(ref[1])) for i, (_, _, _, ref) in enumerate(rules) if ref and ref[0] == table]
        if keys:
            parts.append(values(tables[table], keys, key_of_dimension=True))
    counts = reduce(DataFrame.union, parts).groupBy("rule_no", "value").agg(F.count_if(~F.col("known")).alias("rows"), F.max("known").alias("present"))
    names = counts.sparkSession.createDataFrame([(i, kind, f"{t}.{c}") for i, (kind, t, c, _) in enumerate(rules)], "rule_no int, kind string, rule string")
    wrong = F.col("value").isNull() | ((F.col("kind") == "primary") & (F.col("rows") > 1)) | ((F.col("kind") == "foreign") & ~F.col("present"))
    found = counts.join(F.broadcast(names), "rule_no").groupBy("rule_no").agg(F.sum(F.when(wrong, F.col("rows"))).alias("found"))
    return names.join(F.broadcast(found), "rule_no", "left").select("kind", "rule", F.coalesce("found", F.lit(0)).cast("long").alias("violations"))


def orphan_readings(readings: DataFrame, farms: DataFrame) -> DataFrame:
    """Readings whose farm_id is NULL or not a registered farm; one row, one count."""
    per_farm = readings.groupBy("farm_id").agg(F.count(F.lit(1)).alias("_n"))
    known = bounded_broadcast(farms.select(F.col("farm_id").alias("_k")).distinct())
    absent = per_farm.join(known, per_farm["farm_id"] == known["_k"], "left_anti")
    return absent.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphans"))


def harvest_days_check(yields: DataFrame) -> DataFrame:
    gap = F.datediff("harvest_date", "sowing_date") - F.col("total_days")
    return yields.where(F.col("days_check") == 0).select(
        "yield_id", "farm_id", "sowing_date", "harvest_date", "total_days", gap.cast("long").alias("gap")
    )


def survey_duplicate_rows(survey: DataFrame, position: str = "source_row") -> DataFrame:
    values = [c for c in survey.columns if c != position]
    groups = survey.groupBy(*values).agg(F.min(position).alias("first_row"), F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select("first_row", "farm_id", "copies")


def farm_survey_conflicts(clean: DataFrame, position: str = "source_row") -> DataFrame:
    """Farms surveyed more than once, and the columns whose values differ between versions.

    A column differs when its non-NULL values are not all equal (least != greatest) or when
    it is NULL in some rows but not all; no distinct counts, so no row expansion.
    """
    cols = sorted(c for c in clean.columns if c not in (position, "farm_id"))
    aggs = [F.count(F.lit(1)).alias("versions")]
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"), F.count(c).alias(f"_n{i}")]
    per_farm = clean.where(F.col("farm_id").isNotNull()).groupBy("farm_id").agg(*aggs).where(F.col("versions") >= 2)
    differs = [
        F.when(
            (~F.col(f"_lo{i}").eqNullSafe(F.col(f"_hi{i}")))
            | ((F.col(f"_n{i}") > 0) & (F.col(f"_n{i}") < F.col("versions"))),
            F.lit(c),
        )
        for i, c in enumerate(cols)
    ]
    listed = F.filter(F.array(*differs), lambda x: x.isNotNull())
    return per_farm.select("farm_id", F.col("versions").cast("long"), listed.alias("differing"))


def reading_range_violations(raw: DataFrame, bands=RAW_BANDS) -> DataFrame:
    """Per raw metric: values below and above the valid band, missing values, all rows."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (c, lo, hi) in enumerate(bands):
        v = nan_to_null(c)
        aggs += [
            F.count_if(v < lo).alias(f"below__{i}"),
            F.count_if(v > hi).alias(f"above__{i}"),
            F.count_if(v.isNull()).alias(f"missing__{i}"),
        ]
    wide = raw.agg(*aggs)
    wide = wide.select(
        "*",
        *[F.lit(float(lo)).alias(f"low__{i}") for i, (_, lo, _h) in enumerate(bands)],
        *[F.lit(float(hi)).alias(f"high__{i}") for i, (_, _l, hi) in enumerate(bands)],
        *[F.col("_rows").alias(f"rows__{i}") for i in range(len(bands))],
    )
    return _stack(wide, [b[0] for b in bands], ["low", "high", "below", "above", "missing", "rows"], "metric")


def unmatched_region_names(sources: Mapping[str, DataFrame], regions: DataFrame, column: str = "region") -> DataFrame:
    """(source, region_text, rows) for region texts matching no region name exactly."""
    names = bounded_broadcast(regions.select(F.col("region_name").alias("_k")))
    parts = []
    for src, df in sources.items():
        texts = df.groupBy(F.col(column).alias("region_text")).agg(F.count(F.lit(1)).alias("rows"))
        unmatched = texts.join(names, texts["region_text"] == names["_k"], "left_anti")
        parts.append(unmatched.select(F.lit(src).alias("source"), "region_text", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def canonical_crop_names(sources: Mapping[str, tuple[DataFrame, str]], synonyms: Mapping[str, str] | None = None) -> DataFrame:
    """(source, raw, canonical, rows): each stored crop text and its canonical crop name."""
    syn = CROP_SYNONYMS if synonyms is None else synonyms
    parts = []
    for src, (df, column) in sources.items():
        texts = df.groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(texts.select(F.lit(src).alias("source"), "raw", canonical_crop("raw", syn).alias("canonical"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrivals(raw: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Per UTC day of event_ts: rows, rows received more than ``lateness`` after measurement,
    the worst delay in whole seconds, and rows re-sent after an earlier copy."""
    first = raw.groupBy("event_id").agg(F.min("received_at").alias("_first"))
    marked = raw.join(first, "event_id", "inner")
    delay = F.unix_micros("received_at") - F.unix_micros("event_ts")
    return marked.groupBy(F.to_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("received_at") > F.col("event_ts") + F.expr(f"INTERVAL {lateness}")).alias("late_rows"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
        F.count_if(F.col("received_at") > F.col("_first")).alias("resent_rows"),
    )


def readings_dedup_resent(raw: DataFrame) -> DataFrame:
    """One row per event_id, the first received copy, with the number of copies."""
    rest = [c for c in raw.columns if c != "event_id"]
    picked = raw.groupBy("event_id").agg(
        F.min_by(F.struct(*rest), F.col("received_at")).alias("_row"), F.count(F.lit(1)).alias("copies")
    )
    return picked.select("event_id", *[F.col(f"_row.{c}").alias(c) for c in rest], "copies")


def sensor_activity(raw: DataFrame) -> DataFrame:
    agg = raw.groupBy("sensor_id").agg(
        F.min("farm_id").alias("_f0"),
        F.max("farm_id").alias("_f1"),
        F.count(F.lit(1)).alias("readings"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        F.count_distinct(F.to_date("event_ts")).alias("active_days"),
        F.count_distinct("event_id").alias("_events"),
    )
    return agg.select(
        "sensor_id",
        F.when(F.col("_f0") == F.col("_f1"), F.col("_f0")).alias("farm_id"),
        "readings", "first_seen", "last_seen", "active_days",
        (F.col("readings") - F.col("_events")).alias("resent"),
    )


def sensor_gaps(readings: DataFrame, threshold_seconds: int = 72 * 3600) -> DataFrame:
    """Outages: consecutive distinct reading times of a sensor more than a threshold apart.

    Readings are first reduced to the first and last time per (sensor, slice) with slices
    as wide as the threshold: two readings inside one slice are never more than a threshold
    apart, so every gap lies between the last time of one non-empty slice and the first time
    of the next. The ordered step then sees one row per sensor and slice, which bounds it by
    the time span, not by how busy a sensor is.
    """
    micros = F.unix_micros("reading_ts")
    width = threshold_seconds * 1_000_000
    slices = (
        readings.where(F.col("reading_ts").isNotNull())
        .groupBy("sensor_id", F.floor(micros / F.lit(width)).alias("_slice"))
        .agg(F.min("reading_ts").alias("_first"), F.max("reading_ts").alias("_last"))
    )
    w = Window.partitionBy("sensor_id").orderBy("_slice")
    stepped = slices.select("sensor_id", F.lag("_last").over(w).alias("gap_start"), F.col("_first").alias("gap_end"))
    gap = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return stepped.where(F.col("gap_start").isNotNull() & (gap > F.lit(width))).select(
        "sensor_id", "gap_start", "gap_end", F.floor(gap / F.lit(1_000_000)).cast("long").alias("gap_seconds")
    )


def reading_farm_mismatch(readings: DataFrame, farms: DataFrame, clean_survey: DataFrame) -> DataFrame:
    """Farms whose readings disagree with the registered region or the first surveyed crop."""
    from furrow.operators.latest import first_per_key

    first = first_per_key(clean_survey.select("farm_id", "source_row", "crop_type"), "farm_id", ["source_row"])
    farm = farms.select("farm_id", F.col("region_id").alias("_farm_region")).join(
        first.select("farm_id", F.col("crop_type").alias("_farm_crop")), "farm_id", "left"
    )
    per_value = readings.groupBy("farm_id", "region_id", "crop_type").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_value.join(farm, "farm_id", "inner")
    region_bad = ~F.col("region_id").eqNullSafe(F.col("_farm_region"))
    crop_bad = ~F.col("crop_type").eqNullSafe(F.col("_farm_crop"))
    per_farm = joined.groupBy("farm_id").agg(
        F.sum("_n").cast("long").alias("readings"),
        F.coalesce(F.sum(F.when(region_bad, F.col("_n"))), F.lit(0)).cast("long").alias("region_mismatch"),
        F.coalesce(F.sum(F.when(crop_bad, F.col("_n"))), F.lit(0)).cast("long").alias("crop_mismatch"),
    )
    return per_farm.where((F.col("region_mismatch") > 0) | (F.col("crop_mismatch") > 0))


def anomaly_severity_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("region_name", "severity").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("farm_id").alias("farms")
    )


def yield_ndvi_correlation(yields: DataFrame) -> DataFrame:
    both = yields.where(nan_to_null("NDVI_index").isNotNull() & nan_to_null("yield_kg_per_ha").isNotNull())
    agg = both.groupBy("crop_type").agg(
        F.count(F.lit(1)).alias("harvests"),
        F.corr("NDVI_index", "yield_kg_per_ha").alias("_r"),
        F.var_samp("NDVI_index").alias("_vx"),
        F.var_samp("yield_kg_per_ha").alias("_vy"),
        F.min("NDVI_index").alias("_x0"), F.max("NDVI_index").alias("_x1"),
        F.min("yield_kg_per_ha").alias("_y0"), F.max("yield_kg_per_ha").alias("_y1"),
    )
    constant = (F.col("_x0") == F.col("_x1")) | (F.col("_y0") == F.col("_y1"))
    return agg.select(
        "crop_type", "harvests",
        F.when((F.col("harvests") >= 2) & ~constant, F.col("_r")).alias("correlation"),
    )


def _quality_sql() -> dict[str, str]:
    from furrow.plans import sqltext as q
    from furrow.plans.survey import SURVEY_COLUMNS
    from furrow.plans.views import VIEWS_CTE

    w = f"WITH {VIEWS_CTE}\n"
    survey_doubles = {
        "soil_moisture_pct", "soil_ph", "temperature_c", "humidity_pct", "rainfall_mm", "sunlight_hours",
        "ndvi_index", "yield_kg_per_hectare", "pesticide_usage_ml", "latitude", "longitude",
    }

    def missing(c: str) -> str:
        return f"({c} IS NULL OR isnan({c}))" if c in survey_doubles else f"{c} IS NULL"

    def profile(stage: str, table: str) -> str:
        return " UNION ALL ".join(
            f"SELECT '{stage}' AS stage, '{c}' AS column_name, count_if({missing(c)}) AS missing, count(*) AS rows FROM {table}"
            for c in SURVEY_COLUMNS
        )

    categories = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows FROM farm_survey GROUP BY 2"
        for c in SURVEY_CATEGORIES
    )
    numeric = [c for c in SURVEY_COLUMNS if c in survey_doubles or c == "total_days"]
    describe = " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, count(v) AS n, {q.mean('v')} AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST({q.nan(c) if c in survey_doubles else c} AS DOUBLE) AS v FROM clean_survey)"""
        for c in numeric
    )
    bands = " UNION ALL ".join(
        f"""SELECT '{c}' AS metric, CAST({float(lo)} AS DOUBLE) AS low, CAST({float(hi)} AS DOUBLE) AS high, count_if({q.nan(c)} < {lo}) AS below,
  count_if({q.nan(c)} > {hi}) AS above, count_if({q.nan(c)} IS NULL) AS missing, count(*) AS rows FROM sensor_readings"""
        for c, lo, hi in RAW_BANDS
    )
    unmatched = " UNION ALL ".join(
        f"""SELECT '{t}' AS source, region AS region_text, count(*) AS rows FROM {t}
  WHERE region IS NULL OR region NOT IN (SELECT region_name FROM farm_regions) GROUP BY region"""
        for t in ("farm_survey", "crop_samples", "sensor_readings")
    )
    canonical = " UNION ALL ".join(
        f"""SELECT '{t}' AS source, {c} AS raw, (CASE WHEN {q.title_case(c)} = 'Corn' THEN 'Maize' ELSE {q.title_case(c)} END) AS canonical,
  count(*) AS rows FROM {t} GROUP BY {c}"""
        for t, c in (("farm_survey", "crop_type"), ("crop_samples", "label"), ("sensor_readings", "crop_type"))
    )
    value_cols = [c for c in SURVEY_COLUMNS]
    dup_cols = ", ".join(value_cols)
    conflict_cols = sorted(c for c in SURVEY_COLUMNS if c != "farm_id")
    differs = ", ".join(
        f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END" for c in conflict_cols
    )
    pk = {"dim_regions": ("farm_regions", "region_id"), "dim_crops": ("dim_crops", "crop_id"), "dim_farms": ("dim_farms", "farm_id"),
          "fact_sensor_readings": ("enriched", "reading_id"), "fact_yield": ("fact_yield", "yield_id"), "fact_weather_api": ("fact_weather", "weather_id")}
    rules = []
    for tbl, (view, key) in pk.items():
        rules.append(
            f"SELECT 'primary' AS kind, '{tbl}.{key}' AS rule, CAST(coalesce(sum(CASE WHEN k IS NULL OR n > 1 THEN n END), 0) AS BIGINT) AS violations "
            f"FROM (SELECT {key} AS k, count(*) AS n FROM {view} GROUP BY 1)"
        )
    for tbl, col, dim, dcol in FOREIGN_KEYS:
        rules.append(
            f"SELECT 'foreign', '{tbl}.{col}', CAST(count(*) AS BIGINT) FROM {pk[tbl][0]} t "
            f"WHERE t.{col} IS NULL OR t.{col} NOT IN (SELECT {dcol} FROM {pk[dim][0]} WHERE {dcol} IS NOT NULL)"
        )
    for tbl, cols in NOT_NULL.items():
        for c in cols:
            rules.append(f"SELECT 'not_null', '{tbl}.{c}', CAST(count_if({c} IS NULL) AS BIGINT) FROM {pk[tbl][0]}")
    return {
        "survey_null_profile": w + profile("raw", "farm_survey") + " UNION ALL " + profile("clean", "clean_survey"),
        "category_values": categories,
        "describe_survey_numeric": w + describe,
        "reading_range_violations": bands,
        "unmatched_region_names": unmatched,
        "canonical_crop_names": canonical,
        "survey_duplicate_rows": f"""SELECT min(source_row) AS first_row, farm_id, count(*) AS copies FROM farm_survey
GROUP BY {dup_cols} HAVING count(*) > 1""",
        "farm_survey_conflicts": w + f"""SELECT farm_id, count(*) AS versions,
  list_filter([{differs}], lambda x: x IS NOT NULL) AS differing
FROM clean_survey WHERE farm_id IS NOT NULL GROUP BY farm_id HAVING count(*) >= 2""",
        "key_checks": w + " UNION ALL ".join(rules),
        "orphan_readings": w + """SELECT CAST(count(*) AS BIGINT) AS orphans FROM enriched e
WHERE e.farm_id IS NULL OR e.farm_id NOT IN (SELECT farm_id FROM dim_farms)""",
        "harvest_days_check": w + """SELECT yield_id, farm_id, sowing_date, harvest_date, total_days,
  CAST(date_diff('day', sowing_date, harvest_date) - total_days AS BIGINT) AS gap FROM fact_yield WHERE days_check = 0""",
        "late_arrivals": """SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date, count(*) AS rows,
  count_if(received_at > event_ts + INTERVAL 1 HOUR) AS late_rows,
  CAST(floor(max(epoch_us(received_at) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS max_delay_seconds,
  count_if(received_at > first_received) AS resent_rows
FROM (SELECT *, min(received_at) OVER (PARTITION BY event_id) AS first_received FROM sensor_readings) GROUP BY 1""",
        "readings_dedup_resent": """SELECT event_id, farm_id, sensor_id, crop_type, region, soil_moisture_pct, soil_ph, temperature_c,
  humidity_pct, rainfall_mm, sunlight_hours, pesticide_usage_ml, ndvi_index, timezone('UTC', event_ts) AS event_ts,
  timezone('UTC', received_at) AS received_at, copies
FROM (SELECT *, count(*) OVER (PARTITION BY event_id) AS copies,
  row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM sensor_readings) WHERE rn = 1""",
        "sensor_activity": """SELECT sensor_id, (CASE WHEN min(farm_id) = max(farm_id) THEN min(farm_id) END) AS farm_id,
  count(*) AS readings, timezone('UTC', min(event_ts)) AS first_seen, timezone('UTC', max(event_ts)) AS last_seen,
  count(DISTINCT CAST(timezone('UTC', event_ts) AS DATE)) AS active_days, count(*) - count(DISTINCT event_id) AS resent
FROM sensor_readings GROUP BY sensor_id""",
        "sensor_gaps": w + """SELECT sensor_id, gap_start, gap_end, CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000) AS BIGINT) AS gap_seconds
FROM (SELECT sensor_id, lag(reading_ts) OVER (PARTITION BY sensor_id ORDER BY reading_ts) AS gap_start, reading_ts AS gap_end
      FROM (SELECT DISTINCT sensor_id, reading_ts FROM enriched WHERE reading_ts IS NOT NULL))
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > CAST(259200000000 AS BIGINT)""",
        "reading_farm_mismatch": w + """SELECT e.farm_id, count(*) AS readings,
  CAST(count_if(e.region_id IS DISTINCT FROM f.region_id) AS BIGINT) AS region_mismatch,
  CAST(count_if(e.crop_type IS DISTINCT FROM s.crop_type) AS BIGINT) AS crop_mismatch
FROM enriched e JOIN dim_farms f ON e.farm_id = f.farm_id
LEFT JOIN (SELECT * FROM clean_survey WHERE farm_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY farm_id ORDER BY source_row) = 1) s
  ON e.farm_id = s.farm_id
GROUP BY e.farm_id HAVING region_mismatch > 0 OR crop_mismatch > 0""",
        "anomaly_severity_counts": w + """SELECT region_name, severity, count(*) AS rows, count(DISTINCT farm_id) AS farms
FROM anomaly_log GROUP BY 1, 2""",
        "yield_ndvi_correlation": w + """SELECT crop_type, count(*) AS harvests,
  (CASE WHEN count(*) >= 2 AND min(NDVI_index) < max(NDVI_index) AND min(yield_kg_per_ha) < max(yield_kg_per_ha)
        THEN corr(NDVI_index, yield_kg_per_ha) END) AS correlation
FROM fact_yield WHERE NDVI_index IS NOT NULL AND NOT isnan(NDVI_index) AND yield_kg_per_ha IS NOT NULL AND NOT isnan(yield_kg_per_ha)
GROUP BY crop_type""",
    }


QUALITY_SQL = _quality_sql()
SURVEY_NULL_PROFILE_SQL = QUALITY_SQL["survey_null_profile"]
CATEGORY_VALUES_SQL = QUALITY_SQL["category_values"]
DESCRIBE_SURVEY_NUMERIC_SQL = QUALITY_SQL["describe_survey_numeric"]
READING_RANGE_VIOLATIONS_SQL = QUALITY_SQL["reading_range_violations"]
UNMATCHED_REGION_NAMES_SQL = QUALITY_SQL["unmatched_region_names"]
CANONICAL_CROP_NAMES_SQL = QUALITY_SQL["canonical_crop_names"]
SURVEY_DUPLICATE_ROWS_SQL = QUALITY_SQL["survey_duplicate_rows"]
FARM_SURVEY_CONFLICTS_SQL = QUALITY_SQL["farm_survey_conflicts"]
KEY_CHECKS_SQL = QUALITY_SQL["key_checks"]
ORPHAN_READINGS_SQL = QUALITY_SQL["orphan_readings"]
HARVEST_DAYS_CHECK_SQL = QUALITY_SQL["harvest_days_check"]
LATE_ARRIVALS_SQL = QUALITY_SQL["late_arrivals"]
READINGS_DEDUP_RESENT_SQL = QUALITY_SQL["readings_dedup_resent"]
SENSOR_ACTIVITY_SQL = QUALITY_SQL["sensor_activity"]
SENSOR_GAPS_SQL = QUALITY_SQL["sensor_gaps"]
READING_FARM_MISMATCH_SQL = QUALITY_SQL["reading_farm_mismatch"]
ANOMALY_SEVERITY_COUNTS_SQL = QUALITY_SQL["anomaly_severity_counts"]
YIELD_NDVI_CORRELATION_SQL = QUALITY_SQL["yield_ndvi_correlation"]


def _schema_profile_sql() -> str:
    # The stored columns of the six raw tables, and the Spark SQL name of each column's type.
    stored = {
        "farm_regions": "region_id BIGINT, region_name STRING, latitude DOUBLE, longitude DOUBLE, climate_zone STRING, created_at TIMESTAMP",
        "farm_survey": "source_row BIGINT, farm_id STRING, sensor_id STRING, region STRING, crop_type STRING, soil_moisture_pct DOUBLE, "
        "soil_ph DOUBLE, temperature_c DOUBLE, humidity_pct DOUBLE, rainfall_mm DOUBLE, sunlight_hours DOUBLE, ndvi_index DOUBLE, "
        "yield_kg_per_hectare DOUBLE, sowing_date STRING, harvest_date STRING, total_days BIGINT, irrigation_type STRING, "
        "fertilizer_type STRING, pesticide_usage_ml DOUBLE, timestamp STRING, latitude DOUBLE, longitude DOUBLE, crop_disease_status STRING",
        "crop_samples": "source_row BIGINT, N DOUBLE, P DOUBLE, K DOUBLE, temperature DOUBLE, humidity DOUBLE, ph DOUBLE, rainfall DOUBLE, "
        "label STRING, region STRING",
        "sensor_readings": "event_id BIGINT, farm_id STRING, sensor_id STRING, crop_type STRING, region STRING, soil_moisture_pct DOUBLE, "
        "soil_ph DOUBLE, temperature_c DOUBLE, humidity_pct DOUBLE, rainfall_mm DOUBLE, sunlight_hours DOUBLE, "
        "pesticide_usage_ml DOUBLE, ndvi_index DOUBLE, event_ts TIMESTAMP, received_at TIMESTAMP",
        "reading_messages": "message_id BIGINT, batch_no BIGINT, arrived_at TIMESTAMP, payload STRING",
        "weather_responses": "response_id BIGINT, region_id BIGINT, requested_at TIMESTAMP, forecast_json STRING, uv_json STRING",
    }
    parts = []
    for tbl, cols in stored.items():
        for i, spec in enumerate(cols.split(", ")):
            name, dtype = spec.split(" ")
            parts.append(
                f"SELECT '{tbl}' AS tbl, CAST({i + 1} AS INTEGER) AS position, '{name}' AS column_name, '{dtype}' AS data_type, "
                f"count(\"{name}\") AS non_null, count(*) AS rows FROM {tbl}"
            )
    return " UNION ALL ".join(parts)


SCHEMA_PROFILE_SQL = _schema_profile_sql()
