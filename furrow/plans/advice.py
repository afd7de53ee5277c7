"""Advice to single farms: weather that leaves a crop's ideal range, and yields of neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.numeric import exact_mean, ratio
from furrow.operators.latest import first_per_key
from furrow.plans.outcomes import crop_name

# Forecast measures with their ideal bounds: (too low, too high, forecast column, profile prefix).
OUTLOOK = (("cold_slots", "hot_slots", "temperature_C", "ideal_temp"), ("dry_slots", "humid_slots", "humidity_pct", "ideal_humidity"))
EARTH_RADIUS_M = 6_371_000
# Halvings of the cube around the globe; the smallest cells are 12 m wide.
FINEST = 20


def farm_weather_outlook(farms: DataFrame, clean_survey: DataFrame, crops: DataFrame, slots: DataFrame) -> DataFrame:
    """Per farm and forecast day, how many slots of the newest forecast leave the ideal range of
    temperature or humidity of the farm's crop.

    ``slots`` has requested_at beside the columns of the weather fact. Slots are counted once per
    region and crop, however many farms grow it. A count is NULL when the crop's bound is unknown.
    """
    newest = slots.groupBy("region_id").agg(F.max(F.struct("requested_at", "response_id")).alias("newest"))
    current = slots.join(newest, "region_id").where(F.struct("requested_at", "response_id") == F.col("newest")).where("fetch_ts IS NOT NULL")
    current = current.withColumn("forecast_date", F.to_date("fetch_ts"))
    days = current.groupBy("region_id", "forecast_date").agg(F.count(F.lit(1)).alias("slots"))

    bounds = [x for _, _, _, ideal in OUTLOOK for x in (F.min(f"{ideal}_min").alias(f"{ideal}_min"), F.max(f"{ideal}_max").alias(f"{ideal}_max"))]
    ranges = crops.withColumn("crop", crop_name("crop_type")).where("crop IS NOT NULL").groupBy("region_id", "crop").agg(*bounds)
    counts = []
    for low, high, measure, ideal in OUTLOOK:
        for name, bound, outside in (
            (low, F.col(f"{ideal}_min"), F.col(measure) < F.col(f"{ideal}_min")),
            (high, F.col(f"{ideal}_max"), F.col(measure) > F.col(f"{ideal}_max")),
        ):
            counts.append(F.when(F.max(bound).isNotNull(), F.count_if(outside)).alias(name))
    outlook = current.join(ranges, "region_id").groupBy("region_id", "crop", "forecast_date").agg(*counts)

    first = first_per_key(clean_survey.select("farm_id", "source_row", "crop_type"), "farm_id", ["source_row"])
    grown = farms.where("region_id IS NOT NULL").select("farm_id", "region_id").join(first, "farm_id").withColumn("crop", crop_name("crop_type"))
    return grown.join(days, "region_id").join(outlook, ["region_id", "crop", "forecast_date"], "left").select(
        "farm_id", "crop_type", "forecast_date", "slots", *[c for low, high, _, _ in OUTLOOK for c in (low, high)]
    )


def _distance_m() -> Column:
    """Great-circle distance from (latitude, longitude) to (peer_latitude, peer_longitude) in whole metres."""
    lat, peer_lat = F.radians("latitude"), F.radians("peer_latitude")
    half_lat, half_lon = (peer_lat - lat) / 2, F.radians(F.col("peer_longitude") - F.col("longitude")) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(lat) * F.cos(peer_lat) * F.pow(F.sin(half_lon), 2)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))).cast("long")


def _cell(level: Column, step: tuple[Column | int, ...] = (0, 0, 0)) -> Column:
    """The number of a cell at ``level``, 0 being the whole cube, moved by ``step`` cells."""
    x, y, z = (F.call_function("shiftright", F.col(a), F.lit(FINEST) - level).cast("long") + 1 + s for a, s in zip("xyz", step))
    return x * (1 << 42) + y * (1 << 21) + z


def nearest_peers(farms: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest other farms of the same crop for each of ``farms`` (farm_id, crop_type,
    latitude, longitude, yield_kg_per_hectare), as rows (farm_id, distance_m, peer_yield).

    Points are placed in nested cells of a cube around the globe, where neither the poles nor the
    180° meridian are special. A farm's smallest cell with more than ``k`` farms bounds how far its
    peers can be, so only the cells around it are searched. Of farms that share one exact
    position, only the first ``k + 1`` can be anybody's peers.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    unit = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = farms.withColumns({a: F.least(F.floor((v + 1) / 2 * (1 << FINEST)), F.lit((1 << FINEST) - 1)).cast("int") for a, v in unit.items()})
    same_place = Window.partitionBy("crop_type", "latitude", "longitude").orderBy("farm_id")
    peers = placed.withColumn("place", F.row_number().over(same_place)).where(F.col("place") <= k + 1)

    levels = F.explode(F.sequence(F.lit(0), F.lit(FINEST))).alias("level")
    finest = placed.select("crop_type", "x", "y", "z").distinct().select("*", levels).withColumn("cell", _cell(F.col("level")))
    keyed = peers.select("*", levels).withColumn("cell", _cell(F.col("level")))
    filled = keyed.groupBy("crop_type", "level", "cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > k)
    own = finest.join(filled, ["crop_type", "level", "cell"]).groupBy("crop_type", "x", "y", "z").agg(F.max("level").alias("own_level"))

    # All peers lie within the diagonal of the own cell, which is shorter than a cell one level up.
    asked = placed.join(own, ["crop_type", "x", "y", "z"], "left").withColumn("own_level", F.coalesce("own_level", F.lit(0)))
    asked = asked.withColumn("level", F.greatest(F.col("own_level") - 1, F.lit(0)))
    around = F.array(*[_cell(F.col("level"), (i, j, m)) for i in (-1, 0, 1) for j in (-1, 0, 1) for m in (-1, 0, 1)])
    asked = asked.select("farm_id", "crop_type", "latitude", "longitude", "own_level", "level", F.explode(around).alias("cell"))
    named = {"farm_id": "peer", "latitude": "peer_latitude", "longitude": "peer_longitude", "yield_kg_per_hectare": "peer_yield"}
    offered = keyed.select("crop_type", "level", "cell", *[F.col(c).alias(n) for c, n in named.items()])
    found = asked.join(offered, ["crop_type", "level", "cell"]).where("farm_id != peer").withColumn("distance_m", _distance_m())
    # The arc over a chord as long as the diagonal, and two metres for rounding.
    diagonal = F.sqrt(F.lit(3.0)) / F.pow(F.lit(2.0), F.col("own_level"))
    reach = 2 * EARTH_RADIUS_M * F.asin(F.least(diagonal, F.lit(1.0))) + 2
    nearest = Window.partitionBy("farm_id").orderBy("distance_m", "peer")
    ranked = found.where(F.col("distance_m") <= reach).withColumn("place", F.row_number().over(nearest))
    return ranked.where(F.col("place") <= k).select("farm_id", "distance_m", "peer_yield")


def farm_peer_benchmark(clean_survey: DataFrame, k: int = 10) -> DataFrame:
    """Each farm's yield beside the mean yield of the ``k`` nearest farms that grow the same crop.

    A farm counts with its first survey row, and takes part when that has a valid position, a crop and a
    finite yield of 0 or more. Equally distant farms rank by farm_id. Without peers, the figures on
    them are NULL.
    """
    columns = ("farm_id", "source_row", "crop_type", "latitude", "longitude", "yield_kg_per_hectare")
    first = first_per_key(clean_survey.select(*columns), "farm_id", ["source_row"])
    valid = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND yield_kg_per_hectare >= 0 AND yield_kg_per_hectare < double('Infinity')"
    farms = first.where(valid).withColumn("crop_type", crop_name("crop_type")).where("crop_type != ''").drop("source_row")
    peers = nearest_peers(farms, k).groupBy("farm_id").agg(
        F.count(F.lit(1)).alias("peers"), F.max("distance_m").alias("farthest_m"), exact_mean("peer_yield").alias("peer_yield")
    )
    return farms.join(peers, "farm_id", "left").select(
        "farm_id", "crop_type", "yield_kg_per_hectare", F.coalesce("peers", F.lit(0)).cast("long").alias("peers"), "farthest_m", "peer_yield",
        ratio(F.col("yield_kg_per_hectare"), F.col("peer_yield")).alias("yield_ratio"),
    )


def _advice_sql() -> tuple[str, str]:
    from furrow.plans import sqltext as q
    from furrow.plans.views import VIEWS_CTE

    title = q.title_case("trim(crop_type, E' \\t\\r\\n')")
    crop = f"CASE {title} WHEN 'Corn' THEN 'Maize' ELSE {title} END"
    first = "first_row AS (SELECT * FROM clean_survey WHERE farm_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY farm_id ORDER BY source_row) = 1)"
    bounds = ", ".join(f"min({i}_min) AS {i}_min, max({i}_max) AS {i}_max" for _, _, _, i in OUTLOOK)
    counts = ", ".join(
        f"CASE WHEN max(i.{i}_min) IS NOT NULL THEN count_if(w.{m} < i.{i}_min) END AS {low}, "
        f"CASE WHEN max(i.{i}_max) IS NOT NULL THEN count_if(w.{m} > i.{i}_max) END AS {high}"
        for low, high, m, i in OUTLOOK
    )
    outlook = f"""WITH {VIEWS_CTE}, {first},
ideal AS (SELECT region_id, {crop} AS crop, {bounds} FROM dim_crops GROUP BY 1, 2),
newest AS (SELECT w.* FROM fact_weather w JOIN weather_responses r USING (response_id)
           QUALIFY rank() OVER (PARTITION BY w.region_id ORDER BY r.requested_at DESC, response_id DESC) = 1),
grown AS (SELECT f.farm_id, f.region_id, s.crop_type, {crop.replace('crop_type', 's.crop_type')} AS crop
          FROM dim_farms f JOIN first_row s USING (farm_id))
SELECT g.farm_id, g.crop_type, CAST(w.fetch_ts AS DATE) AS forecast_date, count(*) AS slots, {counts}
FROM grown g JOIN newest w ON g.region_id = w.region_id LEFT JOIN ideal i ON g.region_id = i.region_id AND g.crop = i.crop
WHERE w.fetch_ts IS NOT NULL GROUP BY 1, 2, 3"""
    half = "sin(radians(b.{0} - a.{0}) / 2) ** 2"
    arc = f"{half.format('latitude')} + cos(radians(a.latitude)) * cos(radians(b.latitude)) * {half.format('longitude')}"
    peers = f"""WITH {q.clean_survey_cte()}, {first},
farms AS (
  SELECT farm_id, {crop} AS crop_type, latitude, longitude, yield_kg_per_hectare AS y FROM first_row
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND y >= 0 AND isfinite(y) AND trim(crop_type, E' \\t\\r\\n') != ''
),
pairs AS (
  SELECT a.farm_id, b.y, CAST(round({2 * EARTH_RADIUS_M} * asin(sqrt(least({arc}, 1)))) AS BIGINT) AS d
  FROM farms a JOIN farms b ON a.crop_type = b.crop_type AND a.farm_id != b.farm_id
  QUALIFY row_number() OVER (PARTITION BY a.farm_id ORDER BY d, b.farm_id) <= 10
),
peers AS (SELECT farm_id, count(*) AS n, max(d) AS far, {q.mean('y')} AS mean FROM pairs GROUP BY 1)
SELECT farm_id, crop_type, y AS yield_kg_per_hectare, coalesce(n, 0) AS peers, far AS farthest_m, mean AS peer_yield, y / nullif(mean, 0) AS yield_ratio
FROM farms LEFT JOIN peers USING (farm_id)"""
    return outlook, peers


# Reference SQL: every farm joined to every slot, and to every other farm of its crop.
FARM_WEATHER_OUTLOOK_SQL, FARM_PEER_BENCHMARK_SQL = _advice_sql()
