"""Forecast the yield of crops still in the field from the harvests already brought in.

The model is a linear regression on five measures of the survey row. It is fitted from sums over all
harvests, so the driver only gets one row of them. A missing measure counts as an average one.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.numeric import clamp, exact_count, exact_mean, exact_total, nan_to_null
from furrow.operators.ids import dense_ids
from furrow.plans.readings import CLAMP_BANDS

MEASURES = tuple(raw for raw, *_ in CLAMP_BANDS)
MODEL = "mean_yield double, means array<double>, weights array<double>"
# Weights shrink as if this many harvests without any connection had been added.
SHRINKAGE = 10


def _known_yield() -> Column:
    y = nan_to_null("yield_kg_per_hectare")
    return F.when((y >= 0) & (y < float("inf")), y)


def _deviation(i: int, mean: float) -> Column:
    raw, _, low, high = CLAMP_BANDS[i]
    return F.coalesce(clamp(nan_to_null(raw), low, high) - F.lit(mean), F.lit(0.0))


def train(harvests: DataFrame) -> DataFrame:
    """One row with the model (see ``MODEL``), learned from survey rows of known yield. Without any, the
    mean yield is NULL."""
    known = harvests.withColumn("y", _known_yield()).where("y IS NOT NULL")
    bands = [clamp(nan_to_null(raw), low, high) for raw, _, low, high in CLAMP_BANDS]
    n, mean_yield, *means = known.agg(exact_count("y"), exact_mean("y"), *[exact_mean(b) for b in bands]).first()
    size = len(MEASURES)
    means = [0.0 if m is None else m for m in means]
    weights = np.zeros(size)
    if n:
        x = [_deviation(i, m) for i, m in enumerate(means)]
        pairs = [(i, j) for i in range(size) for j in range(i, size)]
        products = [x[i] * x[j] for i, j in pairs] + [v * (F.col("y") - F.lit(mean_yield)) for v in x]
        # Rounded products add up exactly, so the same harvests always give the same model.
        sums = known.agg(*[exact_total(F.round(p, 6)) for p in products]).first()
        squares = np.zeros((size, size))
        for (i, j), value in zip(pairs, sums):
            squares[i, j] = squares[j, i] = value
        shrunk = squares + np.diag(np.diag(squares) * SHRINKAGE / n + 1e-6)
        weights = np.nan_to_num(np.linalg.solve(shrunk, np.array(sums[len(pairs):])))
    return harvests.sparkSession.createDataFrame([(mean_yield, means, weights.tolist())], MODEL)


def predicted_yield(model: DataFrame) -> Column:
    """The yield that a model expects of a survey row; never negative, and NULL only from an empty model."""
    mean_yield, means, weights = model.first()
    total = F.lit(mean_yield).cast("double")
    for i, (mean, weight) in enumerate(zip(means, weights)):
        total = total + _deviation(i, mean) * F.lit(weight)
    return F.when(F.lit(mean_yield).isNotNull(), F.greatest(total, F.lit(0.0)))


def forecast_yields(clean_survey: DataFrame, warehouse, as_of: dt.date = dt.date(2024, 3, 15)) -> DataFrame:
    """Forecast every harvest dated ``as_of`` or later with a model of the earlier ones.

    The model is kept in the warehouse as the report yield_model and applied as read back. The report
    yield_forecast compares its mean squared error with that of always naming the earlier mean yield.
    """
    harvests = dense_ids(
        clean_survey.select("source_row", "farm_id", "crop_type", "harvest_date", "yield_kg_per_hectare", *MEASURES), ["source_row"], "yield_id"
    )
    warehouse.write_report("yield_model", train(harvests.where(F.col("harvest_date") < F.lit(as_of))))
    model = warehouse.read_report("yield_model")
    later = harvests.where(F.col("harvest_date") >= F.lit(as_of)).withColumn("predicted_yield", predicted_yield(model))
    known, mean = _known_yield(), F.lit(model.first()["mean_yield"]).cast("double")
    warehouse.write_report("yield_forecast", later.agg(
        F.count(known).alias("harvests"),
        F.avg((known - F.col("predicted_yield")) ** 2).alias("squared_error"),
        F.avg((known - mean) ** 2).alias("squared_error_of_mean"),
    ))
    return later.select(
        "yield_id", "farm_id", "crop_type", "harvest_date", F.col("yield_kg_per_hectare").alias("yield_kg_per_ha"), "predicted_yield"
    )
