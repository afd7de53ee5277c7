"""Recommend a crop from soil nutrients and climate.

The model describes each crop by the mean and spread of seven measures over its samples, and
recommends the crop under which a sample's measures are likeliest (Gaussian naive Bayes). A
missing measure says nothing and is left out. Means and spreads come from exact sums, so the same
samples always give the same model. It is a small table, one row per crop, that is stored as Parquet.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from furrow.functions.numeric import exact_count, exact_sum, ratio
from furrow.plans.outcomes import crop_name
from furrow.plans.survey import SAMPLE_MEASURES

# Share of the spread over all crops that is added to each crop's own, so that no spread is zero.
SMOOTHING = 0.01


@dataclass(frozen=True)
class CropModel:
    """Crops in order of their names, with their number of samples and the mean and variance of
    each measure (NaN where a crop has no value)."""

    crops: list[str]
    samples: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def save(self, spark: SparkSession, folder: str) -> None:
        rows = [(c, int(n), m.tolist(), v.tolist()) for c, n, m, v in zip(self.crops, self.samples, self.means, self.variances)]
        spark.createDataFrame(rows, "crop string, samples long, means array<double>, variances array<double>").coalesce(1).write.parquet(folder)

    @staticmethod
    def load(spark: SparkSession, folder: str) -> CropModel:
        rows = sorted(spark.read.parquet(folder).collect(), key=lambda r: r["crop"])
        size = (len(rows), len(SAMPLE_MEASURES))
        means, variances = (np.array([r[c] for r in rows], float).reshape(size) for c in ("means", "variances"))
        return CropModel([r["crop"] for r in rows], np.array([r["samples"] for r in rows], float), means, variances)

    def likeliest(self, measures: np.ndarray) -> np.ndarray:
        """The number of the likeliest crop for each row of measures; the first of several."""
        spread = np.nanmean(self.variances, 0, where=~np.isnan(self.variances)) if len(self.crops) else 0
        overall = np.nan_to_num(np.nanvar(self.means, 0) + spread) + 1e-9
        variances = np.where(np.isnan(self.variances), overall, self.variances + SMOOTHING * overall)
        score = np.tile(np.log(self.samples / self.samples.sum()), (len(measures), 1))
        for i in range(measures.shape[1]):
            x = measures[:, i, None]
            fit = -0.5 * (np.log(variances[:, i]) + (x - self.means[:, i]) ** 2 / variances[:, i])
            # A crop without values of a measure is taken to fit it as badly as an average one.
            average = -0.5 * (np.log(overall[i]) + 1)
            score += np.where(np.isnan(x), 0.0, np.where(np.isnan(fit), average, fit))
        return score.argmax(1)


def train(samples: DataFrame) -> CropModel:
    """Learn from samples with ``crop`` and the seven measures. The driver gets one row per crop."""
    sums = [x for m in SAMPLE_MEASURES for x in (
        ratio(exact_sum(m), exact_count(m)).alias(f"mean_{m}"),
        ratio(exact_sum(F.round(F.col(m) * F.col(m), 6)), exact_count(m)).alias(f"square_{m}"),
    )]
    rows = sorted(samples.where("crop IS NOT NULL").groupBy("crop").agg(F.count(F.lit(1)).alias("n"), *sums).collect(), key=lambda r: r["crop"])
    size = (len(rows), len(SAMPLE_MEASURES))
    means, squares = (np.array([[r[f"{k}_{m}"] for m in SAMPLE_MEASURES] for r in rows], float).reshape(size) for k in ("mean", "square"))
    return CropModel([r["crop"] for r in rows], np.array([r["n"] for r in rows], float), means, np.maximum(squares - means**2, 0))


def recommended(model: CropModel) -> Column:
    """The crop that a model recommends for the seven measures; NULL only from an empty model."""

    @pandas_udf("string")
    def choose(*measures: pd.Series) -> pd.Series:
        values = np.column_stack([m.to_numpy(float) for m in measures])
        if not model.crops:
            return pd.Series([None] * len(values), dtype=object)
        return pd.Series(model.crops, dtype=object).take(model.likeliest(values)).reset_index(drop=True)

    return choose(*SAMPLE_MEASURES)


def recommend_held_out(clean_samples: DataFrame, warehouse) -> DataFrame:
    """Recommend a crop for every fifth sample (by source_row) with a model that has not seen it.

    Samples whose seven measures all equal a held-out sample's are not learned from either. The
    model is stored in the warehouse's folder as ``crop_model`` and applied as read back; the share
    of right recommendations is kept as the report crop_recommender. Samples without a label drop out.
    """
    named = clean_samples.withColumn("crop", F.when(F.btrim("label", F.lit(" \t\r\n")) != "", crop_name("label"))).where("crop IS NOT NULL")
    held_out = named.where("source_row % 5 = 0")
    seen = held_out.select([F.col(m).alias(f"seen_{m}") for m in SAMPLE_MEASURES]).distinct()
    same = [F.col(m).eqNullSafe(F.col(f"seen_{m}")) for m in SAMPLE_MEASURES]
    model = train(named.where("source_row % 5 != 0").join(seen, same, "left_anti"))
    folder = f"{warehouse.location('crop_model')}"
    model.save(warehouse.spark, folder)
    out = held_out.select("source_row", "crop", recommended(CropModel.load(warehouse.spark, folder)).alias("recommended"))
    right = F.avg((F.col("crop") == F.col("recommended")).cast("double"))
    warehouse.write_report("crop_recommender", out.agg(F.count(F.lit(1)).alias("samples"), right.alias("share_right")))
    return out
