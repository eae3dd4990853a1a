"""Calibration: turning a model's scores into probabilities that can be taken at their word."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALIBRATED = "calibrated_probability"


def fit_calibration(scored: DataFrame, score: str = "score", label: str = "label") -> PipelineModel:
    """Learns from held-out rows how often each score comes true.

    Of all functions that never fall as the score rises, it is the one nearest to the labels
    in squared differences; it is linear between held-out scores and constant beyond them.
    Rows with equal scores are summed up first. A table without a scored row raises ValueError.
    """
    per_score = (
        scored.where(F.col(score).isNotNull())
        .groupBy(F.col(score).alias("raw_probability"))
        .agg(F.avg(label).alias("label"), F.count("*").cast("double").alias("rows"))
    )
    if per_score.isEmpty():
        raise ValueError("there are no held-out rows to calibrate scores with")
    isotonic = IsotonicRegression(featuresCol="raw_probability", labelCol="label", weightCol="rows", predictionCol=CALIBRATED)
    return PipelineModel(stages=[isotonic.fit(per_score)])


def calibrate(calibration: PipelineModel, scored: DataFrame) -> DataFrame:
    """Adds ``calibrated_probability`` to rows with a ``raw_probability``; NULL stays NULL."""
    raw = F.col("raw_probability")
    # The model reads numbers only; what it makes of a missing one is dropped again.
    filled = scored.withColumns({"_known": raw.isNotNull(), "raw_probability": F.coalesce(raw, F.lit(0.0))})
    found = F.least(F.greatest(F.col(CALIBRATED), F.lit(0.0)), F.lit(1.0))
    known = {"raw_probability": F.when(F.col("_known"), raw), CALIBRATED: F.when(F.col("_known"), found)}
    return calibration.transform(filled).withColumns(known).drop("_known")


def calibration_report(calibration: PipelineModel, scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row: held-out rows, and the mean squared difference from their labels before and after."""
    both = calibrate(calibration, scored.select(F.col(label).alias("label"), F.col(score).alias("raw_probability")))
    return both.agg(
        F.count("raw_probability").alias("held_out_rows"),
        F.avg((F.col("raw_probability") - F.col("label")) ** 2).alias("squared_difference_before"),
        F.avg((F.col(CALIBRATED) - F.col("label")) ** 2).alias("squared_difference_after"),
    )
