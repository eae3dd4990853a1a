"""Scoring prepared posts with a fitted model and shaping the result record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarity.columns import NUMERIC_COLS
from polarity.operators.features import TEXT_STAGES
from polarity.operators.prepare import numeric_complete
from polarity.plans.training import uses_numeric

RESULT_COLUMNS = ["predicted_label", "positive_probability", "sentiment"]


def with_positive_probability(model: PipelineModel, prepared: DataFrame, out_col: str = "p_positive") -> DataFrame:
    """Adds the unrounded class-1 probability ``1 / (1 + exp(-z))`` from the model's margin z.

    A classifier without a probability, such as a linear SVM, gives the same function of its
    margin: it ranks rows and lies above 0.5 for class 1, but is not calibrated.
    Rows lacking a numeric feature the model needs get NULL instead of NaN.
    Only the input columns and the probability are kept. Rows that have their term counts
    (``tf``) need no text.
    """
    if "tf" in prepared.columns:
        scored = PipelineModel(stages=model.stages[TEXT_STAGES:]).transform(prepared)
    else:
        scored = model.transform(prepared)
    if "probability" in scored.columns:
        p = vector_to_array(F.col("probability"))[1]
    else:
        p = 1 / (1 + F.exp(-vector_to_array(F.col("rawPrediction"))[1]))
    if uses_numeric(model):
        p = F.when(numeric_complete(list(NUMERIC_COLS)), p)
    return scored.select(*[F.col(c) for c in prepared.columns], p.alias(out_col))


def result_columns(p: Column) -> list[Column]:
    """predicted_label (1 when p > 0.5), positive_probability (p rounded half up to 5 places), sentiment."""
    label = F.when(p.isNull(), F.lit(None)).when(p > 0.5, F.lit(1)).otherwise(F.lit(0)).cast("int")
    sentiment = F.when(label == 1, F.lit("Positive")).when(label == 0, F.lit("Negative"))
    return [label.alias("predicted_label"), F.round(p, 5).alias("positive_probability"), sentiment.alias("sentiment")]


def sentiment_result(df: DataFrame, p_col: str = "p_positive", keep: Sequence[str] = ("id",), with_json: bool = False) -> DataFrame:
    """The result record per row: ``keep`` columns, predicted label, rounded probability, sentiment.

    With ``with_json`` adds ``result_json``, the same three values as a JSON
    object with keys label, positive_probability and sentiment.
    """
    out = df.select(*keep, *result_columns(F.col(p_col)))
    if with_json:
        record = F.struct(
            F.col("predicted_label").alias("label"), F.col("positive_probability"), F.col("sentiment")
        )
        out = out.withColumn("result_json", F.to_json(record))
    return out


def score_posts(model: PipelineModel, prepared: DataFrame, keep: Sequence[str] = ("id", "label")) -> DataFrame:
    """Scores prepared posts: ``keep`` columns that exist, then the three result columns."""
    present = [c for c in keep if c in prepared.columns]
    return sentiment_result(with_positive_probability(model, prepared), keep=present)
