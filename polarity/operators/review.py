"""What people should look at next: requests to label."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.columns import NUMERIC_COLS
from polarity.operators.prepare import numeric_complete
from polarity.operators.scoring import with_positive_probability
from polarity.operators.topk import top_k_per_group
from polarity.plans.training import uses_numeric


def labelling_queue(model: PipelineModel, requests: DataFrame, labelled: DataFrame, k: int = 100) -> DataFrame:
    """Per channel the ``k`` requests that the model is least sure of, the least sure first.

    ``requests`` holds one prepared row per request, ``labelled`` the clean_text of everything
    that has a label. Left out are requests that the model cannot score, that have no text
    left after cleaning or whose text has a label. Of equal texts, whatever their channel,
    only the earliest request stays. Requests are scored after that, not before.
    """
    scorable = numeric_complete(list(NUMERIC_COLS)) if uses_numeric(model) else F.lit(True)
    ready = requests.where(scorable & (F.col("clean_text") != ""))
    earliest = F.min_by(F.struct(*requests.columns), F.struct("received_at", "request_id"))
    first = ready.groupBy("clean_text").agg(earliest.alias("_first")).select("_first.*")
    unlabelled = first.join(labelled.select("clean_text").distinct(), "clean_text", "left_anti")
    scored = with_positive_probability(model, unlabelled).withColumn("_doubt", F.abs(F.col("p_positive") - 0.5))
    best = top_k_per_group(scored, ["channel"], [F.col("_doubt"), F.col("request_id")], k, salt_cols=["request_id"])
    return best.select("channel", "rank", "request_id", "clean_text", F.round("p_positive", 5).alias("positive_probability"))
