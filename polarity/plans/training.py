"""Fitting, saving and loading the sentiment model.

The model is a stock ``PipelineModel``: tokenizer, stop-word filter, hashing,
IDF, optionally numeric packing and scaling and final assembly, then the
classifier. Feature statistics are fitted first; the classifier is then fitted
on the feature vectors with their 65,541 attribute names dropped from the
schema, which keeps planning and task serialisation light.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import StandardScalerModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from polarity import columns as C
from polarity.operators.features import fit_and_featurize, with_term_counts
from polarity.operators.prepare import numeric_complete
from polarity.operators.weights import class_weights


#: The record that names a store's current model.
PUBLISHED_DDL = "number int, version string"


@dataclass(frozen=True)
class FitReport:
    """What a fit used: rows fitted, rows skipped for a NULL numeric feature, vector width, iterations."""

    train_rows: int
    skipped_rows: int
    feature_count: int
    iterations: int | None


def logistic_regression(
    weight_col: str = C.WEIGHT_COL, label_col: str = C.LABEL_COL, penalty: float = C.REG_PARAM
) -> LogisticRegression:
    """The shipped classifier: weighted, L2 0.1 on standardised coefficients, intercept, 100 iterations."""
    return LogisticRegression(
        featuresCol="features",
        labelCol=label_col,
        weightCol=weight_col,
        maxIter=C.MAX_ITER,
        regParam=penalty,
        elasticNetParam=C.ELASTIC_NET_PARAM,
        tol=C.TOLERANCE,
        fitIntercept=True,
        standardization=True,
    )


def naive_bayes(weight_col: str = C.WEIGHT_COL, label_col: str = C.LABEL_COL) -> NaiveBayes:
    """Multinomial naive Bayes with additive smoothing 1.0, rows weighted by class weight."""
    return NaiveBayes(
        featuresCol="features", labelCol=label_col, weightCol=weight_col, smoothing=1.0, modelType="multinomial"
    )


def uses_numeric(model: PipelineModel) -> bool:
    """True when the model scales numeric features, so rows need all of them."""
    return any(isinstance(s, StandardScalerModel) for s in model.stages)


def fit_sentiment_model(
    train: DataFrame,
    stop_words: Sequence[str],
    estimator: Estimator | None = None,
    use_numeric: bool = True,
    label_col: str = C.LABEL_COL,
    weight_col: str = C.WEIGHT_COL,
) -> tuple[PipelineModel, FitReport]:
    """Fits feature statistics and the classifier on prepared training rows.

    Rows with a NULL numeric feature are left out (and counted) when numeric
    features are used. Class weights are computed over the fitted rows. Any
    Spark ML classifier can end the pipeline; the default is the shipped
    logistic regression.
    """
    estimator = estimator if estimator is not None else logistic_regression(weight_col, label_col)
    return fit_sentiment_models(train, stop_words, [estimator], use_numeric, label_col, weight_col)[0]


def fit_sentiment_models(
    train: DataFrame,
    stop_words: Sequence[str],
    estimators: Sequence[Estimator],
    use_numeric: bool = True,
    label_col: str = C.LABEL_COL,
    weight_col: str = C.WEIGHT_COL,
) -> list[tuple[PipelineModel, FitReport]]:
    """Ends the same feature stages in each classifier; the features are fitted and computed once.

    ``train`` is read once, unless its rows have their term counts already.
    """
    complete = numeric_complete(list(C.NUMERIC_COLS)) if use_numeric else F.lit(True)
    hashed = train
    if "tf" not in train.columns:
        needed = dict.fromkeys([C.TEXT_COL, *(C.NUMERIC_COLS if use_numeric else []), label_col])
        hashed = with_term_counts(train.select(*needed), stop_words).drop(C.TEXT_COL).persist(StorageLevel.MEMORY_AND_DISK)
    counts = hashed.agg(F.count(F.lit(1)).alias("all"), F.count_if(complete).alias("kept")).first()
    rows = class_weights(hashed.where(complete), label_col, weight_col)
    features, featured, _ = fit_and_featurize(rows, stop_words, use_numeric)
    # A classifier reads its input once per iteration, so the vectors are
    # persisted; once they are materialised the hashed counts are released.
    vectors = (
        featured.select("features", F.col(label_col).cast("double").alias(label_col), weight_col)
        .withMetadata("features", {})
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        vectors.count()
        if hashed is not train:
            hashed.unpersist()
        fitted = [_fit_classifier(estimator, vectors, label_col, weight_col) for estimator in estimators]
    finally:
        if hashed is not train:
            hashed.unpersist()
        vectors.unpersist()
    width = C.NUM_BUCKETS + (len(C.NUMERIC_COLS) if use_numeric else 0)
    return [
        (
            PipelineModel(stages=[*features.stages, classifier]),
            FitReport(int(counts["kept"]), int(counts["all"] - counts["kept"]), width, _iterations(classifier)),
        )
        for classifier in fitted
    ]


def _fit_classifier(estimator: Estimator, vectors: DataFrame, label_col: str, weight_col: str) -> Model:
    columns = {"featuresCol": "features", "labelCol": label_col}
    # Some classifiers list the parameter but cannot take it.
    if hasattr(estimator, "setWeightCol"):
        columns["weightCol"] = weight_col
    return estimator.copy().setParams(**columns).fit(vectors)


def _iterations(classifier: Model) -> int | None:
    if not getattr(classifier, "hasSummary", False):
        return None
    summary = classifier.summary() if callable(classifier.summary) else classifier.summary
    return int(summary.totalIterations)


def save_model(model: PipelineModel, path: str) -> None:
    """Stores the model at ``path`` and makes it the one that is loaded from there.

    Every model gets a folder of its own, which a last, small write names as the current one.
    A save that breaks off before that leaves the earlier model in use. Earlier models stay.
    """
    spark = SparkSession.getActiveSession()
    version = uuid.uuid4().hex
    model.save(f"{path}/versions/{version}")
    latest = _published(spark, path)
    record = [((latest["number"] if latest else 0) + 1, version)]
    spark.createDataFrame(record, PUBLISHED_DDL).coalesce(1).write.mode("append").parquet(f"{path}/published")


def _published(spark: SparkSession, path: str) -> Row | None:
    try:
        return spark.read.schema(PUBLISHED_DDL).parquet(f"{path}/published").orderBy(F.desc("number"), "version").first()
    except AnalysisException:  # nothing was ever stored there
        return None


def model_stored(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` has a model that can be loaded."""
    return _published(spark, path) is not None


def load_model(path: str) -> PipelineModel:
    """The model last stored at ``path``."""
    latest = _published(SparkSession.getActiveSession(), path)
    if latest is None:
        raise FileNotFoundError(f"no model is stored at {path}")
    return PipelineModel.load(f"{path}/versions/{latest['version']}")
