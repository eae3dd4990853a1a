"""The project's end-to-end flows: prepare and split, train and save, reload and evaluate.

Each stage hands over only through what it writes (split tables, a stored
model, reports), so each can run as its own process.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity import columns as C
from polarity.functions import dates
from polarity.operators import metrics, profile
from polarity.operators.features import with_term_counts
from polarity.operators.prepare import numeric_complete, prepare_posts, with_clean_text
from polarity.operators.sampling import fold_rows, sample_rows, split_rows
from polarity.operators.scoring import with_positive_probability
from polarity.plans.training import (
    FitReport,
    fit_sentiment_model,
    fit_sentiment_models,
    load_model,
    logistic_regression,
    save_model,
)
from polarity.sources.sinks import write_json_record, write_parquet

METRIC_KEYS = ["AUC", "f1_score", "accuracy", "precision", "recall"]
METRICS_DDL = "AUC double, f1_score double, accuracy double, precision double, recall double"


def prepare_training_splits(
    raw: DataFrame, splits_dir: str, fraction: float = C.TRAIN_FRACTION, seed: int = C.SPLIT_SEED
) -> DataFrame:
    """Cleans raw posts, splits them about ``fraction``/rest and writes each split as Parquet.

    The splits land in ``<splits_dir>/split=train`` and ``split=test`` in one
    pass, replacing earlier output. Returns the union of both as written.
    """
    split = split_rows(prepare_posts(raw), fraction, seed)
    write_parquet(split, splits_dir, partition_by=["split"])
    return read_splits(raw.sparkSession, splits_dir)


def read_splits(spark: SparkSession, splits_dir: str) -> DataFrame:
    return spark.read.parquet(splits_dir).select(*C.PREPARED_COLUMNS, "split")


def read_split(spark: SparkSession, splits_dir: str, name: str) -> DataFrame:
    """One split; the filter prunes the other split's folder."""
    return spark.read.parquet(splits_dir).where(F.col("split") == name).select(*C.PREPARED_COLUMNS)


def train_and_save(
    spark: SparkSession,
    splits_dir: str,
    stop_words: Sequence[str],
    model_dir: str,
    use_numeric: bool = True,
    estimator: Estimator | None = None,
) -> tuple[PipelineModel, FitReport]:
    """Fits the model on the train split only and stores it, replacing any earlier one."""
    model, report = fit_sentiment_model(read_split(spark, splits_dir, "train"), stop_words, estimator, use_numeric)
    save_model(model, model_dir)
    return model, report


def fit_report_frame(spark: SparkSession, report: FitReport, with_skipped: bool = True) -> DataFrame:
    cols = ["train_rows", *(["skipped_rows"] if with_skipped else []), "feature_count", "iterations"]
    row = {
        "train_rows": report.train_rows,
        "skipped_rows": report.skipped_rows,
        "feature_count": report.feature_count,
        "iterations": report.iterations,
    }
    ddl = {"train_rows": "bigint", "skipped_rows": "bigint", "feature_count": "int", "iterations": "int"}
    return spark.createDataFrame([tuple(row[c] for c in cols)], ", ".join(f"{c} {ddl[c]}" for c in cols))


def scored_for_metrics(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """(label, score, prediction) of the rows the model can score; prediction is 1 when score > 0.5.

    The scores are checkpointed before rows without a score are dropped, so the
    model runs once per row: a filter on the score ahead of the checkpoint would
    be pushed down to the model and score every row twice.
    """
    p = with_positive_probability(model, prepared).select(
        F.col("label"),
        F.col("p_positive").alias("score"),
        (F.col("p_positive") > 0.5).cast("int").alias("prediction"),
    )
    return p.checkpoint(eager=True).where(F.col("score").isNotNull())


def evaluate_model(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """The five report metrics of ``model`` on ``prepared`` rows, as one row.

    The scored rows are checkpointed once, since every metric reads them.
    """
    return metrics.evaluation_report(scored_for_metrics(model, prepared))


def evaluate_saved_model(
    spark: SparkSession, splits_dir: str, model_dir: str, metrics_path: str, confusion_dir: str
) -> DataFrame:
    """Reloads the stored model, scores the test split and writes the reports.

    Writes the metrics as one JSON object with keys AUC, f1_score, accuracy,
    precision and recall, and the confusion matrix as Parquet. Returns the
    metrics as written, as one row (auc, f1_score, accuracy, precision, recall).
    """
    model = load_model(model_dir)
    scored = scored_for_metrics(model, read_split(spark, splits_dir, "test"))
    write_json_record(metrics.evaluation_report(scored), metrics_path)
    write_parquet(metrics.confusion_matrix(scored), confusion_dir)
    written = spark.read.schema(METRICS_DDL).json(metrics_path)
    return written.select(F.col("AUC").alias("auc"), *METRIC_KEYS[1:])


def retrain_and_report(
    raw: DataFrame,
    stop_words: Sequence[str],
    splits_dir: str,
    model_dir: str,
    metrics_path: str,
    confusion_dir: str,
) -> DataFrame:
    """The whole flow: split and write, train and save, reload and evaluate, write reports.

    Returns split sizes and the five metrics as one row.
    """
    spark = raw.sparkSession
    prepare_training_splits(raw, splits_dir)
    train_and_save(spark, splits_dir, stop_words, model_dir)
    report = evaluate_saved_model(spark, splits_dir, model_dir, metrics_path, confusion_dir)
    return with_split_sizes(spark.read.parquet(splits_dir), report)


def with_split_sizes(split: DataFrame, one_row: DataFrame) -> DataFrame:
    """``train_rows`` and ``test_rows`` of a split table, followed by the columns of a one-row table."""
    sizes = split.groupBy().pivot("split", ["train", "test"]).count()
    extra = [one_row.select(c).scalar().alias(c) for c in one_row.columns]
    return sizes.select(
        F.coalesce(F.col("train"), F.lit(0)).alias("train_rows"),
        F.coalesce(F.col("test"), F.lit(0)).alias("test_rows"),
        *extra,
    )


def compare_feature_sets(spark: SparkSession, splits_dir: str, stop_words: Sequence[str]) -> DataFrame:
    """Text-only and text-plus-numeric models fitted on one train split, compared on its test split."""
    train = read_split(spark, splits_dir, "train")
    test = read_split(spark, splits_dir, "test")
    rows = []
    for variant, use_numeric in (("text_only", False), ("text_numeric", True)):
        model, _ = fit_sentiment_model(train, stop_words, use_numeric=use_numeric)
        scored = scored_for_metrics(model, test)
        report = metrics.evaluation_report(scored)
        rows.append(
            report.select(
                F.lit(variant).alias("variant"),
                F.lit(scored.count()).cast("long").alias("test_rows"),
                F.col("AUC").alias("auc"),
                "f1_score",
                "accuracy",
            )
        )
    return rows[0].unionByName(rows[1])


def compare_estimators(
    spark: SparkSession, splits_dir: str, stop_words: Sequence[str], estimators: dict[str, Estimator], model_dir: str
) -> DataFrame:
    """Ends the feature stages in each classifier, evaluates all on one test split and stores the best.

    The best has the highest AUC; of equal ones the first by name.
    """
    train, test = read_split(spark, splits_dir, "train"), read_split(spark, splits_dir, "test")
    names = sorted(estimators)
    fitted = fit_sentiment_models(train, stop_words, [estimators[name] for name in names])
    rows, models = [], {name: model for name, (model, _) in zip(names, fitted)}
    for name in names:
        scored = scored_for_metrics(models[name], test)
        report = metrics.evaluation_report(scored).first()
        rows.append((name, scored.count(), report["AUC"], report["f1_score"], report["accuracy"]))
    best = max(rows, key=lambda row: -1.0 if row[2] is None else row[2])[0]
    save_model(models[best], model_dir)
    return spark.createDataFrame(
        [(*row, row[0] == best) for row in rows],
        "estimator string, test_rows bigint, auc double, f1_score double, accuracy double, best boolean",
    )


def tune_penalty(
    train: DataFrame,
    stop_words: Sequence[str],
    model_dir: str,
    penalties: Sequence[float] = (0.01, 0.1, 1.0),
    folds: int = 3,
    seed: int = C.SPLIT_SEED,
) -> DataFrame:
    """Chooses the logistic regression's L2 penalty by cross-validation and stores the model with it.

    Each fold is scored by models fitted on the others, features and class weights included;
    the penalties share a fold's features. Returns penalty, mean_auc and min_auc over the
    folds and chosen: the highest mean, of equal ones the larger penalty. A fold with one
    label has no AUC and does not count. The chosen penalty is then fitted on all rows.
    """
    folded = fold_rows(train.where(numeric_complete(list(C.NUMERIC_COLS))), folds, seed)
    rows = with_term_counts(folded, stop_words).select("tf", *C.NUMERIC_COLS, C.LABEL_COL, "fold").persist(StorageLevel.MEMORY_AND_DISK)
    aucs: dict[float, list[float]] = {float(penalty): [] for penalty in penalties}
    estimators = [logistic_regression(penalty=penalty) for penalty in aucs]
    for fold in range(folds):
        fitted = fit_sentiment_models(rows.where(F.col("fold") != fold).drop("fold"), stop_words, estimators)
        held_out = rows.where(F.col("fold") == fold).drop("fold")
        for found, (model, _) in zip(aucs.values(), fitted):
            auc = metrics.roc_auc(scored_for_metrics(model, held_out)).first()["auc"]
            found += [auc] if auc is not None else []
    means = {penalty: sum(found) / len(found) if found else None for penalty, found in aucs.items()}
    chosen = max(means, key=lambda penalty: (-1.0 if means[penalty] is None else means[penalty], penalty))
    model, _ = fit_sentiment_model(rows.drop("fold"), stop_words, logistic_regression(penalty=chosen))
    rows.unpersist()
    save_model(model, model_dir)
    return train.sparkSession.createDataFrame(
        [(penalty, means[penalty], min(found, default=None), penalty == chosen) for penalty, found in aucs.items()],
        "penalty double, mean_auc double, min_auc double, chosen boolean",
    )


def promote_retrained_model(
    stored: PipelineModel, train: DataFrame, added: DataFrame, test: DataFrame, stop_words: Sequence[str], serving_dir: str
) -> DataFrame:
    """Retrains on ``train`` and ``added`` rows and puts the new model into service if it is no worse.

    Both models score ``test``; the candidate wins if neither its AUC nor its weighted F1 is
    lower than the stored model's. The winner is the model in ``serving_dir`` afterwards; a
    run that breaks off leaves the model that was there. Returns one row per model: model
    ('stored', 'candidate'), train_rows, test_rows, auc, f1_score, accuracy, serving.
    """
    complete = numeric_complete(list(C.NUMERIC_COLS))
    columns = [C.TEXT_COL, *C.NUMERIC_COLS, C.LABEL_COL]
    candidate, report = fit_sentiment_model(train.select(*columns).unionByName(added.select(*columns)), stop_words)
    models = {"stored": (stored, train.where(complete).count()), "candidate": (candidate, report.train_rows)}
    rows = {}
    for name, (model, train_rows) in models.items():
        scored = scored_for_metrics(model, test)
        found = metrics.evaluation_report(scored).first()
        rows[name] = (name, train_rows, scored.count(), found["AUC"], found["f1_score"], found["accuracy"])

    def known(value: float | None) -> float:
        return -1.0 if value is None else value

    better = all(known(new) >= known(old) for new, old in zip(rows["candidate"][3:5], rows["stored"][3:5]))
    winner = "candidate" if better else "stored"
    save_model(models[winner][0], serving_dir)
    return train.sparkSession.createDataFrame(
        [(*row, name == winner) for name, row in rows.items()],
        "model string, train_rows bigint, test_rows bigint, auc double, f1_score double, accuracy double, serving boolean",
    )


def monthly_backtest(posts: DataFrame, stop_words: Sequence[str], time_col: str = "posted_at") -> DataFrame:
    """For each month but the first, how well a model fitted on all earlier months does on it.

    ``posts`` are prepared posts with their time. Rows with a NULL numeric feature are left
    out. Returns month (its first day), train_rows, test_rows, auc, f1_score and accuracy.
    All three are NULL where the earlier rows have one label only, ``auc`` also where the
    month's rows do.
    """
    spark = posts.sparkSession
    month = F.trunc(dates.utc_day(time_col), "month")
    # Rows are left out after they are stored: a filter before that would clean every text twice.
    hashed = with_term_counts(posts.withColumn("month", month), stop_words).select("tf", *C.NUMERIC_COLS, C.LABEL_COL, "month")
    hashed = hashed.persist(StorageLevel.MEMORY_AND_DISK)
    rows = hashed.where(numeric_complete(list(C.NUMERIC_COLS)))
    months = rows.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.min(C.LABEL_COL).alias("lo"), F.max(C.LABEL_COL).alias("hi"))
    months = months.orderBy("month").collect()
    found = []
    for at in range(1, len(months)):
        earlier, this = months[:at], months[at]
        report = {"AUC": None, "f1_score": None, "accuracy": None}
        if min(m["lo"] for m in earlier) != max(m["hi"] for m in earlier):
            model, _ = fit_sentiment_model(rows.where(F.col("month") < this["month"]).drop("month"), stop_words)
            report = evaluate_model(model, rows.where(F.col("month") == this["month"]).drop("month")).first()
        found.append((this["month"], sum(m["rows"] for m in earlier), this["rows"], report["AUC"], report["f1_score"], report["accuracy"]))
    hashed.unpersist()
    return spark.createDataFrame(found, "month date, train_rows bigint, test_rows bigint, auc double, f1_score double, accuracy double")


def find_mislabelled_posts(
    posts: DataFrame,
    stop_words: Sequence[str],
    review_dir: str,
    folds: int = 3,
    threshold: float = 0.7,
    seed: int = C.SPLIT_SEED,
) -> DataFrame:
    """Posts beside the probability that a model which never saw their text gives to their label.

    Every post is scored by a model fitted on the other folds; equal texts share a fold.
    Returns one row per id, clean_text and label, with the lowest ``label_probability`` of its
    copies and ``suspect``, true where that is under 1 - ``threshold``. Suspect posts are
    written to ``review_dir``, replacing earlier ones. Posts with a NULL numeric feature are
    left out.
    """
    fold = F.pmod(F.xxhash64(C.TEXT_COL, F.lit(seed)), F.lit(folds))
    # Rows are left out after they are stored: a filter before that would clean every text twice.
    hashed = with_term_counts(posts.withColumn("fold", fold), stop_words).persist(StorageLevel.MEMORY_AND_DISK)
    rows = hashed.where(numeric_complete(list(C.NUMERIC_COLS)))
    parts = []
    for held_out in [row["fold"] for row in rows.select("fold").distinct().orderBy("fold").collect()]:
        model, _ = fit_sentiment_model(rows.where(F.col("fold") != held_out).drop("fold"), stop_words)
        parts.append(with_positive_probability(model, rows.where(F.col("fold") == held_out)))
    given = F.when(F.col(C.LABEL_COL) == 1, F.col("p_positive")).otherwise(1 - F.col("p_positive"))
    scored = reduce(DataFrame.unionByName, parts) if parts else rows.withColumn("p_positive", F.lit(None).cast("double"))
    judged = (
        scored.groupBy("id", C.TEXT_COL, C.LABEL_COL)
        .agg(F.min(given).alias("label_probability"))
        .withColumn("suspect", F.col("label_probability") < 1 - threshold)
        .checkpoint(eager=True)
    )
    hashed.unpersist()
    write_parquet(judged.where("suspect").drop("suspect"), review_dir)
    return judged


def model_round_trip(model: PipelineModel, prepared: DataFrame, model_dir: str) -> DataFrame:
    """Scores every row with the in-memory model and with the same model saved and loaded again."""
    save_model(model, model_dir)
    reloaded = load_model(model_dir)
    before = with_positive_probability(model, prepared, "p_before")
    after = with_positive_probability(reloaded, before, "p_after")
    return after.select("id", "p_before", "p_after")


def train_on_labelled_text(
    labelled: DataFrame,
    stop_words: Sequence[str],
    fraction: float = C.TRAIN_FRACTION,
    seed: int = C.SPLIT_SEED,
) -> DataFrame:
    """Text-only training and evaluation on any (id, text, label) table.

    The text is cleaned like posts, split like posts, and the text-only model
    is fitted on the train part and evaluated on the test part.
    """
    cleaned = with_clean_text(labelled).select("id", "clean_text", F.col("label").cast("int").alias("label"))
    split = split_rows(cleaned, fraction, seed).checkpoint(eager=True)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model, _ = fit_sentiment_model(train, stop_words, use_numeric=False)
    scored = scored_for_metrics(model, test)
    report = metrics.evaluation_report(scored).select(
        F.col("AUC").alias("auc"), "f1_score", "accuracy", "precision", "recall"
    )
    return with_split_sizes(split, report)


def explore_post_sample(prepared: DataFrame, fraction: float = C.SAMPLE_FRACTION, seed: int = C.SPLIT_SEED, bins: int = 20) -> DataFrame:
    """The counts behind the exploration plots, over a seeded sample of prepared posts.

    One long table ``plot, value, label, posts``: posts per hour, per weekday
    and per exclamation count and label, and equal-width histograms of cleaned
    length and word count (``value`` is then the bin's lower edge).
    """
    sample = sample_rows(prepared, fraction, seed).checkpoint(eager=True)

    def counts(col: str, plot: str, by_label: bool = False) -> DataFrame:
        grouped = profile.count_by(sample, col, *(["label"] if by_label else []))
        return grouped.select(
            F.lit(plot).alias("plot"),
            F.col(col).cast("double").alias("value"),
            (F.col("label") if by_label else F.lit(None)).cast("int").alias("label"),
            "posts",
        )

    def histogram(col: str) -> DataFrame:
        h = profile.equal_width_histogram(sample, col, bins)
        return h.select(
            F.lit(col).alias("plot"), F.col("lower").alias("value"), F.lit(None).cast("int").alias("label"), "posts"
        )

    parts = [counts("hour", "hour"), counts("dayofweek", "dayofweek"), histogram("char_count"),
             histogram("total_words"), counts("num_exclaim", "num_exclaim", by_label=True)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
