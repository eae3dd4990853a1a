"""Evaluation of scored tables: outcome counts, precision, recall, F1, ROC and AUC.

Count-based metrics come from one grouped pass into a small (label, prediction)
table. The exact ROC curve needs running sums over scores in order; they are
computed per score bucket (buckets cut at approximate quantiles of the distinct
scores) plus bucket offsets, so no window ever holds the whole table in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)

# Score buckets for the running sums of the ROC curve.
ROC_BUCKETS = 1024


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def score_cells(scored: DataFrame, label: str = "label", prediction: str = "prediction", score: str | None = None) -> DataFrame:
    """Rows per (label, prediction[, score]) combination, NULLs kept as their own values.

    Every count-based metric, and with a score the ROC curve, is derived from
    this one aggregation; when several metrics are computed together they share
    its shuffle, so the scored input is evaluated once.
    """
    keys = [_c(label).cast("int").alias("label"), _c(prediction).cast("int").alias("prediction")]
    if score is not None:
        keys.append(_c(score).cast("double").alias("score"))
    return scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _outcomes(cells: DataFrame) -> DataFrame:
    y, p, n = F.col("label"), F.col("prediction"), F.col("n")

    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    return cells.agg(
        total((y == 1) & (p == 1)).alias("tp"),
        total((y == 0) & (p == 0)).alias("tn"),
        total((y == 0) & (p == 1)).alias("fp"),
        total((y == 1) & (p == 0)).alias("fn"),
        total(y == p).alias("correct"),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("rows"),
    )


def outcome_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tp, tn, fp, fn for class 1; rows with a label or prediction outside {0, 1} count nowhere."""
    return _outcomes(score_cells(scored, label, prediction)).select("tp", "tn", "fp", "fn")


def precision_positive(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tp / (tp + fp), 0.0 when nothing is predicted positive."""
    o = outcome_counts(scored, label, prediction)
    return o.select(_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))


def recall_positive(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tp / (tp + fn), 0.0 when no row is labelled positive."""
    o = outcome_counts(scored, label, prediction)
    return o.select(_ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


def _accuracy(cells: DataFrame) -> DataFrame:
    o = _outcomes(cells)
    return o.select(F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double")).alias("accuracy"))


def accuracy_rate(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label, unweighted; NULL for no rows."""
    return _accuracy(score_cells(scored, label, prediction))


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair, both as integers."""
    return score_cells(scored, label, prediction)


def _weighted_f1(cells: DataFrame) -> DataFrame:
    pairs = cells.groupBy("label", "prediction").agg(F.sum("n").alias("n")).where(F.col("label").isNotNull())
    zero = F.lit(0).cast("long")
    contributions = pairs.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("label").alias("c"),
                    F.col("n").alias("labelled"),
                    F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(zero).alias("tp"),
                    zero.alias("predicted"),
                ),
                F.struct(
                    F.col("prediction").alias("c"),
                    zero.alias("labelled"),
                    zero.alias("tp"),
                    F.col("n").alias("predicted"),
                ),
            )
        ).alias("_x")
    ).select("_x.*")
    per_class = contributions.groupBy("c").agg(
        F.sum("labelled").alias("labelled"), F.sum("tp").alias("tp"), F.sum("predicted").alias("predicted")
    )
    f1 = _ratio(2 * F.col("tp"), F.col("labelled") + F.col("predicted"))
    return per_class.where(F.col("labelled") > 0).agg(
        F.try_divide(F.sum(F.col("labelled") * f1), F.sum("labelled").cast("double")).alias("f1_score")
    )


def weighted_f1(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """F1 per true class, averaged with the classes' row shares as weights.

    Each (label, prediction, n) cell feeds its label's row count and true
    positives and its prediction's predicted count; F1_c = 2 tp / (labelled +
    predicted). Classes only ever predicted weigh nothing.
    """
    return _weighted_f1(score_cells(scored, label, prediction))


def confusion_matrix(
    scored: DataFrame, label: str = "label", prediction: str = "prediction", classes: Sequence[int] = (0, 1)
) -> DataFrame:
    """One row per label that occurs, ascending, with a count column per predicted class.

    The class columns are fixed up front, so a class never predicted still has
    its column, filled with 0.
    """
    pairs = scored.select(_c(label).cast("int").alias("label"), _c(prediction).cast("int").alias("predicted"))
    names = [str(c) for c in classes]
    return (
        pairs.groupBy("label")
        .pivot("predicted", list(classes))
        .count()
        .na.fill(0, names)
        .select("label", *[F.col(f"`{n}`").cast("long").alias(n) for n in names])
        .orderBy("label")
    )


def _totals_from_cells(cells: DataFrame) -> DataFrame:
    """Per distinct score: positives and negatives.

    Rows with a NULL label or score count as neither, through conditional sums
    rather than a filter: a filter on the score would be pushed down to where
    the score is computed and evaluate it twice.
    """
    y, n = F.col("label"), F.col("n")
    known = F.col("score").isNotNull()
    return cells.groupBy("score").agg(
        F.coalesce(F.sum(F.when(known & (y == 1), n)), F.lit(0)).alias("pos"),
        F.coalesce(F.sum(F.when(known & (y == 0), n)), F.lit(0)).alias("neg"),
    )


def _score_totals(scored: DataFrame, label: str, score: str) -> DataFrame:
    """Per distinct score of ``scored``: positives and negatives."""
    y, s = _c(label), _c(score)
    cells = scored.groupBy(y.cast("int").alias("label"), s.cast("double").alias("score")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return _totals_from_cells(cells)


def _bucket_of(value: Column, cuts: Column, steps: int) -> Column:
    """Number of entries of the sorted array ``cuts`` that are <= value (binary search)."""

    def step(acc, _i):
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        right = F.struct((mid + 1).alias("lo"), acc["hi"].alias("hi"))
        left = F.struct(acc["lo"].alias("lo"), mid.alias("hi"))
        return F.when(acc["lo"] >= acc["hi"], acc).when(F.element_at(cuts, mid + 1) <= value, right).otherwise(left)

    start = F.struct(F.lit(0).alias("lo"), F.size(cuts).alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda acc: acc["lo"])


def _score_ranges(totals: DataFrame, buckets: int) -> DataFrame:
    """Adds ``_bucket``: the score range of each distinct score, ranges cut at approximate quantiles."""
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = totals.select(
        F.percentile_approx("score", F.array(*[F.lit(f) for f in fractions]), 10 * buckets)
    ).scalar()
    steps = max(1, buckets.bit_length() + 1)
    return (
        totals.withColumn("_cuts", cuts)
        .withColumn("_bucket", _bucket_of(F.col("score"), F.col("_cuts"), steps))
        .drop("_cuts")
    )


def _running_totals(totals: DataFrame, buckets: int = ROC_BUCKETS) -> DataFrame:
    """Adds ``pos_below`` and ``neg_below``: rows with a strictly lower score.

    Distinct scores are cut into about ``buckets`` ranges at approximate
    quantiles; per-range sums are accumulated over the small range table, and
    running sums inside each range run in parallel, one window partition per range.
    """
    bucketed = _score_ranges(totals, buckets)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy("_bucket")
        .agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
        .select(
            "_bucket",
            F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_pos_before"),
            F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_neg_before"),
        )
    )
    inside = Window.partitionBy("_bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    return (
        bucketed.join(F.broadcast(offsets), "_bucket", "left")
        .withColumn("pos_below", F.col("_pos_before") + F.coalesce(F.sum("pos").over(inside), F.lit(0)))
        .withColumn("neg_below", F.col("_neg_before") + F.coalesce(F.sum("neg").over(inside), F.lit(0)))
        .drop("_bucket", "_pos_before", "_neg_before")
    )


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score", buckets: int = ROC_BUCKETS) -> DataFrame:
    """Exact area under the ROC curve; a positive and a negative with equal scores count one half.

    AUC = sum over distinct scores of pos * (neg_below + neg / 2) / (P * N);
    NULL when either class is absent.
    """
    return _auc(_score_totals(scored, label, score), buckets)


def _auc(totals: DataFrame, buckets: int = ROC_BUCKETS) -> DataFrame:
    """AUC from per-score totals, as pairs won inside each score range plus pairs won across ranges.

    Inside a range, each score's positives beat the range's lower negatives (a
    window per range); across ranges, a range's positives beat every negative of
    the ranges below it (a running sum over the small per-range table).
    """
    bucketed = _score_ranges(totals, buckets)
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    inside = Window.partitionBy("_bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    won = pos * (F.coalesce(F.sum("neg").over(inside), F.lit(0)).cast("double") + neg / 2)
    per_range = bucketed.select("_bucket", "pos", "neg", won.alias("_won")).groupBy("_bucket").agg(
        F.sum("_won").alias("_won"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n")
    )
    below = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    across = F.col("_p").cast("double") * F.coalesce(F.sum("_n").over(below), F.lit(0)).cast("double")
    return per_range.select((F.col("_won") + across).alias("_u"), "_p", "_n").agg(
        F.sum("_u").alias("_u"), F.sum("_p").cast("double").alias("_p"), F.sum("_n").cast("double").alias("_n")
    ).select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p") * F.col("_n"))).alias("auc")
    )


def roc_curve_points(scored: DataFrame, label: str = "label", score: str = "score", buckets: int = ROC_BUCKETS) -> DataFrame:
    """Per distinct score t: tp and fp with score >= t, and their rates (NULL if a class is absent)."""
    totals = _score_totals(scored, label, score)
    grand = totals.select(F.struct(F.sum("pos").alias("p"), F.sum("neg").alias("n"))).scalar()
    running = _running_totals(totals, buckets).where(F.col("score").isNotNull())
    tp = grand["p"] - F.col("pos_below")
    fp = grand["n"] - F.col("neg_below")
    return running.select(
        F.col("score").alias("threshold"),
        tp.cast("long").alias("tp"),
        fp.cast("long").alias("fp"),
        F.try_divide(tp.cast("double"), grand["p"].cast("double")).alias("tpr"),
        F.try_divide(fp.cast("double"), grand["n"].cast("double")).alias("fpr"),
    )


def roc_auc_binned(scored: DataFrame, label: str = "label", score: str = "score", bins: int = 1000) -> DataFrame:
    """AUC on a ROC curve thinned to about ``bins`` points, within 2 / bins of the exact one.

    Neighbouring scores form one bin until they hold 1 / bins of the positives and negatives
    together, so many rows with few scores lose nothing. With no more distinct scores than
    ``bins`` the result is the exact AUC. NULL when either class is absent.
    """
    totals = _score_totals(scored, label, score)
    grand = totals.select(F.struct(F.sum("pos").alias("p"), F.sum("neg").alias("n"), F.count("score").alias("scores"))).scalar()
    share = F.coalesce(F.try_divide(F.col("pos_below"), grand["p"]), F.lit(0.0)) + F.coalesce(F.try_divide(F.col("neg_below"), grand["n"]), F.lit(0.0))
    bin_of = F.when(grand["scores"] <= bins, F.col("score")).otherwise(F.floor(share * bins).cast("double"))
    thinned = (
        _running_totals(totals)
        .where(F.col("score").isNotNull())
        .groupBy(bin_of.alias("_bin"))
        .agg(F.sum("pos").cast("double").alias("_p"), F.sum("neg").cast("double").alias("_n"), F.min("neg_below").alias("_below"))
    )
    won = F.sum(F.col("_p") * (F.col("_below") + F.col("_n") / 2))
    return thinned.agg(F.try_divide(won, F.sum("_p") * F.sum("_n")).alias("auc"))


def evaluation_report(
    scored: DataFrame,
    label: str = "label",
    score: str = "score",
    prediction: str = "prediction",
    buckets: int = ROC_BUCKETS,
) -> DataFrame:
    """One row: AUC (exact), weighted F1, accuracy, and class-1 precision and recall."""
    spark = scored.sparkSession
    cells = score_cells(scored, label, prediction, score)
    auc = _auc(_totals_from_cells(cells), buckets).scalar()
    f1 = _weighted_f1(cells).scalar()
    outcome = _outcomes(cells).select(F.struct("tp", "fp", "fn", "correct", "rows").alias("o")).scalar()
    accuracy = F.try_divide(outcome["correct"].cast("double"), outcome["rows"].cast("double"))
    return spark.range(1).select(
        auc.alias("AUC"),
        f1.alias("f1_score"),
        accuracy.alias("accuracy"),
        _ratio(outcome["tp"], outcome["tp"] + outcome["fp"]).alias("precision"),
        _ratio(outcome["tp"], outcome["tp"] + outcome["fn"]).alias("recall"),
    )


def precision_recall_by_threshold(
    scored: DataFrame,
    label: str = "label",
    score: str = "score",
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Class-1 precision, recall, F1 and accuracy when predicting 1 for score > t, per threshold.

    All thresholds are counted in one pass: one conditional count per threshold
    and outcome, then one output row per threshold.
    """
    y, s = _c(label), _c(score)
    counts = []
    for i, t in enumerate(thresholds):
        hit = s > F.lit(float(t))
        counts += [
            F.count_if((y == 1) & hit).alias(f"tp{i}"),
            F.count_if((y == 0) & hit).alias(f"fp{i}"),
            F.count_if((y == 1) & ~hit).alias(f"fn{i}"),
            F.count_if((y == 0) & ~hit).alias(f"tn{i}"),
        ]
    agg = scored.agg(F.count(F.lit(1)).alias("rows"), *counts)
    per_threshold = []
    for i, t in enumerate(thresholds):
        tp, fp, fn, tn = (F.col(f"{k}{i}") for k in ("tp", "fp", "fn", "tn"))
        precision = _ratio(tp, tp + fp)
        recall = _ratio(tp, tp + fn)
        per_threshold.append(
            F.struct(
                F.lit(float(t)).alias("threshold"),
                precision.alias("precision"),
                recall.alias("recall"),
                _ratio(2 * precision * recall, precision + recall).alias("f1"),
                F.try_divide((tp + tn).cast("double"), F.col("rows").cast("double")).alias("accuracy"),
            )
        )
    return agg.select(F.explode(F.array(*per_threshold)).alias("_t")).select("_t.*")
