"""Model features: TF-IDF weights, numeric vectors and their scales, assembled vectors.

The fitted stages are stock MLlib ones (HashingTF, IDF, VectorAssembler,
StandardScaler), so a stored model is an ordinary ``PipelineModel``. The
table-shaped views of their statistics are computed with plain aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.columns import MIN_DOC_FREQ, NUM_BUCKETS, NUMERIC_COLS, TEXT_COL
from polarity.operators.prepare import numeric_complete
from polarity.operators.terms import hashing_tf, sparse_entries, stop_word_remover, tokenizer

#: The first stages of every model: tokens, terms and their hashed counts.
TEXT_STAGES = 3


def feature_stages(
    stop_words: Sequence[str],
    use_numeric: bool = True,
    text_col: str = TEXT_COL,
    numeric_cols: Sequence[str] = NUMERIC_COLS,
    num_buckets: int = NUM_BUCKETS,
    min_doc_freq: int = MIN_DOC_FREQ,
    features_col: str = "features",
) -> list:
    """Unfitted feature stages: tokens, terms, hashed counts, TF-IDF, then numeric scaling.

    With ``use_numeric`` the five numeric columns are packed (NULL kept as NaN),
    divided by their sample standard deviation without centring, and appended
    after the text slots. Without it the TF-IDF vector is the feature vector.
    """
    if use_numeric and not numeric_cols:
        raise ValueError("use_numeric=True needs at least one numeric column")
    text_stages = [
        tokenizer(text_col, "tokens"),
        stop_word_remover(stop_words, "tokens", "terms"),
        hashing_tf("terms", "tf", num_buckets),
    ]
    if not use_numeric:
        return [*text_stages, IDF(minDocFreq=min_doc_freq, inputCol="tf", outputCol=features_col)]
    return [
        *text_stages,
        IDF(minDocFreq=min_doc_freq, inputCol="tf", outputCol="tfidf"),
        VectorAssembler(inputCols=list(numeric_cols), outputCol="numeric", handleInvalid="keep"),
        StandardScaler(withMean=False, withStd=True, inputCol="numeric", outputCol="numeric_scaled"),
        VectorAssembler(inputCols=["tfidf", "numeric_scaled"], outputCol=features_col),
    ]


def with_term_counts(
    rows: DataFrame, stop_words: Sequence[str], text_col: str = TEXT_COL, num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Adds ``tf``, the hashed term counts of the model.

    Models are fitted on and applied to rows that have them without reading the texts again.
    """
    stages = feature_stages(stop_words, False, text_col, num_buckets=num_buckets)[:TEXT_STAGES]
    return PipelineModel(stages=stages).transform(rows).drop("tokens", "terms")


def fit_features(
    rows: DataFrame, stop_words: Sequence[str], use_numeric: bool = True, **kwargs
) -> PipelineModel:
    """Fits IDF and the scaler on ``rows`` (rows with a NULL numeric feature are left out)."""
    model, _, hashed = fit_and_featurize(rows, stop_words, use_numeric, **kwargs)
    hashed.unpersist()
    return model


def fit_and_featurize(
    rows: DataFrame,
    stop_words: Sequence[str],
    use_numeric: bool = True,
    text_col: str = TEXT_COL,
    numeric_cols: Sequence[str] = NUMERIC_COLS,
    num_buckets: int = NUM_BUCKETS,
    min_doc_freq: int = MIN_DOC_FREQ,
    features_col: str = "features",
) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fits the feature stages and returns them with the fitted rows' feature vectors.

    Rows are tokenised and hashed once; the hashed counts are persisted, and IDF,
    the scaler and the feature vectors are all computed from them. Rows that have
    ``tf`` (see ``with_term_counts``) are taken as they are. Returns the
    fitted stages as a ``PipelineModel``, the rows with ``features``, and the
    hashed rows, which the caller unpersists when done with the vectors.
    """
    if use_numeric:
        rows = rows.where(numeric_complete(list(numeric_cols)))
    stages = feature_stages(
        stop_words, use_numeric, text_col, numeric_cols, num_buckets, min_doc_freq, features_col
    )
    text_stages, idf = stages[:TEXT_STAGES], stages[TEXT_STAGES]
    hashed = rows
    if "tf" not in rows.columns:
        hashed = with_term_counts(rows, stop_words, text_col, num_buckets).persist(StorageLevel.MEMORY_AND_DISK)
    idf_model = idf.fit(hashed)
    if not use_numeric:
        return PipelineModel(stages=[*text_stages, idf_model]), idf_model.transform(hashed), hashed
    pack, scaler, assemble = stages[4], stages[5], stages[6]
    packed = pack.transform(idf_model.transform(hashed))
    scaler_model = scaler.fit(packed)
    featured = assemble.transform(scaler_model.transform(packed))
    return PipelineModel(stages=[*text_stages, idf_model, pack, scaler_model, assemble]), featured, hashed


def tfidf_weights(
    with_terms: DataFrame,
    terms_col: str = "terms",
    min_doc_freq: int = MIN_DOC_FREQ,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Per bucket with a document: ``doc_freq`` and ``idf = ln((N+1)/(doc_freq+1))``, 0 below the cut-off.

    N counts all rows, those without terms included.
    """
    hashed = hashing_tf(terms_col, "_tf", num_buckets).transform(with_terms.select(terms_col))
    n_rows = with_terms.select(F.count(F.lit(1)).cast("double")).scalar()
    doc_freq = (
        hashed.select(F.explode(sparse_entries("_tf")).alias("_e"))
        .groupBy(F.col("_e.index").cast("int").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("doc_freq"))
    )
    idf = F.when(
        F.col("doc_freq") >= min_doc_freq, F.log((n_rows + 1) / (F.col("doc_freq") + 1))
    ).otherwise(F.lit(0.0))
    return doc_freq.select("bucket", "doc_freq", idf.alias("idf"))


def numeric_vectors(prepared: DataFrame, numeric_cols: Sequence[str] = NUMERIC_COLS) -> DataFrame:
    """``id`` and ``numeric``: the numeric features as doubles in order, NULL as NaN."""
    nan = F.lit(float("nan"))
    return prepared.select(
        "id", F.array(*[F.coalesce(F.col(c).cast("double"), nan) for c in numeric_cols]).alias("numeric")
    )


def numeric_feature_scales(prepared: DataFrame, numeric_cols: Sequence[str] = NUMERIC_COLS) -> DataFrame:
    """Per numeric feature: rows counted, sample standard deviation and scale factor 1/std.

    Only rows whose numeric features are all present count. The factor is 0 for a
    constant feature; std and factor are NULL with fewer than two rows.
    """
    cols = list(numeric_cols)
    kept = prepared.where(numeric_complete(cols))
    stats = kept.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"_std{i}") for i, c in enumerate(cols)],
    )
    entries = []
    for i, c in enumerate(cols):
        std = F.col(f"_std{i}")
        factor = F.when(std.isNull(), F.lit(None).cast("double")).when(std == 0, F.lit(0.0)).otherwise(1.0 / std)
        entries.append(
            F.struct(
                F.lit(i).alias("position"),
                F.lit(c).alias("feature"),
                F.col("rows").alias("rows"),
                std.alias("std"),
                factor.alias("factor"),
            )
        )
    return stats.select(F.explode(F.array(*entries)).alias("_f")).select("_f.*")


def assemble_features(
    prepared: DataFrame, stop_words: Sequence[str], use_numeric: bool = True, key_col: str = "id"
) -> DataFrame:
    """Feature vectors of the kept rows, one output row per non-zero slot: id, slot, value.

    IDF and the scale factors are fitted on the same kept rows (all rows for the
    text-only variant, rows with complete numeric features otherwise). The rows' term
    counts are stored once; fitting and the vectors read them from there.
    """
    used = [key_col, *(NUMERIC_COLS if use_numeric else []), "tf"]
    counted = with_term_counts(prepared, stop_words).select(used).checkpoint(eager=True)
    _, featured, _ = fit_and_featurize(counted, stop_words, use_numeric)
    return featured.select(key_col, F.explode(sparse_entries("features")).alias("_e")).select(
        key_col, F.col("_e.index").cast("int").alias("slot"), F.col("_e.value").alias("value")
    )
