"""Multinomial naive Bayes over hashed features, kept as three tables.

With smoothing ``a``, width ``D``, ``N`` documents (empty ones included),
``n[c]`` documents and ``W[c, j]`` summed feature weight per class and bucket,
``T[c] = sum_j W[c, j]`` and ``K`` classes::

    log_prior[c]    = ln((n[c] + a) / (N + K a))
    log_theta[c, j] = ln((W[c, j] + a) / (T[c] + D a))
    log_norm[c]     = ln(a) - ln(T[c] + D a)         (log_theta where W = 0)

Only non-zero ``W`` is stored, so the model is sparse at any width and its
size grows with the vocabulary actually seen, never with ``K x D``. A score
then splits into a per-class part and a sum over the buckets a query shares
with the class::

    score[q, c] = log_prior[c] + n_tokens[q] * log_norm[c]
                  + sum over shared j of tf[q, j] * ln(1 + W[c, j] / a)

Sums of weights run in ``decimal(38,18)`` so that they are exact and do not
depend on partitioning: identical documents get bit-identical scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EXACT = "decimal(38,18)"
# Widest model whose IDF table is sent whole to every task.
_BROADCAST_WIDTH = 65_536


@dataclass
class NaiveBayesModel:
    """A trained model: ``classes``, sparse ``weights``, optional ``idf`` and
    the settings needed to featurise queries exactly as in training.

    classes: ``class_id, <label columns>, n_docs, total_weight, log_prior, log_norm``
    weights: ``class_id, bucket, weight, log_theta`` (rows with weight > 0)
    idf:     ``bucket, df, idf`` (seen buckets) or ``None`` without IDF
    params:  width, hash_scheme, smoothing, tokenizer, use_idf, n_docs,
             n_classes, n_weights, uniform_prior
    """

    classes: DataFrame
    weights: DataFrame
    idf: DataFrame | None
    params: dict = field(default_factory=dict)
    # Executor-side copies (broadcasts) made for this model, reused across calls.
    shipped: dict = field(default_factory=dict, repr=False, compare=False)

    @property
    def width(self) -> int:
        return int(self.params["width"])

    @property
    def smoothing(self) -> float:
        return float(self.params["smoothing"])

    def persist(self, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> "NaiveBayesModel":
        self.classes = self.classes.persist(level)
        self.weights = self.weights.persist(level)
        if self.idf is not None:
            self.idf = self.idf.persist(level)
        return self

    def unpersist(self) -> None:
        self.classes.unpersist()
        self.weights.unpersist()
        if self.idf is not None:
            self.idf.unpersist()


def _checked_non_negative(col_name: str) -> F.Column:
    """The column, failing the job on a negative value."""
    value = F.col(col_name)
    return F.when(
        value < 0,
        F.raise_error(
            F.concat(
                F.lit("naive Bayes needs non-negative feature weights, got "),
                value.cast("string"),
            )
        ),
    ).otherwise(value)


def fit_naive_bayes(
    documents: DataFrame,
    per_class: DataFrame,
    classes: DataFrame,
    *,
    width: int,
    smoothing: float = 1.0,
    doc_freq: DataFrame | None = None,
    hash_scheme: str = "md5",
    tokenizer: str = "whitespace",
) -> NaiveBayesModel:
    """Fit priors and sparse conditionals.

    documents: one row per training document with its ``class_id`` (every
        document counts towards ``N`` and its class, also without features).
    Everything else is as in :func:`fit_from_counts`.
    """
    return fit_from_counts(
        documents.groupBy("class_id").agg(F.count(F.lit(1)).alias("n_docs")), per_class, classes,
        width=width, smoothing=smoothing, doc_freq=doc_freq, hash_scheme=hash_scheme, tokenizer=tokenizer,
    )


def fit_from_counts(
    class_counts: DataFrame,
    per_class: DataFrame,
    classes: DataFrame,
    *,
    width: int,
    smoothing: float = 1.0,
    doc_freq: DataFrame | None = None,
    hash_scheme: str = "md5",
    tokenizer: str = "whitespace",
) -> NaiveBayesModel:
    """Fit from sums alone, whose size does not depend on the documents.

    class_counts: ``class_id, n_docs``.
    per_class: ``class_id, bucket, raw``, the summed raw feature value of
        each class per bucket (token counts, or any non-negative values).
    classes:   ``class_id`` plus any descriptive columns (label, title, ...).
    doc_freq:  ``bucket, df`` over the training documents to weight by
        ``ln((N + 1) / (df + 1))``; ``None`` fits without IDF.

    ``W[c, j] = idf[j] * raw[c, j]``: the raw values are summed exactly
    (integers or decimals) and weighted once, so equal weights come out
    bit-identical. A negative value fails the job.
    """
    from bayesline.operators.features import idf_table

    a = float(smoothing)
    totals = class_counts.agg(
        F.coalesce(F.sum("n_docs"), F.lit(0)).alias("n"),
        F.count(F.lit(1)).alias("k"),
    ).first()
    n_docs, n_classes = int(totals["n"]), int(totals["k"])

    raw = per_class.withColumn("raw", _checked_non_negative("raw").cast(_EXACT))
    if doc_freq is not None:
        idf = idf_table(doc_freq, n_docs).persist(StorageLevel.MEMORY_AND_DISK)
        # A wide model's table would fill the driver as a broadcast.
        way = "broadcast" if width <= _BROADCAST_WIDTH else "merge"
        weighted = raw.join(idf.select("bucket", "idf").hint(way), "bucket").withColumn(
            "_wx", (F.col("raw").cast("double") * F.col("idf")).cast(_EXACT)
        )
    else:
        idf = None
        weighted = raw.withColumn("_wx", F.col("raw"))
    summed = (
        weighted.select("class_id", "bucket", "_wx").where(F.col("_wx") > 0)
    ).persist(StorageLevel.MEMORY_AND_DISK)
    class_totals = summed.groupBy("class_id").agg(F.sum("_wx").alias("_tx"))

    denom_total = F.coalesce(F.col("_tx").cast("double"), F.lit(0.0)) + F.lit(width * a)
    stats = class_counts.join(class_totals, "class_id", "left").select(
        "class_id",
        "n_docs",
        F.coalesce(F.col("_tx").cast("double"), F.lit(0.0)).alias("total_weight"),
        F.log((F.col("n_docs") + a) / F.lit(n_docs + n_classes * a)).alias("log_prior"),
        (F.lit(math.log(a)) - F.log(denom_total)).alias("log_norm"),
    )
    model_classes = classes.join(stats, "class_id", "inner")
    model_weights = summed.join(class_totals.select("class_id", "_tx"), "class_id").select(
        "class_id",
        "bucket",
        F.col("_wx").cast("double").alias("weight"),
        F.log(
            (F.col("_wx").cast("double") + a) / (F.col("_tx").cast("double") + width * a)
        ).alias("log_theta"),
    )
    params = {
        "width": int(width),
        "hash_scheme": hash_scheme,
        "smoothing": a,
        "tokenizer": tokenizer,
        "use_idf": doc_freq is not None,
        "n_docs": n_docs,
        "n_classes": n_classes,
    }
    model = NaiveBayesModel(model_classes, model_weights, idf, params).persist()
    facts = model.classes.agg(
        F.min("n_docs").alias("lo"), F.max("n_docs").alias("hi")
    ).first()
    model.params["n_weights"] = int(model.weights.count())
    summed.unpersist()  # the model's own tables are complete now
    model.params["uniform_prior"] = bool(n_classes == 0 or facts["lo"] == facts["hi"])
    return model


def fit_from_buckets(
    docs: DataFrame,
    classes: DataFrame,
    *,
    width: int,
    smoothing: float = 1.0,
    use_idf: bool = True,
    hash_scheme: str = "md5",
    tokenizer: str = "whitespace",
    buckets_col: str = "buckets",
) -> NaiveBayesModel:
    """Fit from one row per document holding ``class_id`` and its token
    bucket array (repeats kept)."""
    from bayesline.operators.features import bucket_document_frequency, class_bucket_counts

    docs = docs.select("class_id", buckets_col).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_naive_bayes(
        docs.select("class_id"),
        class_bucket_counts(docs, buckets_col),
        classes,
        width=width,
        smoothing=smoothing,
        doc_freq=bucket_document_frequency(docs, buckets_col) if use_idf else None,
        hash_scheme=hash_scheme,
        tokenizer=tokenizer,
    )
    docs.unpersist()
    return model


def dense_model(model: NaiveBayesModel) -> DataFrame:
    """Every class's prior and log conditional for every bucket
    ``0..width-1``: ``class_id, bucket, log_prior, log_theta`` plus the class
    columns. Buckets without weight get ``log_norm``.

    The output has ``K x D`` rows by definition; it is produced by expanding
    each class row into its bucket range and left-joining the sparse weights
    on (class_id, bucket), so no task holds more than one class's buckets.
    """
    buckets = F.explode(F.sequence(F.lit(0), F.lit(model.width - 1))).alias("bucket")
    grid = model.classes.select("*", buckets)
    return grid.join(
        model.weights.select("class_id", "bucket", "log_theta"),
        ["class_id", "bucket"],
        "left",
    ).withColumn("log_theta", F.coalesce(F.col("log_theta"), F.col("log_norm")))
