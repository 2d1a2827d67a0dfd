"""Hashed term frequencies and inverse document frequency.

Term frequencies are kept as a long table, one row per (document, bucket)
with a non-zero count, rather than as vectors: the table is what the later
joins and aggregations consume, it stays sparse at any feature width, and
its size is bounded by the token count, never by the number of buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayesline.functions.hashing import bucket as bucket_of
from bayesline.functions.hashing import legacy_buckets


def term_frequencies(
    docs: DataFrame,
    id_cols: list[str] | str,
    tokens_col: str | Column,
    scheme: str = "md5",
    width: int = 1000,
) -> DataFrame:
    """Raw token counts per hash bucket: ``*id_cols, bucket, tf``.

    Repeated tokens and tokens colliding in one bucket add up; a document
    without tokens has no rows. The count is a grouped aggregation with a
    partial (map-side) step, so one very long document does not skew the
    shuffle: its rows are pre-combined to at most one per bucket per task.
    """
    ids = [id_cols] if isinstance(id_cols, str) else list(id_cols)
    tokens = F.col(tokens_col) if isinstance(tokens_col, str) else tokens_col
    exploded = docs.select(*ids, F.explode(tokens).alias("_token"))
    return exploded.groupBy(
        *ids, bucket_of(F.col("_token"), scheme, width).alias("bucket")
    ).agg(F.count(F.lit(1)).alias("tf"))


def fit_idf(tf: DataFrame, n_docs: int, id_col: str = "doc_id") -> DataFrame:
    """Document frequency and smoothed IDF per seen bucket:
    ``bucket, df, idf`` with ``idf = ln((N + 1) / (df + 1))``.

    ``tf`` has one row per (document, bucket), so ``df`` is a plain count.
    ``N`` counts every document, including those without tokens, which is
    why it is passed in rather than derived from ``tf``. Buckets that no
    document uses have no row; their IDF is ``ln(N + 1)``.
    """
    return (
        tf.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("df"))
        .withColumn("idf", F.log((F.lit(float(n_docs)) + 1.0) / (F.col("df") + 1.0)))
    )


def dense_idf(idf: DataFrame, n_docs: int, width: int) -> DataFrame:
    """The IDF table for every bucket ``0..width-1`` (unseen buckets have
    ``df = 0`` and ``idf = ln(N + 1)``)."""
    spark = idf.sparkSession
    buckets = spark.range(width).select(F.col("id").cast("int").alias("bucket"))
    return (
        buckets.join(idf, "bucket", "left")
        .select(
            "bucket",
            F.coalesce(F.col("df"), F.lit(0)).cast("bigint").alias("df"),
            F.coalesce(F.col("idf"), F.log(F.lit(float(n_docs)) + 1.0)).alias("idf"),
        )
    )


def bucket_array(tokens: Column | str, scheme: str = "md5", width: int = 1000) -> Column:
    """The bucket of every token of a token array, in order (repeats kept)."""
    toks = F.col(tokens) if isinstance(tokens, str) else tokens
    if scheme == "legacy":
        return legacy_buckets(toks, width)
    return F.transform(toks, lambda t: bucket_of(t, scheme, width))


def class_bucket_counts(docs: DataFrame, buckets_col: str = "buckets") -> DataFrame:
    """Token occurrences per (class, bucket): ``class_id, bucket, raw``.

    Aggregated straight from each document's bucket array: the map-side
    partial aggregation holds at most one entry per (class, bucket) per task,
    so the shuffle is bounded by classes x buckets, not by the token count,
    and a class holding a third of all documents costs no more than any
    other.
    """
    return (
        docs.select("class_id", F.explode(buckets_col).alias("bucket"))
        .groupBy("class_id", "bucket")
        .agg(F.count(F.lit(1)).alias("raw"))
    )


def bucket_document_frequency(docs: DataFrame, buckets_col: str = "buckets") -> DataFrame:
    """Documents containing each bucket: ``bucket, df`` (seen buckets only),
    from each document's distinct buckets; the shuffle holds one row per
    bucket per task."""
    return (
        docs.select(F.explode(F.array_distinct(buckets_col)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("df"))
    )


def idf_table(df_table: DataFrame, n_docs: int) -> DataFrame:
    """``bucket, df, idf`` with ``idf = ln((N + 1) / (df + 1))``."""
    return df_table.withColumn(
        "idf", F.log((F.lit(float(n_docs)) + 1.0) / (F.col("df") + 1.0))
    )
