"""Smaller jobs over texts and keyword requests: flattening, corpus
writing, tokenising, bucket lookup and the training-table upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesline.functions.hashing import legacy_bucket, md5_bucket
from bayesline.functions.text import flatten_text
from bayesline.functions.tokens import delimited_tokens, segment_tokens, whitespace_tokens
from bayesline.operators.features import term_frequencies
from bayesline.session import work_path
from bayesline.sources import store
from bayesline.sources.corpus import corpus_line, parse_corpus_lines, read_corpus_files
from bayesline.sources.labelled import current_labels
from bayesline.sources.tables import read_table


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request id (retried rows are identical copies)."""
    req = read_table(spark, data_dir, "keyword_requests")
    return req.groupBy("request_id").agg(F.first("keywords", ignorenulls=True).alias("keywords"))


def flatten_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (doc_id, text) with line feeds deleted and with line
    feeds turned into spaces."""
    docs = read_table(spark, data_dir, "labelled_docs").where(F.col("text").isNotNull())
    pairs = docs.select("doc_id", "text").dropDuplicates(["doc_id", "text"])
    return pairs.select(
        "doc_id", "text", flatten_text("text").alias("flat"), flatten_text("text", " ").alias("flat_spaced")
    )


def write_corpus_tsv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write current-label documents as ``label<TAB>text`` lines to a folder
    (replacing earlier output); returns ``doc_id, line``."""
    rows = current_labels(read_table(spark, data_dir, "labelled_docs")).select(
        "doc_id", corpus_line("label", "text").alias("line")
    )
    path = out_path or work_path(spark, "labelled-corpus")
    rows.select(F.col("line").alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)
    return rows


def read_back_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`write_corpus_tsv` into title and text."""
    return parse_corpus_lines(read_corpus_files(spark, path), on_malformed="fail")


def labeled_corpus(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the current label of every document into a training table
    keyed by doc_id (newest labelled_at wins) and return the table."""
    path = table_path or work_path(spark, "training-table")
    incoming = current_labels(read_table(spark, data_dir, "labelled_docs"))
    try:
        existing = store.load_table_version(spark, path)
        merged = current_labels(
            existing.select("doc_id", "label", "text", "labelled_at").unionByName(incoming)
        )
    except FileNotFoundError:
        merged = incoming
    saved = store.save_table_version(merged, path)
    return saved.select("doc_id", "label", "text")


def tokenize_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-space split of each request's keywords, empty tokens kept."""
    req = distinct_requests(spark, data_dir)
    return req.select(
        "request_id", F.posexplode(delimited_tokens("keywords")).alias("position", "token")
    ).withColumn("position", F.col("position").cast("int"))


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens of each request's keywords, in text order."""
    req = distinct_requests(spark, data_dir)
    return req.select(
        "request_id", F.posexplode(whitespace_tokens("keywords")).alias("position", "token")
    ).withColumn("position", F.col("position").cast("int"))


def token_buckets(spark: SparkSession, data_dir: str, width: int = 1000) -> DataFrame:
    """Every distinct keyword token with its md5 and legacy bucket."""
    req = read_table(spark, data_dir, "keyword_requests")
    tokens = req.select(F.explode(whitespace_tokens("keywords")).alias("token")).distinct()
    return tokens.select(
        "token",
        md5_bucket(F.col("token"), width).alias("bucket_md5"),
        legacy_bucket(F.col("token"), width).alias("bucket_legacy"),
    )


def query_tf(spark: SparkSession, data_dir: str, width: int = 1000) -> DataFrame:
    """Per request and bucket, the raw count of segment tokens, with the
    request's total token count."""
    req = distinct_requests(spark, data_dir).select(
        "request_id", segment_tokens("keywords").alias("tokens")
    )
    tf = term_frequencies(req, ["request_id"], "tokens", "md5", width)
    totals = req.select("request_id", F.size("tokens").cast("bigint").alias("n_tokens"))
    return tf.join(totals, "request_id")
