"""Labelled documents where relabels arrive as further rows.

A document can be labelled, relabelled later, or re-appended as an exact
repeat. These helpers reduce such a log to one row per document with a single
grouped aggregation (partial aggregation before the shuffle, so a document
with many rows or a hot label never lands whole in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_labels(docs: DataFrame) -> DataFrame:
    """One row per ``doc_id`` whose current label is not null.

    The current label comes from the row with the latest ``labelled_at``
    among rows where both ``label`` and ``labelled_at`` are set; ties go to
    the smallest label (binary order), then the smallest text. Labels are
    kept exactly as stored (case and spaces). Returns
    ``doc_id, label, text, labelled_at`` where ``text`` is that row's text.
    """
    labelled = docs.where(F.col("label").isNotNull() & F.col("labelled_at").isNotNull())
    # min_by over (newest first, smallest label, smallest text, nulls last).
    key = F.struct(
        (-F.unix_micros("labelled_at")).alias("age"),
        F.col("label").alias("label"),
        F.col("text").isNull().alias("text_missing"),
        F.col("text").alias("text"),
    )
    picked = labelled.groupBy("doc_id").agg(
        F.min_by(F.struct("label", "text", "labelled_at"), key).alias("row")
    )
    return picked.select(
        "doc_id",
        F.col("row.label").alias("label"),
        F.col("row.text").alias("text"),
        F.col("row.labelled_at").alias("labelled_at"),
    )


def current_rows(docs: DataFrame) -> DataFrame:
    """``doc_id, label, text, lang`` of the row that gives each document its
    current label: the latest, ties to the smallest label, text and language,
    nulls first."""
    labelled = docs.where(F.col("label").isNotNull() & F.col("labelled_at").isNotNull())
    newest_first = F.struct((-F.unix_micros("labelled_at")).alias("age"), "label", "text", "lang")
    return labelled.groupBy("doc_id").agg(F.min(newest_first).alias("row")).select("doc_id", "row.label", "row.text", "row.lang")


def latest_texts(docs: DataFrame) -> DataFrame:
    """One row per distinct ``doc_id`` with the text of its latest row.

    Latest is by ``labelled_at`` with nulls earliest; ties go to the smallest
    text (nulls after any string). Returns ``doc_id, text``.
    """
    key = F.struct(
        F.coalesce(-F.unix_micros("labelled_at"), F.lit(2**62)).alias("age"),
        F.col("text").isNull().alias("text_missing"),
        F.col("text").alias("text"),
    )
    picked = docs.groupBy("doc_id").agg(F.min_by(F.col("text"), key).alias("text"))
    return picked


def unlabelled_documents(docs: DataFrame) -> DataFrame:
    """Documents none of whose rows carries a label: ``doc_id, text``, with
    the text chosen as in :func:`latest_texts`."""
    key = F.struct(
        F.coalesce(-F.unix_micros("labelled_at"), F.lit(2**62)).alias("age"),
        F.col("text").isNull().alias("text_missing"),
        F.col("text").alias("text"),
    )
    agg = docs.groupBy("doc_id").agg(
        F.count("label").alias("n_labels"),
        F.min_by(F.col("text"), key).alias("text"),
    )
    return agg.where(F.col("n_labels") == 0).select("doc_id", "text")


def labeled_corpus(docs: DataFrame) -> DataFrame:
    """Training rows: ``doc_id, label, text`` by current label (see
    :func:`current_labels`). Null text stays null."""
    return current_labels(docs).select("doc_id", "label", "text")
