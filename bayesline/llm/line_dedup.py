"""Line deduplication over overlapping windows of three lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesline.llm.common import staged
from bayesline.sources.tables import read_table

WINDOW_LINES = 3


def line_windows(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """Every run of ``size`` consecutive lines: ``doc_id, line, n, h, g``, where
    ``line`` counts from 0, ``n`` is the number of lines and ``h, g`` hash
    them. Runs without any word are left out. A text with fewer lines has one
    run of all its lines, which equals only other such texts."""
    at = lambda i: [F.get("lines", i + k) for k in range(size)]
    run = lambda i: F.struct(
        F.xxhash64(*at(i)).alias("h"), F.hash(*at(i)).alias("g"), F.concat_ws("", *at(i)).rlike(r"\S").alias("words")
    )
    lines = docs.select("doc_id", F.split("text", "\n", -1).alias("lines")).where("lines is not null")
    return (
        lines.select(
            "doc_id", F.least(F.size("lines"), F.lit(size)).alias("n"),
            F.posexplode(F.transform(F.sequence(F.lit(0), F.greatest(F.size("lines") - size, F.lit(0))), run)),
        )
        .where("col.words")
        .select("doc_id", F.col("pos").alias("line"), "n", "col.h", "col.g")
    )


def repeated_lines(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """Lines covered by windows that occurred before: ``doc_id, removed``,
    an ascending array of line numbers, only for documents that have any.

    The first occurrence is the one with the smallest ``(doc_id, line)``.
    Occurrences are counted before they are shuffled, and only those of
    repeated windows are joined back.
    """
    windows = staged(line_windows(docs, size), "line-windows")
    first = F.min(F.struct("doc_id", "line")).alias("first")
    repeated = windows.groupBy("h", "g").agg(first, F.count("*").alias("times")).where("times > 1").drop("times")
    later = windows.join(repeated, ["h", "g"]).where(F.struct("doc_id", "line") > F.col("first"))
    covered = later.select("doc_id", F.explode(F.sequence(F.col("line"), F.col("line") + F.col("n") - 1)).alias("line"))
    return covered.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("removed"))


def remove_repeated_lines(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """``docs`` without the lines that repeat earlier ones, plus ``n_lines``
    and the numbers of the ``removed`` lines.

    Rows that share a ``doc_id`` are one document: what each repeats of the
    other stays. A null text stays null; a row without a ``doc_id`` stays as
    it is. A text of which all lines are repeats becomes empty.
    """
    found = repeated_lines(docs, size).select(F.col("doc_id").alias("__doc_id"), F.col("removed").alias("__removed"))
    lines = F.split("text", "\n", -1)
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("__removed", i)), "\n")
    return docs.drop("n_lines", "removed").join(found, F.col("doc_id") == F.col("__doc_id"), "left").select(
        *(
            F.when(F.col("__removed").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(f"`{c}`")
            for c in docs.columns
            if c not in ("n_lines", "removed")
        ),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.coalesce("__removed", F.array().cast("array<int>")).alias("removed"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated runs of three or more lines and
    repeated texts of fewer."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
