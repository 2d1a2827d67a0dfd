"""From raw documents to tokenised training data, in stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go
on, with the columns of the ``documents`` table; the last returns what was
written as tokens. :func:`run` stores the result of each stage, so a stage
starts from files and never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesline.llm import decontamination, mixing, similar_sets, token_shards, toxicity
from bayesline.llm.common import staged
from bayesline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents below the toxicity threshold of their language. The
    classifier learns from those of ``docs`` that have a label."""
    net, limits = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, net, limits).where(~F.col("toxic")).select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id."""
    spare = similar_sets.link_similar(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(staged(spare, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a copy of a benchmark item."""
    leaks = decontamination.leaked_items(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(staged(leaks.select("doc_id").distinct(), "leaky"), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their weights."""
    return mixing.take_mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token shards of the documents, and where each document lies in them."""
    return token_shards.tokenised(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_similar),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
