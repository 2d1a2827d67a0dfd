"""Exact deduplication through an extendible-hash index on shared files."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bayesline.llm.common import staged
from bayesline.sources.tables import read_table

#: Distinct keys that a bucket holds before it is split.
BUCKET_KEYS = 4_000
#: Buckets of a very large index hold more, so that its directory stays small enough to send to every task.
MOST_BUCKETS = 1 << 17
#: Parts of the input in which copies are folded before they go to their bucket.
SHARES = 64


def slot(key: str | Column, depth: int) -> Column:
    """The leading ``depth`` bits of a 64-bit key."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def build_directory(keys: DataFrame, capacity: int = BUCKET_KEYS) -> tuple[DataFrame, int]:
    """Directory of an extendible-hash index over distinct 64-bit ``key``\\ s:
    one row per slot (``slot, bucket, local_depth``) and the global depth.

    The directory starts near the depth that an even spread needs. Each round
    doubles it for the buckets that are still overfull, so a bucket shares
    the first ``local_depth`` bits of its keys and several slots may point at
    one bucket. Keys are distinct, so splitting ends.
    """
    n = max(1, keys.count())
    capacity = max(capacity, n // MOST_BUCKETS)
    depth = max(0, math.ceil(math.log2(n / capacity)))
    closed, left = None, keys
    while True:
        loads = staged(left.groupBy(slot("key", depth).alias("prefix")).count(), "bucket-loads")
        full = loads.where(F.col("count") > capacity) if depth < 63 else loads.limit(0)
        done = loads.join(full, "prefix", "left_anti").select("prefix", F.lit(depth).alias("local_depth"))
        closed = done if closed is None else closed.unionByName(done)
        if full.isEmpty():
            break
        left = left.join(full.select("prefix"), slot("key", depth) == F.col("prefix"), "left_semi")
        depth += 1
    first = F.expr(f"shiftleft(prefix, {depth} - local_depth)")
    directory = closed.select(
        F.explode(F.sequence(first, first + F.expr(f"shiftleft(1L, {depth} - local_depth)") - 1)).alias("slot"),
        first.alias("bucket"), "local_depth",
    )
    return staged(directory, "bucket-directory"), depth


def with_bucket(rows: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    """``rows`` with the ``bucket`` that the directory gives for their ``key``."""
    return rows.withColumn("slot", slot("key", depth)).join(directory.select("slot", "bucket"), "slot").drop("slot")


def build_index(texts: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    """The index: one row per distinct text of ``texts`` (``doc_id, text,
    key``): ``bucket, key, chain, text_sha256, keep_id, group_size``.

    Copies are first folded within each of :data:`SHARES` parts of the input,
    so that a text which fills a third of the corpus reaches its bucket as a
    few rows. Each bucket has one owner task. It compares the bytes of the
    texts that share a key, settles which row stays, and chains the different
    texts of a key. Buckets are key ranges, written in key order.
    """
    folded = (
        texts.withColumn("share", F.spark_partition_id() % SHARES)
        .groupBy("share", "key", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    owned = (
        with_bucket(folded, directory, depth)
        .repartition("bucket")
        .groupBy("bucket", "key", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    chain = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    return staged(owned.withColumn("chain", F.row_number().over(chain)), "text-index")


def find_copies(docs: DataFrame, capacity: int = BUCKET_KEYS, key: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept,
    text_sha256``. Of equal texts the row with the largest ``doc_id`` stays.

    A null text equals an empty one. Rows without a ``doc_id`` lose to any
    other and have ``kept`` null when all copies lack one; rows that repeat
    the largest ``doc_id`` of a text all count as kept. Other columns are
    ignored. ``key`` gives the 64-bit integer by which texts are dealt to
    buckets; different texts may share one.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), key(text).alias("key"))
    directory, depth = build_directory(staged(texts.select("key").distinct(), "text-keys"), capacity)
    index = build_index(texts, directory, depth).drop("chain")
    probes = with_bucket(texts.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")), directory, depth)
    return probes.join(index, ["bucket", "key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.when(F.col("keep_id").isNotNull(), False)).alias("kept"),
        "text_sha256",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies among all documents, with the one of each group that stays."""
    return find_copies(read_table(spark, data_dir, "documents"))
