"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bayesline.llm.common import staged
from bayesline.sources.tables import read_table

#: A source is taken at most this many times over.
MAX_REPEATS = 3
#: Weights of the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
SEED = 20260901


def word_count(text: str | Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    ``sizes`` has one row per source (``source, source_size``). All words are
    shared by weight; a source stops at ``max_repeats`` times its size and
    the rest is shared again among the others. The fixed point of that is
    ``min(cap, level * weight)`` with one level for all, found by ranking the
    sources by the level at which each is full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    ranked = (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("capped", F.sum("cap").over(filling) - F.col("cap"))
        .withColumn("open", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("capped")) / F.col("open"))
        .withColumn("place", F.row_number().over(filling))
    )
    # The level is right where the first source that it leaves below its cap stands.
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level"))).over(everything)
    return ranked.select(
        "source", "source_size", F.coalesce(F.least("cap", level["level"] * F.col("weight")), "cap").alias("target")
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS, seed: int = SEED
) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id, source, text``):
    ``doc_id, source, size, source_size, target, copies``.

    Every row expects ``target / source_size`` copies. In each source these
    are summed up in order of size, one random offset is added, and a row is
    emitted once for each integer that its step crosses. Neighbours in that
    order are alike in size, so the words taken differ from the target by
    about one document at most. The sums come from the sorted partitions and
    a small table of their counts; no source has to fit in one task. A null
    text has size 0; a null source is a source. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ordered = staged(
        docs.select("doc_id", "source", word_count("text").alias("size"))
        .repartitionByRange("source", "size", "doc_id")
        .sortWithinPartitions("source", "size", "doc_id")
        .withColumn("row", F.monotonically_increasing_id()),
        "mix-order",
    )
    part = F.shiftright("row", 33).alias("part")
    runs = staged(
        ordered.groupBy("source", part).agg(
            F.min("row").alias("first"), F.count("*").alias("n"), F.sum("size").alias("words")
        ),
        "mix-runs",
    )
    before = Window.partitionBy("source").orderBy("part")
    sizes = runs.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats).withColumnRenamed("source", "of")
    steps = (
        runs.withColumn("before", F.sum("n").over(before) - F.col("n"))
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
        .select(
            F.col("source").alias("of"), F.col("part").alias("at"), "first", "before", "source_size", "target",
            F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0)).alias("step"),
            (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / float(1 << 30)).alias("offset"),
        )
    )
    steps = staged(steps, "mix-steps")
    place = F.col("row") - F.col("first") + F.col("before")
    crossed = lambda k: F.floor(F.col("offset") + k * F.col("step"))
    return (
        ordered.join(steps, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("row", 33) == F.col("at")))
        .select(
            "doc_id", "source", "size", "source_size", "target",
            (crossed(place + 1) - crossed(place)).cast("long").alias("copies"),
        )
    )


def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that the mix takes, repeated as often as it takes
    them, with the columns of ``docs``. Rows that share a ``doc_id`` each get
    the copies of one of them."""
    copies = (
        mix_sources(docs, **settings).groupBy("doc_id").agg(F.max("copies").alias("__copies")).where("__copies > 0")
        .withColumnRenamed("doc_id", "__doc_id")
    )
    return (
        docs.join(copies, F.col("doc_id").eqNullSafe(F.col("__doc_id")))
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
        .select(*(F.col(f"`{c}`") for c in docs.columns))
    )


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix over all documents, with the words taken from each."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
