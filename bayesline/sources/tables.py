"""Reading the input tables of a job from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ensure_parallel(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the
    shuffle partition count) before CPU-heavy per-row work such as
    tokenising, when the scan itself yields fewer splits (a single large
    file with one row group, say). Inputs already split widely are left
    alone, so no extra shuffle is added at scale."""
    spark = df.sparkSession
    target = min_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
