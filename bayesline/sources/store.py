"""Model, label and token stores as Parquet tables.

A model folder holds one sub-folder per saved version::

    <path>/v=<version>/classes   class rows
    <path>/v=<version>/weights   non-zero weights, sorted by bucket
    <path>/v=<version>/idf       seen buckets' document frequency and IDF
    <path>/v=<version>/params    one row of settings, written last

A version counts only once its ``params`` table exists, and loading picks
the newest complete version, so replacing a model is atomic for readers: a
save that dies half-way leaves the previous model in force. Weights are
range-partitioned and sorted by bucket so that Parquet row-group statistics
let a scan skip buckets a query does not use.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesline.operators.bayes import NaiveBayesModel


def _new_version() -> str:
    """A name that sorts after those of earlier saves, to the nanosecond."""
    now = time.time_ns()
    return f"{time.strftime('%Y%m%d%H%M%S', time.gmtime(now // 10**9))}{now % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def save_model(model: NaiveBayesModel, path: str) -> str:
    """Write the model as a new version under ``path``; returns the version."""
    spark = model.classes.sparkSession
    version = _new_version()
    root = f"{path.rstrip('/')}/v={version}"
    model.classes.write.mode("overwrite").parquet(f"{root}/classes")
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    model.weights.repartitionByRange(n_parts, "bucket").sortWithinPartitions(
        "bucket", "class_id"
    ).write.mode("overwrite").parquet(f"{root}/weights")
    if model.idf is not None:
        model.idf.write.mode("overwrite").parquet(f"{root}/idf")
    params = dict(model.params, version=version)
    spark.createDataFrame(
        [(version, json.dumps(params, sort_keys=True))], "version string, params string"
    ).coalesce(1).write.mode("overwrite").parquet(f"{root}/params")
    return version


def load_model(spark: SparkSession, path: str) -> NaiveBayesModel:
    """Load the newest complete version saved under ``path``."""
    base = path.rstrip("/")
    rows = (
        spark.read.parquet(f"{base}/v=*/params")
        .orderBy(F.desc("version"))
        .limit(1)
        .collect()
    )
    if not rows:
        raise FileNotFoundError(f"no complete model under {path}")
    version = rows[0]["version"]
    params = json.loads(rows[0]["params"])
    root = f"{base}/v={version}"
    classes = spark.read.parquet(f"{root}/classes")
    weights = spark.read.parquet(f"{root}/weights")
    idf = spark.read.parquet(f"{root}/idf") if params.get("use_idf") else None
    return NaiveBayesModel(classes, weights, idf, params)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder on whatever storage it lies. Only for folders that the
    calling job has written itself."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table (replacing earlier output) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def save_table_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and read it
    back. Readers see either the previous or the new version, never a
    half-written one: the version's marker row is written last."""
    spark = df.sparkSession
    version = _new_version()
    root = f"{path.rstrip('/')}/v={version}"
    df.write.mode("overwrite").parquet(f"{root}/data")
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{root}/marker")
    return spark.read.parquet(f"{root}/data")


def load_table_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version written by :func:`save_table_version`."""
    base = path.rstrip("/")
    try:
        rows = spark.read.parquet(f"{base}/v=*/marker").orderBy(F.desc("version")).limit(1).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(path) from exc
        raise
    if not rows:
        raise FileNotFoundError(path)
    return spark.read.parquet(f"{base}/v={rows[0]['version']}/data")
