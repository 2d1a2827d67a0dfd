"""Jobs over the shared document tables: language and quality
classifiers evaluated on a held-out fifth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesline.functions.tokens import tokenize
from bayesline.operators.bayes import fit_from_buckets
from bayesline.operators.features import bucket_array
from bayesline.operators.ids import dense_ids_of_values
from bayesline.operators.scoring import bucket_vectors, score, standard_score
from bayesline.plans.labelled import DEFAULT, train
from bayesline.session import work_path
from bayesline.sources import store
from bayesline.sources.tables import ensure_parallel, read_table


def holdout(labelled: DataFrame) -> DataFrame:
    """Train on ``doc_id % 5 <> 0`` of ``doc_id, label, text``; score the
    rest: ``doc_id, label, predicted, log_score, standard_score``."""
    buckets = bucket_array(tokenize(F.col("text"), DEFAULT.tokenizer), DEFAULT.hash_scheme, DEFAULT.width)
    hashed = store.save_table(labelled.select("doc_id", "label", buckets.alias("buckets")), work_path(labelled.sparkSession, "hashed"))
    training = hashed.where(F.pmod("doc_id", F.lit(5)) != 0)
    classes = dense_ids_of_values(training, "label", "class_id")
    model = fit_from_buckets(
        training.join(classes, "label").select("class_id", "buckets"), classes,
        width=DEFAULT.width, smoothing=DEFAULT.smoothing, hash_scheme=DEFAULT.hash_scheme, tokenizer=DEFAULT.tokenizer,
    )
    held_out = hashed.where(F.pmod("doc_id", F.lit(5)) == 0).select(F.struct("doc_id", "label").alias("doc"), "buckets")
    best = score(model, bucket_vectors(held_out, "doc"), "doc")
    return best.join(model.classes.select("class_id", F.col("label").alias("predicted")), "class_id").select(
        "doc.*", "predicted", "log_score", standard_score().alias("standard_score")
    )


def predict_language_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of held-out shared documents, model labelled by ``lang``."""
    docs = ensure_parallel(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.col("lang").alias("label"), "text"
    )
    return holdout(docs).select(
        "doc_id", F.col("predicted").alias("label"), "log_score", "standard_score"
    )


def quality_classifier_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality flag of held-out documents that have a labels row."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(F.col("quality").isNotNull())
    labelled = ensure_parallel(docs.join(labels, "doc_id")).select(
        "doc_id", F.col("quality").cast("string").alias("label"), "text"
    )
    return holdout(labelled).select(
        "doc_id",
        F.col("label").alias("quality"),
        "predicted",
        (F.col("predicted") == F.col("label")).alias("correct"),
    )


def model_store(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Train the labelled model, save it, reload it and return the reloaded
    classes."""
    from bayesline.plans.labelled import train_labelled

    model = train_labelled(ensure_parallel(read_table(spark, data_dir, "labelled_docs")))
    root = path or work_path(spark, "labelled-model")
    store.save_model(model, root)
    reloaded = store.load_model(spark, root)
    return reloaded.classes.select("class_id", "label", "n_docs", "log_prior", "log_norm")


def language_model(spark: SparkSession, data_dir: str):
    """Model over all shared documents labelled by ``lang``."""
    docs = ensure_parallel(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.col("lang").alias("label"), "text"
    )
    classes = dense_ids_of_values(docs, "label", "class_id")
    training = docs.join(classes, "label").select(
        "doc_id", "class_id", tokenize(F.col("text"), DEFAULT.tokenizer).alias("tokens")
    )
    return train(training, classes)
