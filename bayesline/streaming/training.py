"""Keep the labelled model current while labelled documents stream in.

What is stored grows with the changes, not with the batches:

* ``changes/batch=<n>``: the new current row of each document that batch ``n``
  changed (the newest ``labelled_at`` wins, so relabels move a document between
  classes and repeats change nothing);
* ``sums/batch=<n>``: documents per label, token counts per label and bucket,
  and documents per bucket, after batch ``n``.

A batch takes the old rows of its documents out of the sums and puts the new
ones in; unchanged documents are neither rewritten nor counted again. Every
weight depends on the corpus-wide IDF, so the model is computed anew, but from
the sums alone. A batch replayed after a restart starts from the sums of the
batch before and writes over its own output, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bayesline.functions.tokens import tokenize
from bayesline.operators.bayes import NaiveBayesModel, fit_from_counts
from bayesline.operators.features import bucket_array
from bayesline.operators.ids import dense_ids_of_values
from bayesline.plans.labelled import DEFAULT, LabelledSettings
from bayesline.sources import store
from bayesline.sources.labelled import current_labels
from bayesline.streaming.requests import LABELLED_SCHEMA, stream_reader

_FIELDS = ["doc_id", "label", "text", "labelled_at"]
#: Versions of the sums and of the model that stay for readers and restarts.
KEPT_VERSIONS = 2


def changed_documents(rows: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Current rows of the documents that ``rows`` changes, each with the row
    it replaces: ``_FIELDS`` and ``old``, which is null for a new document.
    ``earlier`` holds the changes of former batches (``_FIELDS, batch``)."""
    fresh = current_labels(rows)
    if earlier is None:
        return fresh.withColumn("old", F.lit(None).cast("struct<label:string,text:string,labelled_at:timestamp>"))
    touched = earlier.join(fresh.select("doc_id"), "doc_id", "left_semi")
    old = touched.groupBy("doc_id").agg(F.max_by(F.struct("label", "text", "labelled_at"), "batch").alias("old"))
    before = old.select("doc_id", "old.*")
    merged = current_labels(fresh.unionByName(before)).join(old, "doc_id", "left")
    same = F.struct("label", "text", "labelled_at").eqNullSafe(F.col("old"))
    return merged.where(~same)


def count_changes(changes: DataFrame, settings: LabelledSettings) -> DataFrame:
    """What the changes add to the sums: ``label, bucket, n``. Without a bucket
    ``n`` counts documents of the label, without a label documents that have
    the bucket."""
    both = changes.select(F.lit(1).alias("sign"), "label", "text").unionByName(
        changes.where("old is not null").select(F.lit(-1).alias("sign"), "old.label", "old.text")
    )
    docs = both.select("sign", "label", bucket_array(tokenize(F.col("text"), settings.tokenizer), settings.hash_scheme, settings.width).alias("buckets"))
    no_label, no_bucket = F.lit(None).cast("string").alias("label"), F.lit(None).cast("int").alias("bucket")
    return (
        docs.select("sign", "label", no_bucket)
        .unionByName(docs.select("sign", "label", F.explode("buckets").alias("bucket")))
        .unionByName(docs.select("sign", no_label, F.explode(F.array_distinct("buckets")).alias("bucket")))
        .groupBy("label", "bucket").agg(F.sum("sign").alias("n"))
    )


def fit_from_sums(sums: DataFrame, settings: LabelledSettings = DEFAULT) -> NaiveBayesModel:
    """The labelled model from the stored sums."""
    per_label = sums.where("bucket is null").select("label", F.col("n").alias("n_docs"))
    classes = dense_ids_of_values(per_label, "label", "class_id")
    counts = sums.where("label is not null and bucket is not null").join(classes, "label")
    return fit_from_counts(
        per_label.join(classes, "label").select("class_id", "n_docs"),
        counts.select("class_id", "bucket", F.col("n").alias("raw")),
        classes,
        width=settings.width, smoothing=settings.smoothing, hash_scheme=settings.hash_scheme, tokenizer=settings.tokenizer,
        doc_freq=sums.where("label is null").select("bucket", F.col("n").alias("df")),
    )


def start_training_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    settings: LabelledSettings = DEFAULT,
) -> StreamingQuery:
    """Stream labelled rows from ``source``; after each batch the model under
    ``<root>/model`` reflects every row seen so far."""
    root = root.rstrip("/")
    written: dict[str, list[str]] = {"sums": [], "model": []}

    def keep(kind: str, path: str) -> None:
        """Remember what this run has written, and remove its older versions."""
        if path not in written[kind]:
            written[kind].append(path)
        while len(written[kind]) > KEPT_VERSIONS:
            store.remove_folder(spark, written[kind].pop(0))

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = spark.read.parquet(f"{root}/changes").where(F.col("batch") < batch_id) if batch_id else None
        changes = store.save_table(
            changed_documents(batch.select(*_FIELDS), earlier), f"{root}/changes/batch={batch_id}"
        )
        sums = count_changes(changes, settings)
        if batch_id:
            sums = sums.unionByName(spark.read.parquet(f"{root}/sums/batch={batch_id - 1}"))
            sums = sums.groupBy("label", "bucket").agg(F.sum("n").alias("n"))
        sums = store.save_table(sums.where("n <> 0"), f"{root}/sums/batch={batch_id}")
        keep("sums", f"{root}/sums/batch={batch_id}")
        model = fit_from_sums(sums, settings)
        keep("model", f"{root}/model/v={store.save_model(model, f'{root}/model')}")
        model.unpersist()

    return (
        stream_reader(spark, LABELLED_SCHEMA, max_files_per_trigger, file_glob)
        .parquet(source)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
