"""Jobs of the labelled text classifier.

Training documents are the labelled documents with their *current* label
(relabels arrive as further rows, the newest wins). Classes are the distinct
current labels, numbered 0.. in binary label order. Default featurisation:
whitespace tokens, ``md5`` buckets, width 1000, smoothing 1, IDF fitted on the
training documents; queries are scored with raw term counts (no IDF).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesline.functions.tokens import tokenize
from bayesline.operators.bayes import NaiveBayesModel, dense_model, fit_from_buckets
from bayesline.operators.features import bucket_array, dense_idf, fit_idf, term_frequencies
from bayesline.operators.ids import dense_ids_of_values
from bayesline.operators.scoring import posterior, query_vectors, score, standard_score
from bayesline.session import work_path
from bayesline.sources import store
from bayesline.sources.labelled import current_labels, current_rows, latest_texts, unlabelled_documents
from bayesline.sources.tables import ensure_parallel, read_table


@dataclass
class LabelledSettings:
    tokenizer: str = "whitespace"
    hash_scheme: str = "md5"
    width: int = 1000
    smoothing: float = 1.0


DEFAULT = LabelledSettings()


def training_documents(docs: DataFrame, settings: LabelledSettings = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Current-label training rows with class ids.

    Returns ``(training, classes)``: training has
    ``doc_id, class_id, label, text, tokens``; classes has ``class_id, label``.
    """
    current = current_labels(docs)
    classes = dense_ids_of_values(current, "label", "class_id")
    training = current.join(classes, "label").select(
        "doc_id",
        "class_id",
        "label",
        "text",
        tokenize(F.col("text"), settings.tokenizer).alias("tokens"),
    )
    return training, classes


def train(
    training: DataFrame,
    classes: DataFrame,
    settings: LabelledSettings = DEFAULT,
    use_idf: bool = True,
) -> NaiveBayesModel:
    """Fit a model on ``training`` (``class_id, tokens``)."""
    docs = training.select(
        "class_id",
        bucket_array("tokens", settings.hash_scheme, settings.width).alias("buckets"),
    )
    return fit_from_buckets(
        docs,
        classes,
        width=settings.width,
        smoothing=settings.smoothing,
        use_idf=use_idf,
        hash_scheme=settings.hash_scheme,
        tokenizer=settings.tokenizer,
    )


def train_labelled(docs: DataFrame, settings: LabelledSettings = DEFAULT) -> NaiveBayesModel:
    """Train on the current labels of a labelled-documents table."""
    training, classes = training_documents(docs, settings)
    return train(training, classes, settings)


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallel(read_table(spark, data_dir, "labelled_docs"))


def _requests(spark: SparkSession, data_dir: str, tokenizer: str) -> DataFrame:
    """Distinct keyword requests (retries are identical rows) with tokens."""
    req = read_table(spark, data_dir, "keyword_requests")
    distinct = req.groupBy("request_id").agg(F.first("keywords", ignorenulls=True).alias("keywords"))
    return distinct.select(
        "request_id", "keywords", tokenize(F.col("keywords"), tokenizer).alias("tokens")
    )


def _winners(model: NaiveBayesModel, queries: DataFrame, id_col: str, k: int = 1) -> DataFrame:
    vectors = query_vectors(queries, id_col, "tokens", model)
    return score(model, vectors, id_col, k=k)


# ---------------------------------------------------------------- model tables


def stored_model(spark: SparkSession, model: NaiveBayesModel, path: str | None = None) -> NaiveBayesModel:
    """``model`` saved under ``path`` (default: a new work folder) and loaded
    again; what its training had cached is released."""
    path = path or work_path(spark, "labelled-model")
    store.save_model(model, path)
    model.unpersist()
    return store.load_model(spark, path)


def classes_table(model: NaiveBayesModel) -> DataFrame:
    return model.classes.select("class_id", "label", "n_docs", "log_prior", "log_norm")


def train_labelled_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of the labelled model: ``class_id, label, n_docs, log_prior, log_norm``."""
    return classes_table(stored_model(spark, train_labelled(_docs(spark, data_dir))))


def fit_idf_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and IDF of every bucket over the training documents,
    from the table stored with the model."""
    model = stored_model(spark, train_labelled(_docs(spark, data_dir)))
    return dense_idf(model.idf, int(model.params["n_docs"]), model.width)


def tfidf_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, bucket, tf, weight`` of the training documents."""
    training, _ = training_documents(_docs(spark, data_dir))
    training = training.persist(StorageLevel.MEMORY_AND_DISK)
    n_docs = training.count()
    tf = term_frequencies(
        training, ["doc_id"], "tokens", DEFAULT.hash_scheme, DEFAULT.width
    ).persist(StorageLevel.MEMORY_AND_DISK)
    idf = fit_idf(tf, n_docs)
    return tf.join(idf.select("bucket", "idf"), "bucket").select(
        "doc_id", "bucket", "tf", (F.col("tf") * F.col("idf")).alias("weight")
    )


def training_set_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training documents paired with class and weighted features; a document
    without tokens keeps one row with null bucket and weight."""
    training, _ = training_documents(_docs(spark, data_dir))
    training = training.persist(StorageLevel.MEMORY_AND_DISK)
    n_docs = training.count()
    tf = term_frequencies(
        training, ["doc_id"], "tokens", DEFAULT.hash_scheme, DEFAULT.width
    ).persist(StorageLevel.MEMORY_AND_DISK)
    idf = fit_idf(tf, n_docs)
    weights = tf.join(idf.select("bucket", "idf"), "bucket").select(
        "doc_id", "bucket", (F.col("tf") * F.col("idf")).alias("weight")
    )
    return training.select("doc_id", "class_id", "label").join(weights, "doc_id", "left")


def fit_naive_bayes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero conditionals: ``class_id, bucket, weight, log_theta``, from
    the stored table, which is sorted by bucket."""
    model = stored_model(spark, train_labelled(_docs(spark, data_dir)))
    return model.weights.select("class_id", "bucket", "weight", "log_theta")


def inspect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense view: every class's prior and log conditional for every bucket."""
    model = train_labelled(_docs(spark, data_dir))
    return dense_model(model).select("class_id", "label", "bucket", "log_prior", "log_theta")


def top_class_buckets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` heaviest buckets of each class (ties to the lower bucket)."""
    from pyspark.sql import Window

    model = train_labelled(_docs(spark, data_dir))
    w = Window.partitionBy("class_id").orderBy(F.desc("weight"), "bucket")
    top = model.weights.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(model.classes.select("class_id", "label"), "class_id").select(
        "class_id", "label", F.col("rank").cast("int"), "bucket", "weight", "log_theta"
    )


def export_training_vectors(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Training documents as lines for other trainers: the class id, then
    ``index:count`` for each bucket of the ``murmur3`` scheme, counted from 1.
    The lines go to text files under ``<path>/vectors`` and the label of each
    class id to ``<path>/labels``. Returns ``doc_id, class_id, line``."""
    path = path or work_path(spark, "training-vectors")
    training, classes = training_documents(_docs(spark, data_dir))
    counts = term_frequencies(training, ["doc_id"], "tokens", "murmur3", DEFAULT.width).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "tf"))).alias("counts")  # one entry a bucket at most
    )
    entry = lambda c: F.concat((c["bucket"] + 1).cast("string"), F.lit(":"), c["tf"].cast("string"))
    line = F.concat_ws(" ", F.col("class_id").cast("string"), F.transform("counts", entry))
    lines = store.save_table(
        training.select("doc_id", "class_id").join(counts, "doc_id", "left").select("doc_id", "class_id", line.alias("line")), f"{path}/lines"
    )
    lines.select(F.col("line").alias("value")).write.mode("overwrite").text(f"{path}/vectors")
    classes.write.mode("overwrite").parquet(f"{path}/labels")
    return lines


# ---------------------------------------------------------------- scoring


def classify_documents(
    spark: SparkSession, data_dir: str, settings: LabelledSettings = DEFAULT, path: str | None = None
) -> DataFrame:
    """Label every never-labelled document with the model's best class. The
    model and the predictions are stored under ``path``."""
    path = path or work_path(spark, "classified")
    docs = _docs(spark, data_dir)
    model = stored_model(spark, train_labelled(docs, settings), f"{path}/model")
    targets = unlabelled_documents(docs).select(
        "doc_id", tokenize(F.col("text"), settings.tokenizer).alias("tokens")
    )
    best = _winners(model, targets, "doc_id")
    predictions = best.join(model.classes.select("class_id", "label"), "class_id").select(
        "doc_id", "class_id", "label", "log_score", standard_score().alias("standard_score")
    )
    return store.save_table(predictions, f"{path}/predictions")


SAMPLE_MODE = LabelledSettings(tokenizer="delimited", hash_scheme="legacy")


def classify_documents_sample_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`classify_documents` with single-space tokens and the legacy hash."""
    return classify_documents(spark, data_dir, SAMPLE_MODE).select(
        "doc_id", "class_id", "label", "log_score"
    )


def _request_scores(spark: SparkSession, data_dir: str, dense: bool, k: int = 1):
    docs = _docs(spark, data_dir)
    model = train_labelled(docs)
    requests = _requests(spark, data_dir, DEFAULT.tokenizer)
    vectors = query_vectors(requests, "request_id", "tokens", model)
    return model, score(model, vectors, "request_id", k=k, dense=dense)


def class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every class's log score for every distinct keyword request."""
    model, scores = _request_scores(spark, data_dir, dense=True)
    return scores.join(model.classes.select("class_id", "label"), "class_id").select(
        "request_id", "class_id", "label", "log_score"
    )


def standard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request and class, ``50 + 10 (score - mean) / deviation``."""
    _, scores = _request_scores(spark, data_dir, dense=True)
    return scores.select(
        "request_id", "class_id", "log_score", standard_score().alias("standard_score")
    )


def class_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request and class, the posterior probability (softmax of scores)."""
    _, scores = _request_scores(spark, data_dir, dense=True)
    return scores.select(
        "request_id", "class_id", posterior().alias("posterior")
    )


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best class per keyword request."""
    _, best = _request_scores(spark, data_dir, dense=False)
    return best.select("request_id", "class_id", "log_score")


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class with its label and the ``label: <label>`` answer line."""
    model, best = _request_scores(spark, data_dir, dense=False)
    return best.join(model.classes.select("class_id", "label"), "class_id").select(
        "request_id",
        "class_id",
        "label",
        F.concat(F.lit("label: "), F.col("label")).alias("answer"),
    )


def classify_requests(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every distinct keyword request labelled in one batch, stored under
    ``path`` by the date it was received."""
    path = path or work_path(spark, "request-labels")
    model = stored_model(spark, train_labelled(_docs(spark, data_dir)))
    requests = read_table(spark, data_dir, "keyword_requests").groupBy("request_id").agg(
        F.first("keywords", ignorenulls=True).alias("keywords"), F.min("received_at").alias("received_at"), F.min("client_id").alias("client_id")
    )
    asked = requests.select(
        F.struct("request_id", "received_at", "client_id").alias("request"), tokenize(F.col("keywords"), DEFAULT.tokenizer).alias("tokens")
    )
    best = _winners(model, asked, "request").join(model.classes.select("class_id", "label"), "class_id")
    dated = best.select("request.*", "label", "log_score", F.to_date("request.received_at").alias("received_on"))
    # A date goes to one task, or to several if it is large.
    dated.hint("rebalance", "received_on").write.mode("overwrite").partitionBy("received_on").parquet(path)
    return spark.read.parquet(path).drop("received_on")


def score_documents_against_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every training document and flag disagreements with its label."""
    docs = _docs(spark, data_dir)
    training, classes = training_documents(docs)
    model = stored_model(spark, train(training, classes))
    best = _winners(model, training.select("doc_id", "tokens"), "doc_id")
    labels = model.classes.select("class_id", F.col("label").alias("predicted"))
    return (
        best.join(labels, "class_id")
        .join(training.select("doc_id", "label"), "doc_id")
        .select(
            "doc_id",
            "label",
            "predicted",
            "log_score",
            (F.col("predicted") == F.col("label")).alias("agrees"),
        )
    )


# ---------------------------------------------------------------- evaluation


def holdout_predictions(docs: DataFrame, settings: LabelledSettings = DEFAULT) -> DataFrame:
    """Train on ``doc_id % 5 <> 0``, predict ``doc_id % 5 = 0``:
    ``doc_id, label, predicted``."""
    return predict_held_out(current_labels(docs), settings)


def predict_held_out(current: DataFrame, settings: LabelledSettings = DEFAULT) -> DataFrame:
    """:func:`holdout_predictions` of documents with one row each (``doc_id,
    label, text``). Without any training documents ``predicted`` is null."""
    train_part = current.where(F.pmod("doc_id", F.lit(5)) != 0)
    test_part = current.where(F.pmod("doc_id", F.lit(5)) == 0)
    classes = dense_ids_of_values(train_part, "label", "class_id")
    training = train_part.join(classes, "label").select(
        "doc_id", "class_id", tokenize(F.col("text"), settings.tokenizer).alias("tokens")
    )
    model = train(training, classes, settings)
    queries = test_part.select(
        "doc_id", "label", tokenize(F.col("text"), settings.tokenizer).alias("tokens")
    )
    best = _winners(model, queries, "doc_id")
    labels = model.classes.select("class_id", F.col("label").alias("predicted"))
    return queries.select("doc_id", "label").join(best.join(labels, "class_id").hint("merge"), "doc_id", "left").select(
        "doc_id", "label", "predicted"
    )


def _accuracy(pred: DataFrame) -> DataFrame:
    return pred.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.coalesce(F.sum((F.col("label") == F.col("predicted")).cast("bigint")), F.lit(0)).alias(
            "n_correct"
        ),
    ).withColumn(
        "accuracy",
        F.when(F.col("n_test") > 0, F.col("n_correct") / F.col("n_test")),
    )


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_test, n_correct, accuracy`` of the held-out fifth."""
    return _accuracy(holdout_predictions(_docs(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out documents counted by (true label, predicted label)."""
    pred = holdout_predictions(_docs(spark, data_dir))
    return pred.groupBy(
        F.col("label").alias("true_label"), F.col("predicted").alias("predicted_label")
    ).agg(F.count(F.lit(1)).alias("n"))


def tune_feature_width(
    spark: SparkSession, data_dir: str, widths: tuple[int, ...] = (1000, 16384, 1048576)
) -> DataFrame:
    """Held-out accuracy for each feature width."""
    current = store.save_table(current_labels(_docs(spark, data_dir)), work_path(spark, "current-documents"))
    return _compared(
        _accuracy(predict_held_out(current, LabelledSettings(width=width))).select(F.lit(width).cast("int").alias("width"), "*")
        for width in widths
    )


def _compared(results: Iterable[DataFrame]) -> DataFrame:
    """The rows of all results, each worked out before the next is begun, so
    that no two models are held at once."""
    return reduce(DataFrame.unionByName, [store.save_table(r, work_path(r.sparkSession, "accuracy")) for r in results])


def holdout_by_width_and_tokenizer(
    spark: SparkSession,
    data_dir: str,
    lang: str = "ja",
    widths: tuple[int, ...] = (1000, 16384, 1048576),
    tokenizers: tuple[str, ...] = ("whitespace", "segment", "bigram"),
) -> DataFrame:
    """Held-out accuracy on the documents of one language for each feature
    width and tokenizer, to choose both."""
    current = current_rows(_docs(spark, data_dir)).where(F.col("lang") == lang)
    current = store.save_table(current, work_path(spark, "current-documents"))
    return _compared(
        _accuracy(predict_held_out(current, LabelledSettings(tokenizer=tokenizer, width=width)))
        .select(F.lit(width).alias("width"), F.lit(tokenizer).alias("tokenizer"), "*")
        for width in widths for tokenizer in tokenizers
    )


# ---------------------------------------------------------------- corpus statistics


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw per-bucket token counts of every distinct document's latest text."""
    texts = latest_texts(_docs(spark, data_dir))
    docs = texts.select("doc_id", tokenize(F.col("text"), "whitespace").alias("tokens"))
    return term_frequencies(docs, ["doc_id"], "tokens", "md5", 1000)


def token_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct token: documents containing it and total occurrences."""
    texts = latest_texts(_docs(spark, data_dir))
    per_doc = (
        texts.select("doc_id", F.explode(tokenize(F.col("text"), "whitespace")).alias("token"))
        .groupBy("doc_id", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_doc.groupBy("token").agg(
        F.count(F.lit(1)).alias("df"), F.sum("n").alias("cf")
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct whitespace tokens per language.

    Repeated rows add nothing to a distinct count, so no de-duplication is
    needed; ``rsd`` 0.01 keeps the estimate well inside a 5% error.
    """
    docs = _docs(spark, data_dir).where(F.col("text").isNotNull())
    tokens = docs.select("lang", F.explode_outer(tokenize(F.col("text"), "whitespace")).alias("token"))
    return tokens.groupBy("lang").agg(
        F.approx_count_distinct("token", rsd).cast("double").alias("distinct_tokens")
    )
