"""Keyword lookup over articles: one naive Bayes class per article.

Every readable line of the TSV corpus is its own class (also when titles
repeat), numbered 0.. in (file, line) order. Texts and queries use the
script-run segmenter by default (or character bigrams), ``md5`` buckets,
width 1000 and smoothing 1. Because every class holds exactly one document,
priors are uniform and the scorer can use its shuffle strategy for corpora
too large to broadcast.
"""

from __future__ import annotations

from collections import Counter

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesline.functions.hashing import bucket as bucket_of
from bayesline.functions.tokens import tokenize
from bayesline.operators.bayes import NaiveBayesModel, fit_naive_bayes
from bayesline.operators.features import bucket_array, bucket_document_frequency, class_bucket_counts
from bayesline.operators.ids import dense_positions
from bayesline.operators.scoring import TIE_TOLERANCE, ZERO_DEVIATION, query_vectors, score, standard_score
from bayesline.session import work_path
from bayesline.sources import store
from bayesline.sources.corpus import parse_corpus_lines, parse_quoted_lines, quarantine_corpus_lines
from bayesline.sources.tables import ensure_parallel, read_table


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus lines table; repeated (file, line) rows count once."""
    lines = read_table(spark, data_dir, "corpus_lines")
    return lines.dropDuplicates(["corpus_file", "line_no"])


def assign_class_ids(lines: DataFrame) -> DataFrame:
    """``corpus_file, line_no, class_id, title, text`` for every valid line;
    ids are dense in (file, line) order and independent of partitioning."""
    valid = parse_corpus_lines(lines, on_malformed="drop")
    return dense_positions(valid, ["corpus_file", "line_no"], "class_id").select(
        "corpus_file", "line_no", "class_id", "title", "text"
    )


def train_articles(
    articles: DataFrame,
    tokenizer: str = "segment",
    hash_scheme: str = "md5",
    width: int = 1000,
    class_cols: tuple[str, ...] = ("title",),
    pretokenized: str | None = None,
) -> NaiveBayesModel:
    """Train one class per article row (``class_id, text`` and ``class_cols``).

    The model's classes carry ``label`` (the first class column), the class
    columns themselves and ``n_tokens``. With ``pretokenized`` the named
    array column is used as the tokens instead of tokenising ``text``.
    """
    tokens = F.col(pretokenized) if pretokenized else tokenize(F.col("text"), tokenizer)
    docs = ensure_parallel(articles).select(
        "class_id",
        *class_cols,
        bucket_array(tokens, hash_scheme, width).alias("buckets"),
    )
    # Dealt by class once, as short arrays: all sums per class are then made where they lie.
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.repartition(n_parts, "class_id").persist(StorageLevel.MEMORY_AND_DISK)
    classes = docs.select(
        "class_id",
        F.col(class_cols[0]).alias("label"),
        *[c for c in class_cols if c != "label"],
        F.size("buckets").cast("bigint").alias("n_tokens"),
    )
    model = fit_naive_bayes(
        docs.select("class_id"),
        class_bucket_counts(docs),
        classes,
        width=width,
        doc_freq=bucket_document_frequency(docs),
        hash_scheme=hash_scheme,
        tokenizer=tokenizer,
    )
    docs.unpersist()
    return model


def article_model(spark: SparkSession, data_dir: str, tokenizer: str = "segment") -> tuple[NaiveBayesModel, DataFrame]:
    articles = assign_class_ids(corpus_lines(spark, data_dir))
    return train_articles(articles, tokenizer), articles


def requests(spark: SparkSession, data_dir: str, tokenizer: str = "segment") -> DataFrame:
    """Distinct keyword requests with tokens; null keywords are empty."""
    req = read_table(spark, data_dir, "keyword_requests")
    distinct = req.groupBy("request_id").agg(
        F.first("keywords", ignorenulls=True).alias("keywords"),
        F.min("received_at").alias("received_at"),
    )
    return distinct.select(
        "request_id",
        "keywords",
        "received_at",
        tokenize(F.col("keywords"), tokenizer).alias("tokens"),
    )


def search(
    model: NaiveBayesModel,
    queries: DataFrame,
    id_col: str = "request_id",
    k: int = 1,
    idf_weighted: bool = False,
) -> DataFrame:
    """Best ``k`` articles per query: ``id_col, rank, class_id, title,
    log_score, standard_score``."""
    vectors = query_vectors(queries, id_col, "tokens", model)
    best = score(model, vectors, id_col, k=k, idf_weighted=idf_weighted)
    # Titles grow with the articles: a broadcast would gather them on the driver.
    return best.join(model.classes.select("class_id", F.col("label").alias("title")).hint("merge"), "class_id").select(
        id_col, "rank", "class_id", "title", "log_score", standard_score().alias("standard_score")
    )


# ---------------------------------------------------------------- jobs


def read_corpus_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable corpus lines as ``corpus_file, line_no, title, text``."""
    return parse_corpus_lines(corpus_lines(spark, data_dir), on_malformed="drop")


def read_quoted_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus lines with fields in double quotes as ``corpus_file, line_no, title, text``."""
    return parse_quoted_lines(corpus_lines(spark, data_dir))


def quarantine_corpus(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Corpus lines without a tab, with reason ``no_tab``, as stored under ``path``."""
    return store.save_table(quarantine_corpus_lines(corpus_lines(spark, data_dir)), path or work_path(spark, "quarantine"))


def assign_class_ids_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_class_ids(corpus_lines(spark, data_dir)).select(
        "corpus_file", "line_no", "class_id", "title"
    )


def duplicate_title_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles held by two or more classes, with their class ids ascending."""
    ids = assign_class_ids(corpus_lines(spark, data_dir))
    return (
        ids.groupBy("title")
        .agg(F.count(F.lit(1)).alias("n_classes"), F.array_sort(F.collect_list("class_id")).alias("class_ids"))
        .where(F.col("n_classes") >= 2)
    )


def segment_corpus(spark: SparkSession, data_dir: str, tokenizer: str = "segment") -> DataFrame:
    """One row per token of every readable line's text:
    ``corpus_file, line_no, position, token``."""
    lines = read_corpus_tsv(spark, data_dir)
    return ensure_parallel(lines).select(
        "corpus_file", "line_no", F.posexplode(tokenize(F.col("text"), tokenizer)).alias("position", "token")
    ).withColumn("position", F.col("position").cast("int"))


def segment_japanese(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_corpus(spark, data_dir, "segment")


def segment_char_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_corpus(spark, data_dir, "bigram")


def bucket_collisions(spark: SparkSession, data_dir: str, width: int = 1000) -> DataFrame:
    """Distinct tokens and occurrences per bucket ``0..width-1``."""
    lines = read_corpus_tsv(spark, data_dir)
    per_token = (
        ensure_parallel(lines)
        .select(F.explode(tokenize(F.col("text"), "segment")).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_bucket = per_token.groupBy(bucket_of(F.col("token"), "md5", width).alias("bucket")).agg(
        F.count(F.lit(1)).alias("distinct_tokens"), F.sum("n").alias("occurrences")
    )
    buckets = spark.range(width).select(F.col("id").cast("int").alias("bucket"))
    return buckets.join(per_bucket, "bucket", "left").select(
        "bucket",
        F.coalesce("distinct_tokens", F.lit(0)).cast("bigint").alias("distinct_tokens"),
        F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
    )


def train_article_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train and store the per-article model, its quarantine, label and token
    stores; return the classes ``class_id, title, n_tokens, log_prior, log_norm``."""
    root = model_path or work_path(spark, "article-model")
    lines = corpus_lines(spark, data_dir)
    quarantine_corpus_lines(lines).write.mode("overwrite").parquet(f"{root}/quarantine")
    articles = assign_class_ids(lines).persist(StorageLevel.MEMORY_AND_DISK)
    model = train_articles(articles)
    store.save_model(model, f"{root}/model")
    articles.select("class_id", "title").write.mode("overwrite").parquet(f"{root}/labels")
    articles.select("class_id", tokenize(F.col("text"), "segment").alias("tokens")).write.mode(
        "overwrite"
    ).parquet(f"{root}/tokens")
    return model.classes.select(
        "class_id", F.col("label").alias("title"), "n_tokens", "log_prior", "log_norm"
    )


def label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the class-id-to-title table and return it as reloaded."""
    ids = assign_class_ids(corpus_lines(spark, data_dir)).select("class_id", "title")
    return store.save_table(ids, work_path(spark, "labels"))


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each class's ordered token list and return it as reloaded."""
    ids = assign_class_ids(corpus_lines(spark, data_dir))
    tokens = ids.select("class_id", tokenize(F.col("text"), "segment").alias("tokens"))
    return store.save_table(tokens, work_path(spark, "tokens"))


def search_articles(spark: SparkSession, data_dir: str, tokenizer: str = "segment", idf_weighted: bool = False) -> DataFrame:
    """Best article per distinct keyword request with log and standard score."""
    model, _ = article_model(spark, data_dir, tokenizer)
    found = search(model, requests(spark, data_dir, tokenizer), k=1, idf_weighted=idf_weighted)
    return found.select("request_id", "class_id", "title", "log_score", "standard_score")


def shuffle_scoring_parity(spark: SparkSession, data_dir: str, tolerance: float = 1e-6) -> DataFrame:
    """Best article of each request, found once with the whole model in every
    task and once with its classes dealt to different tasks, and whether both
    agree. A cluster picks one of the two by model size, so answers must not
    depend on it."""
    model, _ = article_model(spark, data_dir)
    vectors = query_vectors(requests(spark, data_dir), "request_id", "tokens", model)

    def found(strategy: str, name: str) -> DataFrame:
        return score(model, vectors, "request_id", strategy=strategy).select(
            "request_id", F.col("class_id").alias(f"{name}_class_id"), F.col("log_score").alias(f"{name}_log_score"),
            standard_score().alias(f"{name}_standard_score"),
        )

    def agree(field: str) -> F.Column:
        a, b = F.col(f"broadcast_{field}"), F.col(f"shuffle_{field}")
        near = F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
        return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))

    fields = ["class_id", "log_score", "standard_score"]
    same = F.col("broadcast_class_id").eqNullSafe(F.col("shuffle_class_id")) & agree("log_score") & agree("standard_score")
    return found("broadcast", "broadcast").hint("merge").join(found("blocks", "shuffle"), "request_id").select(
        "request_id", *(f"{way}_{field}" for field in fields for way in ("broadcast", "shuffle")), same.alias("same")
    )


def search_articles_bigram(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_articles(spark, data_dir, tokenizer="bigram")


def idf_weighted_query_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_articles(spark, data_dir, idf_weighted=True)


def top_k_articles(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best articles per request, ranked."""
    model, _ = article_model(spark, data_dir)
    found = search(model, requests(spark, data_dir), k=k)
    return found.select(
        "request_id", F.col("rank").cast("int"), "class_id", "title", "log_score"
    )


def explain_article_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning article's score per request split into its prior and
    per-bucket contributions (length penalty included)."""
    model, _ = article_model(spark, data_dir)
    vectors = store.save_table(query_vectors(requests(spark, data_dir), "request_id", "tokens", model), work_path(spark, "request-vectors"))
    cls = model.classes.select("class_id", "log_prior", "log_norm")
    winners = store.save_table(
        score(model, vectors, "request_id").select("request_id", "class_id").join(cls.hint("merge"), "class_id"), work_path(spark, "winners")
    )
    w = model.weights.select("class_id", "bucket", "weight", "log_theta")
    # Counted where the winners were joined: all rows of a request lie there.
    asked = winners.hint("merge").join(vectors.select("request_id", "buckets"), "request_id")
    winner = ["request_id", "class_id", "log_norm"]
    rows = (
        asked.select(*winner, F.explode("buckets").alias("bucket"))
        .groupBy(*winner, "bucket")
        .agg(F.count(F.lit(1)).alias("tf"))
        .join(w.hint("merge"), ["class_id", "bucket"], "left")
        .select(
            "request_id",
            "class_id",
            "bucket",
            "tf",
            (F.col("tf") * F.coalesce(F.col("log_theta"), F.col("log_norm"))).alias("contribution"),
            F.col("weight").isNotNull().alias("shared"),
        )
    )
    priors = winners.select(
        "request_id",
        "class_id",
        F.lit(None).cast("int").alias("bucket"),
        F.lit(None).cast("bigint").alias("tf"),
        F.col("log_prior").alias("contribution"),
        F.lit(None).cast("boolean").alias("shared"),
    )
    return rows.unionByName(priors)


def search_self_retrieval(spark: SparkSession, data_dir: str, every: int = 20, n_tokens: int = 8) -> DataFrame:
    """Query every ``every``-th article with its first ``n_tokens`` tokens and
    report whether it ranks itself first."""
    model, articles = article_model(spark, data_dir)
    queries = articles.where(F.pmod("class_id", F.lit(every)) == 0).select(
        F.col("class_id").alias("query_class"),
        F.slice(tokenize(F.col("text"), "segment"), 1, n_tokens).alias("tokens"),
    )
    vectors = query_vectors(queries, "query_class", "tokens", model)
    best = score(model, vectors, "query_class", k=1)
    return best.select(
        F.col("query_class").alias("class_id"),
        F.col("class_id").alias("winner_class_id"),
        (F.col("class_id") == F.col("query_class")).alias("hit"),
    )


def classify_keywords_with(model: NaiveBayesModel, keywords: str) -> DataFrame:
    """Score one keyword string against every article: ``class_id, title,
    log_score, standard_score, is_winner``. Of the weights only those of the
    string's buckets are read; stored ones are sorted by bucket."""
    spark = model.classes.sparkSession
    p = model.params
    query = spark.createDataFrame([(keywords,)], "keywords string")
    tokens = tokenize(F.col("keywords"), p["tokenizer"])
    counts = Counter(query.select(bucket_array(tokens, p["hash_scheme"], p["width"]).alias("buckets")).first()["buckets"])
    n_tokens = float(sum(counts.values()))
    terms = spark.createDataFrame([*counts.items()], "bucket int, n long")
    own = model.weights.where(F.col("bucket").isin([*counts]))
    shared = own.join(terms, "bucket").groupBy("class_id").agg(
        F.sum(F.col("n") * F.log1p(F.col("weight") / F.lit(model.smoothing))).alias("shared")
    )
    log_score = F.col("log_prior") + F.lit(n_tokens) * F.col("log_norm") + F.coalesce("shared", F.lit(0.0))
    scores = model.classes.join(shared, "class_id", "left").select("class_id", F.col("label").alias("title"), log_score.alias("log_score"))
    scores = store.save_table(scores, work_path(spark, "keyword-scores"))
    facts = scores.agg(
        F.avg("log_score").alias("mean_score"), F.stddev_pop("log_score").alias("sd_score"), F.max("log_score").alias("best")
    ).first()
    if facts["best"] is None:
        return scores.select("*", F.lit(None).cast("double").alias("standard_score"), F.lit(False).alias("is_winner"))
    tied = F.col("log_score") >= facts["best"] - TIE_TOLERANCE * abs(facts["best"])
    winner = scores.where(tied).agg(F.min("class_id")).first()[0]
    spread = facts["sd_score"] if facts["sd_score"] > ZERO_DEVIATION * max(1.0, abs(facts["mean_score"])) else None
    known = scores.withColumns({"mean_score": F.lit(facts["mean_score"]), "sd_score": F.lit(spread).cast("double")})
    return known.select(
        "class_id", "title", "log_score", standard_score().alias("standard_score"), (F.col("class_id") == winner).alias("is_winner")
    )


def winner_line(result: DataFrame) -> str:
    """The ``label: <title>`` line of a :func:`classify_keywords_with` result."""
    row = result.where("is_winner").select("title").first()
    return f"label: {row['title']}" if row else "label: "


def winner_lines(model: NaiveBayesModel, keywords: list[str]) -> list[str]:
    """The ``label: <title>`` line of each keyword string."""
    asked = model.classes.sparkSession.createDataFrame([*enumerate(keywords)], "place int, keywords string")
    tokens = tokenize(F.col("keywords"), model.params["tokenizer"]).alias("tokens")
    titles = {row["place"]: row["title"] for row in search(model, asked.select("place", tokens), "place").collect()}
    return [f"label: {titles.get(place, '')}" for place in range(len(keywords))]


def classify_keywords(
    spark: SparkSession, data_dir: str, keywords: str = "status check", model_path: str | None = None
) -> DataFrame:
    """Answer one keyword string from the model stored under ``model_path``
    and print its ``label: <title>`` line. Without a path, the article model
    is trained and stored first."""
    if model_path is None:
        model_path = work_path(spark, "keywords-model")
        store.save_model(article_model(spark, data_dir)[0], model_path)
    result = store.save_table(
        classify_keywords_with(store.load_model(spark, model_path), keywords), work_path(spark, "keywords-answer")
    )
    print(winner_line(result))
    return result


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best shared document per benchmark item, one class per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ranked = dense_positions(docs, ["doc_id"], "class_id")
    model = train_articles(ranked, tokenizer="whitespace", class_cols=("doc_id",))
    items = read_table(spark, data_dir, "benchmark").select(
        "item_id", tokenize(F.col("text"), "whitespace").alias("tokens")
    )
    vectors = query_vectors(items, "item_id", "tokens", model)
    best = score(model, vectors, "item_id", k=1)
    return best.join(model.classes.select("class_id", "doc_id"), "class_id").select(
        "item_id", "doc_id", "log_score", standard_score().alias("standard_score")
    )
