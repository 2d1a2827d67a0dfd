"""Both scoring strategies agree, including empty queries and identical
articles (ties go to the lower class id)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bayesline.functions.tokens import tokenize
from bayesline.operators import scoring
from bayesline.operators.bayes import NaiveBayesModel
from bayesline.operators.postings import build_postings
from bayesline.operators.scoring import query_vectors, score
from bayesline.plans.articles import train_articles
from bayesline.plans.labelled import train

ARTICLES = [
    (0, "alpha", "東京都の天気は晴れ。東京タワー"),
    (1, "beta", "大阪の天気は雨 osaka rain"),
    (2, "beta copy", "大阪の天気は雨 osaka rain"),
    (3, "gamma", ""),
    (4, "delta", "北海道 札幌 雪 snow snow"),
]
QUERIES = ["東京", "osaka", "snow 札幌", "", "未知語", "雨 雨 雨", "天気"]


def _run(spark, strategy, k):
    arts = spark.createDataFrame(ARTICLES, "class_id bigint, title string, text string")
    model = train_articles(arts)
    q = spark.createDataFrame(list(enumerate(QUERIES)), "qid bigint, keywords string").select(
        "qid", tokenize(F.col("keywords"), "segment").alias("tokens")
    )
    out = score(model, query_vectors(q, "qid", "tokens", model), "qid", k=k, strategy=strategy)
    return sorted(
        (r.qid, r.rank, r.class_id, round(r.log_score, 9), None if r.sd_score is None else round(r.sd_score, 9))
        for r in out.collect()
    )


@pytest.mark.parametrize("k", [1, 3])
def test_strategies_agree(spark, k, small_blocks):
    want = _run(spark, "broadcast", k)
    assert _run(spark, "blocks", k) == want and _run(spark, "index", k) == want


@pytest.mark.parametrize("k, idf_weighted, held", [(1, False, 2_000_000), (1, False, 0), (4, True, 0)])
def test_index_finds_the_best_of_many_articles(spark, monkeypatch, k, idf_weighted, held):
    """Random articles with repeated ones, and lists cut so short that exact scores and full scorings are needed too."""
    rng = np.random.default_rng(2)
    words = np.array([f"w{i}" for i in range(400)])
    draw = lambda n: " ".join(words[np.minimum(rng.zipf(1.3, n), 400) - 1])
    texts = [draw(int(n)) for n in rng.integers(1, 120, 280)]
    articles = [(i, f"t{i}", t) for i, t in enumerate(texts + texts[:20] + [""])]
    model = train_articles(spark.createDataFrame(articles, "class_id bigint, title string, text string"), tokenizer="whitespace", width=300)
    queries = [draw(int(n)) for n in rng.integers(1, 9, 150)] + ["", "unknown", "w1 " * 300, draw(400), texts[0], texts[0]]
    df = spark.createDataFrame([(i, q.split()) for i, q in enumerate(queries)], "qid bigint, tokens array<string>")
    built = []
    monkeypatch.setattr(scoring, "build_postings", lambda m: built.append(build_postings(m, held)) or built[0])

    def best(way):
        rows = score(model, query_vectors(df, "qid", "tokens", model), "qid", k=k, strategy=way, idf_weighted=idf_weighted).collect()
        return {(r.qid, r.rank): (r.class_id, *(x if x is None else round(x, 8) for x in (r.log_score, r.mean_score, r.sd_score))) for r in rows}

    assert best("index") == best("broadcast")
    scored = [built[0].contenders(np.array([3, 5]), np.ones(2), 1, 1e-9), built[0].contenders(np.array([], int), np.ones(0), 1, 1e-9)]
    assert scored[0] is None or len(scored[0]) < 30


@pytest.fixture
def small_blocks(spark, monkeypatch):
    """Blocks of a few weights and chunks of a few queries."""
    monkeypatch.setattr(scoring, "_CHUNK_QUERIES", 3)
    spark.conf.set("bayesline.scoring.maxBroadcastWeights", "8")
    yield
    spark.conf.unset("bayesline.scoring.maxBroadcastWeights")


@pytest.mark.parametrize("dense", [False, True])
def test_blocks_with_unequal_priors(spark, small_blocks, dense):
    rows = [(0, ["a", "b"]), (0, ["a"]), (0, ["c"]), (1, ["b", "b"]), (2, ["c", "d"]), (3, ["d"]), (3, [])]
    docs = spark.createDataFrame(rows, "class_id bigint, tokens array<string>")
    classes = spark.createDataFrame([(i, f"c{i}") for i in range(4)], "class_id bigint, label string")
    model = train(docs, classes)
    queries = spark.createDataFrame([(i, q.split()) for i, q in enumerate(["a", "b b", "", "d c", "zz", "a b c d " * 50])], "qid bigint, tokens array<string>")
    vectors = query_vectors(queries, "qid", "tokens", model)
    got = {
        way: sorted((r.qid, r.rank, r.class_id, round(r.log_score, 9), round(r.mean_score, 9), r.sd_score and round(r.sd_score, 9))
                    for r in score(model, vectors, "qid", k=2, dense=dense, strategy=way).collect())
        for way in ("broadcast", "blocks")
    }
    assert got["broadcast"] == got["blocks"] and len(got["blocks"]) == 6 * (4 if dense else 2)


def test_contenders_keep_every_possible_winner():
    scores = np.array([-5.0, -1.0, -1.0 - 1e-10, -1.0 + 1e-10, -3.0, -1.0 + 1e-10])
    assert scoring._contenders(scores, 1).tolist() == [1, 3]
    assert scoring._contenders(np.full(1000, -2.0), 3).tolist() == [0, 1, 2]


def test_identical_articles_lower_id_wins(spark):
    rows = _run(spark, "broadcast", 1)
    winners = {qid: cid for qid, rank, cid, _, _ in rows}
    assert winners[1] == 1  # "osaka": articles 1 and 2 are identical
    assert winners[3] == 0  # empty query: uniform priors, all scores equal
    sds = {qid: sd for qid, _, _, _, sd in rows}
    assert sds[3] is None


def test_large_models_stay_off_the_driver(spark):
    sizes = {"n_weights": 4_000_000, "n_classes": 11_000, "width": 1000}
    model = NaiveBayesModel(spark.range(1), spark.range(1), None, sizes)
    assert scoring.choose_strategy(model) == "blocks"
    model.params.update(n_weights=40_000_000, n_classes=110_000)
    assert scoring.choose_strategy(model) == "blocks"


def test_posteriors_need_no_shuffle_of_scores(spark, small_blocks):
    docs = spark.createDataFrame([(0, ["a", "b"]), (1, ["b", "b"]), (2, ["c"])], "class_id bigint, tokens array<string>")
    model = train(docs, spark.createDataFrame([(i, f"c{i}") for i in range(3)], "class_id bigint, label string"))
    queries = spark.createDataFrame([(0, ["a"]), (1, []), (2, ["b", "c"] * 400)], "qid bigint, tokens array<string>")
    vectors = query_vectors(queries, "qid", "tokens", model)
    for way in ("broadcast", "blocks"):
        scores = score(model, vectors, "qid", dense=True, strategy=way)
        found = scores.select("qid", "log_score", scoring.posterior().alias("p"))
        if way == "broadcast":
            plan = found._jdf.queryExecution().executedPlan().toString()
            assert "Window" not in plan and "Exchange" not in plan
        rows = found.collect()
        for qid in range(3):
            own = [r for r in rows if r.qid == qid]
            likely = np.exp([r.log_score - max(x.log_score for x in own) for r in own])
            assert [r.p for r in own] == pytest.approx(list(likely / likely.sum()))


@pytest.mark.parametrize("k, idf_weighted", [(1, False), (3, True)])
def test_classes_ruled_out_in_whole_steps_cannot_win(k, idf_weighted):
    rng = np.random.default_rng(5)
    weights = (rng.random((60, 90)) < 0.4) * rng.gamma(2, 1, (60, 90))
    weights[:, 70:] = weights[:, :20]  # equal classes
    bucket, cls = np.nonzero(weights)
    model = {
        "class_ids": np.arange(90) * 3, "prior": np.full(90, -4.5), "norm": -np.log(60 + weights.sum(axis=0)), "bucket_ids": np.arange(60) * 2,
        "indptr": np.r_[0, np.cumsum((weights > 0).sum(axis=1))], "cls_idx": cls.astype(np.int32), "lw": np.log1p(weights[bucket, cls]),
        "idf_buckets": np.arange(60) * 2, "idf_values": rng.random(60), "idf_unseen": 4.5,
    }
    coarse = scoring._coarse_model(model, idf_weighted)
    for n_tokens in (0, 1, 7, 32):
        queries = rng.integers(0, 125, (40, n_tokens))
        row, col, best, mean, spread = scoring._best_of_short(model, coarse, queries, k, idf_weighted)
        every = scoring._score_matrix(model, list(queries), [None] * 40, idf_weighted)
        assert [*zip(row, col, strict=True)] == [*zip(*scoring._near_best(every, k), strict=True)] and len(row) < 40 * 10
        assert best == pytest.approx(every[row, col], rel=1e-12) and mean == pytest.approx(every.mean(axis=1), rel=1e-12)
        assert spread == pytest.approx(90 * every.var(axis=1), rel=1e-8, abs=1e-18)


def test_queries_are_not_gathered_on_the_driver(spark, small_blocks):
    model = train_articles(spark.createDataFrame(ARTICLES, "class_id bigint, title string, text string"))
    asked = spark.createDataFrame([(1, "osaka"), (2, "snow 札幌")], "request_id long, keywords string")  # made up
    queries = asked.select("request_id", tokenize(F.col("keywords"), "segment").alias("tokens"))
    found = score(model, query_vectors(queries, "request_id", "tokens", model), "request_id")
    assert found.count() == 2 and "leftHint=(strategy=merge)" in found._jdf.queryExecution().optimizedPlan().toString()


def test_large_models_reach_every_task_without_the_driver(spark, small_blocks, monkeypatch):
    want = _run(spark, "broadcast", 2)
    monkeypatch.setattr(scoring, "DEFAULT_BROADCAST_WEIGHTS", 8)
    monkeypatch.setattr(scoring, "_packed_blocks", lambda model, n, pack=scoring._packed_blocks: pack(model, n) if n > 1 else pytest.fail("gathered whole"))
    assert _run(spark, "broadcast", 2) == want


@pytest.mark.parametrize("k, idf_weighted", [(1, True), (5, False), (5, True)])
def test_many_short_queries_against_shelves_of_blocks(spark, monkeypatch, k, idf_weighted):
    """Tasks with several blocks and queries short enough for whole steps give what a whole model gives."""
    monkeypatch.setattr(scoring, "_MANY_QUERIES", 40)
    monkeypatch.setattr(scoring, "_BLOCK_CLASSES", 200)
    rng = np.random.default_rng(3)
    draw = lambda n: [f"w{i}" for i in np.minimum(rng.zipf(1.3, n), 150)]
    texts = [" ".join(draw(int(n))) for n in rng.integers(1, 60, 700)]
    model = train_articles(
        spark.createDataFrame([(i, f"t{i}", t) for i, t in enumerate(texts + texts[:30])], "class_id bigint, title string, text string"),
        tokenizer="whitespace", width=100,
    )
    df = spark.createDataFrame([(i, draw(int(n))) for i, n in enumerate(rng.integers(0, 40, 300))], "qid bigint, tokens array<string>")

    def best(way):
        rows = score(model, query_vectors(df, "qid", "tokens", model), "qid", k=k, strategy=way, idf_weighted=idf_weighted).collect()
        return {(r.qid, r.rank): (r.class_id, *(x if x is None else round(x, 8) for x in (r.log_score, r.mean_score, r.sd_score))) for r in rows}

    assert best("blocks") == best("broadcast")


def test_sums_per_article_are_made_where_the_article_lies(spark):
    model = train_articles(spark.createDataFrame(ARTICLES, "class_id bigint, title string, text string"))
    assert "hashpartitioning(class_id#" in (plan := model.weights._jdf.queryExecution().executedPlan().toString())
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning(class_id" in line and "bucket#" in line.split("[plan_id")[0]]
