"""Model arithmetic against hand-derived values."""

import math

import pytest
from pyspark.sql import functions as F

from bayesline.functions.tokens import tokenize
from bayesline.operators.ids import dense_ids_of_values
from bayesline.operators.scoring import query_vectors, score, standard_score
from bayesline.plans.labelled import LabelledSettings, train


def _fit(spark, rows, settings):
    df = spark.createDataFrame(rows, "doc_id bigint, label string, text string")
    classes = dense_ids_of_values(df, "label", "class_id")
    training = df.join(classes, "label").select(
        "doc_id", "class_id", tokenize(F.col("text"), settings.tokenizer).alias("tokens")
    )
    return train(training, classes, settings)


def _scores(spark, model, queries, settings, strategy="auto"):
    q = spark.createDataFrame(list(enumerate(queries)), "query_id bigint, keywords string").select(
        "query_id", tokenize(F.col("keywords"), settings.tokenizer).alias("tokens")
    )
    out = score(model, query_vectors(q, "query_id", "tokens", model), "query_id", dense=True, strategy=strategy)
    return out.select("query_id", "class_id", "log_score", "rank", standard_score().alias("std")).collect()


def test_two_class_sample_in_legacy_settings(spark):
    settings = LabelledSettings(tokenizer="delimited", hash_scheme="legacy")
    model = _fit(
        spark,
        [
            (0, "0.0", "sapporo fukushima tokyo nagoya osaka kobe fukuoka"),
            (1, "1.0", "alabama alaska arizona california colorado connecticut"),
        ],
        settings,
    )
    idf = {r.bucket: r.idf for r in model.idf.collect()}
    assert idf[461] == pytest.approx(0.405465108108, abs=1e-12)
    priors = {r.class_id: r.log_prior for r in model.classes.collect()}
    assert priors[0] == pytest.approx(-0.69314718, abs=1e-8)
    theta = {(r.class_id, r.bucket): r.log_theta for r in model.weights.collect()}
    assert theta[(0, 241)] == pytest.approx(-6.5702212286920201, abs=1e-12)
    norms = {r.class_id: r.log_norm for r in model.classes.collect()}
    assert norms[0] == pytest.approx(-6.91058951, abs=1e-8)
    assert norms[1] == pytest.approx(-6.91018512, abs=1e-8)
    rows = {(r.query_id, r.class_id): r for r in _scores(spark, model, ["sapporo kobe"], settings)}
    assert rows[(0, 0)].log_score == pytest.approx(-13.83358964, abs=1e-7)
    assert rows[(0, 1)].log_score == pytest.approx(-14.51351741, abs=1e-7)
    assert rows[(0, 0)].std == pytest.approx(60.0)
    assert rows[(0, 1)].std == pytest.approx(40.0)
    assert rows[(0, 0)].rank == 1


UNBALANCED = [
    (0, "fruit", "apple apple pear the"),
    (1, "fruit", "apple plum the"),
    (2, "tool", "saw drill the"),
    (3, "tree", "oak pear the"),
]
# Expected scores per query for fruit, tool, tree (class ids 0, 1, 2).
EXPECTED = {
    "apple": (-6.828811, -8.162349, -8.161944, 0, 64.1421),
    "saw drill": (-14.668719, -13.771153, -15.071126, 1, 63.4803),
    "oak oak": (-14.668719, -15.071935, -13.770343, 2, 63.4792),
    "saw oak saw oak": (-28.490140, -27.590325, -27.588706, 2, 57.0901),
    "the": (-7.758008, -8.162349, -8.161944, 0, 64.1421),
    "zzz": (-7.758008, -8.162349, -8.161944, 0, 64.1421),
    "": (-0.847298, -1.252763, -1.252763, 0, 64.1421),
}


def test_unbalanced_classes(spark):
    settings = LabelledSettings()
    model = _fit(spark, UNBALANCED, settings)
    queries = list(EXPECTED)
    rows = _scores(spark, model, queries, settings)
    by = {(r.query_id, r.class_id): r for r in rows}
    for qi, q in enumerate(queries):
        *expected, winner, winner_std = EXPECTED[q]
        for c, want in enumerate(expected):
            assert by[(qi, c)].log_score == pytest.approx(want, abs=1e-6), (q, c)
        assert by[(qi, winner)].rank == 1, q
        assert by[(qi, winner)].std == pytest.approx(winner_std, abs=1e-4), q


def test_model_laws(spark):
    model = _fit(spark, UNBALANCED, LabelledSettings())
    classes = model.classes.collect()
    assert sum(math.exp(r.log_prior) for r in classes) == pytest.approx(1.0)
    for r in classes:
        seen = [w.log_theta for w in model.weights.where(F.col("class_id") == r.class_id).collect()]
        total = sum(math.exp(t) for t in seen) + (1000 - len(seen)) * math.exp(r.log_norm)
        assert total == pytest.approx(1.0)


def test_negative_weights_fail(spark):
    from bayesline.operators.bayes import fit_naive_bayes

    per_class = spark.createDataFrame([(0, 1, -1.0)], "class_id bigint, bucket int, raw double")
    classes = spark.createDataFrame([(0, "a")], "class_id bigint, label string")
    docs = spark.createDataFrame([(0,)], "class_id bigint")
    with pytest.raises(Exception, match="non-negative"):
        fit_naive_bayes(docs, per_class, classes, width=5, doc_freq=None)
