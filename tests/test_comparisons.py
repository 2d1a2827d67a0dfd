"""Jobs that compare models, tokenizers or ways of scoring."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from bayesline.plans import articles, labelled


def page(page_id, title, *revisions):
    rows = "".join(
        f"<revision><id>{i}</id><timestamp>{at}T00:00:00Z</timestamp><text>{text}</text></revision>" for i, at, text in revisions
    )
    return f"<page><title>{title}</title><ns>0</ns><id>{page_id}</id>{rows}</page>"


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def asked(spark, tmp_path):
    """Made-up requests, one of them retried and one without keywords."""
    at = datetime(2024, 5, 1)
    rows = [(1, at, "harbour", "c"), (1, at, "harbour", "c"), (2, at, "mountain", "c"), (3, at, None, "c")]
    save(spark, tmp_path, "keyword_requests", rows, "request_id long, received_at timestamp, keywords string, client_id string")
    return str(tmp_path)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_both_ways_of_scoring_give_the_search_result(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    want = {r.request_id: r for r in articles.search_articles(spark, data).collect()}
    got = articles.shuffle_scoring_parity(spark, data).collect()
    assert len(got) == len(want) and all(r.same for r in got)
    for r in got:
        assert r.shuffle_class_id == want[r.request_id].class_id
        assert r.shuffle_log_score == pytest.approx(want[r.request_id].log_score)


def test_held_out_accuracy_by_tokenizer(spark, tmp_path):
    # Made up so that only tokens within the unspaced text tell the labels apart.
    at, later = datetime(2024, 1, 1), datetime(2024, 1, 2)
    rows = [(i, at, "ab"[i % 2], f"{['東京', '大阪'][i % 2]}の{'はがきくけこさしす'[i % 9]}", "ja") for i in range(40)]
    rows += [(0, later, "c", "東京", "ja"), (5, later, "b", "大阪", "en"), (41, at, None, "東京", "ja")]
    save(spark, tmp_path, "labelled_docs", rows, "doc_id long, labelled_at timestamp, label string, text string, lang string")
    got = {(r.width, r.tokenizer): (r.n_test, r.n_correct) for r in
           labelled.holdout_by_width_and_tokenizer(spark, str(tmp_path), widths=(1000,), tokenizers=("whitespace", "segment")).collect()}
    assert got[1000, "segment"] == (7, 6)  # the relabelled document has a label that training lacks
    assert got[1000, "whitespace"][0] == 7


def test_one_model_at_a_time_is_compared(spark, monkeypatch):
    saved = []
    save_table = labelled.store.save_table
    monkeypatch.setattr(labelled.store, "save_table", lambda df, path: saved.append(path) or save_table(df, path))

    def results():
        for i in range(3):
            assert len(saved) == i  # the one before is worked out
            yield spark.range(i, i + 1)

    assert sorted(r.id for r in labelled._compared(results()).collect()) == [0, 1, 2]


def test_explained_answers_are_searched_for_once(spark, sf001):
    found = articles.explain_article_match(spark, sf001)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" not in plan and "CoGroups" not in plan
    totals = {r.request_id: r.total for r in found.groupBy("request_id").agg(F.sum("contribution").alias("total")).collect()}
    want = {r.request_id: r.log_score for r in articles.search_articles(spark, sf001).collect()}
    assert totals == pytest.approx(want)
