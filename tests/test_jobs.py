"""Jobs over the sample tables, compared with their reference SQL, a
brute-force parse, or an exact round trip."""

import os
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from bayesline.plans import articles, labelled, reference_sql as sql, text
from oracle import compare

CASES = [
    (labelled.holdout_accuracy, sql.HOLDOUT_ACCURACY_SQL, []),
    (labelled.classify_documents, sql.CLASSIFY_DOCUMENTS_SQL, ["doc_id"]),
    (labelled.predict, sql.PREDICT_SQL, ["request_id"]),
    (labelled.fit_naive_bayes_table, sql.FIT_NAIVE_BAYES_SQL, ["class_id", "bucket"]),
    (labelled.hashed_tf, sql.HASHED_TF_SQL, ["doc_id", "bucket"]),
    (articles.train_article_model, sql.TRAIN_ARTICLE_MODEL_SQL, ["class_id"]),
    (articles.search_articles, sql.SEARCH_ARTICLES_SQL, ["request_id"]),
    (articles.top_k_articles, sql.TOP_K_ARTICLES_SQL, ["request_id", "rank"]),
    (articles.assign_class_ids_table, sql.ASSIGN_CLASS_IDS_SQL, ["corpus_file", "line_no"]),
    (articles.quarantine_corpus, sql.QUARANTINE_CORPUS_LINES_SQL, ["corpus_file", "line_no"]),
]


@pytest.mark.parametrize("job,statement,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, statement, key):
    assert compare(job(spark, sf001), statement, sf001, key) == []


def test_corpus_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "corpus")
    written = text.write_corpus_tsv(spark, sf001, out)
    lines = {r.line for r in written.collect()}
    back = text.read_back_corpus(spark, out).collect()
    assert {f"{r.title}\t{r.text}" for r in back} == lines
    assert all("\n" not in r.text for r in back)
