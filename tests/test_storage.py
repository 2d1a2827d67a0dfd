"""What jobs store, and streams over tables of several files."""

import os

from pyspark.sql import functions as F

from bayesline.plans import articles, labelled
from bayesline.sources import store


def _as_folders(spark, source, target, names, parts=3):
    """Copies of tables as folders of part files."""
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(parts).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_the_later_of_two_saves_loads(spark, tmp_path):
    for i in range(5):
        store.save_table_version(spark.range(i, i + 1), str(tmp_path / "t"))
        assert store.load_table_version(spark, str(tmp_path / "t")).first().id == i
    names = [store._new_version() for _ in range(1000)]
    assert [n.split("-")[0] for n in names] == sorted(n.split("-")[0] for n in names)


def test_predictions_are_stored(spark, sf001, tmp_path):
    path = str(tmp_path / "requests")
    got = labelled.classify_requests(spark, sf001, path)
    assert any(x.startswith("received_on=") for x in os.listdir(path))
    stored = spark.read.parquet(path)
    assert stored.count() == got.count() and stored.where(F.to_date("received_at") != F.col("received_on")).isEmpty()
    path = str(tmp_path / "documents")
    got = labelled.classify_documents(spark, sf001, labelled.SAMPLE_MODE, path)
    assert spark.read.parquet(f"{path}/predictions").count() == got.count() > 0
    params = store.load_model(spark, f"{path}/model").params
    assert (params["hash_scheme"], params["tokenizer"]) == ("legacy", "delimited")


def test_keywords_are_answered_from_a_stored_model(spark, sf001, tmp_path, capsys):
    store.save_model(articles.article_model(spark, sf001)[0], str(tmp_path / "m"))
    result = articles.classify_keywords(spark, str(tmp_path / "no-corpus"), "status check", str(tmp_path / "m"))
    assert capsys.readouterr().out.strip() == articles.winner_line(result)


def test_quarantined_lines_are_stored(spark, sf001, tmp_path):
    got = articles.quarantine_corpus(spark, sf001, str(tmp_path / "q"))
    lines = {(r.corpus_file, r.line_no) for r in spark.read.parquet(str(tmp_path / "q")).collect()}
    assert lines == {(r.corpus_file, r.line_no) for r in got.collect()} and lines
