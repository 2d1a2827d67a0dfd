"""Quoted corpus lines, hashes of the ML library, exported vectors and the command line."""

import random

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from bayesline import cli
from bayesline.functions.hashing import bucket, murmur3_hash
from bayesline.plans import articles, labelled
from bayesline.sources import store
from bayesline.sources.corpus import parse_quoted_lines


def plain_fields(line):
    """Fields of a line, read character by character."""
    fields, i = [], 0
    while True:
        end, value = None, ""
        if line[i : i + 1] == '"':
            j = i + 1
            while j < len(line):
                if line[j] == '"' and line[j + 1 : j + 2] == '"':
                    value, j = value + '"', j + 2
                elif line[j] == '"':
                    end = j + 1 if line[j + 1 : j + 2] in ("", "\t") else None
                    break
                else:
                    value, j = value + line[j], j + 1
        if end is None:
            end = line.find("\t", i) if "\t" in line[i:] else len(line)
            value = line[i:end]
        fields.append(value)
        if end >= len(line):
            return fields
        i = end + 1


def test_quoted_lines_equal_a_plain_reader(spark, data_root):
    draw = random.Random(4)
    lines = ["".join(draw.choice('"""\t\tab \r') for _ in range(draw.randrange(14))) for _ in range(4000)]
    lines += ['"a\tb"', '"a\tb"\t"c ""d"" e"\tx', '﻿"a"\t"b"', '"a"\t"b"\r', '"' + '""' * 50_000 + '"\t' + '"x""' * 20_000]
    lines += [r.line for r in spark.read.parquet(f"{data_root}/odd/corpus_lines.parquet").select("line").collect()]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "corpus_file string, line_no bigint, line string")
    got = {r.line_no: [r.title, r.text] for r in parse_quoted_lines(df).collect()}
    assert got == {i: f[:2] for i, line in enumerate(lines) if len(f := plain_fields(line)) > 1}


def test_murmur3_buckets_equal_the_ml_library(spark):
    draw = random.Random(1)
    words = ["sapporo", "kobe", "", "a", "é", "日本語", "\U0001f600x"] + ["".join(draw.choice("abcxyzé札幌\x00") for _ in range(draw.randrange(1, 14))) for _ in range(400)]
    df = spark.createDataFrame([(w, [w]) for w in words], "word string, tokens array<string>")
    vectors = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1000).transform(df).select("*", bucket(F.col("word"), "murmur3", 1000).alias("bucket"))
    rows = vectors.collect()
    assert [r.bucket for r in rows] == [int(r.tf.indices[0]) for r in rows]
    assert [r.bucket for r in rows[:2]] == [668, 472]
    # On whole blocks of four bytes the engine's own hash is the same function.
    assert df.where("octet_length(word) % 4 = 0").where(murmur3_hash(F.col("word")) != F.hash("word")).isEmpty()


def test_exported_vectors(spark, sf001, tmp_path):
    got = labelled.export_training_vectors(spark, sf001, str(tmp_path)).collect()
    training, _ = labelled.training_documents(spark.read.parquet(f"{sf001}/labelled_docs.parquet"))
    sizes = {r.doc_id: (r.class_id, r.n) for r in training.select("doc_id", "class_id", F.size("tokens").alias("n")).collect()}
    assert {r.doc_id for r in got} == set(sizes) and len(got) == len(sizes)
    for r in got:
        label, *entries = r.line.split(" ")
        pairs = [tuple(map(int, e.split(":"))) for e in entries]
        assert (int(label), sum(n for _, n in pairs)) == sizes[r.doc_id]
        assert [i for i, _ in pairs] == sorted({i for i, _ in pairs}) and all(1 <= i <= 1000 for i, _ in pairs)
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "vectors")).collect()) == sorted(r.line for r in got)


def test_one_string_reads_only_its_buckets(spark, sf001, tmp_path, capsys, monkeypatch):
    path = str(tmp_path / "m")
    store.save_model(articles.article_model(spark, sf001)[0], path)
    model = store.load_model(spark, path)
    frames = []
    monkeypatch.setattr(articles.store, "save_table", lambda df, where, keep=store.save_table: frames.append(df) or keep(df, where))
    strings = ["status check", "", '"; $(echo) 東京', "status status"]
    queries = spark.createDataFrame([*enumerate(strings)], "qid int, keywords string")
    dense = articles.score(
        model, articles.query_vectors(queries.select("qid", articles.tokenize(F.col("keywords"), "segment").alias("tokens")), "qid", "tokens", model),
        "qid", dense=True,
    ).collect()
    lines = []
    for i, keywords in enumerate(strings):
        result = articles.classify_keywords_with(model, keywords)
        lines.append(articles.winner_line(result))
        got = {r.class_id: (r.log_score, r.standard_score, r.is_winner) for r in result.collect()}
        for r in (r for r in dense if r.qid == i):
            want = None if r.sd_score is None else 50 + 10 * (r.log_score - r.mean_score) / r.sd_score
            assert got[r.class_id] == (pytest.approx(r.log_score), want if want is None else pytest.approx(want, abs=1e-6), r.rank == 1)
    assert "PushedFilters: [In(bucket" in frames[0]._jdf.queryExecution().toString()
    assert cli.main([path, *strings]) == 0 and capsys.readouterr().out.splitlines() == lines
