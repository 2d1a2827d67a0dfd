from pyspark.sql import functions as F

from bayesline.functions import (
    bigram_tokens,
    delimited_tokens,
    legacy_bucket,
    md5_bucket,
    segment_tokens,
    whitespace_tokens,
)
from bayesline.operators.features import bucket_array


def test_bucket_goldens(spark):
    df = spark.createDataFrame([("sapporo",), ("kobe",), ("",)], "t string")
    rows = df.select(
        "t", md5_bucket(F.col("t"), 1000).alias("m"), legacy_bucket(F.col("t"), 1000).alias("l")
    ).collect()
    got = {r.t: (r.m, r.l) for r in rows}
    assert got["sapporo"] == (829, 461)
    assert got["kobe"] == (362, 241)
    assert got[""][1] == 0


def _python2_hash(s: str) -> int:
    data = s.encode("utf-8")
    if not data:
        return 0
    x = data[0] << 7
    for b in data:
        x = ((1000003 * x) % 2**64) ^ b
    x ^= len(data)
    if x >= 2**63:
        x -= 2**64
    return -2 if x == -1 else x


def test_legacy_bucket_matches_brute_force(spark):
    words = ["fukushima", "東京", "a", "x" * 300, "ä", "connecticut", "status", "check"]
    df = spark.createDataFrame([(w,) for w in words], "t string")
    got = {r.t: r.l for r in df.select("t", legacy_bucket(F.col("t"), 1000).alias("l")).collect()}
    assert got == {w: _python2_hash(w) % 1000 for w in words}


def test_whitespace_and_delimited(spark):
    df = spark.createDataFrame(
        [("a  b\tc　d",), ("",), (None,), ("  ",)], "t string"
    )
    rows = df.select(
        whitespace_tokens("t").alias("w"), delimited_tokens("t").alias("d")
    ).collect()
    assert rows[0].w == ["a", "b", "c　d"]
    assert rows[0].d == ["a", "", "b\tc　d"]
    assert rows[1].w == [] and rows[1].d == [""]
    assert rows[2].w == [] and rows[2].d is None
    assert rows[3].w == [] and rows[3].d == ["", "", ""]


def test_segment_and_bigrams(spark):
    df = spark.createDataFrame([("東京都は、カタカナーとabc123 x。",)], "t string")
    row = df.select(segment_tokens("t").alias("s"), bigram_tokens("t").alias("b")).first()
    assert row.s == ["東京都", "は", "、", "カタカナー", "と", "abc", "123", "x", "。"]
    assert row.b == ["東京", "京都", "は", "、", "カタ", "タカ", "カナ", "ナー", "と", "abc", "123", "x", "。"]


def test_legacy_buckets_of_whole_arrays(spark):
    texts = ["a", "", "日本語", "hello world", "x" * 300, "a", "é\u3000"]
    df = spark.createDataFrame([(0, texts), (1, []), (2, None), (3, ["b", None])], "i int, tokens array<string>")
    each = F.transform("tokens", lambda t: legacy_bucket(t, 1000))
    rows = df.select(bucket_array("tokens", "legacy", 1000).alias("got"), each.alias("want"))
    assert all(r.got == r.want for r in rows.collect())
    assert "ArrowEvalPython" in rows.select("got")._jdf.queryExecution().executedPlan().toString()
