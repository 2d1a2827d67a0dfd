"""Clusters, fingerprints and fill-in-the-middle texts, against plain Python."""

import hashlib
import math
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from bayesline.llm import clustering, fingerprints, infilling

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id bigint, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# ---------------------------------------------------------------- clusters


def plain_clusters(rows, clusters=8, rounds=10):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (sha(f"3:{'' if r[0] is None else r[0]}"), r[1]))[:clusters]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    assign = lambda: [min((apart(v, c), k) for k, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        near = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, near, strict=True) if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    near = assign()
    total = lambda k: sum(d for d, c in near if k in (None, c))
    name = lambda k: sha(",".join(map(str, centroids[k])))
    return sorted(((i if i is not None else -1), c, d, total(c), total(None), name(c)) for (i, _), (d, c) in zip(kept, near, strict=True))


def clustered(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("cluster", F.lit("other"))
    return sorted((r[0] if r[0] is not None else -1, *r[1:]) for r in clustering.cluster(df).collect())


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(3)
    vectors = np.float32(rng.integers(0, 6, (300, 1)) + rng.normal(0, 0.3, (300, 64)))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = vectors[0].tolist()
    rows += [(900, None), (901, odd[:63]), (902, [*odd[:63], None]), (903, [*odd[:63], math.nan]), (904, [*odd[:63], -math.inf])]
    rows += [(0, odd), (None, odd), (905, [0.0] * 64)]
    assert clustered(spark, rows) == plain_clusters(rows)


def test_equal_vectors_and_too_few(spark):
    for rows in ([(i, [1.5] * 64) for i in range(20)], [(1, [0.5] * 64), (2, [-0.5] * 64)], []):
        assert clustered(spark, rows) == plain_clusters(rows)


@pytest.mark.parametrize("leaf_size", [1, 2, 5])
def test_tree_finds_the_nearest_with_ties(leaf_size):
    rng = np.random.default_rng(leaf_size)
    centroids = rng.integers(-2, 3, (60, 3))  # a small grid: many ties and equal centroids
    vectors = rng.integers(-3, 4, (500, 3))
    number, distance = clustering.VantageTree(centroids, leaf_size).nearest(vectors)
    every = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    assert (number == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_large_components_fail_the_job(spark):
    with pytest.raises(Exception, match="too large"):
        clustered(spark, [(1, [1e30] * 64)])


# ---------------------------------------------------------------- fingerprints


def plain_fingerprint(text):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(bits):
    """Smallest id reachable over links, from all pairs."""
    root = {d: d for d in bits}
    find = lambda x: x if root[x] == x else find(root[x])
    for d, x in bits.items():
        for e, y in bits.items():
            if d < e and (x ^ y).bit_count() <= 4:
                a, b = sorted((find(d), find(e)))
                root[b] = a
    return {d: find(d) for d in bits}


def made_up_texts():
    rng = np.random.default_rng(8)
    word = lambda: "".join(chr(97 + x) for x in rng.integers(0, 26, 5))
    base = [word() for _ in range(900)]
    texts = [" ".join(base)] * 2
    for k in range(60):  # copies with a few words replaced
        texts.append(" ".join(word() if rng.random() < 0.002 * (k % 6) else w for w in base))
    texts += [None, "", " \n\t", "One", "one", "one two", "ONE  two\tthree\n\nfour", "　 Ä b c d e", "a a a a a a a"]
    return {10 + i: t for i, t in enumerate(texts + [" ".join(word() for _ in range(30)) for _ in range(40)])}


def test_fingerprints_and_components_equal_all_pairs(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([*texts.items()], DOCS).withColumns({c: F.lit(1) for c in ("bits", "anchor", "label")})
    got = {r.doc_id: (r.bits % 2**64, r.component_id) for r in fingerprints.link_fingerprints(df).collect()}
    bits = {d: plain_fingerprint(t) for d, t in texts.items()}
    named = plain_components(bits)
    assert got == {d: (bits[d], named[d]) for d in texts}
    assert 1 < len({c for c in named.values()}) < len(texts) - 20


def test_every_close_pair_meets(spark, monkeypatch):
    """Random fingerprints with up to five flipped bits, and a crowd around one, split into small blocks."""
    rng = np.random.default_rng(5)
    flip = lambda x, n: x ^ sum(1 << int(b) for b in rng.choice(64, n, replace=False))
    seeds = [int(x) for x in rng.integers(0, 2**63, 150)]
    prints = {s for s in seeds} | {flip(s, k % 6) for k, s in enumerate(seeds)} | {flip(seeds[0], 1 + k % 4) for k in range(400)}
    ids = dict(enumerate(sorted(prints)))
    for name, size in (("HOME_BLOCK", 20), ("VISIT_BLOCK", 50), ("_PAIRS", 100)):
        monkeypatch.setattr(fingerprints, name, size)
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    table = spark.createDataFrame([(d, signed(x)) for d, x in ids.items()], "doc_id bigint, bits bigint")
    monkeypatch.setattr(fingerprints, "fingerprint", lambda docs: docs)
    got = {r.doc_id: r.component_id for r in fingerprints.link_fingerprints(table).collect()}
    assert got == plain_components(ids)


def test_anchors_cover_every_field():
    values = np.random.default_rng(1).integers(0, 1 << 22, 2000)
    row, anchor, home = fingerprints.anchors(values, 22)
    assert sorted(row[home]) == list(range(len(values)))
    assert max(int(x).bit_count() for x in anchor[home] ^ values[row[home]]) == fingerprints.RADIUS


def test_no_documents(spark):
    assert fingerprints.link_fingerprints(spark.createDataFrame([], DOCS)).count() == 0
    assert infilling.rearrange(spark.createDataFrame([], DOCS)).count() == 0


def test_rows_without_an_id(spark):
    rows = [(None, "some words here"), (7, "some words here"), (None, "others"), (3, "more and different words")]
    got = sorted(fingerprints.link_fingerprints(spark.createDataFrame(rows, DOCS)).select("doc_id", "component_id").collect(), key=str)
    assert [tuple(r) for r in got] == [(3, 3), (7, 7), (None, 7), (None, None)]


# ---------------------------------------------------------------- infilling


def plain_infilling(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha(f"7:{'' if doc_id is None else doc_id}")
    h1, h2, _, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    p, m, s = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    if h4 % 100 < 50:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_infilling_equals_plain_text_cuts(spark):
    texts = [None, "", "\n", "\n\n\n", "one line", "with <M> inside", "a <", "P>", "\r\n\r\nx", "no end\néあ\U0001f600", "long\n" * 50_000]
    rows = [(i, t) for i, t in enumerate(texts * 6)] + [(None, "a\nb\nc"), (4, "twice"), (4, "twice")]
    df = spark.createDataFrame(rows, DOCS).withColumn("form", F.lit("other"))
    got = infilling.rearrange(df).collect()
    key = lambda r: tuple(map(str, r))
    want = [(d, *plain_infilling(d, t), sha(plain_infilling(d, t)[-1]), sha(t or "")) for d, t in rows]
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_rates(spark):
    df = spark.createDataFrame([(i, "a\nb\n") for i in range(400)], DOCS)
    forms = lambda **rates: {r.form: r["count"] for r in infilling.rearrange(df, **rates).groupBy("form").count().collect()}
    assert forms(infill_rate=0) == {"plain": 400}
    assert 150 < forms(infill_rate=50)["plain"] < 250
    assert forms(suffix_first_rate=100) == {"spm": 400}


def test_pieces_never_copy_the_text():
    table = infilling.PieceTable(b"one\ntwo\nthree\n")
    table.cut(8)
    table.cut(4)
    moved = table.arranged("spm")
    assert b"".join(moved) == b"<S>three\n<P>one\n<M>two\n"
    assert all(part.obj is table.buffers[k].obj for part, (k, _, _) in zip(moved, moved.pieces, strict=True))
    assert moved.restored("spm").pieces == table.pieces
