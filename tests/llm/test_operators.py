"""Training-data operators on small made-up tables, against plain Python."""

import hashlib
import os
import re
import sys
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

import brute
from bayesline.llm import (
    chunk_dedup, decontamination, exact_dedup, line_dedup, mixing, secrets, similar_sets, token_shards, toxicity, warc,
)
from bayesline.session import work_path

KIND = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + x) for x in rng.integers(0, 26, k)) for k in rng.integers(2, 9, n))


def table(spark, texts):
    return spark.createDataFrame([(d, t, "en", f"s{(d or 0) % 3}", 0) for d, t in texts], KIND)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: exact and near copies, a null, blanks, one word, and a long text."""
    base = sentence(1, 300)
    edited = lambda k, n: " ".join(f"new{k}{i}" if i % n == k % n else w for i, w in enumerate(base.split()))
    rows = [(i, base) for i in (3, 9, 4)] + [(20 + k, edited(k, 60 + 20 * k)) for k in range(8)]
    rows += [(40, None), (41, ""), (42, " \t\n"), (43, "word"), (44, "Word"), (45, "one two three"), (46, sentence(5, 20_000))]
    return rows + [(60 + k, sentence(100 + k, 40 + 7 * k)) for k in range(30)]


def test_similar_documents_equal_all_pairs(spark, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.link_similar(table(spark, texts)).collect()}
    assert got == brute.similar_components(dict(texts))


def test_similar_documents_of_real_tables(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    want = brute.similar_components({r.doc_id: r.text for r in docs.select("doc_id", "text").collect()})
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.link_similar(docs).collect()} == want


def test_groups_are_opened_in_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK_SHINGLES", 400)
    got = {r.doc_id: r.component_id for r in similar_sets.link_similar(table(spark, texts)).collect()}
    assert got == {d: c for d, (_, c) in brute.similar_components(dict(texts)).items()}


def test_copies_are_told_apart_by_bytes_where_keys_collide(spark):
    rows = [(i, ["same", "size", "texts", "", None][i % 5]) for i in range(40)]
    by_length = lambda text: F.shiftleft(F.char_length(text).cast("long"), 60)
    got = exact_dedup.find_copies(table(spark, rows), capacity=1, key=by_length).collect()
    want = {text: max(i for i, t in rows if (t or "") == text) for text in ("same", "size", "texts", "")}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == {i: (want[t or ""], 8 if t else 16) for i, t in rows}


def test_exact_copies(spark, texts):
    got = exact_dedup.find_copies(table(spark, texts), capacity=4).collect()
    groups = {}
    for d, t in texts:
        groups.setdefault(t or "", []).append(d)
    assert len(got) == len(texts)
    for r in got:
        text = dict(texts)[r.doc_id] or ""
        own = groups[text]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_directory_splits_only_overfull_buckets(spark):
    keys = spark.range(3000).select(F.xxhash64("id").alias("key"))
    directory, depth = exact_dedup.build_directory(keys, 200)
    rows = directory.collect()
    assert sorted(r.slot for r in rows) == list(range(2**depth))
    loads = keys.join(directory, exact_dedup.slot("key", depth) == F.col("slot")).groupBy("bucket").count().collect()
    assert sum(r["count"] for r in loads) == 3000 and max(r["count"] for r in loads) <= 200


def test_token_shards_round_trip(spark, texts, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_shards.TOKENIZER)
    odd = ["  a  b", "a \n b", "it's   ok\n\n next", "a b 　 x", "«é», x× — 3.14,2\r\n", "a <|endoftext|> b", "½ ², \x00 a\x1c"]
    rows = texts + [(100 + i, t) for i, t in enumerate(odd)]
    monkeypatch.setattr(token_shards, "SHARD_TOKENS", 5000)
    got = token_shards.tokenised(spark, table(spark, rows), path).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    assert len(got) == len(rows)
    for r, (d, t) in zip(got, sorted(rows, key=lambda x: x[0]), strict=True):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (d, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("n", [1, 7, 70_000, 200_000])
def test_wavelet_matrix_answers(tmp_path, n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.4, n), 60_000).astype(np.uint32)
    (tmp_path / "x.wvm").write_bytes(token_shards.pack(ids, [None, 5], np.array([0, n])))
    shard = token_shards.TokenShard(str(tmp_path / "x.wvm"))
    assert (shard.tokens() == ids).all() and shard.doc_ids == [None, 5]
    for i in (0, n // 3, n - 1):
        where = np.flatnonzero(ids == ids[i])
        assert shard.token(i) == ids[i] and shard.count(int(ids[i])) == len(where)
        assert shard.count(int(ids[i]), i) == (where < i).sum()
        assert [shard.find(int(ids[i]), k) for k in (0, len(where) - 1)] == [where[0], where[-1]]
    assert shard.count(4_000_000) == 0


def test_known_secrets_equal_regular_expressions(spark):
    # Credentials made up for this test.
    rows = [
        (1, 'é password = "abcdef123456XYZ" and Token:short secret=password: abcdefghijklmnop'),
        (2, "AKIA" + "Q1" * 8 + " AKIASHORT deadbeefdeadbeef00 " + "ab12" * 5), (3, None), (4, ""),
        (5, " ".join(["cafe" * 5] * 700)), (6, "key Zk8vQ2xW9pLr4TnB7yHc3M but internationaldocumentation stays"),
    ]
    rng, letters = np.random.default_rng(8), [*"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"]
    ordinary = "understanding configuration documentation implementation international responsibility knowledgeable workbook"
    samples = [("".join(rng.choice(letters, 20)), True) for _ in range(300)] + [(w, False) for w in ordinary.split() * 50]
    ratios = secrets.train_models(spark.createDataFrame(samples, "value string, secret boolean"))
    got = {r.doc_id: r.secrets for r in secrets.find_secrets(table(spark, rows), ratios).collect()}
    for d, t in rows:
        want = []
        for order, (kind, (pattern, group, least)) in enumerate(secrets.FORMATS.items()):
            want += [(m.start(), order, m.end(), kind, m[group]) for m in re.finditer(pattern, t or "") if len(m[group]) >= least]
        assert [tuple(x) for x in got[d] if x.kind != "random"] == sorted(want)
    assert [x.value for x in got[6]] == ["Zk8vQ2xW9pLr4TnB7yHc3M"]


def test_added_secrets_stay_clear_of_known_ones(spark):
    # Keys made up for this test: every second one is given away by a known format.
    rng, letters = np.random.default_rng(3), [*"ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789"]
    keys = ["".join(rng.choice(letters, 24)) for _ in range(8000)]
    text = " ".join(("secret=" if i % 2 else "") + key for i, key in enumerate(keys)) + " " + "-" * 40 + " some_long_function_name"
    docs = table(spark, [(1, text), (2, "nothing " * 9), (3, "understandable configuration_of_services " * 50)])
    got = {r.doc_id: r.secrets for r in secrets.find_secrets(docs, secrets.train_models(secrets.labelled_strings(docs))).collect()}
    assert not got[2] and not got[3]
    assert {x.value for x in got[1] if x.kind == "assign"} == set(keys[1::2])
    added = [x for x in got[1] if x.kind == "random"]
    assert {x.value for x in added} <= set(keys[::2]) and len(added) >= 0.95 * 4000
    assert all(text[x.start : x.end] == x.value for x in added)


def test_repeated_line_windows(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\nd\ny"), (3, "a\nb\nc\nd"), (4, "b\nc"), (5, None), (6, "q\nr\ns\nq\nr\ns\nq"), (7, "\n\n\n\n")]
    got = {r.doc_id: (r.text, r.removed) for r in line_dedup.remove_repeated_lines(table(spark, rows)).collect()}
    seen, want = set(), {}
    for d, t in rows:
        lines, gone = (t or "").split("\n"), set()
        for i in range(len(lines) - 2):
            run = tuple(lines[i : i + 3])
            if run in seen:
                gone |= {i, i + 1, i + 2}
            elif any(run):
                seen.add(run)
        want[d] = ("\n".join(x for i, x in enumerate(lines) if i not in gone) if t is not None else None, sorted(gone))
    assert got == want


def test_copies_of_texts_of_one_or_two_lines(spark):
    rows = [(1, "a b"), (2, "a b"), (3, "a b\nc"), (4, "a b\nc"), (5, "a b\nc\n"), (6, "c\na b"), (7, ""), (8, ""), (9, " \n"), (10, " \n"), (11, None)]
    got = {r.doc_id: (r.text, r.removed) for r in line_dedup.remove_repeated_lines(table(spark, rows)).collect()}
    assert got == {d: (t, []) for d, t in rows} | {2: ("", [0]), 4: ("", [0, 1])}


def test_repeated_passages_survive_shifts(spark):
    passage = sentence(50, 60)
    rows = [(1, sentence(51, 80) + " " + passage), (2, "é! " + passage + " " + sentence(52, 90)), (3, sentence(53, 200)), (4, None), (5, "")]
    docs = table(spark, rows)
    found = chunk_dedup.repeated_passages(docs)
    spans = found.collect()
    assert {(r.doc_id, r.first_doc_id) for r in spans} == {(2, 1)}
    for r in spans:
        assert dict(rows)[2].encode()[r.start : r.end].decode() in passage
    left = {r.doc_id: r.text for r in chunk_dedup.remove_passages(docs, found).select("doc_id", "text").collect()}
    assert {d: t for d, t in left.items() if d != 2} == {d: t for d, t in rows if d != 2}
    assert len(dict(rows)[2].encode()) - len(left[2].encode()) == sum(r.end - r.start for r in spans)


def test_repeated_passages_have_no_holes(spark):
    passages = {k: sentence(3000 + k, 70) for k in range(150)} | {150 + k: f"{w} " * 80 for k, w in enumerate(("the", "of", "ñ", "and so", "a"))}
    rows = [(k, f"{sentence(4000 + k, 20)} {p} {sentence(5000 + k, 20)}") for k, p in passages.items()]
    rows += [(1000 + k, f"{sentence(6000 + k, 9)} {p} {sentence(7000 + k, 9)}") for k, p in passages.items()]
    got = chunk_dedup.repeated_passages(table(spark, rows)).where("doc_id >= 1000").collect()
    assert sorted(r.doc_id for r in got) == [1000 + k for k in passages]
    assert all(r.first_doc_id == r.doc_id - 1000 for r in got)


def test_toxicity_on_held_out_texts(spark):
    # Insults made up for this test: a stem with changing ends.
    rng = np.random.default_rng(0)
    rows, labels = [], []
    for d in range(1500):
        words, bad = sentence(d % 299 + 1000, 30).split() + sentence(d + 5000, 10).split(), d % 4 == 0
        if bad:
            words.insert(int(rng.integers(0, 40)), "grubzok" + "aeiou"[d % 5] + sentence(d, 1)[:2])
        rows.append((d, " ".join(words)))
        labels.append((d, int(bad)))
    docs = table(spark, [*rows, (9000, None), (9001, "")])
    marks = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    net, limits = toxicity.fit(docs, marks, ~toxicity.is_held_out())
    held = toxicity.score(docs, net, limits).where(toxicity.is_held_out()).collect()
    right = [(r.score >= toxicity.TOXIC_FROM) == (r.doc_id % 4 == 0 and r.doc_id < 9000) for r in held]
    assert len(right) > 400 and np.mean(right) > 0.97


def test_benchmark_copies_with_edits(spark):
    items = {7: sentence(70, 40), 8: sentence(71, 35), 9: "two words"}
    edited = " ".join(w for i, w in enumerate(items[8].split()) if i not in (9, 20))
    rows = [(1, sentence(72, 100) + "\n" + items[7] + " " + sentence(73, 50)), (2, sentence(74, 30) + " " + edited.upper()), (3, sentence(75, 300)), (4, None)]
    bench = spark.createDataFrame([*items.items(), (10, None)], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.leaked_items(table(spark, rows), bench).collect()}
    assert set(got) == {(1, 7), (2, 8)}
    whole = got[1, 7]
    assert whole.score == 1 and dict(rows)[1].encode()[whole.start : whole.end].decode() == items[7]
    assert 0.8 < got[2, 8].score < 1


def test_benchmark_copies_with_every_fifth_word_replaced(spark):
    items = {k: sentence(700 + k, 30 + k) for k in range(20)}
    edited = lambda k: " ".join(f"new{i}" if i % 5 == 4 else w for i, w in enumerate(items[k].split()))
    rows = [(k, f"{sentence(800 + k, 40)} {edited(k)} {sentence(900 + k, 20)}") for k in items]
    rows += [(100 + k, items[k]) for k in range(10)]  # whole copies make the broken n-grams as common as the others
    bench = spark.createDataFrame([*items.items()], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.score for r in decontamination.leaked_items(table(spark, rows), bench).collect()}
    assert set(got) == {(k, k) for k in items} | {(100 + k, k) for k in range(10)}
    assert all(0.6 <= got[k, k] < 0.8 for k in items)


def test_benchmark_copies_equal_all_alignments(spark):
    """Copies with a random share of words replaced, left out or doubled, among texts with the same common words."""
    rng = np.random.default_rng(6)
    common = sentence(1, 12).split()
    text = lambda k, n: " ".join(w if rng.random() < 0.6 else common[rng.integers(12)] for w in sentence(k, n).split())
    items = {k: text(k, int(rng.integers(12, 50))) for k in range(20, 50)} | {99: text(99, 3000)}

    def edited(item, share):
        out = []
        for w in item.split():
            out += [w] if rng.random() >= share else [["new"], [], [w, w]][rng.integers(3)]
        return " ".join(out)

    rows = [(k * 10 + j, f"{text(300 + k, 25)} {edited(t, j / 10)} {text(400 + k, 25)}") for k, t in items.items() for j in range(6)]
    bench = spark.createDataFrame([*items.items()], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.score for r in decontamination.leaked_items(table(spark, rows), bench).collect()}
    short = {k: t for k, t in items.items() if k != 99}
    every = {(d, k): brute.alignment(t, item) for d, t in rows if d < 990 for k, item in short.items()}
    want = {pair: score for pair, score in every.items() if score >= decontamination.LEAK_FROM}
    assert {p: s for p, s in got.items() if p in every} == pytest.approx(want) and 60 < len(want) < len(rows)
    assert {(990 + j, 99) for j in range(4)} <= set(got)


def test_mix_reaches_its_targets(spark):
    rng = np.random.default_rng(4)
    share = {"a": 0.02, "b": 0.5, "c": 0.38, None: 0.1}
    rows = [(i, " ".join(["w"] * int(n)), "en", s, 0) for i, (n, s) in enumerate(
        zip(rng.lognormal(3, 1, 4000), rng.choice(np.array(list(share), object), 4000, p=list(share.values())), strict=True))]
    got = mixing.mix_sources(spark.createDataFrame(rows, KIND)).collect()
    sizes = {s: sum(r.size for r in got if r.source == s) for s in share}
    targets, total, weights = {}, sum(sizes.values()), dict(zip(("a", "b", "c", None), (5, 2, 1, 5), strict=True))
    while True:  # share what is left by weight until no source is above its cap
        open_ = [s for s in share if s not in targets]
        left = total - sum(targets.values())
        shares = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = [s for s in open_ if shares[s] > 3 * sizes[s]]
        targets |= {s: 3 * sizes[s] for s in over} if over else shares
        if not over:
            break
    for s in share:
        own = [r for r in got if r.source == s]
        assert own[0].target == pytest.approx(targets[s]) and own[0].source_size == sizes[s]
        assert abs(sum(r.copies * r.size for r in own) - targets[s]) <= 2 * max(r.size for r in own)
        assert max(r.copies for r in own) <= 3
    assert len(got) == len(rows)


@pytest.mark.parametrize("sizes", [
    {"a": 50, "b": 20, None: 10}, {"a": 5, "b": 2, "c": 1, "d": 5}, {"only": 7}, {None: 7}, {"a": 0, "b": 9}, {"a": 0}, {},
])
def test_targets_of_sources_that_fill_up_together(spark, sizes):
    table = spark.createDataFrame([*sizes.items()], "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    total = sum(sizes.values())
    assert sum(got.values()) == pytest.approx(total) and all(0 <= got[s] <= 3 * n + 1e-9 for s, n in sizes.items())
    if sizes == {"a": 50, "b": 20, None: 10}:
        assert got == pytest.approx({"a": 50, "b": 20, None: 10})


def test_token_ids_equal_the_tokenizers(spark):
    """Random strings of the characters that decide where words part, paragraphs, and texts made to share a plain hash."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_shards.TOKENIZER)
    rng = np.random.default_rng(11)
    letters = list("ab1 \n\n\t\r.'<-s") + ["  ", "é", "日", "\u00a0", "\u3000", "\U0001f600"]
    texts = ["".join(rng.choice(letters, n)) for n in rng.integers(0, 14, 100_000)]
    texts += ["a\n\nb", "First paragraph.\n\nSecond one.\n \n  Third\t\n\n\nit's"]
    morse = lambda a, b: "".join(a if i.bit_count() % 2 else b for i in range(2048))
    texts += [morse("x", "y"), morse("y", "x")]
    want = Tokenizer.from_file(path)
    data = [t.encode() for t in texts]
    ids, counts = token_shards.TextEncoder(path)(np.frombuffer(b"".join(data), np.uint8), np.r_[0, np.cumsum([len(d) for d in data])])
    parts = np.split(ids, np.cumsum(counts)[:-1])
    wrong = [t for t, p, e in zip(texts, parts, want.encode_batch(texts, add_special_tokens=False), strict=True) if p.tolist() != e.ids]
    assert not wrong


def test_archives_round_trip(spark):
    page = "<p>" + "x" * 1200
    rows = [(1, "http://a.example/1", page), (5, "http://a.example/5\r\nX: y", page), (3, None, page), (4, "u", "small"), (6, "u", "small"), (7, "v", None)]
    folder = work_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder)
    got = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    name = "<urn:page:{}>".format
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        name(1): ("revisit", name(5)), name(3): ("revisit", name(5)), **{name(i): ("response", None) for i in (4, 5, 6, 7)}}
    for i, _, html in rows:
        raw = (html or "").encode()
        assert (got[name(i)].payload_bytes, got[name(i)].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert got[name(i)].payload == (raw if got[name(i)].record_type == "response" else None)
    picked = warc.read_archives(spark, folder).where("record_type = 'revisit' and target_uri like 'http://a%'")
    assert [r.record_id for r in picked.collect()] == [name(1)]


def test_unpacks_only_what_passes_the_header_tests(tmp_path, monkeypatch):
    from pyspark.sql.datasource import EqualTo

    content = b"".join(warc.record(i, None, b"body", 4, "d", None, "2026-01-01T00:00:00Z") for i in range(3))
    (tmp_path / "a.warc").write_bytes(content)
    reader, unpacked = warc.ArchiveReader({"path": str(tmp_path)}), []
    assert list(reader.pushFilters([EqualTo(("record_id",), "<urn:page:1>")])) == []
    monkeypatch.setattr(warc.gzip, "decompress", lambda b: unpacked.append(1) or b"body")
    assert sum(len(b) for p in reader.partitions() for b in reader.read(p)) == 1 and len(unpacked) == 1


def test_empty_tables_and_clashing_columns(spark):
    empty = table(spark, []).withColumns({c: F.lit(1) for c in ("label", "removed", "score", "key", "target", "node")})
    bench = spark.createDataFrame([], "item_id bigint, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_shards.TOKENIZER)
    for run in (
        similar_sets.link_similar, exact_dedup.find_copies, line_dedup.remove_repeated_lines, chunk_dedup.repeated_passages,
        mixing.mix_sources, mixing.take_mix, lambda d: secrets.find_secrets(d, secrets.train_models(secrets.labelled_strings(d))),
        lambda d: decontamination.leaked_items(d, bench), lambda d: token_shards.tokenised(spark, d, path),
        lambda d: toxicity.score(d, *toxicity.fit(d, spark.createDataFrame([], "doc_id bigint, toxic int"))),
    ):
        assert run(empty).count() == 0
