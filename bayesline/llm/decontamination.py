"""Benchmark decontamination: rare word n-grams of test items find candidate
passages, and Smith-Waterman alignment scores exact and edited copies."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesline.llm.common import combine, staged, words
from bayesline.sources.tables import read_table

SEED_WORDS = 3
#: Of this many successive n-grams of an item, those are seeds that the documents have at most so many times as often as the rarest.
STRETCH, RARE_TIMES = 8, 4
MATCH, MISMATCH, GAP = 2, -1, -1
#: Alignment score, as a share of the item aligned with itself, from which a passage is a copy.
LEAK_FROM = 0.6
#: Words of test items that tasks hold at a time; larger benchmarks take several passes.
BLOCK_WORDS = 4_000_000
#: Word pairs of passages and items that are aligned at once.
ALIGN_CELLS = 1 << 20
_FILTER = 1 << 20


@dataclass
class Items:
    """Test items as hashed words, with seeds sorted by hash."""

    ids: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    item: np.ndarray  # of each seed
    place: np.ndarray  # of each seed in its item

    @classmethod
    def read(cls, table: pa.Table) -> Items:
        hashes, bounds = [np.zeros(0, np.uint64)], [0]
        for part in words(table.column("text").combine_chunks()) if len(table) else ():
            bounds += (part.bounds[1:] + len(np.concatenate(hashes))).tolist()
            hashes.append(part.hashes)
        flat, edges = np.concatenate(hashes), np.array(bounds)
        grams = combine(flat, SEED_WORDS)
        item = np.searchsorted(edges, np.arange(len(grams)), "right") - 1
        inside = np.arange(len(grams)) + SEED_WORDS <= edges[item + 1] if len(grams) else np.zeros(0, bool)
        place = np.flatnonzero(inside)
        order = np.argsort(grams[place], kind="stable")
        place = place[order]
        return cls(table.column("item_id").to_numpy(), flat, edges, grams[place], item[place], place - edges[item[place]])

    def rarest(self, count: np.ndarray) -> Items:
        """The items with only their rare n-grams as seeds: in each stretch
        those whose ``count`` is up to ``RARE_TIMES`` that of the rarest. One
        that no document has cannot find anything and does not count. Several
        seeds a stretch are needed because each copy of an item adds to the
        counts of just those n-grams that its edits have spared."""
        held = np.flatnonzero(count)
        stretches = np.stack([self.item[held], self.place[held] // STRETCH])
        _, stretch = np.unique(stretches, axis=1, return_inverse=True)
        least = np.full(len(held), np.iinfo(np.int64).max)
        np.minimum.at(least, stretch, count[held])
        chosen = held[count[held] <= RARE_TIMES * least[stretch]]
        return replace(self, seeds=self.seeds[chosen], item=self.item[chosen], place=self.place[chosen])

    def mask(self) -> np.ndarray:
        """Quick test that passes every seed and few other hashes."""
        out = np.zeros(_FILTER, bool)
        out[self.seeds % np.uint64(_FILTER)] = True
        return out


def align(texts: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman over words for many pairs at once: best local score of
    each row of ``texts`` with the same row of ``items``, and where it ends in
    the text (exclusive). Zeros pad the rows and match nothing."""
    n, width = texts.shape
    slope = -GAP * np.arange(width + 1)
    row, best, end = np.zeros((n, width + 1), np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
    for word in items.T:
        same = (texts == word[:, None]) & (word != 0)[:, None]
        fresh = np.maximum(row + GAP, 0)
        fresh[:, 1:] = np.maximum(fresh[:, 1:], row[:, :-1] + np.where(same, MATCH, MISMATCH))
        # A gap in the item: the best cell to the left less its distance.
        row = np.maximum.accumulate(fresh + slope, 1) - slope
        top = row.argmax(1)
        score = row[np.arange(n), top]
        end = np.where(score > best, top, end)
        best = np.maximum(best, score)
    return best, end


def find_copies(hashes: np.ndarray, bounds: np.ndarray, items: Items, mask: np.ndarray) -> list[tuple[int, int, float, int, int]]:
    """Copies of items in texts: text, item, score, first word, last word (exclusive)."""
    grams = combine(hashes, SEED_WORDS)
    at = np.flatnonzero(mask[grams % np.uint64(_FILTER)])
    low, high = np.searchsorted(items.seeds, grams[at], "left"), np.searchsorted(items.seeds, grams[at], "right")
    n = high - low
    seed = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    at = np.repeat(at, n)
    text = np.searchsorted(bounds, at, "right") - 1
    fits = at + SEED_WORDS <= bounds[text + 1]
    seed, at, text = seed[fits], at[fits], text[fits]
    item = items.item[seed]
    length = items.bounds[item + 1] - items.bounds[item]
    slack = np.maximum(8, length // 4)
    begin = at - items.place[seed]
    tries = np.unique(np.stack([text, item, (begin - bounds[text]) // slack], 1), axis=0)
    out = []
    tries = tries[np.argsort(-np.diff(items.bounds)[tries[:, 1]], kind="stable")]  # the longest items first
    k = 0
    while k < len(tries):
        longest = int(items.bounds[tries[k, 1] + 1] - items.bounds[tries[k, 1]])
        k, last = k + max(1, ALIGN_CELLS // (4 * longest + 24)), k
        text, item, step = tries[last:k].T
        length = items.bounds[item + 1] - items.bounds[item]
        slack = np.maximum(8, length // 4)
        start = np.maximum(bounds[text] + (step - 1) * slack, bounds[text])
        stop = np.minimum(bounds[text] + (step + 2) * slack + length, bounds[text + 1])
        cut = lambda flat, a, b: np.where(
            (g := a[:, None] + np.arange(max(1, (b - a).max()))) < b[:, None], flat[np.minimum(g, len(flat) - 1)], np.uint64(0)
        )
        passages, wanted = cut(hashes, start, stop), cut(items.words, items.bounds[item], items.bounds[item + 1])
        score, end = align(passages, wanted)
        share = score / (MATCH * length)
        good = np.flatnonzero(share >= LEAK_FROM)
        if len(good):
            width = passages.shape[1]
            _, back = align(passages[good][:, ::-1], wanted[good][:, ::-1])
            for i, b in zip(good.tolist(), back.tolist(), strict=True):
                out.append((int(text[i]), int(item[i]), float(share[i]), int(start[i] + min(width - b, end[i] - 1)), int(start[i] + end[i])))
    return out


def count_grams(docs: DataFrame, items: Items) -> np.ndarray:
    """How often each n-gram of ``items.seeds`` occurs in ``docs``."""
    spark = docs.sparkSession
    grams, place = np.unique(items.seeds, return_inverse=True)
    shared = spark.sparkContext.broadcast((grams, items.mask()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, mask = shared.value
        count = np.zeros(len(grams), np.int64)
        for batch in batches:
            for part in words(batch.column("text")) if len(grams) else ():
                own = combine(part.hashes, SEED_WORDS)
                own = own[mask[own % np.uint64(_FILTER)]]
                at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
                count += np.bincount(at[grams[at] == own], minlength=len(grams))
        seen = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(count[seen])], ["gram", "n"])

    total = np.zeros(len(grams), np.int64)
    found = docs.select("text").mapInArrow(run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    total[found.column("gram").to_numpy()] = found.column("n").to_numpy()
    return total[place]


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Copies of test items (``benchmark``: ``item_id, text``) in ``docs``
    (``doc_id, text``): ``doc_id, item_id, score, start, end``, the best
    passage of each pair, in bytes of UTF-8.

    Items are held by every task in blocks of bounded size, so texts are
    never shuffled. A first pass counts how often the documents have each
    n-gram of the items; the rare ones of each stretch of an item are its seeds.
    A second pass aligns the passages around every seed. A copy in which each
    seed is broken is not found. Null and empty
    texts or items give nothing, nor do items of fewer than three words; rows
    that share an id report the better passage. Equal items all report.
    """
    spark = docs.sparkSession
    sized = benchmark.where("item_id is not null and text is not null").select(
        "item_id", "text", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("n")
    )
    total = sized.agg(F.sum("n")).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_WORDS))
    found = None
    for k in range(blocks):
        block = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).select("item_id", "text").orderBy("item_id", "text")
        items = Items.read(block.toArrow())
        items = items.rarest(count_grams(docs, items))
        shared = spark.sparkContext.broadcast((items, items.mask()))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items, mask = shared.value
            for batch in batches:
                ids = batch.column("doc_id")
                for part in words(batch.column("text")):
                    rows = find_copies(part.hashes, part.bounds, items, mask) if len(items.seeds) else []
                    if rows:
                        text, item, score, a, b = map(np.array, zip(*rows, strict=True))
                        origin = part.rows[text]
                        yield pa.RecordBatch.from_arrays([
                            ids.take(pa.array(part.first + text)), pa.array(items.ids[item]), pa.array(score),
                            pa.array(part.starts[a] - origin), pa.array(part.ends[b - 1] - origin),
                        ], ["doc_id", "item_id", "score", "start", "end"])

        hits = docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, item_id bigint, score double, start bigint, end bigint")
        found = hits if found is None else found.unionByName(hits)
    best = F.max(F.struct("score", "start", "end")).alias("best")
    return staged(found, "leaks").groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of the benchmark's items in all documents."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
