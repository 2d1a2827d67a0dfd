"""Near-duplicates by SimHash fingerprints, joined through anchor points.

A fingerprint has one bit for each bit of a shingle hash: the majority of the
document's shingles. Fingerprints that differ in few bits are found through
anchors, the words of a covering code: each fingerprint lives at the nearest
anchor and visits every anchor within the code's covering radius plus the
threshold, so it meets whatever it links to at the other's home.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesline.llm.common import Words, staged, words
from bayesline.llm.similar_sets import components
from bayesline.sources.tables import read_table

SHINGLE_WORDS = 4
HASH_SEED = 42
#: Fingerprints link at up to this many differing bits.
MAX_BITS = 4
#: Two fingerprints that link differ by one bit at most in one of these fields: start and width in bits.
FIELDS = ((0, 21), (21, 21), (42, 22))
#: The code of a field: a Hamming code over its low 15 bits, which covers them with radius 1, and the other bits as they are.
CODE_BITS, RADIUS = 15, 1
FIELD_BITS = MAX_BITS // len(FIELDS)
#: Fingerprints that live at an anchor, and visitors to it, that are compared at once; the rest goes to further tasks.
HOME_BLOCK, VISIT_BLOCK = 1 << 13, 1 << 16
_PAIRS = 1 << 22
_SYNDROMES = np.zeros(1 << CODE_BITS, np.uint8)
for _bit in range(CODE_BITS):
    _SYNDROMES[1 << _bit : 2 << _bit] = _SYNDROMES[: 1 << _bit] ^ (_bit + 1)


def shingle_hashes(part: Words, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of ``n`` words joined by single spaces, repeats
    included, text by text, and the bounds of the texts. A text of fewer
    words is one run."""
    sizes = part.ends - part.starts
    # The words with one space after each: a run of words is then one slice.
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    flat = np.full(int(ends[-1]) + 1 if len(ends) else 0, 0x20, np.uint8)
    inside = np.zeros(len(part.data) + 1, np.int8)
    np.add.at(inside, part.starts, 1)
    np.add.at(inside, part.ends, -1)
    spaces = np.zeros(len(flat), bool)
    spaces[ends] = True
    flat[~spaces] = part.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    count = np.diff(part.bounds)
    runs = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    bounds = np.r_[0, np.cumsum(runs)]
    first = np.repeat(part.bounds[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    last = first + np.repeat(np.minimum(count, n), runs) - 1
    raw, digest = flat.tobytes(), xxhash.xxh64_intdigest
    spans = zip(starts[first].tolist(), ends[last].tolist(), strict=True)
    return np.fromiter((digest(raw[a:b], HASH_SEED) for a, b in spans), np.uint64, len(first)), bounds


def majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text the bits that are set in more than half of its hashes."""
    out = np.zeros(len(bounds) - 1, np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        sizes = np.diff(bounds)[full]
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), bounds[full])
            out[full] |= (2 * ones > sizes).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id, bits`` (the fingerprint as a signed integer) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column("text")):
                bits = majority_bits(*shingle_hashes(part)).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[part.first : part.last], pa.array(bits)], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, bits bigint")


def flips(width: int, most: int) -> np.ndarray:
    """All masks of up to ``most`` bits, those with fewer bits first."""
    return np.array([sum(1 << b for b in chosen) for k in range(most + 1) for chosen in combinations(range(width), k)])


def anchors(fields: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors within the covering radius plus the threshold of each field
    value: row, anchor, and whether it is the nearest one."""
    rows, near, home = [], [], []
    settled = np.zeros(len(fields), bool)
    for mask in flips(width, RADIUS + FIELD_BITS):
        at = fields ^ mask
        found = np.flatnonzero(_SYNDROMES[at & ((1 << CODE_BITS) - 1)] == 0)
        rows.append(found)
        near.append(at[found])
        home.append(~settled[found])
        settled[found] = True
    return np.concatenate(rows), np.concatenate(near), np.concatenate(home)


def visits(prints: DataFrame) -> DataFrame:
    """``anchor, home, bits``: where each fingerprint lives (``home``) and
    which anchors it visits, its own home included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy()
            for k, (start, width) in enumerate(FIELDS):
                field = (bits.view(np.uint64) >> np.uint64(start)).astype(np.int64) & ((1 << width) - 1)
                row, anchor, home = anchors(field, width)
                row, anchor = np.r_[row[home], row], np.r_[anchor[home], anchor] * len(FIELDS) + k
                lives = np.arange(len(row)) < np.count_nonzero(home)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(lives), pa.array(bits[row])], ["anchor", "home", "bits"])

    return prints.select("bits").mapInArrow(run, "anchor bigint, home boolean, bits bigint")


def in_blocks(placed: DataFrame) -> DataFrame:
    """``placed`` with the block (``row, column``) of each fingerprint at its
    anchor. At a crowded anchor those that live there are dealt to rows and
    visitors to columns, and each goes to every block of its row or column."""
    blocks = lambda home, size: F.ceil(F.count_if(F.col("home") == home) / size).cast("int")
    crowded = staged(
        placed.groupBy("anchor").agg(blocks(True, HOME_BLOCK).alias("rows"), blocks(False, VISIT_BLOCK).alias("columns"))
        .where("rows > 1 or (rows = 1 and columns > 1)"), "crowded-anchors",
    )
    dealt = lambda n, own: F.when(own, F.array(F.pmod(F.hash("bits"), F.col(n)))).otherwise(F.sequence(F.lit(0), F.col(n) - 1))
    return (
        placed.join(crowded, "anchor", "left").fillna(1, ["rows", "columns"])
        .withColumn("row", F.explode(dealt("rows", F.col("home"))))
        .withColumn("column", F.explode(dealt("columns", ~F.col("home"))))
        .select("anchor", "row", "column", "home", "bits")
    )


def forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as the given ones, one a node at most."""
    nodes, places = np.unique(np.r_[left, right], return_inverse=True)
    a, b = places[: len(left)], places[len(left) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        if (label[a] == low).all() and (label[b] == low).all():
            break
        for side in (a, b):  # a root that is not the lowest of its link joins it
            np.minimum.at(label, label[side], low)
            np.minimum.at(label, side, low)
        while not np.array_equal(label, label[label]):
            label = label[label]
    joined = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[joined], nodes[label[joined]]


def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints that live in each block and its
    visitors. Rows come sorted by block, those that live there first; these
    are held while the visitors pass."""
    held_key, held = None, np.zeros(0, np.int64)
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("anchor", "row", "column")], 1)
        home, bits = batch.column("home").to_numpy(zero_copy_only=False), batch.column("bits").to_numpy()
        if held_key is not None and len(keys) and (keys[0] == held_key).all():
            keys = np.r_[np.repeat(keys[:1], len(held), 0), keys]
            home, bits = np.r_[np.ones(len(held), bool), home], np.r_[held, bits]
        if not len(keys):
            continue
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
        living = np.add.reduceat(home.astype(np.int64), starts)
        group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(keys)]))
        guests = np.flatnonzero(~home)
        total = np.r_[0, np.cumsum(living[group[guests]])]
        done = 0
        while done < len(guests):
            stop = max(done + 1, int(np.searchsorted(total, total[done] + _PAIRS, "right")) - 1)
            some = guests[done:stop]
            n = living[group[some]]
            guest = np.repeat(bits[some], n)
            host = bits[np.repeat(starts[group[some]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            near = np.flatnonzero((np.bitwise_count((guest ^ host).view(np.uint64)) <= MAX_BITS) & (guest != host))
            if len(near):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in forest(guest[near], host[near])], ["node", "pivot"])
            done = stop
        held_key, held = keys[-1], bits[starts[-1] : starts[-1] + living[-1]]


def link_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, bits, component_id`` for every row of ``docs`` (``doc_id,
    text``): its fingerprint, and the smallest ``doc_id`` reachable over
    links between fingerprints of at most ``MAX_BITS`` differing bits.

    Equal fingerprints are joined as one. A null or blank text has the
    fingerprint 0 and links like any other; so does a row without an id, which
    passes links on but gives no component its name. Rows that share an id
    stay apart unless their fingerprints link. The candidates at an anchor
    grow with the square of the number of distinct fingerprints, divided by
    about 3,000.
    """
    prints = staged(fingerprint(docs), "fingerprints")
    distinct = staged(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    blocks = ["anchor", "row", "column"]
    dealt = in_blocks(staged(visits(distinct), "anchors")).repartition(*blocks).sortWithinPartitions(*blocks, F.desc("home"))
    links = staged(dealt.mapInArrow(meet, "node bigint, pivot bigint").distinct(), "fingerprint-links")
    joined = distinct.join(components(links).withColumnRenamed("node", "bits"), "bits")
    names = joined.groupBy("label").agg(F.min("first").alias("component_id"))
    named = joined.join(names, "label").select("bits", "component_id")
    own = distinct.join(named, "bits", "left").select("bits", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(own, "bits").select("doc_id", "bits", "component_id")


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, in hexadecimal, and their components."""
    return link_fingerprints(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
