"""Near-duplicate documents by an n-gram Jaccard join through groups of
similar documents and their token unions.

A document is its set of distinct five-word shingles. Signatures (bands of
minimum hashes) deal sets into buckets. The first set of a bucket is its
pivot; sets that link to a pivot form its group. What then remains are sets
that share a bucket with a group they are not linked to: they are queries to
that group. The union of the group's tokens bounds how much a query can share
with any member, and only groups that could hold a link are opened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesline.llm.common import Words, combine, mix, staged, words
from bayesline.sources.tables import read_table

SHINGLE_WORDS = 5
#: Sets link from this share (percent) of their union on.
SIMILAR = 80
#: 40 bands of 5 minimum hashes: sets that agree in 80 % miss each other in one of eight million cases.
BANDS, BAND_ROWS = 40, 5
#: Shingles of a group that one task holds; larger groups are opened in blocks.
BLOCK_SHINGLES = 2_000_000
_SEEDS = mix(np.arange(5000, 5000 + 2 * BANDS * BAND_ROWS, dtype=np.uint64)).astype(np.uint32).reshape(2, -1)


def shingle_sets(part: Words, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, one text after the
    other, and their bounds. A text of fewer than ``n`` words is one shingle."""
    out = []
    runs = combine(part.hashes, n)
    for a, b in zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist(), strict=True):
        own = runs[a : b - n + 1] if b - a >= n else combine(part.hashes[a:b], max(1, b - a))
        own = np.sort(own)
        out.append(own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own)
    return np.concatenate(out), np.r_[0, np.cumsum([len(x) for x in out])]


def signatures(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Band hashes of the non-empty sets that begin at ``starts``: one row each."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    least = np.stack([np.minimum.reduceat((short ^ flip) * (odd | np.uint32(1)), starts) for flip, odd in _SEEDS.T], 1)
    out = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(starts), 0)
    for k in range(BAND_ROWS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + least[:, k::BAND_ROWS])
    return out


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles``, a 128-bit name of the set (``a, b``) and its ``bands``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column("text")):
                values, bounds = shingle_sets(part)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                names = np.zeros((2, len(sizes)), np.uint64)
                bands = np.zeros((0, BANDS), np.uint64)
                if len(full):
                    names[0, full] = np.add.reduceat(values, bounds[full])
                    names[1, full] = np.add.reduceat(mix(values), bounds[full])
                    bands = signatures(values, bounds[full])
                edges = np.r_[0, np.cumsum(np.where(sizes > 0, BANDS, 0))].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[part.first : part.last], pa.array(sizes), *map(pa.array, names.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(edges), pa.array(bands.ravel().view(np.int64))),
                ], ["doc_id", "n_shingles", "a", "b", "bands"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, a bigint, b bigint, bands array<bigint>")


def shingles_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Shingle hashes (``node, shingles``, 64-bit integers in binary) of the
    documents whose ids are in ``nodes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column("text")):
                values, bounds = shingle_sets(part)
                raw = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part.first : part.last], pa.array(raw, pa.binary())], ["node", "shingles"]
                )

    chosen = docs.select("doc_id", "text").join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    return chosen.mapInArrow(run, "node bigint, shingles binary")


def linked(shared: np.ndarray, m: np.ndarray | int, n: np.ndarray | int) -> np.ndarray:
    """Whether sets of ``m`` and ``n`` elements with ``shared`` in common link."""
    return 100 * shared >= SIMILAR * (m + n - shared)


def true_pairs(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Those ``pairs`` (``node, pivot``) whose sets link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for i, (x, y) in enumerate(zip(batch.column("shingles"), batch.column("others"), strict=True)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                if linked(min(len(x), len(y)), len(x), len(y)):
                    keep[i] = linked(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y))
            yield batch.select(["node", "pivot"]).filter(pa.array(keep))

    others = shingles.select(F.col("node").alias("pivot"), F.col("shingles").alias("others"))
    return pairs.join(shingles, "node").join(others, "pivot").select("node", "pivot", "shingles", "others").mapInArrow(
        run, "node bigint, pivot bigint"
    )


def components(links: DataFrame) -> DataFrame:
    """``node, label``: the smallest node reachable over ``links`` (``node,
    pivot``), for every node that has a link. Labels pass to neighbours and
    then jump to the label of their label, so long chains take few rounds."""
    both = links.unionByName(links.select(F.col("pivot").alias("node"), F.col("node").alias("pivot")))
    edges = staged(both.distinct(), "links")
    labels = staged(edges.groupBy("node").agg(F.least("node", F.min("pivot")).alias("label")), "labels")
    while True:
        near = edges.join(labels.select(F.col("node").alias("pivot"), "label"), "pivot").groupBy("node").agg(F.min("label").alias("near"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("far"))
        fresh = labels.join(near, "node").join(jump, "label").select(
            "node", F.least("near", "far").alias("label"), (F.least("near", "far") < F.col("label")).alias("moved")
        )
        fresh = staged(fresh, "labels")
        labels = fresh.select("node", "label")
        if fresh.where("moved").isEmpty():
            return labels


def open_groups(members: DataFrame, shingles: DataFrame, labels: DataFrame) -> DataFrame:
    """Links (``node, pivot``) between sets that share a bucket but are not
    yet in one component.

    In each such bucket the component with most members is the host; the
    others visit it. Host and visitors are dealt to tasks in blocks of bounded
    size. A task forms the union of its block's tokens, bounds each visitor's
    overlap by it, and compares only where the bound allows a link.
    """
    placed = members.join(labels, "node", "left").select("bucket", "node", "n_shingles", F.coalesce("label", "node").alias("label"))
    placed = staged(placed, "placed")
    crowd = placed.groupBy("bucket", "label").count()
    mixed = (
        crowd.groupBy("bucket")
        .agg(F.max(F.struct("count", "label")).alias("top"), F.count("*").alias("labels"), F.sum("count").alias("n"))
        .where("labels > 1 and n > 2")
        .select("bucket", F.col("top.label").alias("host"))
    )
    visits = placed.join(mixed, "bucket").where("label <> host").select("host", "node", "n_shingles", "label").distinct()
    visits = staged(visits, "visits")
    at_home = placed.select(F.col("label").alias("host"), "node", "n_shingles", "label").distinct()
    homes = at_home.join(visits.select("host").distinct(), "host", "left_semi").unionByName(visits)
    homes = staged(homes.distinct(), "homes")
    blocks = lambda df, name: df.groupBy("host").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias(name))
    plan = staged(blocks(homes, "rows").join(blocks(visits, "columns"), "host"), "blocks")
    block = lambda n: F.pmod(F.hash("node"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rows = homes.join(plan, "host").withColumn("row", block("rows")).withColumn("column", every("columns"))
    columns = visits.join(plan, "host").withColumn("column", block("columns")).withColumn("row", every("rows"))
    fields = ["host", "row", "column", "node", "label", "shingles"]
    with_sets = lambda df: df.join(shingles, "node").select(*(F.col(c).alias(c) for c in fields))

    def run(key: tuple, group: pa.Table, visitors: pa.Table) -> pa.Table:
        sets = lambda t: [np.frombuffer(v.as_buffer(), np.uint64) for v in t.column("shingles")]
        found: list[tuple[int, int]] = []
        if len(group) and len(visitors):
            inside = sets(group)
            sizes = np.array([len(x) for x in inside])
            union, where = np.unique(np.concatenate(inside), return_inverse=True)
            starts = np.cumsum(sizes) - sizes
            nodes, homes = (group.column(c).to_numpy() for c in ("node", "label"))
            for node, label, own in zip(*(visitors.column(c).to_pylist() for c in ("node", "label")), sets(visitors), strict=True):
                spots = np.minimum(np.searchsorted(union, own), len(union) - 1)
                spots = spots[union[spots] == own]
                if 100 * len(spots) < SIMILAR * len(own):
                    continue
                held = np.zeros(len(union), np.int32)
                held[spots] = 1
                hits = linked(np.add.reduceat(held[where], starts), sizes, len(own)) & (homes != label)
                _, first = np.unique(homes[hits], return_index=True)  # one link to each component is enough
                found += [(node, int(x)) for x in nodes[hits][first]]
        return pa.table({"node": pa.array([a for a, _ in found], pa.int64()), "pivot": pa.array([b for _, b in found], pa.int64())})

    keys = ["host", "row", "column"]
    return with_sets(rows).groupBy(*keys).cogroup(with_sets(columns).groupBy(*keys)).applyInArrow(run, "node bigint, pivot bigint")


def link_similar(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links. Equal
    sets are joined as one, so copies never meet in pairs. A null or blank
    text has no shingles and stands alone, as does a row without an id. Rows
    that share an id count as one document for the links of either text.
    """
    sets = staged(sketch(docs), "sketches")
    usable = sets.where("n_shingles > 0 and doc_id is not null")
    named = staged(usable.groupBy("a", "b").agg(F.min("doc_id").alias("node")), "distinct-sets")
    first = staged(
        usable.join(named, ["a", "b"]).where("doc_id = node").select("node", "n_shingles", F.explode("bands").alias("bucket")), "buckets"
    )
    shared = first.groupBy("bucket").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot < last").drop("last")
    members = staged(first.join(shared, "bucket"), "shared-buckets")
    shingles = staged(shingles_of(docs, members.select("node").distinct()), "shingles")
    near = staged(true_pairs(members.where("node <> pivot").select("node", "pivot").distinct(), shingles), "pivot-links")
    more = staged(open_groups(members.drop("pivot"), shingles, components(near)), "group-links")
    labels = components(near.unionByName(more))
    return (
        sets.join(named, ["a", "b"], "left").join(labels, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce(F.when(F.col("n_shingles") > 0, F.coalesce("label", "node")), "doc_id").alias("component_id"))
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of near-duplicates among all documents."""
    return link_similar(read_table(spark, data_dir, "documents"))
