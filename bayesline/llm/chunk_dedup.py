"""Substring deduplication over content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bayesline.llm.common import hash_spans, mix, row_chunks, staged, text_buffers
from bayesline.sources.tables import read_table

#: One random 16-bit number for each byte value.
GEAR = (mix(np.arange(1000, 1256, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)
#: Bytes that the rolling hash covers.
HASHED = 16
#: A chunk ends where the hash is the least of so many positions on both sides: every 33 bytes on average.
REACH = 16
#: Shorter repeats are left alone.
LEAST_REPEAT = 96
#: A chunk is common from one in so many of all chunks on, so there are no more common ones than this.
COMMON_CHUNKS = 20_000


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """Gear hash after each byte: ``h = (h << 1) + GEAR[byte]`` on 16 bits, so
    of the last ``HASHED`` bytes, for all positions at once by doubling the window."""
    h = GEAR[data]
    for width in (1, 2, 4, 8):
        h[width:] += h[:-width] << np.uint16(width)
    return h


def chunk_ends(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Ends (exclusive) of the chunks of texts that lie one after the other in
    ``data``, each from ``rows[i]`` to ``rows[i + 1]``. Chunks cover every
    byte; only a text of up to ``REACH`` bytes makes a shorter one."""
    h = low = rolling_hash(data)
    for width in (1, 2, 4, 8, 16):
        low = np.minimum(low[:-width], low[width:])
    at = np.flatnonzero(h[REACH : len(h) - REACH] == np.minimum(low[:-1], low[1:])) + REACH if len(low) > 1 else np.zeros(0, np.int64)
    # What a cut depends on lies within its text.
    row = np.searchsorted(rows, at, "right") - 1
    ends = at[(at - rows[row] >= REACH + HASHED - 1) & (at + REACH < rows[row + 1])] + 1
    if (np.diff(ends) <= REACH).any():
        # Equal hashes, as where a short word repeats: a cut that comes too early is passed over.
        kept, last = [], -REACH - 1
        for end in ends.tolist():
            if end - last > REACH:
                kept.append(last := end)
        ends = np.array(kept)
    ends = np.union1d(ends, rows[1:])
    return ends[ends > 0]


def chunks(docs: DataFrame) -> DataFrame:
    """Chunks of every text of ``docs``: ``doc_id, start, end, digest``, in
    bytes of UTF-8. The last chunk of a text ends with it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            ids = batch.column("doc_id")
            for i, j in row_chunks(offsets):
                base = offsets[i]
                part, rows = data[base : offsets[j]], offsets[i : j + 1] - base
                ends = chunk_ends(part, rows)
                starts = np.r_[0, ends[:-1]][: len(ends)]
                doc = np.searchsorted(rows, starts, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(i + doc)), pa.array((starts - rows[doc]).astype(np.int32)),
                    pa.array((ends - rows[doc]).astype(np.int32)), pa.array(hash_spans(part, starts, ends).view(np.int64)),
                ], ["doc_id", "start", "end", "digest"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id bigint, start int, end int, digest bigint")


def repeated_passages(docs: DataFrame, least: int = LEAST_REPEAT) -> DataFrame:
    """Passages that an earlier document has too: ``doc_id, start, end,
    first_doc_id``, in bytes of UTF-8, only for documents that have any.

    A chunk's first document is the one with the smallest id; the others
    repeat it. Neighbouring repeated chunks form a passage, which counts from
    ``least`` bytes on, so single chunks that agree by chance do no harm.
    ``first_doc_id`` is the smallest id that holds any chunk of the passage.
    Cuts depend on the bytes around them only, so text inserted before a
    passage does not hide it. A passage begins and ends with whole chunks: the
    part of a chunk that is repeated at either end is not in it, nor counted.
    Rows without an id are passed over; rows that share one are a single
    document and are not compared with each other.
    """
    cut = staged(chunks(docs.where(F.col("doc_id").isNotNull())), "chunks")
    first = staged(
        cut.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
        .where("first_doc_id < last").drop("last"), "repeated-chunks",
    )
    # Common chunks are looked up where they lie; a shuffle would bring all copies of one to one task.
    is_common = F.col("n") > cut.count() / COMMON_CHUNKS
    common = F.broadcast(first.where(is_common).drop("n"))
    rare = cut.join(common, "digest", "left_anti").join(first.where(~is_common).drop("n"), "digest")
    repeats = rare.unionByName(cut.join(common, "digest")).where("doc_id > first_doc_id").drop("digest")
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    apart = F.coalesce(F.col("start") > F.lag("end").over(order), F.lit(True))
    runs = repeats.withColumn("fresh", apart.cast("int")).withColumn("run", F.sum("fresh").over(order))
    return (
        runs.groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"))
        .where(F.col("end") - F.col("start") >= least)
        .drop("run")
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the given passages (``doc_id, start, end`` in bytes).
    A character that a cut divides goes as a whole."""
    spans = passages.groupBy(F.col("doc_id").alias("__doc_id")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("__spans")
    )
    columns = docs.columns

    def erase(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, cuts in zip(batch.column("text").to_pylist(), batch.column("__spans").to_pylist(), strict=True):
                if text is not None and cuts:
                    raw, edges = text.encode(), [0, *(x for c in cuts for x in (c["start"], c["end"])), None]
                    text = "".join(raw[a:b].decode(errors="ignore") for a, b in zip(edges[::2], edges[1::2], strict=True))
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in columns], columns
            )

    joined = docs.join(spans, F.col("doc_id") == F.col("__doc_id"), "left").drop("__doc_id")
    return joined.mapInArrow(erase, docs.schema)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of all documents that earlier documents hold too."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
