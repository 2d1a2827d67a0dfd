"""Fill-in-the-middle training texts from piece tables.

A document is a list of pieces: descriptors of byte ranges in two buffers that
never change, its text and the sentinels. Cutting splits a descriptor,
arranging permutes them and puts sentinels between, and the inverse
permutation restores the document. Hashes run over the pieces one by one, so
no step copies the text; it is copied once, when the output is written.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesline.llm.common import row_chunks, text_buffers
from bayesline.sources.tables import read_table

SENTINELS = b"<P><S><M>"
#: Order of prefix (0), middle (1) and suffix (2) in each form, and the sentinel before each part.
FORMS = {"psm": ((0, 2, 1), (0, 3, 6)), "spm": ((2, 0, 1), (3, 0, 6))}
SEED = 7
#: Percentage of documents that are rearranged, and of those that put the suffix first.
INFILL_RATE, SUFFIX_FIRST_RATE = 100, 50


class Piece(NamedTuple):
    """Bytes ``start`` to ``end`` of a buffer: 0 is the text, 1 the sentinels."""

    buffer: int
    start: int
    end: int


class PieceTable:
    """A document as pieces of ``text`` and the sentinels."""

    def __init__(self, text: bytes | memoryview, pieces: Iterable[Piece] | None = None):
        self.buffers = (memoryview(text), memoryview(SENTINELS))
        self.pieces = [Piece(0, 0, len(text))] if pieces is None else list(pieces)

    def cut(self, at: int) -> None:
        """Split the piece that holds byte ``at`` of the document there. A cut
        at the edge of a piece leaves an empty one, so that each cut adds one."""
        for i, (buffer, start, end) in enumerate(self.pieces):
            if at <= end - start:
                self.pieces[i : i + 1] = [Piece(buffer, start, start + at), Piece(buffer, start + at, end)]
                return
            at -= end - start
        raise IndexError(at)

    def arranged(self, form: str) -> PieceTable:
        """Prefix, middle and suffix in the order of ``form``, a sentinel before each."""
        order, marks = FORMS[form]
        pairs = ((Piece(1, mark, mark + 3), self.pieces[part]) for part, mark in zip(order, marks, strict=True))
        return PieceTable(self.buffers[0], (piece for pair in pairs for piece in pair))

    def restored(self, form: str) -> PieceTable:
        """The document that :meth:`arranged` made this one from."""
        parts = self.pieces[1::2]
        return PieceTable(self.buffers[0], (parts[FORMS[form][0].index(k)] for k in range(3)))

    def __iter__(self) -> Iterator[memoryview]:
        for buffer, start, end in self.pieces:
            yield self.buffers[buffer][start:end]

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self:
            digest.update(part)
        return digest.hexdigest()


def parse(output: bytes, form: str) -> PieceTable:
    """An arranged text as pieces again, found by its sentinels."""
    if form not in FORMS:
        return PieceTable(output)
    at = [output.index(SENTINELS[mark : mark + 3]) for mark in FORMS[form][1]]
    edges = [*at[1:], len(output)]
    return PieceTable(output, (p for a, b in zip(at, edges, strict=True) for p in (Piece(0, a, a + 3), Piece(0, a + 3, b))))


def restore(output: bytes, form: str) -> PieceTable:
    """The original document of an output text."""
    table = parse(output, form)
    return table.restored(form) if form in FORMS else table


def draws(doc_id: int | None, seed: int = SEED) -> tuple[int, ...]:
    """Four 32-bit random numbers that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))


def rearrange(docs: DataFrame, seed: int = SEED, infill_rate: int = INFILL_RATE, suffix_first_rate: int = SUFFIX_FIRST_RATE) -> DataFrame:
    """Every row of ``docs`` (``doc_id, text``) as a fill-in-the-middle text:
    ``doc_id, n, form, prefix_chars, middle_chars, output, output_sha256,
    restored_sha256``.

    A text is cut between lines (``n`` of them, line ends included) at two
    random places into prefix, middle and suffix. ``form`` says how they are
    written: ``psm`` as ``<P>prefix<S>suffix<M>middle``, ``spm`` as
    ``<S>suffix<P>prefix<M>middle``, and ``plain`` as they were, which also
    holds for empty and null texts and for those that contain a sentinel.
    ``restored_sha256`` is that of the text rebuilt from ``output`` and
    ``form``. Rows that share an id are cut alike if their texts are; a row
    without an id is cut like any other.
    """
    schema = (
        "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
        "output string, output_sha256 string, restored_sha256 string"
    )
    names = [field.split()[0] for field in schema.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.large_string(), pa.string(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            marked = pc.match_substring_regex(batch.column("text"), "<[PSM]>").to_pylist()
            data, offsets = text_buffers(batch.column("text"))
            for i, j in row_chunks(offsets):
                part = data[offsets[i] : offsets[j]]
                rows = offsets[i : j + 1] - offsets[i]
                breaks = np.flatnonzero(part == 10)
                first = np.searchsorted(breaks, rows)
                chars = lambda a, b, part=part: int(np.count_nonzero((part[a:b] & 0xC0) != 0x80))
                out = []
                for k in range(j - i):
                    a, b = int(rows[k]), int(rows[k + 1])
                    ends = breaks[first[k] : first[k + 1]] + 1 - a
                    n = len(ends) + (b > a and part[b - 1] != 10)
                    h1, h2, h3, h4 = draws(ids[i + k], seed)
                    table = PieceTable(part[a:b].data)
                    if a == b or marked[i + k] or h3 % 100 >= infill_rate:
                        form, sizes = "plain", (None, None)
                    else:
                        form = "spm" if h4 % 100 < suffix_first_rate else "psm"
                        low, high = (
                            0 if u == 0 else b - a if u == n else int(ends[u - 1]) for u in sorted((h1 % (n + 1), h2 % (n + 1)))
                        )
                        table.cut(high)
                        table.cut(low)
                        sizes = chars(a, a + low), chars(a + low, a + high)
                        table = table.arranged(form)
                    output = b"".join(table)
                    out.append((ids[i + k], n, form, *sizes, output, table.sha256(), restore(output, form).sha256()))
                columns = zip(zip(*out, strict=True), types, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of output and restored text."""
    return rearrange(read_table(spark, data_dir, "documents")).drop("output")
