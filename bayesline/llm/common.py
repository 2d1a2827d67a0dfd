"""Helpers shared by the training-data operators: staged tables, files on
shared storage, and vectorised word hashing of Arrow text columns."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from bayesline.session import work_path
from bayesline.sources.store import save_table

#: A word is a run of anything but these bytes.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

CHUNK_BYTES = 1 << 21
BLOCK_BYTES = 1 << 18
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that
    later steps neither repeat it nor depend on the executors that made it."""
    return save_table(df, work_path(df.sparkSession, name))


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(BLOCK_BYTES * 2, 1 << (n + 1).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        _POWERS[size] = tuple(
            np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, x, np.uint64)]) for x in (_STEP, _BACK)
        )
    return _POWERS[size]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span ``data[start:end]``. Spans ascend and do
    not overlap; equal bytes have equal hashes wherever they stand."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + BLOCK_BYTES)))
        a, b = int(starts[i]), int(ends[j - 1])
        up, down = _powers(b - a)
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_VALUES[data[a:b]] * up[: b - a], out=total[1:])
        s = starts[i:j] - a
        out[i:j] = mix((total[ends[i:j] - a] - total[s]) * down[s])
        i = j
    return out


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows (a null is
    an empty text)."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


@dataclass
class Words:
    """Words of the rows ``first`` to ``last`` (exclusive) of a batch.
    ``bounds[i]:bounds[i + 1]`` are the words of row ``first + i``;
    ``starts`` and ``ends`` are byte positions in ``data``, where row
    ``first + i`` begins at ``rows[i]``."""

    first: int
    last: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    data: np.ndarray


def row_chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``CHUNK_BYTES`` of text, one row at least."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = min(n, max(i + 1, int(np.searchsorted(offsets, offsets[i] + CHUNK_BYTES))))
        yield i, j
        i = j


def words(column: pa.Array) -> Iterator[Words]:
    """Hashed words (A-Z in lower case) of a string column, a chunk of rows
    at a time. Whole texts are covered, whatever their length."""
    data, offsets = text_buffers(column)
    for i, j in row_chunks(offsets):
        base = int(offsets[i])
        part = LOWER[data[base : int(offsets[j])]]
        rows = offsets[i : j + 1] - base
        inside = ~SEPARATORS[part]
        fresh = np.ones(len(part) + 1, bool)  # the byte before this one ends a word
        fresh[1:] = ~inside
        fresh[rows] = True
        starts = np.flatnonzero(inside & fresh[:-1])
        stop = np.ones(len(part), bool)  # the byte after this one starts afresh
        stop[:-1] = ~inside[1:]
        stop[rows[(rows > 0)] - 1] = True
        ends = np.flatnonzero(inside & stop) + 1
        yield Words(i, j, hash_spans(part, starts, ends), np.searchsorted(starts, rows), starts, ends, rows, part)


def combine(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words."""
    size = max(0, len(hashes) - n + 1)
    out = np.full(size, n, np.uint64)
    for k in range(n):
        out = out * np.uint64(_STEP) + hashes[k : k + size]
    return mix(out)


def write_file(folder: str, name: str, content: bytes) -> str:
    """Write one file under a shared folder (any URI that Arrow knows) and
    return its name. The name gets a part of its own for each attempt, so a
    repeated task never disturbs a file that a finished one has reported."""
    store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    store.create_dir(path, recursive=True)
    name = name.replace("*", uuid.uuid4().hex[:12])
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(content)
    return f"{folder.rstrip('/')}/{name}"


def open_file(uri: str):
    """A seekable file of a path or URI."""
    store, path = fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)
    return store.open_input_file(path)
