"""Tokenised output as wavelet matrices: compressed shard files that answer
token access, counting and occurrence lookup without being unpacked whole."""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bayesline.llm.common import hash_spans, open_file, row_chunks, staged, text_buffers, write_file
from bayesline.session import work_path
from bayesline.sources.tables import read_table

#: A shard is closed at this many tokens.
SHARD_TOKENS = 1 << 21
#: Bits of a plane that are compressed together; ranks are stored for each such block.
BLOCK_BITS = 1 << 16
CACHED_PIECES = 1_000_000
#: Pieces of this many bytes can be made to share a sum of powers, so they are hashed in another way.
LONG_PIECE = 64
TOKENIZER = "byte_bpe_50k.json"
_MAGIC = b"WVLTMX01"
_HEAD = struct.Struct("<8sQQIB")


def _narrow(n: int) -> type:
    """The integers that hold ``n`` codes."""
    return np.uint16 if n <= 1 << 16 else np.uint32


def pack(tokens: np.ndarray, doc_ids: list[int | None], lengths: np.ndarray) -> bytes:
    """The file of one shard: documents and their token ids in order.

    Layout: head, token ids of the shard (most frequent first), document ids
    with a mask of nulls, document lengths, and per plane the number of zeros,
    ranks at block starts, block sizes and compressed blocks. Tokens are
    renumbered by frequency, so the high planes are nearly empty.
    """
    counts = np.bincount(tokens) if len(tokens) else np.zeros(0, np.int64)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    codes = np.zeros(len(counts), _narrow(len(alphabet)))
    codes[alphabet] = np.arange(len(alphabet))
    left = codes[tokens]
    levels = max(1, int(len(alphabet) - 1).bit_length()) if len(alphabet) else 0
    press = zstandard.ZstdCompressor(level=1).compress
    null = np.array([d is None for d in doc_ids], np.uint8)
    out = [
        _HEAD.pack(_MAGIC, len(tokens), len(doc_ids), len(alphabet), levels),
        alphabet.tobytes(),
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        null.tobytes(),
        np.asarray(lengths, "<u8").tobytes(),
    ]
    for level in reversed(range(levels)):
        bits = (left & left.dtype.type(1 << level)) != 0
        packed = np.packbits(bits, bitorder="little")
        edges = np.arange(0, len(packed), BLOCK_BITS // 8)
        blocks = [press(packed[i : i + BLOCK_BITS // 8].tobytes()) for i in edges]
        ones = np.add.reduceat(np.bitwise_count(packed), edges, dtype="<u8")
        ranks = np.r_[np.uint64(0), np.cumsum(ones)].astype("<u8")
        sizes = np.array([len(b) for b in blocks], "<u4")
        out += [ranks.tobytes(), sizes.tobytes(), *blocks]
        left = np.concatenate([np.compress(~bits, left), np.compress(bits, left)])
    return b"".join(out)


class TokenShard:
    """Reader of one shard file. Only the directory is read at first; blocks
    of the planes are read and unpacked when a question touches them."""

    def __init__(self, uri: str):
        self.file = open_file(uri)
        read = lambda kind, n: np.frombuffer(self.file.read(np.dtype(kind).itemsize * n), kind)
        magic, self.n_tokens, n_docs, n_alphabet, levels = _HEAD.unpack(self.file.read(_HEAD.size))
        if magic != _MAGIC:
            raise ValueError(f"{uri} is not a token shard")
        self.alphabet = read("<u4", n_alphabet)
        ids, null = read("<i8", n_docs), read(np.uint8, n_docs)
        self.doc_ids = [None if gone else int(d) for d, gone in zip(ids, null, strict=True)]
        self.lengths = read("<u8", n_docs).astype(np.int64)
        n_blocks = -(-self.n_tokens // BLOCK_BITS)
        self.planes = []
        for _ in range(levels):
            ranks, sizes = read("<u8", n_blocks + 1).astype(np.int64), read("<u4", n_blocks)
            start = self.file.tell()
            self.planes.append((ranks, start + np.r_[0, np.cumsum(sizes, dtype=np.int64)]))
            self.file.seek(int(self.planes[-1][1][-1]))
        self.block = lru_cache(64)(self._block)

    def _block(self, plane: int, k: int) -> np.ndarray:
        places = self.planes[plane][1]
        self.file.seek(int(places[k]))
        raw = zstandard.ZstdDecompressor().decompress(self.file.read(int(places[k + 1] - places[k])))
        return np.unpackbits(np.frombuffer(raw, np.uint8), bitorder="little", count=min(BLOCK_BITS, self.n_tokens - k * BLOCK_BITS))

    def _zeros(self, plane: int) -> int:
        return self.n_tokens - int(self.planes[plane][0][-1])

    def _ones_before(self, plane: int, i: int) -> int:
        k, rest = divmod(i, BLOCK_BITS)
        return int(self.planes[plane][0][k]) + (int(self.block(plane, k)[:rest].sum()) if rest else 0)

    def _step(self, plane: int, bit: int, i: int) -> int:
        """Where position ``i`` of a plane goes in the next one."""
        ones = self._ones_before(plane, i)
        return self._zeros(plane) + ones if bit else i - ones

    def token(self, i: int) -> int:
        """Token id at position ``i``."""
        if not 0 <= i < self.n_tokens:
            raise IndexError(i)
        code = 0
        for plane in range(len(self.planes)):
            bit = int(self.block(plane, i // BLOCK_BITS)[i % BLOCK_BITS])
            code, i = code << 1 | bit, self._step(plane, bit, i)
        return int(self.alphabet[code])

    def _range(self, token: int, end: int) -> tuple[int, int, list[int]] | None:
        """Where the occurrences of a token before ``end`` stand below the last plane."""
        code = np.flatnonzero(self.alphabet == token)
        if not len(code):
            return None
        bits = [int(code[0]) >> s & 1 for s in reversed(range(len(self.planes)))]
        first = 0
        for plane, bit in enumerate(bits):
            first, end = self._step(plane, bit, first), self._step(plane, bit, end)
        return first, end, bits

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before position ``end`` (default: in all)."""
        found = self._range(token, self.n_tokens if end is None else end)
        return found[1] - found[0] if found else 0

    def find(self, token: int, k: int) -> int:
        """Position of the occurrence number ``k`` (from 0) of a token."""
        found = self._range(token, self.n_tokens)
        if not found or not 0 <= k < found[1] - found[0]:
            raise IndexError(k)
        i = found[0] + k
        for plane in reversed(range(len(self.planes))):
            ranks, bit = self.planes[plane][0], found[2][plane]
            want = i - self._zeros(plane) if bit else i
            before = ranks if bit else np.minimum(np.arange(len(ranks)) * BLOCK_BITS, self.n_tokens) - ranks
            block = int(np.searchsorted(before, want, "right")) - 1
            i = block * BLOCK_BITS + int(np.flatnonzero(self.block(plane, block) == bit)[want - before[block]])
        return i

    def tokens(self) -> np.ndarray:
        """All token ids: the planes are merged from the last to the first."""
        kind = _narrow(len(self.alphabet))
        codes = np.zeros(self.n_tokens, kind)
        for plane in reversed(range(len(self.planes))):
            bits = np.concatenate([self._block(plane, k) for k in range(len(self.planes[plane][0]) - 1)]).astype(bool)
            merged, zeros = np.empty_like(codes), self._zeros(plane)
            merged[np.flatnonzero(~bits)] = codes[:zeros]
            merged[np.flatnonzero(bits)] = codes[zeros:] | kind(1 << (len(self.planes) - 1 - plane))
            codes = merged
        return self.alphabet[codes]


#: How a byte-level BPE writes each byte: printable ones as themselves, the others from U+0100 on, in order.
_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: b if b in _PLAIN else 0x100 + sum(c not in _PLAIN for c in range(b)) for b in range(256)}


def _roles(*roles: tuple[tuple[int, int], ...]) -> np.ndarray:
    """One bit of a byte for each role that it has, given as ranges."""
    out = np.zeros(256, np.uint8)
    for bit, ranges in enumerate(roles):
        for a, b in ranges:
            out[a : b + 1] |= 1 << bit
    return out


_ALNUM, _VISIBLE, _BREAK = ((48, 57), (65, 90), (97, 122)), ((0x21, 0x7E),), ((9, 13),)
_MARK = ((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
#: First bytes of characters that are never white space.
_SOLID = ((0x21, 0x7E), (0xC3, 0xDF), (0xE4, 0xF4))
_LEFT = _roles(_ALNUM, _VISIBLE, ((32, 32),))
_RIGHT = _roles(_MARK, _BREAK, _SOLID)


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Mask of the bytes before which a byte-level BPE always parts a text:
    a mark after a letter or digit, a line break after visible ASCII, and a
    space before a visible character. How line breaks are grouped depends on
    what follows them, so they stay with it. Where UTF-8 bytes leave it open,
    there is no cut and the piece is only larger."""
    left, right = _LEFT.take(data), _RIGHT.take(data)
    accented = (data[:-2] == 0xC3) & (data[1:-1] != 0x97) & (data[1:-1] != 0xB7)  # not the signs of arithmetic
    left[1:-1] |= accented
    pairs = left[:-1] & right[1:]
    out = np.zeros(len(data), bool)
    out[1:] = (pairs & 0b11) != 0
    out[:-1] |= (pairs & 0b100) != 0
    return out


class TextEncoder:
    """Encodes batches of texts with a byte-level BPE without a prefix space.

    Texts are cut into pieces that the tokenizer encodes independently. Each
    distinct piece is encoded once and remembered under its hash for as long
    as there is room; the rest is array work. The ids are those that the
    tokenizer gives for the whole text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.store = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def learn(self, hashes: list[int], pieces: list[bytes]) -> None:
        """Encode new pieces. A single word goes to the tokenizer's model as it is."""
        ids: list[int] = []
        ends: list[int] = []
        tokenize, encode = self.tokenizer.model.tokenize, self.tokenizer.encode
        for raw in pieces:
            text = raw.decode()
            if text[text[:1] == " " :].isalpha():
                ids += [t.id for t in tokenize(raw.decode("latin-1").translate(BYTE_LETTERS))]
            else:
                ids += encode(text, add_special_tokens=False).ids
            ends.append(len(ids))
        self.known.update(zip(hashes, range(len(self.ends) - 1, len(self.ends) - 1 + len(ends)), strict=True))
        self.store = np.concatenate([self.store, np.array(ids, np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.array(ends, np.int64)])

    def __call__(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts ``data[rows[i]:rows[i + 1]]`` one after the
        other, and how many each has."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(rows) - 1, np.int64)
        marks = piece_starts(data)
        whole = data.tobytes()
        for word in self.special:  # texts with such a word are encoded in one piece
            for found in re.finditer(re.escape(word), whole):
                row = np.searchsorted(rows, found.start(), "right")
                marks[rows[row - 1] : rows[row]] = False
        marks[rows[:-1][rows[:-1] < len(data)]] = True
        starts = np.flatnonzero(marks)
        ends = np.r_[starts[1:], len(data)]
        hashes = hash_spans(data, starts, ends)
        long = np.flatnonzero(ends - starts >= LONG_PIECE)
        hashes[long] = [xxhash.xxh3_64_intdigest(whole[a:b]) for a, b in zip(starts[long].tolist(), ends[long].tolist(), strict=True)]
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        fresh = [i for i, k in enumerate(keys) if k not in self.known]
        if len(self.known) + len(fresh) > CACHED_PIECES:
            self.forget()
            fresh = range(len(keys))
        self.learn([keys[i] for i in fresh], [whole[starts[first[i]] : ends[first[i]]] for i in fresh])
        places = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[which]
        begin, counts = self.ends[places], self.ends[places + 1] - self.ends[places]
        done = np.cumsum(counts)
        ids = self.store[np.repeat(begin - done + counts, counts) + np.arange(done[-1])]
        return ids, np.diff(np.r_[0, done][np.searchsorted(starts, rows)])


@lru_cache(2)
def encoder(path: str) -> TextEncoder:
    """The encoder of this process for a tokenizer file."""
    return TextEncoder(path)


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (``doc_id, text``), append ``end_id`` to each text and
    write shards in ascending order of ``doc_id`` under ``folder``.

    Documents are dealt to tasks by ranges of ``doc_id``; a task closes a
    shard at a bounded number of tokens. Returns ``shard, file, start,
    n_docs, n_tokens``, where ``start`` counts the tokens of all shards
    before. A null text is empty; null ids come first; rows that repeat an id
    are each written, next to each other. An empty table gives no shard.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seq = TaskContext.get().partitionId(), 0
        doc_ids, tokens, counts, size = [], [], [], 0

        def flush() -> pa.RecordBatch:
            lengths = np.concatenate(counts)
            content = pack(np.concatenate(tokens), doc_ids, lengths)
            name = write_file(folder, f"tokens-{part:06d}-{seq:04d}-*.wvm", content)
            return pa.RecordBatch.from_pydict({
                "part": [part], "seq": [seq], "file": [name], "n_docs": [len(doc_ids)], "n_tokens": [int(lengths.sum())],
            })

        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            for i, j in row_chunks(offsets):
                ids, lengths = encoder(tokenizer)(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                doc_ids += batch.column("doc_id")[i:j].to_pylist()
                tokens.append(np.insert(ids, np.cumsum(lengths), end_id))
                counts.append(lengths + 1)
                size += len(tokens[-1])
                if size >= SHARD_TOKENS:
                    yield flush()
                    doc_ids, tokens, counts, size, seq = [], [], [], 0, seq + 1
        if doc_ids:
            yield flush()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = staged(
        ordered.mapInArrow(write, "part bigint, seq bigint, file string, n_docs bigint, n_tokens bigint"), "token-files"
    )
    order = Window.orderBy("part", "seq")
    return files.select(
        (F.row_number().over(order) - 1).alias("shard"), "file",
        (F.sum("n_tokens").over(order) - F.col("n_tokens")).alias("start"), "n_docs", "n_tokens",
    )


def read_shards(shards: DataFrame) -> DataFrame:
    """Documents of written shards: ``doc_id, start, n_tokens, ids_crc32``,
    a shard at a time."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                shard = TokenShard(name)
                tokens = memoryview(shard.tokens().astype("<u4")).cast("B")
                ends = np.cumsum(shard.lengths)
                firsts = ends - shard.lengths
                yield pa.RecordBatch.from_arrays([
                    pa.array(shard.doc_ids, pa.int64()), pa.array(firsts + start), pa.array(shard.lengths),
                    pa.array([zlib.crc32(tokens[4 * a : 4 * b]) for a, b in zip(firsts.tolist(), ends.tolist(), strict=True)], pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    n = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shards.select("file", "start").repartition(n).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def tokenised(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, folder: str | None = None) -> DataFrame:
    """Write ``docs`` as token shards and read them back. The tokenizer file
    defaults to the byte-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return read_shards(write_shards(docs, folder or work_path(spark, "token-shards"), tokenizer))


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions, lengths and checksums of all documents' tokens, as read back."""
    return tokenised(spark, read_table(spark, data_dir, "documents"))
