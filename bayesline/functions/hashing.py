"""Feature hashing of tokens into a fixed number of buckets.

Three schemes, all Spark SQL expressions; only the ``legacy`` buckets of whole
token arrays are worked out in Arrow batches:

``md5``
    The default. The first 15 hex digits of the MD5 of the token's UTF-8
    bytes, read as a non-negative 64-bit integer, modulo the width. Portable:
    any engine with ``md5`` computes the same bucket.

``legacy``
    The 64-bit string hash of the Python 2 runtime (with hash randomisation
    off), modulo the width. Models trained by the old RDD-based MLlib
    ``HashingTF`` used it, so this scheme reproduces their feature indices.

``murmur3``
    The 32-bit MurmurHash3 of the token's UTF-8 bytes with seed 42, signed,
    modulo the width: the feature indices of ``ml.feature.HashingTF``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SCHEMES = ("md5", "legacy", "murmur3")

# Multiplier of the Python 2 string hash.
LEGACY_MULTIPLIER = 1000003


def md5_bucket(token: Column, width: int) -> Column:
    """Bucket of a token under the ``md5`` scheme, as an int."""
    prefix = F.substring(F.md5(token), 1, 15)
    value = F.conv(prefix, 16, 10).cast("bigint")
    return F.pmod(value, F.lit(int(width))).cast("int")


def legacy_hash(token: Column) -> Column:
    """Signed 64-bit Python 2 string hash of a token's UTF-8 bytes.

    x = first byte << 7; for each byte b: x = (1000003 * x mod 2^64) xor b;
    then x xor byte length, read as signed; -1 becomes -2; the empty token
    hashes to 0.

    The 64-bit state is kept as two 32-bit halves in ``bigint`` columns, so
    the multiplication wraps exactly without ever overflowing a long (ANSI
    mode rejects long overflow): each half times the multiplier stays below
    2^52, and the low half's carry moves into the high half.
    """
    mask = F.lit(0xFFFFFFFF).cast("bigint")
    mult = F.lit(LEGACY_MULTIPLIER).cast("bigint")
    raw = F.encode(token, "UTF-8")
    byte_values = F.transform(
        F.regexp_extract_all(F.hex(raw), F.lit(".."), 0),
        lambda h: F.conv(h, 16, 10).cast("bigint"),
    )
    n_bytes = F.octet_length(raw).cast("bigint")
    start = F.struct(
        F.lit(0).cast("bigint").alias("hi"),
        F.coalesce(F.get(byte_values, 0) * F.lit(128), F.lit(0)).cast("bigint").alias("lo"),
    )

    def step(x: Column, b: Column) -> Column:
        low = x["lo"] * mult
        high = x["hi"] * mult + F.shiftright(low, 32)
        return F.struct(
            high.bitwiseAND(mask).alias("hi"),
            low.bitwiseAND(mask).bitwiseXOR(b).alias("lo"),
        )

    state = F.aggregate(byte_values, start, step)
    hi = state["hi"]
    signed_hi = F.when(hi >= F.lit(2**31), hi - F.lit(2**32)).otherwise(hi)
    signed = F.shiftleft(signed_hi, 32) + state["lo"]
    hashed = signed.bitwiseXOR(n_bytes)
    hashed = F.when(hashed == -1, F.lit(-2).cast("bigint")).otherwise(hashed)
    return F.when(n_bytes == 0, F.lit(0).cast("bigint")).otherwise(hashed)


def legacy_bucket(token: Column, width: int) -> Column:
    """Bucket of a token under the ``legacy`` scheme, as an int."""
    return F.pmod(legacy_hash(token), F.lit(int(width))).cast("int")


def legacy_buckets(tokens: Column, width: int) -> Column:
    """Buckets of a token array under the ``legacy`` scheme. The hash takes a
    step for each byte of a token: it is taken for all distinct tokens of a batch
    at once, where :func:`legacy_hash` would evaluate an expression for each."""

    def buckets(tokens: pa.Array) -> pa.Array:
        flat = tokens.flatten().dictionary_encode()
        words = flat.dictionary.cast(pa.large_binary())
        starts = np.frombuffer(words.buffers()[1], np.int64)[words.offset :][: len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        lengths = np.diff(starts)
        order = np.argsort(-lengths, kind="stable")
        starts, longest_first = starts[:-1][order], lengths[order]
        state = np.zeros(len(words), np.uint64)
        for at in range(longest_first.max(initial=0)):
            n = np.searchsorted(-longest_first, -at)  # words that have this byte
            byte = data[starts[:n] + at].astype(np.uint64)
            state[:n] = ((byte << np.uint64(7)) if at == 0 else state[:n]) * np.uint64(LEGACY_MULTIPLIER) ^ byte
        hashed = (state ^ longest_first.astype(np.uint64)).view(np.int64)
        hashed[hashed == -1] = -2
        own = np.empty(len(words), np.int32)
        own[order] = hashed % width
        ends = np.cumsum(np.r_[0, tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(own).take(flat.indices), mask=tokens.is_null())

    return F.arrow_udf(buckets, "array<int>")(tokens)


def _times(x: Column, factor: int) -> Column:
    """Product of 32-bit numbers modulo 2^32, in halves that never overflow a long."""
    high = (F.shiftright(x, 16) * F.lit(factor)).bitwiseAND(F.lit(0xFFFF))
    return (x.bitwiseAND(F.lit(0xFFFF)) * F.lit(factor) + F.shiftleft(high, 16)).bitwiseAND(F.lit(0xFFFFFFFF))


def _turned(x: Column, bits: int) -> Column:
    """A 32-bit number rotated to the left."""
    return F.shiftleft(x, bits).bitwiseOR(F.shiftright(x, 32 - bits)).bitwiseAND(F.lit(0xFFFFFFFF))


def murmur3_hash(token: Column, seed: int = 42) -> Column:
    """Signed 32-bit MurmurHash3 (x86) of a token's UTF-8 bytes.

    Blocks of four bytes, read from the last to the first, are scrambled and
    mixed into the state; a shorter last one is scrambled only. The length and
    three rounds of shifts end it. Each step is a lambda, so its input is
    computed once however often the formula names it.
    """
    raw = F.encode(token, "UTF-8")
    once = lambda column, *steps: once(F.transform(column, steps[0]), *steps[1:]) if steps else column
    piece = lambda c, i: F.substring(c, i, 2)
    blocks = F.transform(
        F.regexp_extract_all(F.hex(raw), F.lit(".{2,8}"), 0),
        lambda c: F.struct(
            F.conv(F.concat(piece(c, 7), piece(c, 5), piece(c, 3), piece(c, 1)), 16, 10).cast("bigint").alias("k"),
            (F.length(c) == 8).alias("full"),
        ),
    )
    scrambled = once(
        blocks,
        lambda b: F.struct(_times(b["k"], 0xCC9E2D51).alias("k"), b["full"].alias("full")),
        lambda b: F.struct(_times(_turned(b["k"], 15), 0x1B873593).alias("k"), b["full"].alias("full")),
    )

    def mix(state: Column, block: Column) -> Column:
        joined = state.bitwiseXOR(block["k"])
        mixed = (_turned(joined, 13) * F.lit(5) + F.lit(0xE6546B64)).bitwiseAND(F.lit(0xFFFFFFFF))
        return F.when(block["full"], mixed).otherwise(joined)

    state = F.aggregate(scrambled, F.lit(seed).cast("bigint"), mix)
    folded = lambda bits: lambda x: x.bitwiseXOR(F.shiftright(x, bits))
    ended = once(
        F.array(state.bitwiseXOR(F.octet_length(raw).cast("bigint"))),
        folded(16), lambda x: _times(x, 0x85EBCA6B), folded(13), lambda x: _times(x, 0xC2B2AE35), folded(16),
    )
    return F.get(ended, 0).bitwiseXOR(F.lit(2**31)) - F.lit(2**31)


def murmur3_bucket(token: Column, width: int) -> Column:
    """Bucket of a token under the ``murmur3`` scheme, as an int."""
    return F.pmod(murmur3_hash(token), F.lit(int(width))).cast("int")


def bucket(token: Column, scheme: str, width: int) -> Column:
    """Bucket of a token under a named scheme."""
    if scheme == "md5":
        return md5_bucket(token, width)
    if scheme == "legacy":
        return legacy_bucket(token, width)
    if scheme == "murmur3":
        return murmur3_bucket(token, width)
    raise ValueError(f"unknown hash scheme {scheme!r}; expected one of {HASH_SCHEMES}")
