"""Column expressions: tokenisers, feature hashing and text clean-up."""

from bayesline.functions.hashing import bucket, legacy_bucket, legacy_hash, md5_bucket
from bayesline.functions.tokens import (
    bigram_tokens,
    char_bigrams,
    delimited_tokens,
    segment_tokens,
    tokenize,
    whitespace_tokens,
)

__all__ = [
    "bucket",
    "legacy_bucket",
    "legacy_hash",
    "md5_bucket",
    "bigram_tokens",
    "char_bigrams",
    "delimited_tokens",
    "segment_tokens",
    "tokenize",
    "whitespace_tokens",
]
