"""Tokenisers as Spark column expressions.

Every tokeniser here runs inside the JVM (regular expressions and higher-order
array functions), so tokenising a corpus stays inside whole-stage code
generation and never ships text to Python workers.

None of them lower-cases, stems, normalises or removes punctuation: a token is
exactly the characters it covers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII separators of the whitespace split: space, tab, LF, VT, FF, CR.
# U+3000 (ideographic space) is deliberately not among them.
WHITESPACE_CHARS = " \\t\\n\\x0B\\f\\r"

# Maximal runs of non-separator characters.
WHITESPACE_TOKEN_PATTERN = "[^" + WHITESPACE_CHARS + "]+"

# Rule-based segmentation of unspaced Japanese and mixed-script text, in Java
# regex syntax: runs of Han, runs of Hiragana, runs of Katakana or the
# prolonged sound mark U+30FC, runs of Latin letters, runs of decimal digits,
# else any single character that is not one of the six separators.
SEGMENT_TOKEN_PATTERN = (
    "\\p{IsHan}+"
    "|\\p{IsHiragana}+"
    "|[\\p{IsKatakana}\\x{30FC}]+"
    "|\\p{IsLatin}+"
    "|\\p{Nd}+"
    "|[^" + WHITESPACE_CHARS + "]"
)

# A whole token made of one kana/kanji script run; such tokens are split into
# overlapping character bigrams by the bigram segmenter.
CJK_RUN_PATTERN = "^(\\p{IsHan}+|\\p{IsHiragana}+|[\\p{IsKatakana}\\x{30FC}]+)$"


def _text(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def whitespace_tokens(col: Column | str) -> Column:
    """Runs of characters other than the six ASCII separators; never empty.

    A null text yields an empty array.
    """
    text = _text(col)
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(WHITESPACE_TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def delimited_tokens(col: Column | str) -> Column:
    """Split on every single U+0020 space, keeping empty tokens.

    ``n`` spaces give ``n + 1`` tokens and an empty string gives one empty
    token; tabs, LF and U+3000 do not split. A null text stays null so that
    callers can tell "no text" from "empty text".
    """
    return F.split(_text(col), " ", -1)


def segment_tokens(col: Column | str) -> Column:
    """Script-run segmentation of unspaced text (see ``SEGMENT_TOKEN_PATTERN``).

    A null text yields an empty array.
    """
    text = _text(col)
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(SEGMENT_TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def char_bigrams(tokens: Column | str) -> Column:
    """Replace each Han, Hiragana or Katakana token of two or more characters
    by its overlapping two-character substrings; other tokens stay.

    Lets a short query word match inside a long compound.
    """
    toks = _text(tokens)

    def expand(t: Column) -> Column:
        n = F.length(t)
        bigrams = F.transform(
            F.sequence(F.lit(1), n - 1), lambda i: F.substring(t, i, 2)
        )
        return F.when(t.rlike(CJK_RUN_PATTERN) & (n >= 2), bigrams).otherwise(
            F.array(t)
        )

    return F.flatten(F.transform(toks, expand))


def bigram_tokens(col: Column | str) -> Column:
    """Segment tokens followed by the bigram expansion of kana/kanji runs."""
    return char_bigrams(segment_tokens(col))


TOKENIZERS = {
    "whitespace": whitespace_tokens,
    "delimited": lambda c: F.coalesce(
        delimited_tokens(c), F.array().cast("array<string>")
    ),
    "segment": segment_tokens,
    "bigram": bigram_tokens,
}


def tokenize(col: Column | str, tokenizer: str) -> Column:
    """Tokens of a text column under a named tokeniser; null text has none."""
    try:
        fn = TOKENIZERS[tokenizer]
    except KeyError:
        raise ValueError(
            f"unknown tokenizer {tokenizer!r}; expected one of {sorted(TOKENIZERS)}"
        ) from None
    return fn(col)
