"""Secret scans: fixed credential formats, and strings that look random to
character Markov models."""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesline.sources.tables import read_table

#: Kind: pattern, group that holds the secret, its least length. Matches whose secret is shorter are dropped.
FORMATS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Strings that the models judge: long runs of the characters of keys and identifiers.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
#: Mean log-likelihood ratio per character from which a candidate counts as random.
RANDOM_FROM = 0.0
#: Ordinary strings to learn from: long words, names of words joined by marks, and rules of one mark.
ORDINARY = r"\b(?:[A-Za-z][a-z]{11,}|[A-Z]{12,}|[A-Za-z]{2,20}(?:[_/-][A-Za-z]{2,20}){1,6}[0-9]{0,4})\b|-{12,}|={12,}|_{12,}"
#: Random strings have at least so many different characters.
LEAST_DIFFERENT = 8
#: Parts into which a text is divided to find the known secrets near a place.
PARTS = 512
_ASCII = 128
_BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use``
    and the lambdas in it refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sums(lengths: Column) -> Column:
    """For each element of a non-empty array, the sum of those before it;
    summed in blocks, so that an array of any length takes near-linear time."""
    total = lambda a: F.aggregate(a, F.lit(0).cast("long"), lambda s, x: s + x)
    block = lambda a, b, n: F.slice(a, b * _BLOCK + 1, n)
    blocks = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _BLOCK).cast("int"))
    sums = F.transform(blocks, lambda b: total(block(lengths, b, F.lit(_BLOCK))))
    return let(sums, lambda s: let(
        F.transform(s, lambda _, b: total(F.slice(s, F.lit(1), b))),
        lambda before: F.transform(lengths, lambda _, i: F.get(before, F.floor(i / _BLOCK).cast("int"))
                                   + total(block(lengths, F.floor(i / _BLOCK).cast("int"), i % _BLOCK))),
    ))


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of ``pattern``, leftmost and not overlapping: an array of
    ``start, end, value`` in code points, ``end`` exclusive; ``value`` is the
    given group. The text between matches gives their positions."""
    kind = "array<struct<start:bigint,end:bigint,value:string>>"

    def placed(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda g: F.char_length(g).cast("long"))
        sizes = F.transform(found, lambda m: F.char_length(m).cast("long"))
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
        steps = lambda g, s: F.zip_with(F.slice(g, F.lit(1), F.size(s)), s, lambda a, b: a + b)
        return let(gaps, lambda g: let(sizes, lambda s: let(values, lambda v: let(steps(g, s), lambda t: F.transform(
            running_sums(t),
            lambda before, i: F.struct(
                (before + F.get(g, i)).alias("start"), (before + F.get(t, i)).alias("end"), F.get(v, i).alias("value")
            ),
        )))))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.coalesce(let(found, lambda m: F.when(F.size(m) > 0, placed(m))), F.array().cast(kind))


def long_enough(matches: Column, least: int) -> Column:
    return F.filter(matches, lambda m: F.char_length(m["value"]) >= least)


def with_known_formats(docs: DataFrame) -> DataFrame:
    """``docs`` plus an array of matches, ``__<kind>``, for each of :data:`FORMATS`."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({
        f"__{kind}": long_enough(find_all(text, pattern, group), least) for kind, (pattern, group, least) in FORMATS.items()
    })


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Samples to train on, from the documents themselves (``value, secret``):
    values that a known format gives away, and :data:`ORDINARY` strings of 12
    characters or more."""
    text = F.coalesce("text", F.lit(""))
    known = F.flatten(F.array(*(F.regexp_extract_all(text, F.lit(p), F.lit(g)) for p, g, _ in FORMATS.values())))
    ordinary = F.regexp_extract_all(text, F.lit(ORDINARY), F.lit(0))
    least = min(n for *_, n in FORMATS.values())
    return docs.select(F.explode(F.concat(
        F.transform(F.filter(known, lambda v: F.char_length(v) >= least), lambda v: F.struct(v.alias("value"), F.lit(True).alias("secret"))),
        F.transform(F.filter(ordinary, lambda v: F.char_length(v) >= least), lambda v: F.struct(v.alias("value"), F.lit(False).alias("secret"))),
    )).alias("s")).select("s.*")


def steps(value: Column) -> Column:
    """Codes of the character pairs of an ASCII string."""
    code = lambda i: F.ascii(F.substring(value, i, F.lit(1)))
    return F.transform(F.sequence(F.lit(1), F.char_length(value) - 1), lambda i: code(i) * _ASCII + code(i + 1))


def train_models(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """Log-likelihood ratio of each character pair under a Markov model of
    the secret samples and one of the ordinary samples (``value, secret``).

    Pairs are counted over all samples; at most two counts a pair reach the
    driver. A pair unseen in both favours neither class beyond what the
    counts of its first character say. Nulls and strings of one character
    are passed over; without samples every ratio is 0.
    """
    pairs = samples.where(F.char_length("value") > 1).where(~F.col("value").rlike(r"[^\x00-\x7F]"))
    counts = np.zeros((2, _ASCII, _ASCII))
    for row in pairs.select("secret", F.explode(steps(F.col("value"))).alias("pair")).groupBy("secret", "pair").count().collect():
        counts[int(row["secret"]), row["pair"] // _ASCII, row["pair"] % _ASCII] = row["count"]
    # Rare classes get the weight of frequent ones: rates, not counts, are smoothed.
    counts *= counts.sum() / 2 / np.maximum(counts.sum((1, 2), keepdims=True), 1)
    logs = np.log((counts + smoothing) / (counts.sum(2, keepdims=True) + smoothing * _ASCII))
    return (logs[1] - logs[0]).ravel().round(5).tolist()


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per character pair of an ASCII string."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    total = F.aggregate(steps(value), F.lit(0.0), lambda s, pair: s + F.get(table, pair))
    return total / (F.char_length(value) - 1)


def apart_from(matches: Column, known: Column, length: Column) -> Column:
    """Those ``matches`` that overlap none of the ``known`` spans of a text of
    ``length`` characters. Each is compared only with the known spans in its
    own parts of the text, so many secrets in one text cost little more."""
    part = lambda place, width: F.floor(place / width).cast("int")

    def check(spans: Column, width: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.lit(PARTS)), lambda p: F.filter(
            spans, lambda k: (k["start"] < (p + 1) * width) & (k["end"] > p * width)
        ))
        return let(parts, lambda near: F.filter(matches, lambda m: ~F.exists(
            F.flatten(F.slice(near, part(m["start"], width) + 1, part(m["end"] - 1, width) - part(m["start"], width) + 1)),
            lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]),
        )))

    width = F.ceil((length + 1) / PARTS).cast("long")
    near_known = let(width, lambda w: let(known, lambda spans: check(spans, w)))
    return F.when((F.size(matches) > 0) & (F.size(known) > 0), near_known).otherwise(matches)


def find_secrets(docs: DataFrame, ratios: list[float], random_from: float = RANDOM_FROM) -> DataFrame:
    """``docs`` plus ``secrets``, an array of ``start, order, end, kind,
    value`` sorted by start, then kind.

    Strings of known formats come first; the models add long strings that
    overlap none of these and look random (kind ``random``). A null or empty
    text has none. Positions are code points over the whole text.
    """
    kinds = [*FORMATS, "random"]
    tagged = lambda name, spans: F.transform(spans, lambda m: F.struct(
        m["start"].alias("start"), F.lit(kinds.index(name)).alias("order"), m["end"].alias("end"),
        F.lit(name).alias("kind"), m["value"].alias("value"),
    ))
    known = F.concat(*(tagged(kind, F.col(f"__{kind}")) for kind in FORMATS))
    varied = lambda value: F.size(F.array_distinct(F.split(value, ""))) >= LEAST_DIFFERENT
    unusual = F.filter(
        find_all(F.coalesce("text", F.lit("")), CANDIDATE),
        lambda m: varied(m["value"]) & (randomness(m["value"], ratios) >= random_from),
    )
    rows = docs.drop("secrets").select(F.struct("*").alias("__row"), "text")
    found = with_known_formats(rows).withColumns({"__known": known, "__unusual": unusual})
    added = apart_from(F.col("__unusual"), F.col("__known"), F.char_length("text"))
    return found.select("__row.*", F.array_sort(F.concat("__known", tagged("random", added))).alias("secrets"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts by format, a digest of the spans of
    known formats, and all spans as ``kind:start:end``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_models(labelled_strings(docs)))
    joined = lambda spans: F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda m: m["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in FORMATS),
        F.sha2(joined(F.filter("secrets", lambda m: m["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
