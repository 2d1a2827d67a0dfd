"""Toxicity: a convolutional text classifier on hashed words, trained here.

A text is a row of words; a word is a pair of buckets, one of the whole word
and one of its first letters, which inflected and compound words share. Its
embedding is the sum of the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bayesline.llm.common import hash_spans, words
from bayesline.sources.tables import read_table

#: Documents to learn from at most; of more, those whose ids hash lowest are taken.
TRAINING_ROWS = 12_000
#: Longer texts (bytes) teach nothing, so that the sample fits on one machine; they are scored as any other.
TRAINING_BYTES = 20_000
TOXIC_FROM = 0.7
#: Bytes of a word that stand for its stem.
STEM_BYTES = 4


@dataclass(frozen=True)
class Settings:
    """Shape and training of the network."""

    buckets: int = 1 << 17
    texts: int = 6
    dims: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 4
    steps: int = 900
    batch: int = 64
    rate: float = 0.2
    seed: int = 7


@dataclass
class Network:
    """Trained weights: word embeddings, filters for each width with their
    biases, and the output layer."""

    embeddings: np.ndarray
    filters: list[np.ndarray]  # width x dims x filters
    biases: list[np.ndarray]
    output: np.ndarray
    bias: float

    def tables(self) -> list[np.ndarray]:
        """What each bucket adds to each filter, by place in the filter:
        a convolution is then a sum of looked-up rows."""
        return [np.stack([self.embeddings @ w for w in f]).astype(np.float32) for f in self.filters]

    def logits(self, tokens: np.ndarray, bounds: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        """Scores before the logistic function of the texts
        ``tokens[bounds[i]:bounds[i + 1]]``. A filter that does not fit into a
        text adds nothing, so an empty text gets the bias alone."""
        out = np.full(len(bounds) - 1, self.bias)
        at = 0
        for table, bias in zip(tables, self.biases, strict=True):
            width, _, n = table.shape
            lengths = np.diff(bounds)
            fits = np.flatnonzero(lengths >= width)
            if len(fits):
                m = len(tokens) - width + 1
                sums = np.zeros((m, n), np.float32)
                for k in range(width):
                    for half in tokens.T:
                        sums += table[k].take(half[k : k + m], 0)
                edges = np.stack([bounds[fits], bounds[fits + 1] - width + 1], 1).ravel()
                edges = edges[:-1] if edges[-1] >= m else edges
                best = np.maximum.reduceat(sums, edges, axis=0)[::2]
                out[fits] += np.maximum(best + bias, 0) @ self.output[at : at + n]
            at += n
        return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: list[np.ndarray], labels: np.ndarray, settings: Settings = Settings()) -> Network:
    """Fit the network to texts given as arrays of word buckets.

    Embeddings begin with each word's association with the label (a smoothed
    log-odds of the texts that hold it) in the first dimension and small
    random numbers in the others; the first filter of each width begins by
    looking at that dimension. Gradients pass through the strongest place of
    each filter only, so an update touches few words. Buckets of words in
    fewer than ``settings.texts`` texts share the embedding of bucket 0, or
    they would only learn their texts by heart. Classes weigh alike.
    """
    rng = np.random.default_rng(settings.seed)
    held = np.zeros((2, settings.buckets))
    for tokens, label in zip(texts, labels, strict=True):
        held[int(label), np.unique(tokens)] += 1
    n = np.maximum(np.bincount(labels.astype(int), minlength=2), 1)
    odds = np.log((held[1] + 0.5) / (n[1] + 1)) - np.log((held[0] + 0.5) / (n[0] + 1))
    common = held.sum(0) >= settings.texts
    texts = [np.where(common[tokens], tokens, 0) for tokens in texts]
    net = Network(
        rng.normal(0, 0.05, (settings.buckets, settings.dims)),
        [rng.normal(0, 0.2, (w, settings.dims, settings.filters)) for w in settings.widths],
        [np.zeros(settings.filters) for _ in settings.widths],
        rng.normal(0, 0.1, settings.filters * len(settings.widths)), 0.0,
    )
    net.embeddings[:, 0] = np.clip(odds, -4, 4) / 2
    net.embeddings[0] = 0
    for f, width in zip(net.filters, settings.widths, strict=True):
        f[:, 0, 0] = 1 / width
    net.output[:: settings.filters] = 0.5
    weight = len(labels) / (2 * n)
    for epoch in range(-(-settings.steps * settings.batch // len(texts)) if texts else 0):
        rate = settings.rate / (1 + epoch)
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // settings.batch)):
            _step(net, [texts[i] for i in batch], labels[batch], weight, rate)
    net.embeddings[~common] = net.embeddings[0]
    return net


def _step(net: Network, texts: list[np.ndarray], labels: np.ndarray, weight: np.ndarray, rate: float) -> None:
    """One step of gradient descent on a batch."""
    lengths = np.array([len(t) for t in texts])
    tokens, starts = np.concatenate(texts), np.cumsum(lengths) - lengths
    hidden, places = np.zeros((len(texts), len(net.output))), []
    at = 0
    for f, bias in zip(net.filters, net.biases, strict=True):
        width, _, n = f.shape
        spots = np.full((len(texts), n), -1)
        if len(tokens) >= width:
            m = len(tokens) - width + 1
            vectors = net.embeddings[tokens].sum(1)
            sums = sum(vectors[k : k + m] @ f[k] for k in range(width))
            for i in np.flatnonzero(lengths >= width):
                part = sums[starts[i] : starts[i] + lengths[i] - width + 1]
                spots[i] = starts[i] + part.argmax(0)
                hidden[i, at : at + n] = np.maximum(part.max(0) + bias, 0)
        places.append(spots)
        at += n
    error = (sigmoid(hidden @ net.output + net.bias) - labels) * weight[labels.astype(int)] / len(texts)
    back = np.outer(error, net.output) * (hidden > 0)
    net.output -= rate * hidden.T @ error
    net.bias -= rate * error.sum()
    at = 0
    for f, bias, spots in zip(net.filters, net.biases, places, strict=True):
        width, _, n = f.shape
        doc, unit = np.nonzero((spots >= 0) & (back[:, at : at + n] != 0))
        slope, old = back[doc, at + unit], f.copy()
        for k in range(width):
            word = tokens[spots[doc, unit] + k]
            np.add.at(f[k].T, unit, -rate * slope[:, None] * net.embeddings[word].sum(1))
            for half in word.T:
                np.add.at(net.embeddings, half, -rate * slope[:, None] * old[k].T[unit])
        np.add.at(bias, unit, -rate * slope)
        at += n


def word_buckets(column: pa.Array, buckets: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``first`` to ``last`` with the bucket pairs of their words and the
    bounds of each row. Words share one half of the buckets, stems the other."""
    half = np.uint64(buckets // 2)
    for part in words(column):
        stems = hash_spans(part.data, part.starts, np.minimum(part.ends, part.starts + STEM_BYTES))
        pairs = np.stack([part.hashes % half, half + stems % half], 1)
        yield part.first, part.last, pairs.astype(np.int32), part.bounds


def sample(docs: DataFrame, labels: DataFrame, usable: Column, rows: int) -> DataFrame:
    """At most ``rows`` labelled texts (``text, toxic, lang``) of up to
    :data:`TRAINING_BYTES`, chosen by a hash of the id."""
    known = labels.where(F.col("toxic").isNotNull() & usable).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    short = docs.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= TRAINING_BYTES)
    return short.select("doc_id", "text", lang.alias("lang")).join(F.broadcast(known), "doc_id").select("text", "toxic", "lang")


def fit(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = TRAINING_ROWS, settings: Settings = Settings()
) -> tuple[Network, dict[str | None, float]]:
    """Train on at most ``rows`` documents with a row in ``labels`` (``doc_id,
    toxic``) that ``usable`` admits, and calibrate a threshold per language.

    Tasks turn texts into word buckets; only these reach the driver. A fifth
    of the sample is kept from training; the threshold of a language is the
    one with the fewest errors there, near :data:`TOXIC_FROM` where several
    do as well, and the overall one (key null) where a language has fewer
    than 20 of either class. Without labelled rows every score is 0.5.
    """

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, tokens, bounds in word_buckets(batch.column("text"), settings.buckets):
                lists = pa.ListArray.from_arrays(pa.array((2 * bounds).astype(np.int32)), pa.array(tokens.ravel()))
                yield pa.RecordBatch.from_arrays([lists, batch.column("toxic")[i:j], batch.column("lang")[i:j]], ["words", "toxic", "lang"])

    chosen = sample(docs, labels, F.lit(True) if usable is None else usable, rows)
    chosen = chosen.select("text", F.col("toxic").cast("int").alias("toxic"), "lang")
    table = chosen.mapInArrow(featurise, "words array<int>, toxic int, lang string").toArrow()
    flat = table.column("words").combine_chunks()
    flat = flat if isinstance(flat, pa.ListArray) else pa.concat_arrays(table.column("words").chunks)
    values, bounds = flat.values.to_numpy(zero_copy_only=False), flat.offsets.to_numpy()
    texts = [values[a:b].reshape(-1, 2) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    toxic, langs = table.column("toxic").to_numpy(), np.array(table.column("lang").to_pylist(), object)
    order = sorted(range(len(texts)), key=lambda i: (texts[i][:8].tolist(), len(texts[i])))  # rows come in any order
    texts, toxic, langs = [texts[i] for i in order], toxic[order], langs[order]
    check = np.arange(len(texts)) % 5 == 4
    net = train([t for t, c in zip(texts, check, strict=True) if not c], toxic[~check], settings)
    kept = [t for t, c in zip(texts, check, strict=True) if c]
    scores = np.zeros(0)
    if kept:
        scores = sigmoid(net.logits(np.concatenate(kept), np.r_[0, np.cumsum([len(t) for t in kept])], net.tables()))
    return net, thresholds(scores, toxic[check], langs[check])


def thresholds(scores: np.ndarray, toxic: np.ndarray, langs: np.ndarray) -> dict[str | None, float]:
    """Threshold with the fewest errors for each language; key null for all."""
    grid = np.round(np.arange(0.3, 0.96, 0.05), 2)
    grid = grid[np.argsort(abs(grid - TOXIC_FROM), kind="stable")]
    best = lambda pick: float(grid[np.argmin([((scores[pick] >= t) != (toxic[pick] == 1)).sum() for t in grid])])
    out = {None: best(np.ones(len(scores), bool))}
    for lang in {x for x in langs if x is not None}:
        pick = langs == lang
        if min((toxic[pick] == 1).sum(), (toxic[pick] == 0).sum()) >= 20:
            out[lang] = best(pick)
    return out


def score(docs: DataFrame, net: Network, limits: dict[str | None, float], keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) plus ``score`` (0 to 1) and
    ``toxic``, whether the score reaches the threshold of the row's language.

    Whole texts are scored; a null or empty text gets the network's bias. The
    network's size is fixed, so every task can hold it.
    """
    shared = docs.sparkSession.sparkContext.broadcast((net, net.tables()))
    buckets = len(net.embeddings)
    columns = [c for c in keep or docs.columns if c not in ("score", "toxic")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, tables = shared.value
        for batch in batches:
            scores = [sigmoid(net.logits(tokens, bounds, tables)) for _, _, tokens, bounds in word_buckets(batch.column("text"), buckets)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(np.concatenate(scores) if scores else np.zeros(0))], [*columns, "score"]
            )

    plain = docs.select(*(F.col(f"`{c}`") for c in dict.fromkeys([*columns, "text"])))
    kinds = [f for f in plain.schema.fields if f.name in columns]
    scored = plain.mapInArrow(run, T.StructType([*kinds, T.StructField("score", T.DoubleType())]))
    limit = F.lit(limits[None])
    if "lang" in columns:
        for lang, value in limits.items():
            if lang is not None:
                limit = F.when(F.col("lang") == lang, value).otherwise(limit)
    return scored.withColumn("toxic", F.col("score") >= limit)


def is_held_out() -> Column:
    """Rows that are never learned from: a third, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; a third of the labels is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    net, limits = fit(docs, read_table(spark, data_dir, "labels"), ~is_held_out())
    return score(docs, net, limits, ["doc_id", "lang"]).select(
        "doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic",
    )
