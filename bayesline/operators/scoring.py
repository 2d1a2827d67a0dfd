"""Scoring queries against a naive Bayes model.

Every class gets a score for every query (see :mod:`bayesline.operators.bayes`
for the formula), and the results come out in one of two shapes:

* ``top``   — the best ``k`` classes per query, with the mean and population
  deviation of all ``K`` scores of that query (for standard scores);
* ``dense`` — all ``K`` scores per query.

Ranking rule: scores within ``1e-9`` relative of the best remaining score
are ties, and the lowest ``class_id`` among them ranks first.

Equal feature vectors ("signatures") are scored once: a hot query repeated by
one client (a health probe, say) costs no more than any other and causes no skew
in a join on buckets.

Three physical strategies produce identical results:

``broadcast``
    When the model's sparse weights are under a size limit (checked from the
    model's own counts), the model is shipped once to every executor and
    each task scores its share of queries with NumPy on Arrow batches. This is
    the fast path for labelled models (K is the number of labels) and for small
    article models. Asked for by name with a larger model, every task still gets
    the whole model, but from the tasks that packed it, not from the driver.

``blocks``
    For larger models. Classes are dealt into blocks of bounded size, packed by
    the tasks that own them, and distinct queries into chunks; each task scores
    one chunk against some blocks and returns only what the merged result may
    need. Nothing of the model passes through the driver. Any priors, widths and
    all-class output work.

``index``
    Only by name: the best classes of models of moderate width. Bounds from an
    inverted index leave only likely winners to be scored; the mean and
    deviation of all scores come from sums over the model.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bayesline.operators.bayes import NaiveBayesModel
from bayesline.operators.features import bucket_array
from bayesline.operators.postings import Postings, build_postings
from bayesline.session import work_path
from bayesline.sources.store import save_table

TIE_TOLERANCE = 1e-9
# A deviation this small relative to the scores means "all scores equal".
ZERO_DEVIATION = 1e-12
# Default limit on the number of model weights shipped to executors.
DEFAULT_BROADCAST_WEIGHTS = 1_500_000
# Scores materialised at once per task in the broadcast path.
_CHUNK_CELLS = 1_000_000
# Tokens from which a query is scored by a matrix product over all buckets.
_LONG_QUERY = 50
# Buckets times classes that a task may lay out as one table of weights.
_DENSE_CELLS = 4_000_000
# Distinct queries, and their tokens, that a task of the block strategy gets.
_CHUNK_QUERIES = 250_000
_CHUNK_TOKENS = 5_000_000
# Tokens of queries whose scores are first compared in small integers.
_COARSE_TOKENS = 32
# Weights and classes of a block, and the blocks that a task works through.
_BLOCK_WEIGHTS = 1_000_000
_BLOCK_CLASSES = 2_048
_TASK_BLOCKS = 16
# Queries from which a task prepares a block for comparing scores in small integers.
_MANY_QUERIES = 2_000

SIG_COLS = ["sig_key", "sig_check"]


# --------------------------------------------------------------------------
# Query featurisation
# --------------------------------------------------------------------------


def query_vectors(
    queries: DataFrame,
    id_col: str,
    tokens_col: str,
    model: NaiveBayesModel,
) -> DataFrame:
    """One row per query: ``id_col, buckets, weights``.

    ``buckets`` is the sorted bucket of every token under the model's hash
    scheme and width, repeats kept (so counts are implicit); ``weights`` is
    null, meaning each occurrence counts 1. This is a per-row projection:
    no shuffle is needed to featurise queries.
    """
    p = model.params
    return bucket_vectors(queries.select(id_col, bucket_array(tokens_col, p["hash_scheme"], p["width"]).alias("buckets")), id_col)


def bucket_vectors(hashed: DataFrame, id_col: str) -> DataFrame:
    """:func:`query_vectors` of queries whose ``buckets`` are known."""
    return hashed.select(id_col, F.array_sort("buckets").alias("buckets"), F.lit(None).cast("array<double>").alias("weights"))


def with_signature(vectors: DataFrame) -> DataFrame:
    """Add the signature key of each vector: two independent hashes (64 and
    32 bit) of its buckets and weights."""
    return vectors.withColumn("sig_key", F.xxhash64("buckets", "weights")).withColumn(
        "sig_check", F.hash("buckets", "weights")
    )


# --------------------------------------------------------------------------
# Strategy choice
# --------------------------------------------------------------------------


def broadcast_limit(spark) -> int:
    value = spark.conf.get("bayesline.scoring.maxBroadcastWeights", None)
    return int(value) if value else DEFAULT_BROADCAST_WEIGHTS


def choose_strategy(model: NaiveBayesModel, strategy: str = "auto", dense: bool = False) -> str:
    """The way to score: as named, or by the size of the model. Scores of all
    classes can only come from the first two."""
    if strategy in ("broadcast", "blocks") or (strategy == "index" and not dense):
        return strategy
    if strategy != "auto":
        raise ValueError(f"unknown scoring strategy {strategy!r}")
    return "broadcast" if _n_numbers(model) <= broadcast_limit(model.classes.sparkSession) else "blocks"


def _n_numbers(model: NaiveBayesModel) -> int:
    return int(model.params["n_weights"]) + int(model.params["n_classes"])


# --------------------------------------------------------------------------
# Broadcast strategy
# --------------------------------------------------------------------------


def _idf_arrays(model: NaiveBayesModel) -> dict:
    """IDF per bucket; as many rows as the model has buckets."""
    if model.idf is None:
        raise ValueError("the model has no IDF table")
    idf = model.idf.select("bucket", "idf").orderBy("bucket").toPandas()
    return {
        "idf_buckets": idf["bucket"].to_numpy(dtype=np.int64),
        "idf_values": idf["idf"].to_numpy(dtype=np.float64),
        "idf_unseen": float(np.log(float(model.params["n_docs"]) + 1.0)),
    }


_PACKED = {
    "class_ids": np.int64, "prior": np.float64, "norm": np.float64, "bucket_ids": np.int64, "indptr": np.int64,
    "levels": np.float64, "cls_idx": None, "level": None,  # None: the smallest unsigned integers that do
}


def _packed_blocks(model: NaiveBayesModel, n_blocks: int) -> DataFrame:
    """The model as one row for each block of classes: ``block`` and the
    block's arrays as bytes. Each is packed by the task that owns the block."""
    block = F.pmod(F.xxhash64("class_id"), F.lit(n_blocks)).cast("int").alias("block")
    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    classes = model.classes.select(block, "class_id", "log_prior", "log_norm", none("long", "bucket"), none("double", "weight"))
    weights = model.weights.select(
        block, "class_id", none("double", "log_prior"), none("double", "log_norm"), F.col("bucket").cast("long"), F.col("weight").cast("double")
    )
    smoothing = model.smoothing

    def pack(entries: pa.Table) -> pa.Table:
        is_class = entries.column("bucket").is_null()
        own = entries.filter(is_class).sort_by("class_id")
        held = entries.filter(pc.invert(is_class)).select(["class_id", "bucket", "weight"])
        class_ids = own.column("class_id").to_numpy()
        buckets, cls_idx = held.column("bucket").to_numpy(), np.searchsorted(class_ids, held.column("class_id").to_numpy())
        order = np.lexsort((cls_idx, buckets))
        uniq, starts = np.unique(buckets[order], return_index=True)
        # A bucket's weights are few distinct numbers: its IDF times small counts.
        levels, level = np.unique(held.column("weight").to_numpy()[order], return_inverse=True)
        arrays = {
            "class_ids": class_ids, "prior": own.column("log_prior").to_numpy(), "norm": own.column("log_norm").to_numpy(),
            "bucket_ids": uniq, "indptr": np.append(starts, len(buckets)), "levels": np.log1p(levels / smoothing),
            "cls_idx": cls_idx[order], "level": level,
        }
        small = lambda a: np.min_scalar_type(int(a.max(initial=0)))
        packed = {c: pa.array([arrays[c].astype(t or small(arrays[c])).tobytes()]) for c, t in _PACKED.items()}
        return pa.table({"block": entries.column("block")[:1]} | packed)

    schema = "block int, " + ", ".join(f"{c} binary" for c in _PACKED)
    return classes.unionByName(weights).groupBy("block").applyInArrow(pack, schema)


def _unpacked(row: dict[str, bytes]) -> dict:
    m = {c: np.frombuffer(row[c], t) for c, t in _PACKED.items() if t}
    n_weights = int(m["indptr"][-1])
    index = lambda data: np.frombuffer(data, f"u{len(data) // n_weights}" if n_weights else np.uint8)
    return m | {"cls_idx": index(row["cls_idx"]), "lw": m.pop("levels")[index(row["level"])]}


def _packed_model(model: NaiveBayesModel, idf_weighted: bool) -> dict:
    """The whole model in packed form (only ever called after the size check
    of :func:`choose_strategy`)."""
    row = _packed_blocks(model, 1).first()
    return {"packed": row and {c: bytes(row[c]) for c in _PACKED}} | (_idf_arrays(model) if idf_weighted else {})


def _laid_out(m: dict) -> dict:
    """A shipped model with its arrays, which are laid out once in each process."""
    if "lw" not in m:
        packed = m.pop("packed")
        m |= _unpacked(packed) if packed else {"class_ids": np.zeros(0, np.int64), "lw": np.zeros(0)}
    return m


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    if len(keys) == 0:
        return np.full(len(wanted), missing)
    pos = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[pos] == wanted, values[pos], missing)


def _weight_table(m: dict) -> np.ndarray | None:
    """The weights of ``m`` with a row over all classes for each of its buckets,
    laid out once; None if that is too large."""
    if "table" not in m:
        shape = len(m["bucket_ids"]), len(m["class_ids"])
        m["table"] = None
        if shape[0] * shape[1] <= _DENSE_CELLS:
            m["table"] = np.zeros(shape)
            m["table"][np.repeat(np.arange(shape[0]), np.diff(m["indptr"])), m["cls_idx"]] = m["lw"]
    return m["table"]


def _score_matrix(m: dict, buckets_list, weights_list, idf_weighted: bool) -> np.ndarray:
    """Full ``B x K`` score matrix for a chunk of signatures."""
    k = len(m["class_ids"])
    rows = len(buckets_list)
    lengths = np.fromiter((len(b) for b in buckets_list), dtype=np.int64, count=rows)
    total = int(lengths.sum())
    if total:
        all_b = np.concatenate([np.asarray(b, dtype=np.int64) for b in buckets_list])
        vals = np.concatenate(
            [
                np.ones(n) if w is None else np.asarray(w, dtype=np.float64)
                for n, w in zip(lengths, weights_list)
            ]
        )
    else:
        all_b = np.zeros(0, dtype=np.int64)
        vals = np.zeros(0)
    if idf_weighted and total:
        vals = vals * _lookup(m["idf_buckets"], m["idf_values"], all_b, m["idf_unseen"])
    row_of = np.repeat(np.arange(rows), lengths)
    n_eff = np.bincount(row_of, weights=vals, minlength=rows)
    scores = n_eff[:, None] * m["norm"][None, :]
    scores += m["prior"]
    n_known = len(m["bucket_ids"])
    if total == 0 or k == 0 or n_known == 0:
        return scores
    pos = np.minimum(np.searchsorted(m["bucket_ids"], all_b), n_known - 1)
    known = m["bucket_ids"][pos] == all_b
    if not np.any(known):
        return scores
    vals, row_of, pos = vals[known], row_of[known], pos[known]
    table = _weight_table(m)
    if table is not None:
        if len(vals) > _LONG_QUERY * rows and rows * n_known <= _CHUNK_CELLS:
            scores += np.bincount(row_of * n_known + pos, vals, rows * n_known).reshape(rows, n_known) @ table
            return scores
        held = list(scores)  # for few buckets, adding their rows up beats a matrix product
        for row, at, amount in zip(row_of.tolist(), pos.tolist(), vals.tolist()):
            own = held[row]
            np.add(own, table[at] if amount == 1.0 else amount * table[at], own)
        return scores
    uniq_pos, col_of = np.unique(pos, return_inverse=True)
    n_u = len(uniq_pos)
    x = np.bincount(row_of * n_u + col_of, weights=vals, minlength=rows * n_u).reshape(rows, n_u)
    step = max(1, _CHUNK_CELLS // k)  # buckets whose weights are laid out at once
    for at in range(0, n_u, step):
        part = uniq_pos[at : at + step]
        starts = m["indptr"][part]
        counts = m["indptr"][part + 1] - starts
        flat = np.repeat(starts - np.cumsum(np.append(0, counts[:-1])), counts) + np.arange(counts.sum())
        lmat = np.zeros((len(part), k), dtype=np.float64)
        lmat[np.repeat(np.arange(len(part)), counts), m["cls_idx"][flat]] = m["lw"][flat]
        scores += x[:, at : at + step] @ lmat
    return scores


def _chunks(buckets_list, k: int, n_known: int):
    """Split signature rows into chunks whose score and feature matrices stay
    under the per-task budget, for ``k`` classes that know ``n_known`` buckets."""
    n = len(buckets_list)
    max_rows = max(1, _CHUNK_CELLS // max(k, 1))
    lengths = np.fromiter((len(b) for b in buckets_list), dtype=np.int64, count=n)
    max_tokens = _CHUNK_CELLS if max_rows * n_known <= _CHUNK_CELLS else max_rows
    start = 0
    while start < n:
        csum = np.cumsum(lengths[start : start + max_rows])
        fit = int(np.searchsorted(csum, max_tokens, side="right"))
        stop = start + max(1, min(fit, max_rows))
        yield start, stop
        start = stop


def _rank_top(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Greedy tie-aware top-k per row: at each step the lowest class index
    whose score is within the tolerance of the best remaining score."""
    rows, n_cls = scores.shape
    k = min(k, n_cls)
    work = scores.copy()
    picks = np.empty((rows, k), dtype=np.int64)
    vals = np.empty((rows, k), dtype=np.float64)
    ar = np.arange(rows)
    for r in range(k):
        best = work.max(axis=1)
        thr = best - TIE_TOLERANCE * np.abs(best)
        idx = np.argmax(work >= thr[:, None], axis=1)
        picks[:, r] = idx
        vals[:, r] = scores[ar, idx]
        work[ar, idx] = -np.inf
    return picks, vals


def _log_total(scores: np.ndarray) -> np.ndarray:
    """Logarithm of the summed exponentials of each row."""
    best = scores.max(axis=1)
    return best + np.log(np.exp(scores - best[:, None]).sum(axis=1))


def _moments(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = scores.mean(axis=1)
    sd = scores.std(axis=1)
    sd = np.where(sd <= ZERO_DEVIATION * np.maximum(1.0, np.abs(mean)), np.nan, sd)
    return mean, sd


_SIG_FIELDS = [
    T.StructField("sig_key", T.LongType()),
    T.StructField("sig_check", T.IntegerType()),
]
_RESULT_FIELDS = [
    T.StructField("rank", T.IntegerType()),
    T.StructField("class_id", T.LongType()),
    T.StructField("log_score", T.DoubleType()),
    T.StructField("mean_score", T.DoubleType()),
    T.StructField("sd_score", T.DoubleType()),
    T.StructField("log_total", T.DoubleType()),
]


def _broadcast_scores(
    model: NaiveBayesModel, vectors: DataFrame, id_col: str, k: int, dense: bool, idf_weighted: bool
) -> DataFrame:
    """Score each query where it stands. Equal queries of a batch are scored
    once, so a query repeated by one client costs next to nothing."""
    cache_key = ("arrays", idf_weighted)
    handle = model.shipped.get(cache_key)
    if handle is None:
        handle = vectors.sparkSession.sparkContext.broadcast(_packed_model(model, idf_weighted))
        model.shipped[cache_key] = handle

    def score_batches(batches):
        m = _laid_out(handle.value)
        n_cls = len(m["class_ids"])
        for batch in batches:
            if len(batch) == 0 or n_cls == 0:
                continue
            sig = batch.select(SIG_COLS).to_pandas()
            first = ~sig.duplicated().to_numpy()
            codes = sig.groupby(SIG_COLS, sort=False).ngroup().to_numpy()
            lists = batch.select(["buckets", "weights"]).filter(pa.array(first)).to_pandas()
            order = np.argsort(codes, kind="stable")
            ids = batch.column(id_col).take(pa.array(order))
            n_rows = np.bincount(codes)
            ends = np.cumsum(n_rows)
            for lo, hi in _chunks(list(lists["buckets"]), n_cls, len(m["bucket_ids"])):
                s = _score_matrix(m, list(lists["buckets"][lo:hi]), list(lists["weights"][lo:hi]), idf_weighted)
                mean, sd = _moments(s)
                total = _log_total(s) if dense else np.full(hi - lo, np.nan)
                if dense:
                    picks = np.tile(np.arange(n_cls), (hi - lo, 1))
                    ranks = (picks == _rank_top(s, 1)[0]).astype(np.int32)
                    best = s
                else:
                    picks, best = _rank_top(s, k)
                    ranks = np.tile(np.arange(1, picks.shape[1] + 1, dtype=np.int32), (hi - lo, 1))
                # Back to the queries, a bounded number of result rows at a time.
                query = np.repeat(np.arange(hi - lo), n_rows[lo:hi])
                offset = int(ends[lo] - n_rows[lo])
                step = max(1, _CHUNK_CELLS // picks.shape[1])
                for at in range(0, len(query), step):
                    part = query[at : at + step]
                    rows = np.repeat(np.arange(offset + at, offset + at + len(part)), picks.shape[1])
                    spread = lambda x, part=part: np.repeat(x[part], picks.shape[1])
                    yield pa.RecordBatch.from_arrays(
                        [
                            ids.take(pa.array(rows)),
                            pa.array(ranks[part].ravel()),
                            pa.array(m["class_ids"][picks[part]].ravel()),
                            pa.array(best[part].ravel()),
                            pa.array(spread(mean)),
                            pa.array(spread(sd), from_pandas=True),
                            pa.array(spread(total), from_pandas=True),
                        ],
                        [id_col, *(f.name for f in _RESULT_FIELDS)],
                    )

    schema = T.StructType([vectors.schema[id_col], *_RESULT_FIELDS])
    return vectors.mapInArrow(score_batches, schema)


# --------------------------------------------------------------------------
# Block strategy
# --------------------------------------------------------------------------


def _contenders(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions (ascending by class id) that the best ``k`` of all classes
    may come from, whatever the other blocks hold: a class drops out once
    ``k`` classes with lower ids score at least as much."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth = np.partition(scores, len(scores) - k)[len(scores) - k]
    near = np.flatnonzero(scores >= kth - 2 * TIE_TOLERANCE * abs(kth))
    kept, best = [], []
    for i in near.tolist():
        if len(best) < k:
            heapq.heappush(best, scores[i])
        elif scores[i] > best[0]:
            heapq.heapreplace(best, scores[i])
        else:
            continue
        kept.append(i)
    return np.array(kept)


def _near_best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """:func:`_contenders` of every row, as rows and columns."""
    k = min(k, scores.shape[1])
    kth = scores.max(axis=1) if k == 1 else np.partition(scores, -k, axis=1)[:, -k]
    near = scores >= (kth - 2 * TIE_TOLERANCE * np.abs(kth))[:, None]
    row, col = np.divmod(np.flatnonzero(near), scores.shape[1])
    crowded = np.flatnonzero(np.bincount(row, minlength=len(scores)) > k)
    if len(crowded) == 0:
        return row, col
    for at in crowded:
        kept = _contenders(scores[at], k)
        near[at] = False
        near[at, kept] = True
    return np.nonzero(near)


def _thinned(row: np.ndarray, classes: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """:func:`_contenders` of every row among the listed classes, ordered by
    row and class."""
    order = np.lexsort((classes, row))
    row, classes, scores = row[order], classes[order], scores[order]
    found = np.bincount(row)
    if found.max(initial=0) <= 1:
        return row, classes, scores
    starts = np.cumsum(found) - found
    falling = scores[np.lexsort((-scores, row))]
    kth = falling[np.minimum(starts + np.clip(found, 1, k) - 1, len(row) - 1)]
    near = scores >= (kth - 2 * TIE_TOLERANCE * np.abs(kth))[row]
    for at in np.flatnonzero(np.bincount(row[near], minlength=len(found)) > k):
        own = slice(starts[at], starts[at] + found[at])
        kept = starts[at] + _contenders(scores[own], k)
        near[own] = False
        near[kept] = True
    return row[near], classes[near], scores[near]


def _coarse_model(m: dict, idf_weighted: bool) -> dict:
    """What :func:`_best_of_short` needs of the model arrays ``m``: what a token
    of each bucket adds to the score of every class, the same in steps of a
    small integer above the least of the bucket, and how the rows vary together."""
    width = 1 + int(max(m["bucket_ids"].max(initial=-1), m["idf_buckets"].max(initial=-1) if idf_weighted else -1))
    n_cls = len(m["class_ids"])
    rows = np.zeros((width + 2, n_cls))  # buckets, then one for all others and the priors
    rows[np.repeat(m["bucket_ids"], np.diff(m["indptr"])), m["cls_idx"]] = m["lw"]
    rows += m["norm"]
    if idf_weighted:
        rows *= _lookup(m["idf_buckets"], m["idf_values"], np.arange(width + 2), m["idf_unseen"])[:, None]
    rows[-1] = m["prior"]
    least = rows.min(axis=1, keepdims=True)
    range_, size = np.ptp(rows, axis=1), np.abs(least)
    steps = {}
    for n in (_COARSE_TOKENS // 4, _COARSE_TOKENS):  # fewer tokens allow finer steps
        step = max((range_[-1] + n * range_[:-1].max()) / 65_000, 1e-6 * (size[-1, 0] + n * size[:-1].max()), 1e-300)
        steps[n] = np.zeros((width + 2, -(-n_cls // 16) * 16), np.uint16)  # even columns; those added stay below all others
        steps[n][:, :n_cls] = (rows - least) / step
    means = rows.mean(axis=1)
    apart = rows - means[:, None]
    return {"rows": rows, "steps": steps, "means": means, "products": apart @ apart.T}


def _best_of_short(m: dict, coarse: dict, buckets: np.ndarray, k: int, idf_weighted: bool) -> tuple[np.ndarray, ...]:
    """For queries of equally many tokens, a row of ``buckets`` each: the
    classes that may be among the best ``k``, as rows, columns and scores, and
    the mean and the summed squared deviations of the scores of all classes.

    Sums of whole steps tell which classes can win; only those are scored. The
    deviations follow from how the weights of two buckets vary together."""
    rows, n_tokens = coarse["rows"], buckets.shape[1]
    steps, n_cls = next(x for n, x in coarse["steps"].items() if n_tokens <= n), rows.shape[1]
    parts = np.column_stack([np.minimum(buckets, len(rows) - 2), np.full(len(buckets), len(rows) - 1)])
    total = steps[parts[:, -1]]
    for at in range(n_tokens):
        total += steps[parts[:, at]]
    k = min(k, n_cls)
    groups = total  # the k-th best of the best of each group is no better than that of all
    while k > 1 and groups.shape[1] % 2 == 0 and groups.shape[1] >= 32 * k:
        groups = np.maximum(*np.split(groups, 2, axis=1))
    kth = total.max(axis=1) if k == 1 else np.partition(groups, -k, axis=1)[:, -k]
    low = np.maximum(kth.astype(np.int64) - n_tokens - 2, 0).astype(np.uint16)  # each number was rounded down
    eights = np.flatnonzero((total >= low[:, None]).view(np.uint64))
    row, col = np.divmod((eights[:, None] * 8 + np.arange(8)).ravel(), total.shape[1])
    near = (col < n_cls) & (total[row, col] >= low[row])
    row, col = row[near], col[near]
    scores = np.zeros(len(row))
    for at in range(n_tokens + 1):
        scores += rows[parts[row, at - 1], col]  # the prior first
    row, col, scores = _thinned(row, col, scores, k)

    mean = coarse["means"][parts].sum(axis=1)
    spread = coarse["products"][parts[:, :, None], parts[:, None, :]].sum(axis=(1, 2))
    most = np.sqrt(np.diag(coarse["products"]))[parts].sum(axis=1) ** 2
    for at in np.flatnonzero(spread <= 1e-5 * most):  # nearly all cancels out: too few digits are left
        own = _score_matrix(m, [buckets[at]], [None], idf_weighted)[0]
        mean[at] = own.mean()
        spread[at] = ((own - mean[at]) ** 2).sum()
    return row, col, scores, mean, spread


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)]), pa.array(values))


def _block_scores(
    model: NaiveBayesModel, sigs: DataFrame, k: int, dense: bool, idf_weighted: bool, whole: bool = False
) -> DataFrame:
    """Score against a model of any size.

    Classes are dealt into two or more blocks of bounded weight and distinct queries into
    chunks; a task scores one chunk against a shelf of blocks, or against all of
    them if it is to hold the ``whole`` model. For each query it returns
    the classes that may be among the best ``k`` overall, what the mean and
    deviation of all scores need, and for ``dense`` the scores of all its
    classes. These are merged per query.
    """
    spark = sigs.sparkSession
    n_classes, n_weights, width = int(model.params["n_classes"]), int(model.params["n_weights"]), model.width
    n_blocks = max(2, -(-(n_weights + n_classes) // min(broadcast_limit(spark), _BLOCK_WEIGHTS)), -(-n_classes // _BLOCK_CLASSES))
    size = sigs.agg(F.count(F.lit(1)).alias("queries"), F.coalesce(F.sum(F.size("buckets")), F.lit(0)).alias("tokens")).first()
    n_tasks, fewest = 4 * spark.sparkContext.defaultParallelism, 1 if whole else -(-n_blocks // _TASK_BLOCKS)
    spread_out = min(-(-n_tasks // fewest), -(-size["queries"] // _MANY_QUERIES))
    n_chunks = max(1, spread_out, -(-size["queries"] // _CHUNK_QUERIES), -(-size["tokens"] // _CHUNK_TOKENS))
    if dense:
        k, n_chunks = 1, max(n_chunks, size["queries"] * n_classes // n_blocks // _DENSE_CELLS)
    n_shelves = 1 if whole else n_blocks if dense else min(n_blocks, max(fewest, -(-n_tasks // n_chunks)))
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    left = _packed_blocks(model, n_blocks).select("*", F.pmod("block", F.lit(n_shelves)).alias("shelf"), every(n_chunks, "chunk"))
    right = sigs.select("*", F.pmod("sig_key", F.lit(n_chunks)).cast("int").alias("chunk")).select("*", every(n_shelves, "shelf"))
    idf = spark.sparkContext.broadcast(_idf_arrays(model) if idf_weighted else {})

    def run(own: pa.Table, queries: pa.Table) -> pa.Table:
        out = [pa.table({name: pa.array([], kind) for name, kind in kinds.items()})]
        if not len(own) or not len(queries):
            return out[0]
        blocks = [{c: own.column(c)[i].as_buffer() for c in _PACKED} for i in range(len(own))]
        n, mean, spread = np.zeros((3, len(queries)))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

        def keep(at: np.ndarray, row: np.ndarray, classes: np.ndarray, scores: np.ndarray, n_cls: int, middle: np.ndarray, apart: np.ndarray) -> None:
            """Add what a block has for the queries ``at``."""
            found.append((at[row], classes, scores))
            shift = middle - mean[at]
            spread[at] += apart + shift**2 * (n[at] * n_cls / (n[at] + n_cls))
            n[at] += n_cls
            mean[at] += shift * (n_cls / n[at])

        lengths = np.where(queries.column("weights").is_null(), pc.list_value_length(queries.column("buckets")), _COARSE_TOKENS + 1)
        most = max(len(block["class_ids"]) // 8 for block in blocks)
        many = not dense and width <= _BLOCK_CLASSES and width * most <= _DENSE_CELLS and len(queries) >= _MANY_QUERIES // 2
        short = (lengths <= _COARSE_TOKENS) & many
        alike = []
        for length in np.unique(lengths[short]).tolist():
            at = np.flatnonzero(lengths == length)
            alike.append((at, pc.list_flatten(queries.column("buckets").take(pa.array(at))).to_numpy().reshape(len(at), length)))
        rest = np.flatnonzero(~short)
        lists = queries.select(["buckets", "weights"]).take(pa.array(rest)).to_pandas()
        b_list, w_list = list(lists["buckets"]), list(lists["weights"])
        for block in blocks:
            m = _unpacked(block) | idf.value
            n_cls = len(m["class_ids"])
            coarse = _coarse_model(m, idf_weighted) if alike else {}
            step = max(1, _CHUNK_CELLS // 4 // n_cls)
            for at, buckets in alike:
                for lo in range(0, len(at), step):
                    row, col, best, middle, apart = _best_of_short(m, coarse, buckets[lo : lo + step], k, idf_weighted)
                    keep(at[lo : lo + step], row, m["class_ids"][col], best, n_cls, middle, apart)
            for lo, hi in _chunks(b_list, n_cls, len(m["bucket_ids"])):
                s = _score_matrix(m, b_list[lo:hi], w_list[lo:hi], idf_weighted)
                row, col = _near_best(s, k)
                middle = s.mean(axis=1)
                apart = s - middle[:, None]
                apart = np.einsum("ij,ij->i", apart, apart)
                if not dense:
                    keep(rest[lo:hi], row, m["class_ids"][col], s[row, col], n_cls, middle, apart)
                    continue
                picks, each = np.bincount(row, minlength=hi - lo), np.full(hi - lo, n_cls)
                columns = [*(queries.column(c)[lo:hi].combine_chunks() for c in SIG_COLS), _lists(m["class_ids"][col], picks), _lists(s[row, col], picks)]
                columns += [_lists(np.tile(m["class_ids"], hi - lo), each), _lists(s.ravel(), each)]
                out.append(pa.table([*columns, each.astype(float), middle, apart, _log_total(s)], names=list(kinds)).cast(pa.schema(kinds.items())))
            if not dense:
                found[:] = [_thinned(*map(np.concatenate, zip(*found)), k)]
        if dense:
            return pa.concat_tables(out)
        [(row, classes, scores)] = found
        picks, none = np.bincount(row, minlength=len(queries)), np.zeros(len(queries), np.int64)
        columns = [*(queries.column(c).combine_chunks() for c in SIG_COLS), _lists(classes, picks), _lists(scores, picks)]
        columns += [_lists(none[:0], none), _lists(mean[:0], none), n, mean, spread, np.full(len(queries), np.nan)]
        return pa.table(columns, names=list(kinds)).cast(pa.schema(kinds.items()))

    ids, values = pa.list_(pa.int64()), pa.list_(pa.float64())
    kinds = {"sig_key": pa.int64(), "sig_check": pa.int32(), "classes": ids, "scores": values, "every_class": ids, "every_score": values}
    kinds |= {c: pa.float64() for c in ("n", "mean", "spread", "total")}
    schema = (
        "sig_key long, sig_check int, classes array<long>, scores array<double>, every_class array<long>, every_score array<double>, "
        "n double, mean double, spread double, total double"
    )
    # Few bytes, much work: not to be coalesced, and seldom two in one task.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), min(3 * n_shelves * n_chunks, 1_000))
    dealt = lambda side: side.repartition(tasks, "shelf", "chunk").groupBy("shelf", "chunk")
    scored = dealt(left).cogroup(dealt(right)).applyInArrow(run, schema)
    if dense:
        scored = save_table(scored, work_path(spark, "block-scores"))
    parts = scored.groupBy(*SIG_COLS).agg(F.collect_list(F.struct("classes", "scores", "n", "mean", "spread", "total")).alias("parts"))
    top = parts.mapInArrow(lambda batches: (_merged(batch, k) for batch in batches), T.StructType(_SIG_FIELDS + _RESULT_FIELDS))
    if not dense:
        return top
    each = scored.select(*SIG_COLS, F.explode(F.arrays_zip("every_class", "every_score")).alias("x"))
    return each.join(top.drop("log_score").withColumnRenamed("class_id", "winner"), SIG_COLS).select(
        *SIG_COLS, (F.col("x.every_class") == F.col("winner")).cast("int").alias("rank"), F.col("x.every_class").alias("class_id"),
        F.col("x.every_score").alias("log_score"), "mean_score", "sd_score", "log_total",
    )


def _merged(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """The best ``k`` classes of each query and the moments of its scores, from
    what the blocks returned."""
    rows = len(batch)
    part = batch.column("parts").flatten()
    query = np.repeat(np.arange(rows), batch.column("parts").value_lengths().to_numpy(zero_copy_only=False))
    n, mean, spread, total = (part.field(c).to_numpy(zero_copy_only=False) for c in ("n", "mean", "spread", "total"))
    count = np.bincount(query, n, rows)
    middle = np.bincount(query, n * mean, rows) / count
    sd = np.sqrt(np.bincount(query, spread + n * (mean - middle[query]) ** 2, rows) / count)
    sd[sd <= ZERO_DEVIATION * np.maximum(1.0, np.abs(middle))] = np.nan
    most = np.full(rows, -np.inf)
    np.maximum.at(most, query, total)
    log_total = most + np.log(np.bincount(query, np.exp(total - most[query]), rows))
    # The candidates side by side in the order of their ids.
    owner = np.repeat(query, part.field("classes").value_lengths().to_numpy(zero_copy_only=False))
    classes, scores = (part.field(c).flatten().to_numpy() for c in ("classes", "scores"))
    order = np.lexsort((classes, owner))
    found = np.bincount(owner, minlength=rows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(found) - found, found)
    side = np.full((rows, max(1, found.max(initial=0))), -np.inf)
    side[owner[order], place] = scores[order]
    picks, best = _rank_top(side, k)
    row, rank = np.nonzero(np.arange(picks.shape[1]) < found[:, None])
    columns = [batch.column(c).take(pa.array(row)) for c in SIG_COLS]
    columns += [pa.array((rank + 1).astype(np.int32)), pa.array(classes[order][(np.cumsum(found) - found)[row] + picks[row, rank]]), pa.array(best[row, rank])]
    columns += [pa.array(x[row], from_pandas=True) for x in (middle, sd, log_total)]
    return pa.RecordBatch.from_arrays(columns, [*SIG_COLS, *(f.name for f in _RESULT_FIELDS)])


# --------------------------------------------------------------------------
# Index strategy
# --------------------------------------------------------------------------


def _index_scores(model: NaiveBayesModel, sigs: DataFrame, k: int, idf_weighted: bool) -> DataFrame:
    """The best ``k`` classes without scoring the others.

    Tasks hold the best postings of every bucket and bound what any class can
    reach with a query (:mod:`bayesline.operators.postings`). Most queries end
    there. A class that may win but has buckets beyond the held postings gets
    its exact score from the weights table, and a query whose bounds do not
    settle it, such as an empty one, which all classes answer alike, is scored
    against all classes in blocks.
    """
    spark = sigs.sparkSession
    if "postings" not in model.shipped:
        model.shipped["postings"] = spark.sparkContext.broadcast(build_postings(model))
    handle = model.shipped["postings"]
    idf = spark.sparkContext.broadcast(_idf_arrays(model) if idf_weighted else {})

    def look_up(batches):
        postings: Postings = handle.value
        for batch in batches:
            columns = batch.to_pydict()
            out = []
            for key, check, buckets, weights in zip(*(columns[c] for c in [*SIG_COLS, "buckets", "weights"])):
                buckets = np.array(buckets, dtype=np.int64)
                amounts = np.ones(len(buckets)) if weights is None else np.array(weights, dtype=np.float64)
                if idf_weighted:
                    m = idf.value
                    amounts = amounts * _lookup(m["idf_buckets"], m["idf_values"], buckets, m["idf_unseen"])
                mean, sd = postings.moments(buckets, amounts)
                if sd is not None and sd <= ZERO_DEVIATION * max(1.0, abs(mean)):
                    sd = None
                found = postings.contenders(buckets, amounts, k, TIE_TOLERANCE)
                if found is None:
                    rows = [(None, None, None)]
                elif all(exact for *_, exact in found):
                    picks, best = _rank_top(np.array([[score for _, score, _ in found]]), k)
                    rows = [(r + 1, found[i][0], score) for r, (i, score) in enumerate(zip(picks[0], best[0]))]
                else:
                    rows = [(None, class_id, score if exact else None) for class_id, score, exact in found]
                out += [(key, check, *row, mean, sd, None) for row in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types], names
            )

    schema = T.StructType(_SIG_FIELDS + _RESULT_FIELDS)
    names = schema.names
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), *[pa.float64()] * 4]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # few bytes, much work: not to be coalesced
    found = save_table(sigs.repartition(tasks).mapInArrow(look_up, schema), work_path(spark, "contenders"))
    top = found.where("rank is not null")
    close = found.where("rank is null and class_id is not null")
    if not close.isEmpty():
        partial = close.where("log_score is null").select(*SIG_COLS, "class_id").join(sigs, SIG_COLS)
        candidates = close.where("log_score is not null").select(*SIG_COLS, "class_id", "log_score").unionByName(
            _exact_scores(model, partial, idf_weighted)
        )
        stats = close.select(*SIG_COLS, "mean_score", "sd_score", "log_total").dropDuplicates(SIG_COLS)
        top = top.unionByName(_top_from_candidates(candidates, k).join(stats, SIG_COLS))
    unsettled = found.where("class_id is null").select(*SIG_COLS)
    if not unsettled.isEmpty():
        rest = _block_scores(model, sigs.join(unsettled, SIG_COLS, "left_semi"), k, False, idf_weighted)
        top = top.unionByName(rest)
    return top


def _exact_scores(model: NaiveBayesModel, pairs: DataFrame, idf_weighted: bool) -> DataFrame:
    """Scores of single classes for single queries: ``pairs`` holds both and
    the query's buckets and weights."""
    terms = pairs.select(*SIG_COLS, "class_id", F.posexplode("buckets").alias("at", "bucket"), "weights").withColumn(
        "amount", F.coalesce(F.get("weights", F.col("at")), F.lit(1.0))
    )
    if idf_weighted:
        unseen = F.lit(float(np.log(float(model.params["n_docs"]) + 1.0)))
        terms = terms.join(model.idf.select("bucket", "idf"), "bucket", "left").withColumn(
            "amount", F.col("amount") * F.coalesce("idf", unseen)
        )
    shared = F.col("amount") * F.log1p(F.col("weight") / F.lit(model.smoothing))
    return (
        terms.join(model.weights.select("class_id", "bucket", "weight"), ["class_id", "bucket"], "left")
        .groupBy(*SIG_COLS, "class_id")
        .agg(F.sum("amount").alias("n"), F.coalesce(F.sum(shared), F.lit(0.0)).alias("shared"))
        .join(model.classes.select("class_id", "log_prior", "log_norm"), "class_id")
        .select(*SIG_COLS, "class_id", (F.col("log_prior") + F.col("n") * F.col("log_norm") + F.col("shared")).alias("log_score"))
    )


def _top_from_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Tie-aware top-k per signature from a candidate set."""
    from pyspark.sql import Window

    if k == 1:
        best = candidates.groupBy(*SIG_COLS).agg(F.max("log_score").alias("_m"))
        thr = F.col("_m") - TIE_TOLERANCE * F.abs(F.col("_m"))
        win = (
            candidates.join(best, SIG_COLS)
            .where(F.col("log_score") >= thr)
            .groupBy(*SIG_COLS)
            .agg(F.min(F.struct("class_id", "log_score")).alias("_w"))
        )
        return win.select(
            *SIG_COLS,
            F.lit(1).alias("rank"),
            F.col("_w.class_id").alias("class_id"),
            F.col("_w.log_score").alias("log_score"),
        )
    # The top k can only come from candidates within the tolerance of the
    # k-th best score; only those few go through the greedy tie rule.
    w = Window.partitionBy(*SIG_COLS).orderBy(F.desc("log_score"), "class_id")
    kth = (
        candidates.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= k)
        .groupBy(*SIG_COLS)
        .agg(F.min("log_score").alias("_kth"))
    )
    near = (
        candidates.join(kth, SIG_COLS)
        .where(F.col("log_score") >= F.col("_kth") - 2 * TIE_TOLERANCE * F.abs(F.col("_kth")))
        .drop("_kth")
    )
    schema = T.StructType(
        _SIG_FIELDS
        + [
            T.StructField("rank", T.IntegerType()),
            T.StructField("class_id", T.LongType()),
            T.StructField("log_score", T.DoubleType()),
        ]
    )

    def greedy(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("class_id")
        picks, vals = _rank_top(pdf["log_score"].to_numpy()[None, :], k)
        ids = pdf["class_id"].to_numpy()[picks[0]]
        kk = len(ids)
        return pd.DataFrame(
            {
                "sig_key": np.repeat(pdf["sig_key"].iloc[0], kk),
                "sig_check": np.repeat(pdf["sig_check"].iloc[0], kk),
                "rank": np.arange(1, kk + 1, dtype=np.int32),
                "class_id": ids,
                "log_score": vals[0],
            }
        )

    return near.groupBy(*SIG_COLS).applyInPandas(greedy, schema)


# --------------------------------------------------------------------------
# Public entry points
# --------------------------------------------------------------------------


def score(
    model: NaiveBayesModel,
    vectors: DataFrame,
    id_col: str,
    k: int = 1,
    dense: bool = False,
    strategy: str = "auto",
    idf_weighted: bool = False,
) -> DataFrame:
    """Score query vectors (from :func:`query_vectors`).

    Returns ``id_col, rank, class_id, log_score, mean_score, sd_score,
    log_total``: the top ``k`` classes per query (``rank`` 1..min(k, K)), or with
    ``dense`` every class (``rank`` is 1 for the winner and 0 otherwise) and the
    logarithm of the query's summed likelihoods, which is null otherwise. With
    ``idf_weighted`` each query count is multiplied by the model's IDF of
    its bucket (``ln(N + 1)`` for buckets unseen in training).
    """
    chosen = choose_strategy(model, strategy, dense)
    keyed = with_signature(vectors)
    ships = _n_numbers(model) <= max(broadcast_limit(vectors.sparkSession), DEFAULT_BROADCAST_WEIGHTS)
    if chosen == "broadcast" and ships:
        return _broadcast_scores(model, keyed, id_col, k, dense, idf_weighted)
    keyed = save_table(keyed, work_path(keyed.sparkSession, "query-vectors"))
    sigs = keyed.select(*SIG_COLS, "buckets", "weights").dropDuplicates(SIG_COLS)
    if chosen == "index":
        scored = _index_scores(model, sigs, k, idf_weighted)
    else:
        scored = _block_scores(model, sigs, k, dense, idf_weighted, whole=chosen == "broadcast")
    # Both sides grow with the queries: a broadcast would gather them on the driver.
    return keyed.select(id_col, *SIG_COLS).hint("merge").join(scored, SIG_COLS).drop(*SIG_COLS)


def standard_score(log_score: str = "log_score") -> F.Column:
    """``50 + 10 (score - mean) / deviation``; null when the deviation is 0."""
    return F.lit(50.0) + F.lit(10.0) * (F.col(log_score) - F.col("mean_score")) / F.col(
        "sd_score"
    )


def posterior(log_score: str = "log_score") -> F.Column:
    """Posterior probability of a class, from the ``dense`` scores of a query.
    Each row holds the total that it is divided by, so no rows are brought together."""
    return F.exp(F.col(log_score) - F.col("log_total"))
