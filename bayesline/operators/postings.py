"""An inverted index of a naive Bayes model, with bounds for its scores.

A score is a sum over the query's buckets of the class's log conditionals. The
index holds, for each bucket, the classes with the highest ones, and the
classes with the highest ``log_norm``, which is the log conditional of every
bucket that a class lacks. Whatever stands further down in all of these lists
cannot score more than the last held entries add up to. As soon as ``k`` classes
are known to reach that, the rest of the model need not be looked at.

The mean and the deviation of a query's scores over all classes need no scores
either: scores are linear in the query, so they follow from the mean and the
covariance of the model's columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayesline.operators.bayes import NaiveBayesModel

#: Postings that every task holds, over all buckets.
MAX_POSTINGS = 2_000_000
#: Widest model whose covariance (a number for each pair of buckets) tasks can hold.
MAX_INDEX_WIDTH = 4096
#: Entries of each list that are looked at first; then four times as many, and so on.
FIRST_DEPTH = 32
#: Classes times buckets that one query may lay out before it is left to a full scoring.
MAX_CELLS = 2_000_000
_DENSE_CLASSES = 1024
_TASK_WEIGHTS = 2_000_000


@dataclass
class Postings:
    """``classes`` are the ids that occur in any list, with their ``prior`` and
    ``norm``; lists refer to them by position. Bucket ``j`` has the entries
    ``starts[j]:starts[j + 1]``, best first, and is ``complete[j]`` if no class
    with that bucket is missing. ``floor`` lists classes by falling ``norm``."""

    classes: np.ndarray
    prior: np.ndarray
    norm: np.ndarray
    n_classes: int
    top_prior: float
    starts: np.ndarray
    complete: np.ndarray
    holder: np.ndarray
    theta: np.ndarray
    floor: np.ndarray
    mean: np.ndarray  # of every bucket's ln(1 + W / a), the prior and the norm
    covariance: np.ndarray

    def moments(self, buckets: np.ndarray, amounts: np.ndarray) -> tuple[float, float]:
        """Mean and deviation of the query's scores over all classes."""
        distinct, places = np.unique(buckets, return_inverse=True)
        width = len(self.starts) - 1
        columns = np.r_[distinct, width, width + 1]
        x = np.r_[np.bincount(places, amounts, len(distinct)), 1.0, amounts.sum()]
        spread = np.einsum("i,ij,j->", x, self.covariance[np.ix_(columns, columns)], x)
        return float((x * self.mean[columns]).sum()), float(np.sqrt(max(spread, 0.0)))

    def _reach(self, found: np.ndarray, buckets: np.ndarray, x: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The least and the most that the classes ``found`` (ascending) can
        score by the first ``depth`` entries of each list, and the log
        conditional that no class beyond a list exceeds unless by its norm."""
        begin, size = self.starts[buckets], self.starts[buckets + 1] - self.starts[buckets]
        n = np.minimum(size, depth)
        entry = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
        below = np.full(len(buckets), -np.inf)
        cut = np.flatnonzero((n < size) | ~self.complete[buckets])
        below[cut] = self.theta[begin[cut] + n[cut] - 1]
        row = np.minimum(np.searchsorted(found, self.holder[entry]), len(found) - 1)
        held = found[row] == self.holder[entry]
        place = row[held], np.repeat(np.arange(len(buckets)), n)[held]
        least = np.repeat(self.norm[found][:, None], len(buckets), 1)
        most = np.maximum(least, below)
        least[place] = most[place] = self.theta[entry[held]]
        reach = (self.prior[found] + np.einsum("ij,j->i", m, x) for m in (least, most))  # too small for threads of a matrix library
        return (*reach, below)

    def contenders(
        self, buckets: np.ndarray, amounts: np.ndarray, k: int, tolerance: float
    ) -> list[tuple[int, float, bool]] | None:
        """Every class that may be among the best ``k``: its id, the least that
        it scores, and whether that is its score. None if the index cannot tell."""
        distinct, places = np.unique(buckets, return_inverse=True)
        x = np.bincount(places, amounts, len(distinct))
        longest = max(len(self.floor), int(np.diff(self.starts)[distinct].max(initial=0)))
        k, depth = min(k, self.n_classes), FIRST_DEPTH
        while True:
            heads = [self.holder[a : min(a + depth, b)] for a, b in zip(self.starts[distinct], self.starts[distinct + 1], strict=True)]
            floor = self.floor[:depth]
            found = np.unique(np.concatenate([floor, *heads]))
            if len(found) * len(distinct) > MAX_CELLS:
                return None
            low, high, below = self._reach(found, distinct, x, depth)
            if len(found) >= k:
                bar = _bar(low, k, tolerance)
                all_seen = len(floor) == self.n_classes
                if all_seen or self.top_prior + (x * np.maximum(below, self.norm[floor[-1]])).sum() < bar:
                    break
            if depth >= longest:
                return None
            depth *= 4
        # The whole lists tell more about the few that are left.
        found = found[high >= bar]
        low, high, _ = self._reach(found, distinct, x, longest)
        keep = high >= _bar(low, k, tolerance)
        return list(zip(self.classes[found[keep]].tolist(), low[keep].tolist(), (low == high)[keep].tolist(), strict=True))


def _bar(scores: np.ndarray, k: int, tolerance: float) -> float:
    """The score of the ``k``-th best, less what still counts as a tie."""
    bar = np.partition(scores, len(scores) - k)[len(scores) - k]
    return bar - 3 * tolerance * abs(bar)


def _covariance(model: NaiveBayesModel, mean: np.ndarray) -> np.ndarray:
    """Covariance over all classes of the columns of ``mean``. Each task adds
    up the products of its classes; what it returns does not grow with them."""
    width = model.width
    handle = model.classes.sparkSession.sparkContext.broadcast(mean)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean = handle.value
        total = np.zeros((len(mean), len(mean)))
        left = None  # entries of a class that may go on in the next batch
        for batch in [*_joined(batches), None]:
            if batch is None:
                rows, left = left, None
            else:
                rows = batch if left is None else [np.r_[a, b] for a, b in zip(left, batch, strict=True)]
                cut = np.searchsorted(rows[0], rows[0][-1])
                rows, left = [c[:cut] for c in rows], [c[cut:] for c in rows]
            if rows is None or not len(rows[0]):
                continue
            ids, place = np.unique(rows[0], return_inverse=True)
            for at in range(0, len(ids), _DENSE_CLASSES):
                own = (place >= at) & (place < at + _DENSE_CLASSES)
                dense = np.zeros((min(_DENSE_CLASSES, len(ids) - at), len(mean)))
                dense[place[own] - at, rows[1][own]] = rows[2][own]
                dense -= mean
                total += dense.T @ dense
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(mean))), pa.array(list(total))], ["column", "products"])

    tasks = 1 + int(model.params["n_weights"]) // _TASK_WEIGHTS
    entries = _columns(model).repartition(tasks, "class_id").sortWithinPartitions("class_id")
    parts = entries.mapInArrow(products, "column long, products array<double>")
    summed = parts.groupBy("column").applyInArrow(
        lambda t: pa.table({"column": t.column("column")[:1], "products": [np.sum(np.stack(t.column("products").to_numpy()), 0)]}),
        "column long, products array<double>",
    )
    table = summed.toArrow()
    out = np.zeros((len(mean), len(mean)))
    for column, row in zip(table.column("column").to_pylist(), table.column("products").to_numpy(), strict=True):
        out[column] = row
    return out / max(1, int(model.params["n_classes"]))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        if len(batch):
            yield [batch.column(c).to_numpy() for c in ("class_id", "column", "value")]


def _columns(model: NaiveBayesModel) -> DataFrame:
    """What scores are made of, as ``class_id, column, value``: a column for
    each bucket, then the prior and the norm."""
    value = F.log1p(F.col("weight") / F.lit(model.smoothing))
    out = model.weights.select("class_id", F.col("bucket").cast("long").alias("column"), value.alias("value"))
    for place, name in enumerate(("log_prior", "log_norm")):
        out = out.unionByName(model.classes.select("class_id", F.lit(model.width + place).cast("long").alias("column"), F.col(name).alias("value")))
    return out


def build_postings(model: NaiveBayesModel, max_postings: int = MAX_POSTINGS) -> Postings:
    """The index of a model, of bounded size however many classes it has."""
    n_classes, width = int(model.params["n_classes"]), model.width
    depth = max(FIRST_DEPTH, max_postings // width)
    best = Window.partitionBy("bucket").orderBy(F.desc("log_theta"), "class_id")
    heads = model.weights.select("bucket", "class_id", "log_theta", F.row_number().over(best).alias("rank")).where(F.col("rank") <= depth)
    facts = model.classes.select("class_id", "log_prior", "log_norm")
    heads = heads.join(facts, "class_id").toPandas().sort_values(["bucket", "rank"])
    floor = facts.orderBy(F.desc("log_norm"), "class_id").limit(depth).toPandas()
    known = np.unique(np.r_[heads["class_id"].to_numpy(np.int64), floor["class_id"].to_numpy(np.int64)], return_index=True)
    both = [np.r_[heads[c].to_numpy(float), floor[c].to_numpy(float)][known[1]] for c in ("log_prior", "log_norm")]
    starts = np.searchsorted(heads["bucket"].to_numpy(), np.arange(width + 1))
    totals = _columns(model).groupBy("column").agg(F.sum("value").alias("total"), F.max("value").alias("most")).toPandas()
    mean = np.zeros(width + 2)
    mean[totals["column"].to_numpy(np.int64)] = totals["total"].to_numpy(float) / max(1, n_classes)
    return Postings(
        classes=known[0], prior=both[0], norm=both[1], n_classes=n_classes,
        top_prior=float(totals.loc[totals["column"] == width, "most"].max()),
        starts=starts, complete=np.diff(starts) < depth,
        holder=np.searchsorted(known[0], heads["class_id"].to_numpy(np.int64)), theta=heads["log_theta"].to_numpy(float),
        floor=np.searchsorted(known[0], floor["class_id"].to_numpy(np.int64)), mean=mean, covariance=_covariance(model, mean),
    )
