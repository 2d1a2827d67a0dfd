"""Centroid clustering of embeddings in exact integer arithmetic.

Each round builds a vantage-point tree over the centroids and broadcasts it.
Every vector searches it best first: the triangle inequality bounds the
distance to all centroids below a node, and only nodes whose bound does not
exceed the best distance so far are opened. A bound equal to it counts too, as
a centroid with a smaller number may lie at the same distance. Tasks return one
sum for each centroid, so vectors never move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesline.llm.common import staged
from bayesline.sources.tables import read_table

CLUSTERS, ROUNDS, SEED = 8, 10, 3
DIMENSIONS, SCALE = 64, 1024
LEAF_CENTROIDS = 2
#: Integer components stay below this, so that squared distances fit into 64 bits.
MAX_COMPONENT = 1 << 27
#: Share of a distance by which bounds are lowered, well above the error of square roots.
SLACK = 1e-12


@dataclass
class Node:
    """Centroids to compare with; below them, child nodes and the least and
    greatest distance from the first centroid to any centroid of each."""

    centroids: np.ndarray
    children: list[tuple[int, float, float]] = field(default_factory=list)


class VantageTree:
    """A vantage-point tree over integer ``centroids``, one row each."""

    def __init__(self, centroids: np.ndarray, leaf_size: int = LEAF_CENTROIDS):
        self.centroids = centroids
        self.nodes: list[Node] = []
        self._grow(np.arange(len(centroids)), leaf_size)

    def _grow(self, members: np.ndarray, leaf_size: int) -> int:
        place = len(self.nodes)
        self.nodes.append(Node(members))
        if len(members) > leaf_size:
            vantage, rest = members[0], members[1:]
            away = np.sqrt(squared(self.centroids[rest], self.centroids[vantage]))
            order = np.argsort(away, kind="stable")
            halves = [h for h in np.array_split(order, 2) if len(h)]
            children = [(self._grow(rest[h], leaf_size), away[h[0]], away[h[-1]]) for h in halves]
            self.nodes[place] = Node(members[:1], children)
        return place

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of and squared distance to the nearest centroid of each
        vector; of several, the smallest number. Each vector opens its own most
        promising node; vectors that open the same node do so together."""
        n = len(vectors)
        best, number = np.full(n, np.iinfo(np.int64).max), np.full(n, len(self.centroids))
        bounds = np.full((n, len(self.nodes)), np.inf)
        bounds[:, 0] = 0
        waiting = np.arange(n)
        while len(waiting):
            at = bounds[waiting].argmin(1)
            low = bounds[waiting, at]
            within = np.isfinite(low) & (low <= np.sqrt(best[waiting]))
            waiting, at, low = waiting[within], at[within], low[within]
            bounds[waiting, at] = np.inf
            for place in np.unique(at).tolist():
                node, mine = self.nodes[place], at == place
                rows = waiting[mine]
                for centroid in reversed(node.centroids.tolist()):
                    distance = squared(vectors[rows], self.centroids[centroid])
                    closer = (distance < best[rows]) | ((distance == best[rows]) & (centroid < number[rows]))
                    best[rows[closer]], number[rows[closer]] = distance[closer], centroid
                away = np.sqrt(distance)  # from the first centroid, which came last
                for child, least, most in node.children:
                    bounds[rows, child] = np.maximum(low[mine], np.maximum(away - most, least - away) - SLACK * (away + most))
        return number, best


def squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distances."""
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, x``: vectors of ``DIMENSIONS`` finite components as integers.
    A component too large for exact distances fails the job."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    large = F.exists("x", lambda x: F.abs(x) >= MAX_COMPONENT)
    return (
        embeddings.where((F.size("embedding") == DIMENSIONS) & ~bad).select("vec_id", scaled.alias("x"))
        .withColumn("x", F.when(large, F.raise_error(F.lit("an embedding is too large for exact distances"))).otherwise(F.col("x")))
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, DIMENSIONS)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floor of the mean of the vectors nearest
    to each; one without vectors stays."""
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            number, _ = tree.value.nearest(x)
            for centroid in np.unique(number).tolist():
                own = x[number == centroid]
                yield pa.RecordBatch.from_pydict({"cluster": [centroid], "n": [len(own)], "total": [own.sum(0)]})

    # Sums of one batch fit into 64 bits; those of all are exact decimals.
    sums = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(str(i)) for i in range(DIMENSIONS)]
    parts = vectors.select("x").mapInArrow(run, "cluster bigint, n bigint, total array<bigint>")
    fresh = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *sums).collect():  # a row for each centroid
        fresh[row["cluster"]] = [int(row[str(i)]) // row["n"] for i in range(DIMENSIONS)]
    tree.unpersist()
    return fresh


def cluster(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """Clusters of ``embeddings`` (``vec_id, embedding``): ``vec_id, cluster,
    distance, cluster_inertia, inertia, centroid_sha256``.

    Vectors with another number of components or with a null or non-finite one
    are left out. The first centroids are the vectors whose hashed ids are
    smallest, so there are fewer if there are fewer vectors, and equal ones if
    vectors are equal; of equal centroids the first gets all vectors. Rows that
    share an id count as vectors of their own. ``distance`` is squared;
    ``cluster_inertia`` and ``inertia`` add it up over the cluster and over all.
    No vectors give no rows.
    """
    spark = embeddings.sparkSession
    vectors = staged(whole_vectors(embeddings), "vectors")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(hashed, "x").limit(clusters).collect()
    centroids = np.array([row["x"] for row in first], np.int64).reshape(-1, DIMENSIONS)
    for _ in range(rounds if len(first) else 0):
        fresh = moved(vectors, centroids)
        if np.array_equal(fresh, centroids):
            break  # further rounds would change nothing
        centroids = fresh
    tree = spark.sparkContext.broadcast(VantageTree(centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = tree.value.nearest(_matrix(batch.column("x")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    placed = staged(vectors.mapInArrow(run, "vec_id bigint, cluster int, distance bigint"), "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), names[c]) for c in sorted(inertia)],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    return placed.join(facts, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of all usable embeddings."""
    return cluster(read_table(spark, data_dir, "embeddings"))
