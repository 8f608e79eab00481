"""k-means over integer vectors, with nearest centroids found in a vantage-point tree.

Each round builds a tree over the centroids and broadcasts it; its size depends on their number
only. Every vector searches it best-first: the open branch with the least possible distance comes
next, and a branch is dropped only if it cannot even tie with the best centroid so far. Distances to
the centroids themselves are exact integers, so ties go to the smaller centroid number whatever
the shape of the tree. The new centroids are sums and counts that Spark adds up by cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import cut_lineage
from quarry.sources.tables import read_table

CLUSTERS = 40
ROUNDS = 5
SCALE = 256
DIMENSIONS = 64
LEAF = 4
# Products of smaller components add up without rounding in double precision.
LARGEST = 2 ** 22
# Distances from a tree's bounds are rounded; a branch this little too far is still searched.
SLACK = 1e-9


# --------------------------------------------------------------------------------- tree

@dataclass
class Branch:
    """Centroids to measure here, and the branches below with their range of distances to the first."""

    members: np.ndarray
    below: list[tuple[int, float, float]]


def vantage_tree(centroids: np.ndarray, leaf: int = LEAF) -> list[Branch]:
    """Branches of a vantage-point tree; the first one is the root.

    A branch's vantage point is the centroid furthest from the one with the least number. The
    others are halved by their distance to it.
    """
    tree: list[Branch] = []

    def grow(members: np.ndarray) -> int:
        place = len(tree)
        tree.append(Branch(members, []))
        if len(members) <= leaf:
            return place
        away = distances(centroids[members], centroids[members[:1]])[:, 0]
        point = members[int(np.argmax(away))]
        rest = members[members != point]
        away = np.sqrt(distances(centroids[rest], centroids[[point]])[:, 0])
        order = np.argsort(away, kind="stable")
        tree[place].members = np.array([point])
        for half in np.array_split(order, 2):
            tree[place].below.append((grow(np.sort(rest[half])), float(away[half].min()), float(away[half].max())))
        return place

    if len(centroids):
        grow(np.arange(len(centroids)))
    return tree


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of ``a`` to all rows of ``b``, whole numbers below 2^53."""
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)


def nearest(vectors: np.ndarray, centroids: np.ndarray, tree: list[Branch]) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the centroid nearest to each vector; ties take the smaller number.

    All vectors search at once, each in its own order.
    """
    n = len(vectors)
    best, who = np.full(n, np.inf), np.full(n, len(centroids))
    least = np.full((n, len(tree)), np.inf)  # possible distance of open branches
    least[:, 0] = 0.0
    active = np.arange(n)
    while len(active):
        place = np.argmin(least[active], axis=1)
        bound = least[active, place]
        open_ = (bound < np.inf) & (bound <= np.sqrt(best[active]) * (1 + SLACK) + SLACK)
        active, place, bound = active[open_], place[open_], bound[open_]
        for branch in np.unique(place).tolist():
            here = place == branch
            rows, members = active[here], tree[branch].members
            measured = distances(vectors[rows], centroids[members])
            first = np.argmin(measured, axis=1)  # members are sorted, so this is the least number
            found, number = measured[np.arange(len(rows)), first], members[first]
            closer = (found < best[rows]) | ((found == best[rows]) & (number < who[rows]))
            best[rows[closer]], who[rows[closer]] = found[closer], number[closer]
            least[rows, branch] = np.inf
            away = np.sqrt(measured[:, 0])
            for child, low, high in tree[branch].below:
                least[rows, child] = np.maximum(bound[here], np.maximum(low - away, away - high))
    return who, best


# ------------------------------------------------------------------------------- tables

def integer_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """(key, vector): vectors as whole numbers floor(scale * x).

    Left out are null vectors, those of another length, and those with a null, a component that is
    not finite or one that would reach ``LARGEST``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            fits = pc.fill_null(pc.equal(pc.list_value_length(lists), dimensions), False)
            batch = batch.filter(fits)
            flat = pc.list_flatten(batch.column("vector")).to_numpy(zero_copy_only=False)
            with np.errstate(invalid="ignore", over="ignore"):
                whole = np.floor(flat.reshape(-1, dimensions) * scale)  # nulls have become NaN
            good = (np.abs(whole) < LARGEST).all(axis=1)
            values = pa.array(whole[good].astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").filter(pa.array(good)),
                 pa.ListArray.from_arrays(pa.array(np.arange(good.sum() + 1) * dimensions, pa.int32()), values)],
                ["key", "vector"])

    return (rows.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"))
            .mapInArrow(run, "key long, vector array<int>"))


def matrix(lists: pa.Array) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().astype(np.float64).reshape(len(lists), -1)


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = 2) -> np.ndarray:
    """The vectors whose key has the least hash under ``seed``, in its order; equal keys by components."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    rows = vectors.withColumn("rank", rank).orderBy("rank", "vector").limit(clusters).select("vector").collect()
    return np.array([r[0] for r in rows], np.float64)


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(key, cluster, distance) of every vector."""
    shared = vectors.sparkSession.sparkContext.broadcast((centroids, vantage_tree(centroids)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                who, best = nearest(matrix(batch.column("vector")), *shared.value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), pa.array(who.astype(np.int32)), pa.array(best.astype(np.int64))],
                    ["key", "cluster", "distance"])

    return vectors.mapInArrow(run, "key long, cluster int, distance long")


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the whole-number mean of its vectors; one without vectors stays."""
    shared = vectors.sparkSession.sparkContext.broadcast((centroids, vantage_tree(centroids)))
    clusters, width = centroids.shape
    sums = [f"s{i}" for i in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((clusters, width), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            if batch.num_rows:
                own = matrix(batch.column("vector"))
                who = nearest(own, *shared.value)[0]
                order = np.argsort(who, kind="stable")
                filled, starts = np.unique(who[order], return_index=True)
                total[filled] += np.add.reduceat(own[order].astype(np.int64), starts)
                n += np.bincount(who, minlength=clusters)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(clusters, dtype=np.int32)), pa.array(n)] + [pa.array(c) for c in total.T.copy()],
            ["cluster", "n", *sums])

    shape = "cluster int, n long, " + ", ".join(f"{s} long" for s in sums)
    rows = (vectors.mapInArrow(run, shape).where("n > 0").groupBy("cluster")
            .agg(F.sum("n"), *[F.sum(s) for s in sums]).collect())  # one row for each cluster
    centroids = centroids.copy()
    for cluster, n, *total in rows:
        centroids[cluster] = [x // n for x in total]
    return centroids


def clustered(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS,
              rounds: int = ROUNDS, dimensions: int = DIMENSIONS) -> DataFrame:
    """Cluster the usable vectors (see :func:`integer_vectors`), with one result row for each.

    Returns ``key``, ``cluster``, the squared ``distance`` to its centroid, ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all), ``centroid_sha256`` (of the
    centroid's components joined by commas) and ``centroid``. With fewer vectors than ``clusters``,
    each one starts a cluster; without any, the result is empty. Repeated rows count each.
    """
    spark = rows.sparkSession
    vectors = cut_lineage(integer_vectors(rows, key, vector, dimensions))
    centroids = first_centroids(vectors, clusters)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved(vectors, centroids)
        placed = cut_lineage(assigned(vectors, centroids))
    else:
        placed = vectors.select("key", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    sums = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())  # one row for each cluster
    final = [[int(x) for x in c] for c in centroids]
    about = spark.createDataFrame(
        [(i, sums.get(i, 0), sum(sums.values()),
          hashlib.sha256(",".join(map(str, c)).encode()).hexdigest(), c) for i, c in enumerate(final)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string, centroid array<long>")
    return placed.join(F.broadcast(about), "cluster").select(
        "key", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256", "centroid")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding vector after five rounds of k-means with 40 centroids."""
    found = clustered(read_table(spark, data_dir, "embeddings"))
    return found.withColumnRenamed("key", "vec_id").drop("centroid")
