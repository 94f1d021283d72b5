"""Exact k-means over integer vectors by Shallot search.

Each vector remembers its nearest and second-nearest centroid, an upper bound of its distance to the nearest and
a lower bound of its distance to all others. When centroids move, the bounds move with them; a vector whose
bounds still keep its centroid apart from the rest needs no search. The others measure their two remembered
centroids, start from the closer one and visit its neighbours by distance. The search ball shrinks whenever a
closer centroid turns up. Bounds are floating-point numbers with room for rounding; what they cannot rule out is
compared in integers, so the result equals that of comparing everything.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import discard, shared_folder

#: Components beyond this would let squared distances overflow 64 bits.
LARGEST = 1 << 26
#: Room for rounding in bounds, relative to the size of the numbers compared.
_ROOM = 1e-9
_STATE = "vec_id long, vector binary, cluster int, second int, upper double, lower double"


def _square(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of matching rows, in 64-bit integers."""
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


def search(points: np.ndarray, centroids: np.ndarray, state: tuple, moved: np.ndarray | None = None) -> tuple:
    """The nearest and second-nearest centroid of each point, with bounds: (cluster, second, upper, lower).

    points and centroids hold 64-bit integers. state is the last call's result, and moved how far each centroid
    has gone since; without moved, state gives just two starting guesses. Of equally near centroids the one with
    the smaller number is nearest. With a single centroid, second is 0 as well and lower is infinite.
    """
    cluster, second, upper, lower = (x.copy() for x in state)
    k = len(centroids)
    if k == 1:
        return cluster * 0, second * 0, upper * 0, lower * 0 + np.inf
    if moved is None:
        busy = np.arange(len(points))
    else:
        far = np.argsort(-moved, kind="stable")[:2]
        upper += moved[cluster]
        lower -= np.where(cluster == far[0], moved[far[1]], moved[far[0]])
        busy = np.flatnonzero(upper * (1 + _ROOM) >= lower)
        upper[busy] = np.sqrt(_square(points[busy], centroids[cluster[busy]]).astype(np.float64))
        busy = busy[upper[busy] * (1 + _ROOM) >= lower[busy]]
    if not len(busy):
        return cluster, second, upper, lower

    x, one, two = points[busy], cluster[busy], second[busy]
    d1, d2 = _square(x, centroids[one]), _square(x, centroids[two])
    swap = (d2 < d1) | ((d2 == d1) & (two < one))
    one, two, d1, d2 = np.where(swap, two, one), np.where(swap, one, two), np.where(swap, d2, d1), np.where(swap, d1, d2)
    between = np.sqrt(np.array([_square(centroids, c[None]) for c in centroids]).astype(np.float64))
    order = np.argsort(between, axis=1, kind="stable")
    reach = np.take_along_axis(between, order, 1)
    start, own = one.copy(), np.sqrt(d1.astype(np.float64))
    a, b = one.copy(), two.copy()  # the two that were measured already
    going = np.arange(len(busy))
    for step in range(k):
        # A centroid beyond own + sqrt(d2) of the start is farther from the point than the second-nearest so far.
        ball = (own[going] + np.sqrt(d2[going].astype(np.float64))) * (1 + _ROOM)
        going = going[reach[start[going], step] <= ball]
        if not len(going):
            break
        other = order[start[going], step]
        new = (other != a[going]) & (other != b[going])
        at, other = going[new], other[new]
        d = _square(x[at], centroids[other])
        first = (d < d1[at]) | ((d == d1[at]) & (other < one[at]))
        next_ = ~first & ((d < d2[at]) | ((d == d2[at]) & (other < two[at])))
        i, j = at[first], at[next_]
        two[i], d2[i] = one[i], d1[i]
        one[i], d1[i] = other[first], d[first]
        two[j], d2[j] = other[next_], d[next_]
    cluster[busy], second[busy] = one, two
    upper[busy], lower[busy] = np.sqrt(d1.astype(np.float64)), np.sqrt(d2.astype(np.float64))
    return cluster, second, upper, lower


def _read(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch["vector"].to_pylist()), "<i4").reshape(-1, size).astype(np.int64)


def _whole(size: int):
    """Vectors as packed 32-bit integers floor(256 * x), with empty bounds."""

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            flat = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype("<i4").reshape(n, size)
            zero = np.zeros(n)
            yield pa.record_batch({
                "vec_id": batch["vec_id"], "vector": pa.array([v.tobytes() for v in flat], pa.binary()),
                "cluster": pa.array(zero.astype(np.int32)), "second": pa.array(zero.astype(np.int32)),
                "upper": pa.array(zero), "lower": pa.array(zero),
            })

    return run


def _assign(centroids: np.ndarray, moved: np.ndarray | None):
    def run(batches):
        for batch in batches:
            points = _read(batch, centroids.shape[1])
            state = tuple(batch[c].to_numpy() for c in ("cluster", "second", "upper", "lower"))
            if moved is None:
                state = (state[0], state[1] + np.int32(len(centroids) > 1), *state[2:])
            cluster, second, upper, lower = search(points, centroids, state, moved)
            yield pa.record_batch({
                "vec_id": batch["vec_id"], "vector": batch["vector"], "cluster": pa.array(cluster, pa.int32()),
                "second": pa.array(second, pa.int32()), "upper": pa.array(upper), "lower": pa.array(lower),
            })

    return run


def _sums(k: int, size: int):
    """One row for each cluster of a task: its number of vectors and their componentwise sum."""

    def run(batches):
        count, total = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for batch in batches:
            points, cluster = _read(batch, size), batch["cluster"].to_numpy()
            order = np.argsort(cluster, kind="stable")
            found, at = np.unique(cluster[order], return_index=True)
            if len(found):
                total[found] += np.add.reduceat(points[order], at)
                count += np.bincount(cluster, minlength=k)
        some = np.flatnonzero(count)
        yield pa.record_batch({"cluster": pa.array(some, pa.int32()), "n": pa.array(count[some]), "total": pa.array(list(total[some]), pa.list_(pa.int64()))})

    return run


def _distances(centroids: np.ndarray):
    def run(batches):
        for batch in batches:
            d = _square(_read(batch, centroids.shape[1]), centroids[batch["cluster"].to_numpy()])
            yield pa.record_batch({"vec_id": batch["vec_id"], "cluster": batch["cluster"], "distance": pa.array(d)})

    return run


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, seed: int = 2) -> DataFrame:
    """Cluster vectors (vec_id, embedding) around k centroids in a fixed number of rounds.

    Only vectors of exactly ``size`` components, none null, NaN or infinite, take part; so do none with a
    component of 2**18 or more in size, whose distances 64 bits could not hold. The rest are left out of the
    result. Components count as floor(256 * x). The first centroids are the k vectors with the smallest SHA-256 of
    "seed:vec_id" (null ids last, equal ones by their components). A round assigns every vector to the nearest centroid, the
    smaller number on a tie, and moves each centroid that has vectors to their mean, rounded down. After the last
    round vectors are assigned once more.

    Returns, for each row that takes part, vec_id, cluster, distance (squared), cluster_inertia and inertia (its
    sums over the cluster and over all) and centroid_sha256 (of the centroid's components, joined by commas).
    Other columns are ignored. Rows that repeat a vec_id all count.
    """
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    fit = (F.size("embedding") == size) & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / 256, F.lit(False)))
    kept = vectors.where(fit).select("vec_id", whole.alias("vector"))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(rank.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids, moved = np.array([r[0] for r in first], np.int64), None

    # Vectors travel with their bounds: each round writes them anew, then the last round's files go.
    folder = f"{shared_folder(spark)}/centroids-{uuid.uuid4().hex}"
    state, made = kept.mapInArrow(_whole(size), _STATE), []
    for step in range(rounds + 1):
        made.append(f"{folder}/{step}")
        state.mapInArrow(_assign(centroids, moved), _STATE).write.parquet(made[-1])
        state = spark.read.schema(_STATE).parquet(made[-1])
        if step:
            discard(spark, made[-2])
        if step < rounds:
            parts = state.select("vector", "cluster").mapInArrow(_sums(len(centroids), size), "cluster int, n long, total array<long>")
            sums = [F.sum(F.col("total")[i]).alias(f"s{i}") for i in range(size)]
            new = centroids.copy()
            for c, n, *total in parts.groupBy("cluster").agg(F.sum("n"), *sums).collect():  # one row for each centroid
                new[c] = [t // n for t in total]
            moved = np.sqrt(_square(new, centroids).astype(np.float64)) * (1 + _ROOM)
            centroids = new

    placed = state.select("vec_id", "vector", "cluster").mapInArrow(_distances(centroids), "vec_id long, cluster int, distance long")
    names = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    inertia = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = dict(inertia.collect())  # one row for each centroid
    about = [(i, inertia.get(i, 0), sum(inertia.values()), name) for i, name in names]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
