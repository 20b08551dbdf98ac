"""Centroid clustering of vectors in exact integers, with distance bounds.

Every vector remembers its nearest and second-nearest centroid, how far the
nearest is at most and all others are at least.  Where these bounds still tell
the nearest after the centroids moved, nothing is computed.  Elsewhere the search
starts from the closer of the two, goes through its neighbours from the nearest
on, and ends where no further one can be closer than the second-nearest found.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.session import run_folder

#: Components from here on would have squared distances beyond 64 bits.
LARGEST = 1 << 27
_STATE = "{id} long, point array<int>, near int, second int, most double, least double, sums array<array<long>>"


def _squares(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of points to centroids, row by row."""
    apart = points.astype(np.int64) - centroids
    return np.einsum("ij,ij->i", apart, apart)


class Centroids:
    """Centroids with their neighbours in order of distance."""

    def __init__(self, places: np.ndarray):
        self.places = places.astype(np.int64)
        wide = self.places.astype(np.float64)
        self.gaps = np.sqrt(np.square(wide[:, None] - wide[None]).sum(axis=2))
        self.neighbours = np.argsort(self.gaps + np.diag(np.full(len(places), -1.0)), axis=1, kind="stable")

    def search(self, points: np.ndarray, near: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each point's nearest and second-nearest centroid with their squared distances.

        ``near`` and ``second`` are where to begin.  Of centroids at the same
        distance the smaller number is nearer.
        """
        near, second = near.copy(), second.copy()
        d1, d2 = _squares(points, self.places[near]), _squares(points, self.places[second])
        self._order(near, second, d1, d2, np.arange(len(points)))
        start, reach, left = near.copy(), np.sqrt(d1.astype(float)), np.arange(len(points))
        for turn in range(1, len(self.places)):
            other = self.neighbours[start[left], turn]
            ball = reach[left] + np.sqrt(d2[left].astype(float))
            inside = self.gaps[start[left], other] <= ball * (1 + 1e-9) + 1e-6
            left, other = left[inside], other[inside]
            fresh = other != second[left]
            rows, other = left[fresh], other[fresh]
            found = _squares(points[rows], self.places[other])
            closer = (found < d2[rows]) | ((found == d2[rows]) & (other < second[rows]))
            rows = rows[closer]
            second[rows], d2[rows] = other[closer], found[closer]
            self._order(near, second, d1, d2, rows)
        return near, second, d1, d2

    @staticmethod
    def _order(near: np.ndarray, second: np.ndarray, d1: np.ndarray, d2: np.ndarray, rows: np.ndarray) -> None:
        """Swap the two centroids of those ``rows`` whose second is the nearer one."""
        rows = rows[(d2[rows] < d1[rows]) | ((d2[rows] == d1[rows]) & (second[rows] < near[rows]))]
        near[rows], second[rows] = second[rows], near[rows]
        d1[rows], d2[rows] = d2[rows], d1[rows]


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def _points(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("point").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _assign(state: DataFrame, id_column: str, size: int, places: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """``state`` after its vectors went to the nearest of ``places``.

    ``moved`` tells how far each centroid moved since the bounds were set, if
    they were.  The first row of each batch carries the batch's ``sums``: for
    each centroid the number of its vectors and their sum, by component.
    """
    centroids, count = Centroids(places), len(places)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _points(batch, size)
            near, second, most, least = (_column(batch, name).copy() for name in ("near", "second", "most", "least"))
            if moved is None:
                unsure = np.arange(len(points))
            else:
                far = np.argsort(-moved)[:2]
                most += moved[near]
                least -= np.where(near == far[0], moved[far[-1]], moved[far[0]])
                unsure = np.flatnonzero(most * (1 + 1e-9) + 1e-6 >= least)
                most[unsure] = np.sqrt(_squares(points[unsure], centroids.places[near[unsure]]).astype(float))
                unsure = unsure[most[unsure] * (1 + 1e-9) + 1e-6 >= least[unsure]]
            if count > 1:
                found = centroids.search(points[unsure], near[unsure], second[unsure])
                near[unsure], second[unsure] = found[:2]
                most[unsure], least[unsure] = np.sqrt(found[2].astype(float)), np.sqrt(found[3].astype(float))
            sums = [[int((near == c).sum()), *points[near == c].sum(axis=0, dtype=np.int64).tolist()] for c in range(count)]
            columns = [batch.column(id_column), batch.column("point"), near, second, most, least]
            columns.append(pa.array([sums, *[None] * (len(points) - 1)], pa.list_(pa.list_(pa.int64()))))
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], batch.schema.names[:6] + ["sums"])

    return state.select(id_column, "point", "near", "second", "most", "least").mapInArrow(assign, _STATE.format(id=id_column))


def _means(state: DataFrame, places: np.ndarray) -> np.ndarray:
    """Each centroid's exact mean, rounded down; one without vectors stays."""
    by_centroid = state.where(F.col("sums").isNotNull()).select(F.posexplode("sums").alias("centroid", "sum"))
    by_component = by_centroid.select("centroid", F.posexplode("sum").alias("component", "value"))
    totals = by_component.groupBy("centroid", "component").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
    sums = {(row.centroid, row.component): int(row.total) for row in totals.collect()}  # a row for each number of the centroids
    means = places.copy()
    for c in range(len(places)):
        if sums.get((c, 0)):
            means[c] = [sums[c, i + 1] // sums[c, 0] for i in range(places.shape[1])]
    return means


def _forget(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def cluster_vectors(
    vectors: DataFrame, count: int = 8, turns: int = 10, size: int = 64, scale: int = 1024, seed: int = 3,
    id_column: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """The cluster of each vector after ``turns`` rounds of assigning and averaging.

    Only vectors with exactly ``size`` finite components take part; each
    component x becomes floor(scale * x).  The first centroids are the ``count``
    vectors (all, if fewer) whose ids, written behind the ``seed``, have the
    smallest SHA-256.  Vectors without an id are clustered, but begin none;
    repeated rows count as often as they occur.  Components of 2**27 or more
    after scaling are an error, as their distances do not fit 64 bits.

    Returns the id, ``cluster``, ``distance`` (squared) and for its cluster
    ``cluster_inertia`` and ``centroid_sha256``; ``inertia`` is that of all.
    """
    spark = vectors.sparkSession
    whole = (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    scaled = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    kept = vectors.where(whole).select(F.col(id_column).cast("long").alias(id_column), scaled.alias("point"))
    fits = F.forall("point", lambda x: F.abs(x) < LARGEST)
    kept = kept.withColumn("point", F.when(fits, F.col("point").cast("array<int>")).otherwise(F.raise_error(F.lit("a component is too large to cluster"))))

    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256)
    first = kept.where(F.col(id_column).isNotNull()).orderBy(place, "point").limit(count).collect()
    if not first:
        return spark.createDataFrame([], f"{id_column} long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    places = np.array([row.point for row in first], dtype=np.int64)
    start = [F.lit(0).alias("near"), F.lit(min(1, len(first) - 1)).alias("second"), F.lit(0.0).alias("most"), F.lit(float("inf")).alias("least")]
    state, moved = kept.select(id_column, "point", *start), None
    folder = run_folder(spark, "clusters")
    for turn in range(turns + 1):
        assigned = _assign(state, id_column, size, places, moved)
        assigned.write.parquet(f"{folder}/{turn}")
        state = spark.read.schema(assigned.schema).parquet(f"{folder}/{turn}")
        if turn:  # only the latest state is read again
            _forget(spark, f"{folder}/{turn - 1}")
        if turn < turns:
            after = _means(state, places)
            moved, places = np.sqrt(_squares(after, places).astype(float)), after

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _column(batch, "near")
            found = _squares(_points(batch, size), places[near])
            yield pa.RecordBatch.from_arrays([batch.column(id_column), batch.column("near"), pa.array(found)], names=[id_column, "cluster", "distance"])

    placed = state.select(id_column, "point", "near").mapInArrow(distances, f"{id_column} long, cluster int, distance long")
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())  # one row for each centroid
    facts = [(c, total, sum(inertia.values()), sha256(",".join(map(str, places[c].tolist())).encode()).hexdigest()) for c, total in inertia.items()]
    clusters = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(clusters), "cluster").select(id_column, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
