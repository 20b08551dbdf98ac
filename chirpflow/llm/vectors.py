"""Near-duplicate vectors by cross-polytope hashing.

Vectors are turned by random signs and fast Hadamard transforms; the axis that
a turned vector lies nearest to is its hash.  A bucket is named by two such
axes, and each vector also enters the buckets it narrowly missed.  Vectors that
meet in a bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.links import components, in_tiles, star_batches, tiles
from chirpflow.llm.tables import staged

TABLES = 10
MOST_IN_TILE = 1000


def usable(vector: str) -> Column:
    """Whether a vector is there, not zero and made of finite numbers only."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def unit(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row; its length is a power of two."""
    half = 1
    while half < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), -1)
        half *= 2
    return rows


def nearest_axes(rows: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest and second nearest signed axis of each row after a random turn."""
    size = 1 << (rows.shape[1] - 1).bit_length()
    turned = np.pad(rows, ((0, 0), (0, size - rows.shape[1])))
    for signs in np.random.default_rng(seed).choice([-1.0, 1.0], size=(3, size)):
        turned = hadamard(turned * signs) / np.sqrt(size)
    order = np.argsort(-np.abs(turned), axis=1)[:, :2]
    axes = 2 * order + (np.take_along_axis(turned, order, axis=1) < 0)
    return axes[:, 0], axes[:, -1]


def bucket_names(rows: np.ndarray) -> np.ndarray:
    """For each row its bucket in every table, and the two it came nearest to missing."""
    found = []
    for table in range(TABLES):
        (a, near_a), (b, near_b) = nearest_axes(rows, 2 * table), nearest_axes(rows, 2 * table + 1)
        for x, y in ((a, b), (near_a, b), (a, near_b)):
            found.append((table << 48) + (x.astype(np.int64) << 24) + y)
    return np.stack(found, axis=1)


def _alike(tile: pd.DataFrame, cosine: float) -> np.ndarray:
    """Which rows of a tile are near duplicates; each pair is told in one tile only."""
    rows = unit(tile["embedding"])
    alike = rows @ rows.T >= cosine
    ids = tile["vec_id"].to_numpy()
    alike &= ids[:, None] != ids
    if tile["mixed"].iloc[0]:
        block = tile["block"].to_numpy()
        alike &= block[:, None] != block
    return alike


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for ``vectors`` (vec_id, embedding, label).

    Vectors link when their labels and lengths are equal and their cosine is at
    least ``cosine``.  Vectors that are null, zero or hold null or non-finite
    numbers, and those without a label, link with nothing.  The buckets find
    which vectors are joined; within these groups every link is counted.
    """
    good = vectors.where(F.col("label").isNotNull() & usable("embedding")).select("vec_id", "embedding", "label")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby("size"):
                same["buckets"] = list(bucket_names(unit(same["embedding"])))
                yield same[["vec_id", "label", "size", "buckets"]]

    numbers = good.select("vec_id", "embedding")
    sized = good.withColumn("size", F.size("embedding")).withColumn("label", F.col("label").cast("string"))
    posted = sized.mapInPandas(hashed, "vec_id long, label string, size int, buckets array<long>")
    posted = posted.withColumn("bucket", F.explode(F.array_distinct("buckets")))
    posted = posted.select("vec_id", F.xxhash64("bucket", "label", "size").alias("bucket"))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for tile in tiles(batches):
                a, b = np.nonzero(np.triu(_alike(tile, cosine)))
                ids = tile["vec_id"].to_numpy()
                yield ids[a], ids[b]

        return star_batches(found())

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in tiles(batches):
            yield pd.DataFrame({"vec_id": tile["vec_id"], "links": _alike(tile, cosine).sum(axis=1)})

    near = in_tiles(posted, "bucket", "vec_id", MOST_IN_TILE, numbers).mapInPandas(links, "a long, b long")
    groups = staged(components(near).withColumnRenamed("node", "vec_id"), "groups")
    counted = in_tiles(groups, "component", "vec_id", MOST_IN_TILE, numbers).mapInPandas(counts, "vec_id long, links long")
    joined = groups.join(counted.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id")
    return vectors.select("vec_id").join(joined, "vec_id", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
    )
