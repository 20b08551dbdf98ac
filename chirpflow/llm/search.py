"""Nearest neighbours by comparing every query with every vector.

Vectors and queries are dealt into blocks, and each two blocks meet in a tile
of their own, where one matrix product compares all pairs.  Each tile tells its
best rows for each query; the best of these are the nearest of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.llm.links import tiles
from chirpflow.llm.vectors import usable

ROWS_IN_BLOCK = 4096
QUERIES_IN_BLOCK = 16384
#: Queries in one matrix product, which bounds its result.
AT_ONCE = 256


def search_block(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, most: int) -> Iterator[pd.DataFrame]:
    """The ``most`` rows of largest inner product for each query, itself left out."""
    # How far a matrix product may be off from the same sum in another order.
    slack = 4 * rows.shape[1] * np.finfo(float).eps * np.linalg.norm(rows, axis=1).max()
    for start in range(0, len(queries), AT_ONCE):
        asked, asked_ids = queries[start : start + AT_ONCE], query_ids[start : start + AT_ONCE]
        near = asked @ rows.T
        near[asked_ids[:, None] == ids] = -np.inf
        least = np.partition(near, -min(most, len(rows)), axis=1)[:, -min(most, len(rows))]
        least -= slack * np.linalg.norm(asked, axis=1)
        best_ids, best_scores = [], []
        for query, query_id, products, low in zip(asked, asked_ids, near, least):
            found = np.flatnonzero((products >= low) & (ids != query_id))
            # Summed row by row, so that equal vectors get equal scores.
            scores = np.einsum("ij,j->i", rows[found], query)
            best = np.lexsort((ids[found], -scores))[:most]
            best_ids.append(ids[found[best]])
            best_scores.append(scores[best])
        counts = [len(found) for found in best_ids]
        yield pd.DataFrame({"query_id": np.repeat(asked_ids, counts), "vec_id": np.concatenate(best_ids), "score": np.concatenate(best_scores)})


def nearest_vectors(vectors: DataFrame, is_query: Column, most: int = 20) -> DataFrame:
    """For each query row the ``most`` rows of largest inner product, itself left out.

    Takes (vec_id, embedding) and returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``.  Vectors that are null, zero or hold null or non-finite numbers
    take no part.  Vectors of different lengths are not compared.  Equal scores
    are ranked by vec_id.
    """
    good = vectors.where(usable("embedding")).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"), F.size("embedding").alias("size")
    )
    lengths = good.groupBy("size").agg(
        F.ceil(F.count("*") / ROWS_IN_BLOCK).alias("row_blocks"),
        F.greatest(F.ceil(F.count_if("asks") / QUERIES_IN_BLOCK), F.lit(1)).alias("query_blocks"),
    )
    # One row for each length, so no more than the longest vector has numbers.
    good = good.join(F.broadcast(lengths), "size")

    def block(blocks: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(blocks))

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    stored = good.select("vec_id", "embedding", F.lit(False).alias("asks"), "size", block("row_blocks").alias("r"), every("query_blocks").alias("q"))
    asking = good.where("asks").select("vec_id", "embedding", "asks", "size", every("row_blocks").alias("r"), block("query_blocks").alias("q"))
    met = stored.union(asking).withColumn("tile", F.concat_ws(" ", "size", "r", "q")).drop("size", "r", "q")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in tiles(batches):
            asks = tile["asks"].to_numpy()
            if asks.all() or not asks.any():
                continue
            numbers, ids = np.stack(tile["embedding"].to_numpy()), tile["vec_id"].to_numpy()
            yield from search_block(numbers[~asks], ids[~asks], numbers[asks], ids[asks], most)

    found = met.repartition("tile").sortWithinPartitions("tile").mapInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
