"""Bringing rows with a common key together in bounded tiles, and joining links up.

A tile holds at most about twice ``most`` rows.  Rows of a very common key are
dealt into blocks, and every two blocks meet in a tile of their own, so that no
task gathers a whole key and still no pair of rows is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.tables import staged


def in_tiles(rows: DataFrame, key: str, row_id: str, most: int, details: DataFrame | None = None) -> DataFrame:
    """``rows`` that share their ``key`` with another row, sorted by ``tile``.

    Two rows of a key meet exactly once: in the tile of their ``block`` if it is
    the same, else in the tile of the two blocks (``mixed``).
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("_rows")).where("_rows > 1")
    blocks = F.ceil(F.col("_rows") / most).cast("int")
    dealt = (
        rows.join(sizes, key)
        .withColumn("_blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(row_id, F.lit("block")), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("tile", F.xxhash64(key, F.least("block", "_other"), F.greatest("block", "_other")))
        .withColumn("mixed", F.col("block") != F.col("_other"))
        .drop("_rows", "_blocks", "_other", key)
    )
    if details is not None:
        dealt = dealt.join(details, [name for name in details.columns if name in dealt.columns])
    return dealt.repartition("tile").sortWithinPartitions("tile")


def tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of one tile at a time, from batches that are sorted by tile."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        ids = batch["tile"].to_numpy()
        cuts = np.flatnonzero(ids[1:] != ids[:-1]) + 1
        if rest and len(ids) and rest[0]["tile"].iloc[0] != ids[0]:
            yield pd.concat(rest) if len(rest) > 1 else rest[0]
            rest = []
        start = 0
        for cut in cuts:
            part = batch.iloc[start:cut]
            yield pd.concat([*rest, part]) if rest else part
            rest, start = [], cut
        if len(ids):
            rest.append(batch.iloc[start:])
    if rest:
        yield pd.concat(rest) if len(rest) > 1 else rest[0]


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links a-b as links from each node to the smallest one it is joined with."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = place[: len(a)], place[len(a) :]
    lowest = np.arange(len(nodes))
    while True:
        low = np.minimum(lowest[left], lowest[right])
        if np.array_equal(low, lowest[left]) and np.array_equal(low, lowest[right]):
            break
        np.minimum.at(lowest, lowest[left], low)
        np.minimum.at(lowest, lowest[right], low)
        np.minimum.at(lowest, left, low)
        np.minimum.at(lowest, right, low)
        lowest = lowest[lowest]
    joined = lowest != np.arange(len(nodes))
    return nodes[joined], nodes[lowest[joined]]


def star_batches(links: Iterator[tuple[np.ndarray, np.ndarray]], most: int = 2_000_000) -> Iterator[pd.DataFrame]:
    """Links (a, b) of many tiles, reduced to stars whenever ``most`` have gathered."""
    held, size = [], 0
    for link in links:
        if not len(link[0]):
            continue
        held.append(link)
        size += len(link[0])
        if size >= most:
            held = [stars(*map(np.concatenate, zip(*held)))]
            if len(held[0][0]) > most // 2:
                yield pd.DataFrame({"a": held[0][0], "b": held[0][1]})
                held = []
            size = sum(len(a) for a, _ in held)
    if held:
        a, b = stars(*map(np.concatenate, zip(*held)))
        yield pd.DataFrame({"a": a, "b": b})


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is joined with, for every node in ``links`` (a, b).

    In each turn every node moves to one of its neighbours and the links move
    along, until none is left between different nodes.  Turns alternate between
    the smallest neighbour, which folds stars at once, and the one with the
    smallest hash, which folds long chains by a constant share.
    """
    links = staged(links.where("a <> b").distinct(), "links")
    labels = None
    for turn in count():
        if links.isEmpty():
            break
        rank = (lambda node: F.col(node)) if turn % 2 == 0 else (lambda node: F.xxhash64(node, F.lit(turn)))
        both = links.union(links.select("b", "a"))
        near = both.groupBy("a").agg(F.min(F.struct(rank("b").alias("rank"), F.col("b").alias("to"))).alias("best"))
        moves = staged(
            near.select(F.col("a").alias("node"), F.least("best", F.struct(rank("a").alias("rank"), F.col("a").alias("to")))["to"].alias("to")),
            "moves",
        )
        moved = links.join(moves.toDF("a", "to_a"), "a").join(moves.toDF("b", "to_b"), "b")
        links = staged(moved.where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
        if labels is None:
            labels = moves
        else:
            after = moves.toDF("to", "next")
            labels = staged(labels.join(after, "to", "left").select("node", F.coalesce("next", "to").alias("to")), "labels")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    lowest = labels.groupBy("to").agg(F.min("node").alias("component"))
    return labels.join(lowest, "to").select("node", "component")
