"""Documents that share most of their five-word shingles.

Documents meet in tiles: those of one size band that have one of their smallest
shingle hashes in common.  There, hashed bitmaps bound the overlap of two
documents from above; groups that could be similar then have their sorted
shingle arrays intersected exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.links import components, in_tiles, star_batches, tiles
from chirpflow.llm.tables import staged

WORDS = 5
#: Of the union of two documents, each of the smallest hashes lies in both with
#: a chance of their similarity.  That none of 12 does at 0.75 has odds of 6e-8.
SMALLEST = 12
#: Documents in one block of a tile: as bitmaps, and as texts.
MOST_BITMAPS, MOST_TEXTS = 4000, 1000

_P, _Q = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_P), -1, 1 << 64))
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _powers(base: np.uint64, most: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(most, base)]), dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _Q
    x = (x ^ (x >> np.uint64(29))) * _P
    return x ^ (x >> np.uint64(32))


class Shingler:
    """Turns texts into sorted arrays of distinct shingle hashes.

    Words are what stands between ASCII white space, with A-Z in lower case.
    A text of fewer than five words has one shingle, all of them; one without
    words has none.
    """

    def __init__(self) -> None:
        self.up, self.down = _powers(_P, 1 << 14), _powers(_INVERSE, 1 << 14)

    def __call__(self, text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), dtype=np.uint8)
        if len(data) >= len(self.up):
            self.up, self.down = _powers(_P, 2 * len(data)), _powers(_INVERSE, 2 * len(data))
        edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[data], [True]])))
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.zeros(0, dtype=np.uint64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * self.up[: len(data)], dtype=np.uint64)])
        words = _mix((sums[ends] - sums[starts]) * self.down[starts])
        size = min(WORDS, len(words))
        shingles = np.zeros(len(words) - size + 1, dtype=np.uint64)
        for word in range(size):
            shingles = shingles * _P + words[word : word + len(shingles)]
        return np.unique(_mix(shingles + np.uint64(size)))


def bands(size: int) -> list[int]:
    """The size bands that a document is compared in: its own, and the next if that one begins near."""
    own = size.bit_length()
    return [own, own + 1] if 4 * size >= 3 << own else [own]


def bitmap(shingles: np.ndarray, band: int) -> bytes:
    """Which bits the shingles fall on; there are two to four for each, 64 at least."""
    bits = np.zeros(max(64, 2 << band), dtype=bool)
    bits[(shingles >> np.uint64(20)) & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the intersection holds at least 75 % of the union."""
    small, large = sorted((len(a), len(b)))
    if 4 * small < 3 * large:
        return False
    both = np.sort(np.concatenate([a, b]), kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= 75 * (small + large - common)


def _possible(tile: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a tile whose bitmaps allow enough common shingles."""
    ids, sizes, mixed = tile["doc_id"].to_numpy(), tile["n"].to_numpy(), bool(tile["mixed"].iloc[0])
    bits = np.frombuffer(b"".join(tile["bits"]), dtype=np.uint64).reshape(len(ids), -1)
    block, counts = tile["block"].to_numpy(), np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    a, b = [], []
    for i in range(len(ids) - 1):
        common = np.bitwise_count(bits[i] & bits[i + 1 :]).sum(axis=1, dtype=np.int64)
        # A bit that the other document lacks stands for a shingle that it lacks.
        most = np.minimum(sizes[i] - counts[i], sizes[i + 1 :] - counts[i + 1 :]) + common
        fits = 7 * most >= 3 * (sizes[i] + sizes[i + 1 :])
        if mixed:
            fits &= block[i + 1 :] != block[i]
        found = np.flatnonzero(fits) + i + 1
        a.append(np.full(len(found), ids[i]))
        b.append(ids[found])
    return np.concatenate(a or [ids[:0]]), np.concatenate(b or [ids[:0]])


def _proven(tile: pd.DataFrame, shingler: Shingler) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all similar documents of a tile, found by exact intersection."""
    ids, groups = tile["doc_id"].to_numpy(), []
    a, b = [], []
    sets = [shingler(text) for text in tile["text"]]
    for i, own in enumerate(sets):
        joined = []
        for group in groups:
            other = next((j for j in group if similar(own, sets[j])), None)
            if other is not None:
                a.append(ids[i])
                b.append(ids[other])
                joined.append(group)
        groups = [group for group in groups if all(group is not other for other in joined)]
        groups.append([*(j for group in joined for j in group), i])
    return np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for ``docs`` (doc_id, text).

    Documents link when they share 75 % of their shingles; the component is the
    smallest doc_id that links lead to.  Null texts and texts without words have
    no shingles and stay alone.  Rows without a doc_id are left out; rows that
    repeat one are each returned.
    """
    docs = docs.where(F.col("doc_id").isNotNull())

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingler(text)
                shown = [{"band": band, "bits": bitmap(found, band)} for band in bands(len(found))] if len(found) else []
                content = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                rows.append((doc_id, len(found), content, found[:SMALLEST].view(np.int64), shown))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "content", "smallest", "shown"])

    schema = "doc_id long, n long, content binary, smallest array<long>, shown array<struct<band int, bits binary>>"
    sketches = staged(docs.select("doc_id", "text").mapInPandas(sketch, schema), "sketches")
    # Documents with the same shingles go on as one.
    distinct = staged(sketches.where("n > 0").groupBy("content").agg(F.min("doc_id").alias("doc_id")), "distinct")
    alone = sketches.drop("content").join(distinct.select("doc_id"), "doc_id")
    posted = alone.select("doc_id", F.explode("smallest").alias("hash"), F.col("shown.band").alias("bands"))
    posted = posted.select("doc_id", "hash", F.explode("bands").alias("band"))
    posted = posted.select("doc_id", "band", F.xxhash64("hash", "band").alias("place"))
    bitmaps = alone.select("doc_id", "n", F.inline("shown"))

    def possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return star_batches(map(_possible, tiles(batches)))

    near = in_tiles(posted, "place", "doc_id", MOST_BITMAPS, bitmaps).mapInPandas(possible, "a long, b long")
    groups = staged(components(near).withColumnRenamed("node", "doc_id"), "groups")

    def proven(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        return star_batches(_proven(tile, shingler) for tile in tiles(batches))

    texts = docs.select("doc_id", "text")
    links = in_tiles(groups, "component", "doc_id", MOST_TEXTS, texts).mapInPandas(proven, "a long, b long")
    joined = distinct.join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
    by_content = joined.select("content", F.coalesce("component", "doc_id").alias("component_id"))
    return sketches.select("doc_id", "n", "content").join(by_content, "content", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
