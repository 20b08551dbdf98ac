"""Ranked search for the terms of texts, by best positions in impact lists.

The corpus is searched in segments, each within one task.  In a segment every
term has a list of its documents, the highest score first.  Reading the lists
side by side, each new document is looked up in all of them at once, which
marks its place in each.  The best position of a list is the last one before its
first unmarked place: no unseen document scores higher than the places there
say together.  Reading stops once that is strictly below the k-th best score.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.llm.tables import staged

# Terms are runs of A-Z, a-z, 0-9 and everything beyond ASCII; only A-Z become lower case.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: Postings of a segment, which take about 100 bytes each while it is searched.
SEGMENT_POSTINGS = 1_000_000
#: Distinct terms that are searched for in one pass over the corpus.
MOST_TERMS = 200_000
_NO_ID = np.iinfo(np.int64).max


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_LETTERS).split()


def _postings(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Per document with terms: how many it has, and which of ``terms`` how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = terms_of(text.as_py())
                if found:
                    held = {terms[term]: times for term, times in Counter(found).items() if term in terms}
                    rows.append((doc_id, len(found), list(held), list(held.values())))
            columns = zip(*rows) if rows else [[]] * 4
            types = pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>")


class Segment:
    """The postings of some documents, by document and as one impact list per term."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int):
        self.ids, self.terms, self.impacts = ids, terms, impacts
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        docs = np.repeat(np.arange(len(ids)), sizes)
        order = np.lexsort([-impacts, terms])
        self.listed, self.listed_impacts = docs[order], impacts[order]
        self.place = np.empty(len(order), dtype=np.int64)
        self.place[order] = np.arange(len(order))
        self.lists = np.searchsorted(terms[order], np.arange(vocabulary + 1))

    def look_up(self, docs: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The scores of ``docs``, and their places in the lists of the ``wanted`` terms."""
        sizes = self.first[docs + 1] - self.first[docs]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.first[docs] - ends + sizes, sizes)
        held = wanted[self.terms[at]]
        sums = np.concatenate([[0], np.cumsum(np.where(held, self.impacts[at], 0))])
        return sums[ends] - sums[ends - sizes], self.place[at[held]]

    def best(self, terms: np.ndarray, most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of at least the ``most`` best documents that score ``least`` or more."""
        start, end = self.lists[terms], self.lists[terms + 1]
        start, end = start[end > start], end[end > start]
        wanted = np.zeros(len(self.lists) - 1, dtype=bool)
        wanted[terms] = True
        seen, marked = np.zeros(len(self.ids), dtype=bool), np.zeros(len(self.place) + 1, dtype=bool)
        docs, scores, depth = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), 2 * most
        while len(start):
            read = np.concatenate([self.listed[a : min(a + depth, b)] for a, b in zip(start, end)])
            new = np.unique(read[~seen[read]])
            if len(new):
                seen[new] = True
                found, places = self.look_up(new, wanted)
                marked[places] = True
                docs, scores = np.concatenate([docs, new]), np.concatenate([scores, found])
                if len(scores) >= most:
                    least = max(least, int(np.partition(scores, -most)[-most]))
                    docs, scores = docs[scores >= least], scores[scores >= least]
            # Go on to the first unmarked place of each list; used up lists add nothing.
            start = np.array([a + int(np.argmin(marked[a:b])) if not marked[a:b].all() else b for a, b in zip(start, end)])
            bound = int(self.listed_impacts[start[start < end] - 1].sum())
            start, end = start[start < end], end[start < end]
            if bound < least:
                break
            depth *= 2
        return self.ids[docs], scores


def _best_of_task(items: list[tuple[int | None, np.ndarray]], weights: np.ndarray, docs: int, words: int, most: int):
    """A function for ``mapInArrow`` that finds the best documents of a task, segment by segment."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(items)
        for segment in _segments(batches, weights, docs, words):
            for i, (_, terms) in enumerate(items):
                ids, scores = best[i]
                least = max(1, int(scores[-1])) if len(scores) == most else 1
                more = segment.best(terms, most, least)
                ids, scores = np.concatenate([ids, more[0]]), np.concatenate([scores, more[1]])
                order = np.lexsort([ids, -scores])[:most]
                order = order[scores[order] > 0]
                best[i] = ids[order], scores[order]
        for (item, _), (ids, scores) in zip(items, best):
            columns = [pa.array([item] * len(ids), pa.int64()), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score"])

    return search


def _segments(batches: Iterator[pa.RecordBatch], weights: np.ndarray, docs: int, words: int) -> Iterator[Segment]:
    held, size = [], 0

    def segment() -> Segment:
        ids, n, sizes, terms, times = map(np.concatenate, zip(*held))
        length = np.repeat(10 + 90 * n * docs // words, sizes)
        impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length))
        return Segment(ids, sizes, terms, impacts, len(weights))

    for batch in batches:
        rows = max(1, SEGMENT_POSTINGS * batch.num_rows // max(1, len(batch["terms"].flatten())))
        for part in (batch.slice(first, rows) for first in range(0, batch.num_rows, rows)):
            terms = part["terms"].flatten().to_numpy()
            sizes = part["terms"].value_lengths().to_numpy()
            held.append((part["doc_id"].fill_null(_NO_ID).to_numpy(), part["n"].to_numpy(), sizes, terms, part["times"].flatten().to_numpy().astype(np.int64)))
            size += len(terms)
            if size >= SEGMENT_POSTINGS:
                yield segment()
                held, size = [], 0
    if size:
        yield segment()


def _blocks(items: DataFrame) -> Iterator[dict[int | None, set[bytes]]]:
    """The distinct terms of each item, for as many items at a time as one pass takes."""
    found, size = defaultdict(set), 0
    for row in items.select(F.col("item_id").cast("long"), "text").orderBy("item_id").toLocalIterator():
        if size > MOST_TERMS and row.item_id not in found:
            yield found
            found, size = defaultdict(set), 0
        new = set(terms_of(row.text)) - found[row.item_id]
        found[row.item_id] |= new
        size += len(new)
    if found:
        yield found


def best_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` highest-scoring ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, ``rank`` from 1, doc_id and ``score``.  Equal scores go by
    doc_id, a missing one last; documents that score nothing are left out, so
    that items without a known term have no rows.  Rows of ``items`` that share
    an item_id are one item with the terms of all.  Repeated rows of ``docs``
    are documents of their own.  Items are read in blocks, each of which takes
    one pass over the documents.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in _blocks(items):
        numbers = {term: i for i, term in enumerate(sorted(set().union(*block.values())))}
        postings = staged(_postings(docs, numbers), "postings")
        size = postings.agg(F.count("*").alias("docs"), F.sum("n").alias("words")).first()
        if not numbers or not size.docs:
            continue
        held = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # at most MOST_TERMS and an item's
        common = np.array([held.get(i, 0) for i in range(len(numbers))])
        weights = np.floor(1000 * np.log((2.0 * size.docs + 2) / (2.0 * common + 1))).astype(np.int64)
        wanted = [(item, np.array(sorted(numbers[term] for term in terms), dtype=np.int64)) for item, terms in block.items()]
        search = _best_of_task(wanted, weights, size.docs, size.words, most)
        found = found.union(postings.mapInArrow(search, "item_id long, doc_id long, score long"))
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
