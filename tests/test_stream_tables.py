"""Stored tables of streams and the ranges that tell repeated records apart."""

import tempfile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from chirpflow.streaming.copies import unseen, with_offsets
from chirpflow.streaming.merged import MergedTable, folders


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="chirpflow-tables-")


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-3, 40), min_size=1), max_size=8))
def test_ranges_hold_just_the_offsets_added(batches):
    first = last = np.array([], dtype=np.int64)
    known = set()
    for offsets in batches:
        offsets = np.unique(offsets)
        fresh = unseen(offsets, first, last)
        assert set(offsets[fresh]) == set(offsets) - known
        known |= set(offsets)
        if fresh.any():
            first, last = with_offsets(offsets[fresh], first, last)
        assert [o for a, b in zip(first, last) for o in range(a, b + 1)] == sorted(known)
        assert (first[1:] > last[:-1] + 1).all()


def test_few_folders_hold_all_batches():
    for batches in range(1, 300):
        held = folders(batches)
        assert len(held) <= batches.bit_length()
        # Each folder reaches back to where the next older one ends.
        assert [(b + 1) & b for b in held] == [b + 1 for b in held[1:]] + [0]


def test_merged_table_equals_the_sum_of_its_batches(spark, scratch):
    table = MergedTable(f"{scratch}/sums", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    assert table.written(spark) == 0
    expected = {}
    for number in range(7):
        rows = [(None, 1), ("a", number), (f"k{number % 3}", 10)] if number != 4 else []
        for _ in range(2):  # a batch that is repeated after a failure counts once
            table.add(spark.createDataFrame(rows, "k string, n long"), number)
        for key, n in rows:
            expected[key] = expected.get(key, 0) + n
        assert table.written(spark) == number + 1
        assert dict(map(tuple, table.read(spark).collect())) == expected
    assert dict(map(tuple, table.read(spark, 1).collect())) == {None: 1, "a": 0, "k0": 10}
