"""Taking each record of a message log once, with state that stays small.

A log numbers the records of a partition without gaps, so the offsets seen so far
are a few ranges.  They are kept per stretch of 65,536 offsets: a partition
is spread over many groups, and a stretch that was read whole is a single range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STRETCH_BITS = 16


def unseen(offsets: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which ``offsets`` lie in none of the sorted ranges ``first`` to ``last``."""
    before = np.searchsorted(first, offsets, side="right")
    return offsets > np.concatenate([[np.iinfo(np.int64).min], last])[before]


def with_offsets(offsets: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with new ``offsets`` added; neighbours become one range."""
    starts, ends = np.sort(np.concatenate([first, offsets])), np.sort(np.concatenate([last, offsets]))
    gap = starts[1:] > ends[:-1] + 1
    return starts[np.concatenate([[True], gap])], ends[np.concatenate([gap, [True]])]


def first_copies(records: DataFrame) -> DataFrame:
    """The streaming ``records`` without those whose position came before, also in earlier batches.

    Positions (topic, rec_partition, rec_offset) are never null.  Give it all
    records of the log, as those left out would tear the ranges apart, and of
    their other columns only strings and whole numbers that are never null.
    """
    columns = records.columns

    def fresh(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, last = (np.array(side, dtype=np.int64) for side in (state.get if state.exists else ([], [])))
        for batch in batches:
            batch = batch.drop_duplicates("rec_offset")
            batch = batch[unseen(batch["rec_offset"].to_numpy(), first, last)]
            if len(batch):
                first, last = with_offsets(batch["rec_offset"].to_numpy(), first, last)
                yield batch[columns]
        state.update((first.tolist(), last.tolist()))

    stretches = records.withColumn("_stretch", F.shiftright("rec_offset", STRETCH_BITS))
    return stretches.groupBy("topic", "rec_partition", "_stretch").applyInPandasWithState(
        fresh, T.StructType(records.schema.fields), "first array<long>, last array<long>", "append", GroupStateTimeout.NoTimeout
    )
