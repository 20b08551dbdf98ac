"""Tables that a stream keeps up to date, as parquet folders.

Each micro-batch writes one folder: its own rows merged with those of some
folders before it, like the carries of a binary counter.  Batch 0 stands alone,
batch 1 takes in batch 0, batch 2 stands alone, batch 3 takes in all before it.
So after n batches the table is at most log2(n) + 1 folders, a row is written
again at most log2(n) times, and the number of a batch alone tells which folders
hold the table.  Folders that were taken in stay for readers that still use them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chirpflow.streaming.io import BATCH, is_complete, write_batch


def folders(batches: int) -> list[int]:
    """The batches whose folders hold the rows of the first ``batches`` ones, newest first."""
    found = []
    while batches:
        found.append(batches - 1)
        batches &= batches - 1
    return found


@dataclass(frozen=True)
class MergedTable:
    """A table under ``path`` whose rows are combined by ``merge``.

    ``merge`` gets the rows of several batches and returns what they amount to,
    such as sums or the newest row of each key.  It must give the same whether
    all rows are merged at once or in parts.
    """

    path: str
    merge: Callable[[DataFrame], DataFrame]

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Merge the rows of a micro-batch into the table; a repeated batch changes nothing."""
        first = (batch_id + 1) & batch_id
        earlier = [batch for batch in folders(batch_id) if batch >= first]
        merged = self.merge(rows)
        if earlier:
            merged = self.merge(merged.unionByName(self._stored(rows.sparkSession, earlier)))
        write_batch(merged, self.path, batch_id)

    def read(self, spark: SparkSession, batches: int | None = None) -> DataFrame:
        """The table after its first ``batches`` micro-batches (at least one), or after all."""
        return self.merge(self._stored(spark, folders(self.written(spark) if batches is None else batches)))

    def written(self, spark: SparkSession) -> int:
        """How many micro-batches the table holds, found in few looks as none is left out."""
        beyond = 1
        while is_complete(spark, f"{self.path}/{BATCH}={beyond - 1}"):
            beyond *= 2
        low, high = beyond // 2, beyond - 1
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if is_complete(spark, f"{self.path}/{BATCH}={middle - 1}") else (low, middle - 1)
        return low

    def _stored(self, spark: SparkSession, batches: list[int]) -> DataFrame:
        return spark.read.parquet(*[f"{self.path}/{BATCH}={batch}" for batch in batches])
