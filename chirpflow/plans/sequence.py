"""Dense, gap-free numbering of a large table in a total order.

Spark numbers rows only inside one window partition; an unpartitioned
``row_number()`` would pull the whole table into one task.  Instead the
rows are cut into buckets of about equal size in the order, rows are
numbered inside their bucket, and the bucket sizes are turned into
starting offsets.

A row's bucket is a pure function of its values: the boundaries are
sampled keys fixed once, before the plan is built.  Both uses of the
buckets (sizes and numbering) therefore agree even though Spark plans and
runs them separately and may re-run either after losing an executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.session import shuffle_partitions


def bucket_of(key: Column, bounds: list[Column]) -> Column:
    """Number of boundaries <= key, found by a balanced CASE tree.

    ``key`` and the boundaries are structs of the order columns, compared
    field by field; each row costs about log2(len(bounds)) comparisons.
    """

    def search(lo: int, hi: int) -> Column:
        # bounds[lo:hi] are undecided; lo boundaries are known to be <= key.
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key < bounds[mid], search(lo, mid)).otherwise(search(mid + 1, hi))

    return search(0, len(bounds))


def bucket_bounds(df: DataFrame, order: Sequence[str], buckets: int, per_bucket: int = 20) -> list[Column]:
    """Boundaries cutting ``df`` into about ``buckets`` equal parts in ``order``.

    The keys with the smallest hashes form a uniform sample of about
    ``per_bucket`` keys per bucket, taken in one pass as a per-task top-k.
    Sorted, every ``per_bucket``-th key becomes a boundary, so even a value
    of the leading column shared by a large share of the rows is split by
    the following columns.  Only the sample (bounded by ``buckets``)
    reaches the driver.
    """
    if buckets <= 1:
        return []
    keys = [F.col(c) for c in order]
    sample = df.select(*keys).orderBy(F.xxhash64(*keys)).limit(buckets * per_bucket).collect()
    sample.sort(key=lambda row: tuple((v is not None, v) for v in row))
    step = max(1, len(sample) // buckets)
    types = {f.name: f.dataType for f in df.schema.fields}
    bounds, last = [], None
    for row in sample[step::step][: buckets - 1]:
        key = tuple(row)
        if key == last:
            continue
        last = key
        bounds.append(F.struct(*[F.lit(v).cast(types[c]).alias(c) for c, v in zip(order, key)]))
    return bounds


def number_in_order(
    df: DataFrame,
    order: Sequence[str],
    name: str = "seq",
    distinct_on: Sequence[str] | None = None,
    buckets: int | None = None,
    descending: bool = False,
    keys_from: DataFrame | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``name``: the rank from 1 of each row in ``order``, without gaps.

    ``order`` must identify a row.  With ``distinct_on``, rows equal in
    those columns are exact copies (equal in ``order`` too) and are kept
    once.  With ``descending`` the last row in ``order`` gets 1.

    ``keys_from`` may hold the same rows as ``df`` before costly derived
    columns were added (with the ``order`` and ``distinct_on`` columns);
    the boundary sampling and the bucket sizes then read it instead.
    ``sample_from`` may be any cheaper frame with the ``order`` columns whose
    keys are spread like those of ``df``; boundaries only balance the
    buckets, so they need not come from the very same rows.
    """
    n = buckets or shuffle_partitions(df.sparkSession)
    source = df if keys_from is None else keys_from
    sampled = source if sample_from is None else sample_from.select(*order).na.drop()
    bounds = bucket_bounds(sampled, order, n)
    bucket = bucket_of(F.struct(*[F.col(c) for c in order]), bounds)
    bucketed = df.withColumn("_bucket", bucket)
    # Hash-partitioning on the bucket serves the de-duplication, the bucket
    # sizes and the numbering window without further shuffles.
    bucketed = bucketed.repartition("_bucket")
    if distinct_on:
        # Copies are equal in every column, so a plain distinct removes them
        # with a hash aggregate (no sort-based first() over wide columns).
        # Bucket sizes need only the identifying columns, which lets the
        # optimizer drop every other column (and its computation) there.
        keys = source.select(*dict.fromkeys([*order, *distinct_on]))
        ids = keys.withColumn("_bucket", bucket).select("_bucket", *distinct_on).distinct()
        bucketed = bucketed.distinct()
    else:
        ids = source.select(*order).withColumn("_bucket", bucket)
    sizes = ids.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket")
    before = Window.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    # At most n rows: a bounded table, safe to order globally and broadcast.
    offsets = sizes.select(
        "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")
    )
    row_order = [F.col(c).desc() if descending else F.col(c) for c in order]
    inside = Window.partitionBy("_bucket").orderBy(*row_order)
    numbered = bucketed.withColumn("_rank", F.row_number().over(inside))
    numbered = numbered.join(F.broadcast(offsets), "_bucket")
    return numbered.withColumn(name, F.col("_before") + F.col("_rank")).drop(
        "_bucket", "_rank", "_before"
    )


def rank_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... within each group in ``order``, without ties.

    For groups that may be very large (a handful of conferences sharing
    all rows), a window partitioned by the group would run each group in
    one task.  Here rows are range-partitioned on (groups, order) and
    sorted; each partition's rows are numbered, and per-partition group
    sizes give the offsets.  The sorted rows are checkpointed to the shared
    checkpoint folder so that the sizes and the numbering read the very
    same partitions.  Null group values form their own group.
    """
    from chirpflow.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    n = partitions or shuffle_partitions(df.sparkSession)
    keys = [*[F.col(g) for g in groups], *order]
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (range partition, group) pair: at most partitions + groups rows.
    offsets = sizes.select(
        *[F.col(g).alias(f"_g_{g}") for g in groups],
        F.col("_part").alias("_o_part"),
        "_first",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
    )
    cond = F.col("_part") == F.col("_o_part")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    numbered = tagged.join(offsets, cond)
    return numbered.withColumn(
        name, F.col("_before") + F.col("_row") - F.col("_first") + F.lit(1)
    ).drop("_part", "_row", "_first", "_before", "_o_part", *[f"_g_{g}" for g in groups])
