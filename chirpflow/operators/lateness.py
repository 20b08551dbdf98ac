"""Late records: a record time well behind the newest time seen before it.

The newest earlier time of a log partition is a running maximum over
offsets.  A window over a whole log partition would put that partition in
one task, so offsets are cut into fixed chunks: each chunk's maximum is
taken, chunk maxima are carried forward over the (much shorter) chunk
list, and the running maximum inside each chunk starts from that carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.sources.logs import distinct_records

CHUNK_OFFSETS = 1 << 16


def late_records(records: DataFrame, delay: str = "1 minute", chunk: int = CHUNK_OFFSETS) -> DataFrame:
    """Records whose rec_ts is more than ``delay`` before the newest earlier rec_ts of their partition."""
    recs = distinct_records(records.select("topic", "rec_partition", "rec_offset", "rec_ts")).withColumn(
        "_chunk", F.floor(F.col("rec_offset") / F.lit(chunk))
    )
    part = ["topic", "rec_partition"]
    chunk_max = recs.groupBy(*part, "_chunk").agg(F.max("rec_ts").alias("_cmax"))
    earlier_chunks = Window.partitionBy(*part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select(*part, "_chunk", F.max("_cmax").over(earlier_chunks).alias("_carry"))
    earlier = Window.partitionBy(*part, "_chunk").orderBy("rec_offset").rowsBetween(Window.unboundedPreceding, -1)
    running = recs.withColumn("_inner", F.max("rec_ts").over(earlier))
    high = F.greatest(F.col("_inner"), F.col("_carry"))
    joined = running.join(carry, [*part, "_chunk"], "left").withColumn("high_ts", high)
    lag = (F.unix_micros("high_ts") - F.unix_micros("rec_ts")) / F.lit(1_000_000.0)
    late = joined.where(F.col("high_ts") > F.col("rec_ts") + F.expr(f"INTERVAL {delay}"))
    return late.select("rec_partition", "rec_offset", "rec_ts", "high_ts", lag.alias("lag_seconds"))


# Reference SQL (DuckDB, tables as views) stating what the late-record report returns.
LATE_RECORD_REPORT_SQL = """
SELECT rec_partition, rec_offset, rec_ts, high_ts,
       (epoch_us(high_ts) - epoch_us(rec_ts)) / 1000000.0 AS lag_seconds
FROM (
  SELECT *, max(rec_ts) OVER (PARTITION BY topic, rec_partition ORDER BY rec_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts
  FROM (SELECT DISTINCT topic, rec_partition, rec_offset, rec_ts FROM like_log)
)
WHERE high_ts > rec_ts + INTERVAL 1 MINUTE
"""
