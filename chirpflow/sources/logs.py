"""Message-log records: de-duplication and one total arrival order.

A record is identified by (topic, rec_partition, rec_offset); capture
retries may store it more than once, always as an exact copy.  Offsets only
order one partition, so the arrival order across partitions is
(rec_ts, rec_partition, rec_offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.plans.sequence import number_in_order

RECORD_ID = ("topic", "rec_partition", "rec_offset")
ARRIVAL = ("rec_ts", "rec_partition", "rec_offset")


def distinct_records(records: DataFrame) -> DataFrame:
    """Each record once, whatever the number of stored copies."""
    # Copies are equal in every column: distinct is a hash aggregate.
    return records.distinct()


def arrival_position(prefix: str = "") -> F.Column:
    """A comparable struct giving a record's place in the arrival order."""
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in ARRIVAL])


def with_arrival_seq(records: DataFrame, name: str = "seq", raw: DataFrame | None = None) -> DataFrame:
    """Each record once, numbered 1..n in (rec_ts, rec_partition, rec_offset) order.

    ``raw`` is the undecoded log the records come from, if they carry
    decoded columns; sampling and counting then skip the decoding.
    """
    return number_in_order(records, ARRIVAL, name=name, distinct_on=RECORD_ID, keys_from=raw)


def topic_record_scan(records: DataFrame) -> DataFrame:
    """Every record once with its value size and its arrival number."""
    narrow = records.select(
        "topic",
        "rec_partition",
        "rec_offset",
        "rec_ts",
        F.octet_length("rec_value").cast("int").alias("value_bytes"),
    )
    return with_arrival_seq(narrow)


# Reference SQL (DuckDB, tables as views) stating what topic_record_scan returns.
TOPIC_RECORD_SCAN_SQL = """
SELECT topic, rec_partition, rec_offset, rec_ts,
       CAST(octet_length(rec_value) AS INTEGER) AS value_bytes,
       row_number() OVER (ORDER BY rec_ts, rec_partition, rec_offset) AS seq
FROM (SELECT DISTINCT topic, rec_partition, rec_offset, rec_ts, rec_value FROM like_log)
"""
