"""History of the message logs: typed tables that outlive the logs' own records.

Runs are numbered from 0.  Each adds the records that no earlier run has stored;
a run that was broken off is started again under its own number before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chirpflow.functions.events import VALID, with_decoded_event
from chirpflow.schemas import EVENT_COLUMNS
from chirpflow.sources.logs import distinct_records
from chirpflow.streaming.io import BATCH, is_complete

POSITION = ["log", "rec_partition", "rec_offset"]
_PLACE = "log string, rec_partition int, rec_offset bigint, rec_ts timestamp, day date"
_EVENTS = f"{_PLACE}, {', '.join(f'{name} string' for name in EVENT_COLUMNS.values())}, of_conference string"
_REJECTED = f"{_PLACE}, topic string, rec_key binary, rec_value binary, reason string"


def _read(spark: SparkSession, path: str, columns: str) -> DataFrame:
    return spark.read.schema(f"{columns}, {BATCH} bigint").parquet(path)


def read_archive(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The archived events, and the rejected records with their reason.

    Filters on ``log``, ``day`` and ``of_conference`` read only the folders they need.
    """
    return _read(spark, f"{path}/events", _EVENTS), _read(spark, f"{path}/rejected", _REJECTED)


def _add(rows: DataFrame, path: str, run: int, columns: str, folders: list[str]) -> None:
    spark, target = rows.sparkSession, f"{path}/{BATCH}={run}"
    if is_complete(spark, target):
        return
    if run > 0:
        stored = _read(spark, path, columns).where(F.col(BATCH) < run).select(*POSITION)
        rows = rows.join(stored, POSITION, "left_anti")
    # Small folders get one file, large ones are split over several tasks.
    rows = rows.select(*T.StructType.fromDDL(columns).names).hint("rebalance", *folders)
    rows.write.mode("overwrite").partitionBy(*folders).parquet(target)


def archive_logs(posts: DataFrame, likes: DataFrame, path: str, run: int) -> None:
    """Store the records of the post and like logs that are not yet under ``path``.

    Valid ones become typed events in folders by log, UTC day and conference;
    the others are kept as they came, with the reason.
    """
    decoded = [
        with_decoded_event(distinct_records(log), require_tweet_id=name == "like").withColumn("log", F.lit(name))
        for name, log in (("post", posts), ("like", likes))
    ]
    records = decoded[0].unionByName(decoded[1]).withColumn("day", F.to_date("rec_ts"))
    # A folder name cannot tell an empty conference from a missing one, so rows keep their own.
    events = records.where(F.col("status") == VALID).withColumn("of_conference", F.col("conference"))
    rejected = records.where(F.col("status") != VALID).withColumn("reason", F.col("status"))
    _add(events, f"{path}/events", run, _EVENTS, ["log", "day", "of_conference"])
    _add(rejected, f"{path}/rejected", run, _REJECTED, ["log", "day"])


def archive_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per log, partition and day: how many records were archived and rejected, and their range of offsets."""
    events, rejected = read_archive(spark, path)
    place = [*POSITION, "day"]
    rows = events.select(*place, F.lit(True).alias("valid")).union(rejected.select(*place, F.lit(False)))
    return rows.groupBy("log", "rec_partition", "day").agg(
        F.count_if("valid").alias("archived"),
        F.count_if(~F.col("valid")).alias("rejected"),
        F.min("rec_offset").alias("first_offset"),
        F.max("rec_offset").alias("last_offset"),
    )
