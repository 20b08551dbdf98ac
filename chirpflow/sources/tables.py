"""Readers for the landed tables, always with an explicit schema.

A dataset folder holds one parquet table per name (``<name>.parquet``).
Readers never infer schemas, so a malformed file fails loudly instead of
silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A captured message log (tweet_log, like_log, analytics_log)."""
    return spark.read.schema(schemas.TOPIC_RECORD).parquet(table_path(root, name))


def read_raw_posts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.RAW_POST).parquet(table_path(root, "raw_posts"))


def read_like_requests(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.LIKE_REQUEST).parquet(table_path(root, "like_requests"))


def read_request_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Which viewer sent each web request."""
    return spark.read.schema("request_id long, viewer_id long").parquet(table_path(root, "request_viewers"))


def read_session_catalog(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.CATALOG_ROW).parquet(table_path(root, "session_catalog"))


def read_post_prefixes(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.POST_PREFIX).parquet(table_path(root, "post_prefixes"))


def read_catalog_json(spark: SparkSession, path: str, conference: str) -> DataFrame:
    """One conference's session catalog landed as a JSON array of sessions."""
    sessions = spark.read.schema(schemas.CATALOG_SESSION).option("multiLine", True).json(path)
    return sessions.withColumn("conference", F.lit(conference))


def read_raw_posts_json(spark: SparkSession, path: str) -> DataFrame:
    """Raw posts landed by the live feed as JSON lines."""
    return spark.read.schema(schemas.RAW_POST).json(path)
