"""Decoding of the post and like logs into typed events.

Bad records never stop a job: each record gets a status, and only
``valid`` ones carry event fields.  Decoding runs before de-duplication so
that the shuffle that removes capture copies moves typed columns, not raw
bytes.  Copies of a record are equal in every column, so a plain
``distinct`` (a hash aggregate with map-side combining) removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.events import VALID, with_decoded_event

POST_FIELDS = (
    "event_type",
    "tweet_id",
    "text",
    "author",
    "conference",
    "hashtag",
    "language",
    "created_at",
    "is_retweet",
    "is_retweet_flag",
    "original_tweet_id",
)

TWEET_DECODE_COLUMNS = (
    "rec_partition",
    "rec_offset",
    "status",
    "event_type",
    "tweet_id",
    "text",
    "author",
    "conference",
    "hashtag",
    "language",
    "created_at",
    "is_retweet",
    "original_tweet_id",
)


def decoded_posts(records: DataFrame) -> DataFrame:
    """Every post-log record once, with its status and decoded fields."""
    decoded = with_decoded_event(records)
    keep = ["topic", "rec_partition", "rec_offset", "rec_ts", "status", *POST_FIELDS]
    return decoded.select(*keep).distinct()


def tweet_record_decode(records: DataFrame) -> DataFrame:
    """One row per post-log record: status and, when valid, the event fields."""
    return decoded_posts(records).select(*TWEET_DECODE_COLUMNS)


def valid_posts(records: DataFrame, require_tweet_id: bool = True) -> DataFrame:
    """Valid post events with their record position, each record once."""
    posts = decoded_posts(records).where(F.col("status") == VALID)
    if require_tweet_id:
        posts = posts.where(F.col("tweet_id").isNotNull())
    return posts.drop("status")


LIKE_FIELDS = ("tweet_id", "conference", "author", "text", "hashtag")


def decoded_likes(records: DataFrame, dedupe: bool = True, fields: tuple[str, ...] = LIKE_FIELDS) -> DataFrame:
    """Every like-log record with status, key text and the requested like fields.

    Asking only for the fields a job needs keeps the de-duplication
    shuffle narrow (post texts are by far the widest column).
    """
    decoded = with_decoded_event(records, require_tweet_id=True)
    out = decoded.select(
        "topic",
        "rec_partition",
        "rec_offset",
        "rec_ts",
        "status",
        F.col("rec_key").cast("string").alias("key"),
        *fields,
    )
    return out.distinct() if dedupe else out


def like_record_decode(records: DataFrame) -> DataFrame:
    """One row per like-log record: status, key and time, fields when valid."""
    return decoded_likes(records).select(
        "rec_partition",
        "rec_offset",
        "status",
        "key",
        F.col("rec_ts").alias("ts"),
        "tweet_id",
        "conference",
        "author",
        "text",
    )


def valid_likes(records: DataFrame, fields: tuple[str, ...] = LIKE_FIELDS) -> DataFrame:
    """Valid likes with their record position, each record once."""
    return decoded_likes(records, fields=fields).where(F.col("status") == VALID).drop("status", "key")
