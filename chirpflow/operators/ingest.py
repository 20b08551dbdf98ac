"""Raw posts from the live feed: classification, lineage and flattening."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.events import bool_to_retweet_flag, event_json
from chirpflow.functions.hashtags import last_other_tag, last_tracked_tag, mentions_tracked
from chirpflow.functions.timefmt import parse_created_at
from chirpflow.schemas import POST_EVENT_TYPE, TRACKED_TERMS, TWEETS_TOPIC
from chirpflow.streaming.io import publish_records


def post_id() -> Column:
    """The post id as text: ``id_str`` when present, else ``id``."""
    return F.coalesce(F.col("id_str"), F.col("id").cast("string"))


def original_post_id() -> Column:
    rt = F.col("retweeted_status")
    return F.coalesce(rt.getField("id_str"), rt.getField("id").cast("string"))


def post_conference(raw: DataFrame, terms: Sequence[str] = TRACKED_TERMS) -> DataFrame:
    """Each raw post with its conference: its last hashtag that is a tracked term."""
    return raw.select(
        post_id().alias("post_id"),
        last_tracked_tag(F.col("entities.hashtags"), terms).alias("conference"),
    )


def post_extra_hashtag(raw: DataFrame, terms: Sequence[str] = TRACKED_TERMS) -> DataFrame:
    """Each raw post with its last other hashtag, lower-cased."""
    return raw.select(
        post_id().alias("post_id"),
        last_other_tag(F.col("entities.hashtags"), terms).alias("hashtag"),
    )


def retweet_lineage(raw: DataFrame) -> DataFrame:
    """Each raw post marked as a repost or not, with the id it reposts."""
    is_rt = F.col("retweeted_status").isNotNull()
    return raw.select(
        post_id().alias("post_id"),
        is_rt.alias("is_retweet"),
        bool_to_retweet_flag(is_rt).alias("retweet_flag"),
        original_post_id().alias("original_tweet_id"),
    )


def tracked_post_filter(raw: DataFrame, terms: Sequence[str] = TRACKED_TERMS) -> DataFrame:
    """Raw posts that mention a tracked term in a hashtag or a word of their text."""
    return raw.where(mentions_tracked(F.col("text"), F.col("entities.hashtags"), terms))


def normalize_posts(raw: DataFrame, terms: Sequence[str] = TRACKED_TERMS) -> DataFrame:
    """Flatten raw posts into post events (one row per input row)."""
    tags = F.col("entities.hashtags")
    return raw.select(
        F.lit(POST_EVENT_TYPE).alias("event_type"),
        post_id().alias("tweet_id"),
        last_tracked_tag(tags, terms).alias("conference"),
        last_other_tag(tags, terms).alias("hashtag"),
        F.col("text"),
        F.col("user.name").alias("author"),
        F.col("lang").alias("language"),
        F.col("retweeted_status").isNotNull().alias("is_retweet"),
        original_post_id().alias("original_tweet_id"),
        F.col("created_at"),
        parse_created_at(F.col("created_at")).alias("created_ts"),
    )


def ingest_raw_posts(raw: DataFrame, terms: Sequence[str] = TRACKED_TERMS) -> tuple[DataFrame, DataFrame]:
    """Tracked raw posts as post events, and the rows quarantined for lacking an id.

    Returns ``(events, quarantine)``; quarantine rows keep the raw columns
    and a ``reason``.
    """
    tracked = tracked_post_filter(raw, terms)
    has_id = post_id().isNotNull()
    events = normalize_posts(tracked.where(has_id), terms).drop("event_type")
    quarantine = tracked.where(~has_id).withColumn("reason", F.lit("missing_id"))
    return events, quarantine


def post_event_records(events: DataFrame) -> DataFrame:
    """Post events as keyed post-log records (key tweet id, JSON value)."""
    flag = bool_to_retweet_flag(F.coalesce(F.col("is_retweet").cast("boolean"), F.lit(False)))
    value = event_json(
        F.lit(POST_EVENT_TYPE),
        F.col("text"),
        F.col("tweet_id"),
        flag,
        F.col("author"),
        F.col("conference"),
        F.col("hashtag"),
        F.col("language"),
        F.col("created_at"),
        F.col("original_tweet_id"),
    )
    return events.where(F.col("tweet_id").isNotNull()).select(
        F.col("tweet_id").alias("rec_key"), value.alias("rec_value")
    )


#: Log partitions from here on belong to generated posts, those before to live ones.
GENERATED_PARTITIONS = 1_000_000


def publish_post_events(events: DataFrame, post_log: str, run: int) -> None:
    """Add generated post events to a post log that may also hold live posts.

    ``run`` numbers the additions; a run that is already in the log is left as
    it is.  Fields that generated posts lack are written as null.
    """
    wanted = ("is_retweet", "author", "conference", "hashtag", "language", "created_at", "original_tweet_id")
    full = events.withColumns({name: F.lit(None).cast("string") for name in wanted if name not in events.columns})
    records = post_event_records(full).withColumns({"topic": F.lit(TWEETS_TOPIC), "rec_ts": F.current_timestamp()})
    publish_records(records, post_log, GENERATED_PARTITIONS + run, first_partition=GENERATED_PARTITIONS)


# Reference SQL (DuckDB, tables as views) stating what the raw-post jobs return.
POST_CONFERENCE_SQL = """
SELECT coalesce(id_str, CAST(id AS VARCHAR)) AS post_id,
       list_filter(list_transform(entities.hashtags, lambda t: lower(t.text)),
                   lambda x: x IN ('oraclecode', 'javaone', 'oow17'))[-1] AS conference
FROM raw_posts
"""

POST_EXTRA_HASHTAG_SQL = """
SELECT coalesce(id_str, CAST(id AS VARCHAR)) AS post_id,
       list_filter(list_transform(entities.hashtags, lambda t: lower(t.text)),
                   lambda x: x IS NOT NULL AND x NOT IN ('oraclecode', 'javaone', 'oow17'))[-1] AS hashtag
FROM raw_posts
"""

RETWEET_LINEAGE_SQL = """
SELECT coalesce(id_str, CAST(id AS VARCHAR)) AS post_id,
       retweeted_status IS NOT NULL AS is_retweet,
       CASE WHEN retweeted_status IS NOT NULL THEN 'y' ELSE 'n' END AS retweet_flag,
       coalesce(retweeted_status.id_str, CAST(retweeted_status.id AS VARCHAR)) AS original_tweet_id
FROM raw_posts
"""

TRACKED_POST_FILTER_SQL = r"""
SELECT coalesce(id_str, CAST(id AS VARCHAR)) AS post_id, text
FROM raw_posts
WHERE coalesce(len(list_filter(entities.hashtags,
                               lambda t: lower(t.text) IN ('oraclecode', 'javaone', 'oow17'))) > 0, false)
   OR coalesce(len(list_filter(regexp_split_to_array(lower(text), '[^\p{L}\p{N}_]+'),
                               lambda w: w IN ('oraclecode', 'javaone', 'oow17'))) > 0, false)
"""
