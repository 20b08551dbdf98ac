"""Explicit schemas and fixed vocabularies shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Conference terms the live feed tracks, compared in lower case.
TRACKED_TERMS = ("oraclecode", "javaone", "oow17")

# Field names of a post or like event on the wire, in their usual order.
EVENT_FIELDS = (
    "eventType",
    "text",
    "tweetId",
    "isARetweet",
    "author",
    "tagFilter",
    "hashtag",
    "language",
    "createdAt",
    "originalTweetId",
)

# Wire field -> column name used inside the library.
EVENT_COLUMNS = {
    "eventType": "event_type",
    "text": "text",
    "tweetId": "tweet_id",
    "isARetweet": "is_retweet_flag",
    "author": "author",
    "tagFilter": "conference",
    "hashtag": "hashtag",
    "language": "language",
    "createdAt": "created_at",
    "originalTweetId": "original_tweet_id",
}

POST_EVENT_TYPE = "tweetEvent"
LIKE_EVENT_TYPE = "tweetLikeEvent"
LIKE_REQUEST_MARKER = "tweetLike"

# Message-log topics.
TWEETS_TOPIC = "tweets"
LIKES_TOPIC = "tweet-likes"
COUNTS_TOPIC = "tweet-counts"
BOARDS_TOPIC = "top3-likes"

TOPIC_RECORD = T.StructType(
    [
        T.StructField("rec_key", T.BinaryType()),
        T.StructField("rec_value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("rec_partition", T.IntegerType()),
        T.StructField("rec_offset", T.LongType()),
        T.StructField("rec_ts", T.TimestampType()),
    ]
)

RAW_POST = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("timestamp_ms", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("screen_name", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "retweeted_status",
            T.StructType([T.StructField("id", T.LongType()), T.StructField("id_str", T.StringType())]),
        ),
        T.StructField(
            "entities",
            T.StructType(
                [
                    T.StructField(
                        "hashtags",
                        T.ArrayType(T.StructType([T.StructField("text", T.StringType())])),
                    )
                ]
            ),
        ),
    ]
)

LIKE_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("server", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

PARTICIPANT = T.StructType(
    [T.StructField("firstName", T.StringType()), T.StructField("lastName", T.StringType())]
)

CATALOG_SESSION = T.StructType(
    [
        T.StructField("sessionID", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("participants", T.ArrayType(PARTICIPANT)),
    ]
)

CATALOG_ROW = T.StructType(CATALOG_SESSION.fields + [T.StructField("conference", T.StringType())])

POST_PREFIX = T.StructType(
    [T.StructField("prefix_id", T.IntegerType()), T.StructField("prefix", T.StringType())]
)

# One slot of a leaderboard: a window like count with its tweet.
BOARD_ENTRY = T.StructType(
    [
        T.StructField("tweetId", T.StringType()),
        T.StructField("conference", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("window", T.StringType()),
    ]
)
BOARD_SLOTS = T.ArrayType(BOARD_ENTRY)
BOARD = T.StructType([T.StructField("nrs", BOARD_SLOTS)])
