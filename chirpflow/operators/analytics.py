"""Conference-level reports over posts and likes, exact and approximate."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.windows import WINDOW
from chirpflow.plans.sequence import rank_within_groups


def utc_day(ts: str) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86_400)).cast("int"))


def conference_post_count(posts: DataFrame) -> DataFrame:
    """Post records per conference; reposts and re-published versions all count."""
    return (
        posts.where(F.col("conference").isNotNull())
        .groupBy("conference")
        .agg(F.count(F.lit(1)).alias("post_count"))
    )


def daily_activity(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Per UTC day and conference: posts, likes and distinct liked tweets."""
    day = utc_day("rec_ts")
    p = (
        posts.where(F.col("conference").isNotNull())
        .groupBy(day.alias("day"), "conference")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    lk = (
        likes.where(F.col("conference").isNotNull())
        .groupBy(day.alias("day"), "conference")
        .agg(F.count(F.lit(1)).alias("likes"), F.count_distinct("tweet_id").alias("liked_tweets"))
    )
    both = p.join(lk, ["day", "conference"], "full")
    return both.select(
        "day",
        "conference",
        F.coalesce("posts", F.lit(0)).alias("posts"),
        F.coalesce("likes", F.lit(0)).alias("likes"),
        F.coalesce("liked_tweets", F.lit(0)).alias("liked_tweets"),
    )


def author_like_totals(likes: DataFrame) -> DataFrame:
    """Authors ranked within each conference by likes on their posts.

    Ties go to the author first in code-point order (Spark compares strings
    by UTF-8 bytes, which is the same order).
    """
    totals = (
        likes.where(F.col("conference").isNotNull() & F.col("author").isNotNull())
        .groupBy("conference", "author")
        .agg(F.count(F.lit(1)).alias("likes"), F.count_distinct("tweet_id").alias("tweets"))
    )
    ranked = rank_within_groups(totals, ["conference"], [F.col("likes").desc(), F.col("author")])
    return ranked.select("conference", "author", "likes", "tweets", F.col("rank").cast("bigint"))


def hashtag_like_totals(likes: DataFrame) -> DataFrame:
    """Likes and distinct liked tweets per (conference, secondary hashtag)."""
    return (
        likes.where(F.col("hashtag").isNotNull())
        .groupBy("conference", "hashtag")
        .agg(F.count(F.lit(1)).alias("likes"), F.count_distinct("tweet_id").alias("tweets"))
    )


def tweet_like_summary(likes: DataFrame, latest: DataFrame, size: str = WINDOW) -> DataFrame:
    """Per liked tweet: likes, windows, peak window count, first/last like, latest text/author."""
    per_window = likes.groupBy(F.window("rec_ts", size).getField("start").alias("ws"), "conference", "tweet_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("rec_ts").alias("t0"), F.max("rec_ts").alias("t1")
    )
    per_tweet = per_window.groupBy("tweet_id").agg(
        F.sum("n").alias("likes"),
        F.count_distinct("ws").alias("windows"),
        F.max("n").alias("peak_count"),
        F.min("t0").alias("first_like_ts"),
        F.max("t1").alias("last_like_ts"),
    )
    return per_tweet.join(latest.select("tweet_id", "text", "author"), "tweet_id", "left")


def approx_distinct_liked(likes: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Per UTC day and conference: likes, and distinct liked tweets from a theta sketch.

    The sketch keeps at most 2^lg_entries hashes per group, is exact below
    that many distinct tweets and has a relative standard error of about
    2^(-lg_entries/2) above it (0.8% for the default).  Ids carry a prefix, as
    sketches leave out empty strings.
    """
    return (
        likes.where(F.col("conference").isNotNull())
        .groupBy(utc_day("rec_ts").alias("day"), "conference")
        .agg(
            F.count(F.lit(1)).alias("likes"),
            F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("#"), "tweet_id"), lg_entries)).alias("distinct_tweets"),
        )
    )


def _frequent_items(k: int):
    """Misra-Gries summary of one task's tweet ids, at most ``k`` counters.

    Each Arrow batch is counted exactly and merged into the counters; when
    more than k remain, the (k+1)-th largest count is subtracted from all
    and non-positive counters are dropped.  A counter then underestimates
    its tweet's count by at most (rows seen) / (k + 1).  The task's row
    count is emitted with a null tweet id.
    """

    def run(batches):
        counters: dict[str, int] = {}
        seen = 0
        for pdf in batches:
            seen += len(pdf)
            for key, c in pdf["tweet_id"].value_counts().items():
                counters[key] = counters.get(key, 0) + int(c)
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {key: c - cut for key, c in counters.items() if c > cut}
        keys = [None, *counters]
        yield pd.DataFrame({"tweet_id": keys, "c": [seen, *counters.values()]})

    return run


def heavy_hitters(likes: DataFrame, phi: float = 0.01) -> DataFrame:
    """Tweets holding at least ``phi`` of all likes, from one bounded-memory pass.

    Every task summarises its likes in at most k = ceil(10 / phi) counters
    (:func:`_frequent_items`); summing the summaries underestimates each
    tweet by at most N / (k + 1) <= phi * N / 10.  Reporting estimates of
    at least 0.9 * phi * N therefore keeps every tweet with phi * N likes
    or more and none with fewer than phi * N / 2.  At most k rows per task
    meet in the final aggregation.
    """
    k = math.ceil(10 / phi)
    summaries = likes.select("tweet_id").mapInPandas(_frequent_items(k), "tweet_id string, c long")
    merged = summaries.groupBy("tweet_id").agg(F.sum("c").alias("likes"))
    total = merged.where(F.col("tweet_id").isNull()).select("likes").scalar()
    return merged.where(
        F.col("tweet_id").isNotNull() & (F.col("likes") >= F.lit(0.9 * phi) * total)
    ).select("tweet_id", "likes", (F.col("likes") / total).alias("share"))


def window_count_quantiles(counts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per conference: number of windows and p50/p90/p99 of window like counts.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most 1/accuracy.
    """
    q = F.percentile_approx("like_count", [0.5, 0.9, 0.99], accuracy)
    stats = (
        counts.where(F.col("conference").isNotNull())
        .groupBy("conference")
        .agg(F.count(F.lit(1)).alias("windows"), q.alias("q"))
    )
    return stats.select(
        "conference",
        "windows",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )
