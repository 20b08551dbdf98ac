"""Like counts per tweet in tumbling windows, and what is derived from them.

Windows are aligned to the Unix epoch and half-open.  A null conference is
a group of its own here; rankings and totals leave it out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.sources.logs import arrival_position

WINDOW = "20 seconds"


def window_like_count(likes: DataFrame, size: str = WINDOW) -> DataFrame:
    """Likes per (window, conference, tweet) with the position of the last like.

    ``likes`` has rec_ts, rec_partition, rec_offset, conference, tweet_id and
    optionally ``seq`` (arrival number).  ``last_pos`` is the struct
    (rec_ts, rec_partition, rec_offset) of the window's last like;
    ``last_seq`` is added when ``seq`` is present.  Partial aggregation
    before the shuffle absorbs a popular tweet's volume.
    """
    aggs = [F.count(F.lit(1)).alias("like_count"), F.max(arrival_position()).alias("last_pos")]
    if "seq" in likes.columns:
        aggs.append(F.max("seq").alias("last_seq"))
    counted = likes.groupBy(F.window("rec_ts", size).alias("w"), "conference", "tweet_id").agg(*aggs)
    return counted.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "conference",
        "tweet_id",
        "like_count",
        *(["last_seq"] if "seq" in likes.columns else []),
        "last_pos",
    )


def like_count_changelog(likes: DataFrame, size: str = WINDOW) -> DataFrame:
    """One row per like: the running count of its (window, conference, tweet).

    Needs ``seq``.  A window group spans one window of one tweet, so its
    size is bounded by the likes of a single window.
    """
    w = F.window("rec_ts", size)
    framed = likes.withColumn("window_start", w.getField("start"))
    running = Window.partitionBy("window_start", "conference", "tweet_id").orderBy("seq")
    return framed.select(
        "seq",
        "window_start",
        "conference",
        "tweet_id",
        F.row_number().over(running).cast("bigint").alias("like_count"),
    )


def count_frequency(counts: DataFrame) -> DataFrame:
    """How many windows of each tweet ended with each like count."""
    return counts.groupBy("conference", "tweet_id", "like_count").agg(
        F.count(F.lit(1)).alias("frequency")
    )


def count_frequency_per_event(counts: DataFrame) -> DataFrame:
    """How often each tweet reached each count when every like emits its count.

    A window with final count n emits 1..n, so count c is reached once by
    every window whose final count is at least c.
    """
    emitted = counts.select(
        "conference", "tweet_id", F.explode(F.sequence(F.lit(1), F.col("like_count"))).alias("c")
    )
    return emitted.groupBy("conference", "tweet_id", F.col("c").cast("bigint").alias("like_count")).agg(
        F.count(F.lit(1)).alias("frequency")
    )


def like_totals(likes: DataFrame) -> DataFrame:
    """Likes per tracked conference (the sum of its final window counts)."""
    return (
        likes.where(F.col("conference").isNotNull())
        .groupBy("conference")
        .agg(F.count(F.lit(1)).alias("like_total"))
    )


def like_totals_per_event(counts: DataFrame) -> DataFrame:
    """Sum of every emitted count: n(n+1)/2 for a window with n likes."""
    emitted = F.expr("like_count * (like_count + 1) div 2")
    return (
        counts.where(F.col("conference").isNotNull())
        .groupBy("conference")
        .agg(F.sum(emitted).alias("like_total"))
    )


def likes_per_tweet(likes: DataFrame) -> DataFrame:
    """All-time likes per (conference, tweet); a null conference is kept."""
    return likes.groupBy("conference", "tweet_id").agg(F.count(F.lit(1)).alias("like_count"))
