"""What viewers missed: the most liked posts that came out since their last visit.

The posts of a conference are numbered by age and put into blocks, these into
larger blocks and so on, and each block keeps its most liked posts.  All posts
after a given one are then a few blocks of each size, so a viewer meets few
rows, however many posts are new to them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.plans.asof import with_current_version
from chirpflow.plans.sequence import rank_within_groups
from chirpflow.plans.skew import salted_join

#: Blocks that make up a block of the next size.
FAN_IN = 16


def _most_liked(rows: DataFrame, group: list[str], n: int) -> DataFrame:
    best = Window.partitionBy(*group).orderBy(F.col("likes").desc(), "tweet_id")
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)


def _key(*parts: str | Column) -> Column:
    return F.concat_ws(" ", *parts)


def _blocks(numbered: DataFrame, sizes: int, n: int) -> DataFrame:
    """``block_key``, ``tweet_id`` and ``likes`` of the ``n`` most liked posts of every block of every size."""
    level = numbered.select("conference", (F.col("number") - 1).alias("block"), "tweet_id", "likes")
    found = []
    for size in range(sizes + 1):
        found.append(level.select(_key(F.lit(size), "block", "conference").alias("block_key"), "tweet_id", "likes"))
        larger = level.withColumn("block", F.floor(F.col("block") / FAN_IN))
        level = _most_liked(larger, ["conference", "block"], n).drop("rank").checkpoint()
    return reduce(DataFrame.union, found)


def _blocks_after(seen: Column, sizes: int) -> Column:
    """The blocks that together hold all posts but the first ``seen``: structs of ``size`` and ``block``."""
    parts, start = [], seen
    for size in range(sizes + 1):
        after = F.ceil(start / FAN_IN)
        # The largest block holds all posts; it is left whole only if none was seen.
        end = after * FAN_IN if size < sizes else F.lit(1)
        blocks = F.when(start < end, F.sequence(start, (end - 1).cast("long"))).otherwise(F.array().cast("array<long>"))
        parts.append(F.arrays_zip(F.array_repeat(F.lit(size), F.size(blocks)).alias("size"), blocks.alias("block")))
        start = after
    return F.concat(*parts)


def missed_posts(posts: DataFrame, follows: DataFrame, n: int = 3) -> DataFrame:
    """Per viewer and followed conference, the ``n`` most liked posts after ``last_seen``, ranked.

    ``posts`` has ``conference``, ``tweet_id`` (once each), ``first_ts`` and
    ``likes``; ``follows`` has ``viewer_id``, ``conference`` and ``last_seen``.  Nothing in
    them is null.  Equal likes go by tweet id; viewers without new posts have no row.
    """
    numbered = rank_within_groups(posts, ["conference"], [F.col("first_ts"), F.col("tweet_id")], "number")
    newest = numbered.agg(F.max("number")).first()[0] or 0
    sizes = 1
    while FAN_IN**sizes < newest:
        sizes += 1
    # How many posts there were at the last visit: the number of the newest one by then, or 0.
    none_yet = numbered.select("conference", F.lit("0001-01-01").cast("timestamp").alias("first_ts"), F.lit(0).alias("number")).distinct()
    versions = numbered.select("conference", "first_ts", "number").union(none_yet)
    visits = with_current_version(follows, versions, "conference", "last_seen", ["first_ts", "number"])
    visits = visits.select("viewer_id", "conference", F.col("version.number").cast("long").alias("seen"))
    visits = visits.withColumn("place", _key("seen", "conference")).checkpoint()

    # Viewers who left at the same point miss the same posts.
    places = visits.select("place", "conference", "seen").distinct()
    asked = places.withColumn("part", F.explode(_blocks_after(F.col("seen"), sizes)))
    asked = asked.select("place", _key("part.size", "part.block", "conference").alias("block_key"))
    boards = _most_liked(salted_join(asked, _blocks(numbered, sizes, n), "block_key", ["place"]), ["place"], n)
    missed = salted_join(visits, boards.select("place", "rank", "tweet_id", "likes"), "place", ["viewer_id"])
    return missed.select("viewer_id", "conference", "rank", "tweet_id", "likes")


def catch_up_messages(missed: DataFrame, latest: DataFrame) -> DataFrame:
    """One message per viewer: ``posts``, by conference and rank, with their latest text and author."""
    worded = salted_join(missed, latest.select("tweet_id", "text", "author"), "tweet_id", ["viewer_id"])
    post = F.struct("conference", "rank", "tweet_id", "likes", "text", "author")
    return worded.groupBy("viewer_id").agg(F.sort_array(F.collect_list(post)).alias("posts"))
