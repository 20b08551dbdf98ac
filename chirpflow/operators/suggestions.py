"""Which tweets share their viewers, to suggest further posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.operators.reach import with_viewers
from chirpflow.plans.skew import salted_join
from chirpflow.session import checkpoint_root, shuffle_partitions


def _first(rows: DataFrame, groups: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group, with their ``rank``; each task drops the rest before the shuffle."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= n)


def _most_alike(pairs: DataFrame, n: int) -> DataFrame:
    overlap = F.col("shared") / (F.col("viewers") + F.col("other_viewers") - F.col("shared"))
    order = [F.desc("overlap"), F.desc("shared"), F.col("other")]
    return _first(pairs.withColumn("overlap", overlap), ["tweet_id"], order, n)


def _through_busy_viewers(tweets: DataFrame, shared: DataFrame, n: int) -> DataFrame:
    """Enough pairs of tweets with common busy viewers to hold the best ``n`` of each tweet.

    ``shared`` tells how many busy viewers two circles have in common.  Among
    tweets with the same number in common, those with the fewest viewers overlap
    most, whatever the tweet they are compared with.
    """
    fewest = [F.col("other_viewers"), F.col("other")]
    members = tweets.where("circle IS NOT NULL").toDF("other", "other_viewers", "other_circle")
    heads = _first(members, ["other_circle"], fewest, n + 1).drop("rank")
    partners = _first(shared.join(heads, "other_circle"), ["circle", "busy"], fewest, n + 1)
    partners = partners.select("circle", "other", "other_viewers", F.col("busy").alias("shared"))
    return salted_join(tweets, partners, "circle", ["tweet_id"]).where("tweet_id <> other").drop("circle")


def _numbered(tweets: DataFrame) -> DataFrame:
    """``tweet_id`` and a ``number`` for each, in the same order: shorter to move about than the ids."""
    ordered = tweets.repartitionByRange(shuffle_partitions(tweets.sparkSession), "tweet_id").sortWithinPartitions("tweet_id")
    return ordered.withColumn("number", F.monotonically_increasing_id()).checkpoint()


def co_liked_posts(likes: DataFrame, viewers: DataFrame, n: int = 3, busy_likes: int = 1000) -> DataFrame:
    """For each liked tweet the ``n`` others whose viewers overlap most with its own (Jaccard index).

    Tweets liked by a common viewer are paired and counted.  A busy viewer, with
    more than ``busy_likes`` tweets, would make too many pairs.  So tweets liked by
    the same busy viewers form a circle, and only circles are paired for them.
    The result is exact and the same for every ``busy_likes``; pairs only become
    many if there are many busy viewers with tastes of their own.  Pairs hold the
    numbers of their tweets; only the result gets the ids back.
    """
    checkpoint_root(likes.sparkSession)
    liked = with_viewers(likes, viewers).select("tweet_id", "viewer_id").dropna().distinct().checkpoint()
    numbers = _numbered(liked.select("tweet_id").distinct())
    known = salted_join(liked, numbers, "tweet_id", ["viewer_id"]).select(F.col("number").alias("tweet_id"), "viewer_id")
    busy = liked.groupBy("viewer_id").agg((F.count("*") > busy_likes).alias("busy")).where("busy")
    known = salted_join(known, busy, "viewer_id", ["tweet_id"], "left", key_sample=liked).checkpoint()

    # Two 64-bit sums over its busy viewers tell a tweet's circle; its first tweet names it.
    hashes = [F.bit_xor(F.when(F.col("busy"), F.xxhash64("viewer_id", F.lit(i)))).alias(f"mark{i}") for i in range(2)]
    marked = known.groupBy("tweet_id").agg(F.count("*").alias("viewers"), *hashes).checkpoint()
    circles = marked.where("mark0 IS NOT NULL").groupBy("mark0", "mark1").agg(F.min("tweet_id").alias("circle"))
    marks = F.struct("mark0", "mark1")
    marked = marked.withColumn("marks", F.when(F.col("mark0").isNotNull(), marks))
    named = salted_join(marked, circles.select(marks.alias("marks"), "circle"), "marks", ["tweet_id"], "left")
    tweets = named.select("tweet_id", "viewers", "circle").checkpoint()

    fans = known.where("busy").join(circles.select(F.col("circle").alias("tweet_id")), "tweet_id", "left_semi")
    fans = fans.select("viewer_id", F.col("tweet_id").alias("circle"))
    shared = fans.join(fans.toDF("viewer_id", "other_circle"), "viewer_id").groupBy("circle", "other_circle").agg(F.count("*").alias("busy")).checkpoint()

    liked = salted_join(known.where("busy IS NULL").select("tweet_id", "viewer_id"), tweets, "tweet_id", ["viewer_id"])
    other = liked.select("viewer_id", F.col("tweet_id").alias("other"), F.col("viewers").alias("other_viewers"), F.col("circle").alias("other_circle"))
    sides = ["tweet_id", "viewers", "circle", "other", "other_viewers", "other_circle"]
    pairs = liked.join(other, "viewer_id").where("tweet_id < other").groupBy(*sides).agg(F.count("*").alias("ordinary"))
    # Two tweets may share busy viewers as well.
    both = F.when(F.col("circle").isNotNull() & F.col("other_circle").isNotNull(), F.struct("circle", "other_circle"))
    common = shared.select(F.struct("circle", "other_circle").alias("circles"), "busy")
    pairs = salted_join(pairs.withColumn("circles", both), common, "circles", ["tweet_id", "other"], "left")
    pairs = pairs.withColumn("shared", F.col("ordinary") + F.coalesce("busy", F.lit(0)))
    columns = ["tweet_id", "viewers", "other", "other_viewers", "shared"]
    there = F.struct(*columns)
    back = F.struct(*[F.col(side).alias(c) for side, c in zip(["other", "other_viewers", "tweet_id", "viewers", "shared"], columns)])

    best = _most_alike(pairs.select(F.inline(F.array(there, back))), n).select(*columns)
    candidates = best.union(_through_busy_viewers(tweets, shared, n).select(*columns))
    # A pair found both ways counts its ordinary viewers only once; the greater number is the whole one.
    whole = candidates.groupBy("tweet_id", "viewers", "other", "other_viewers").agg(F.max("shared").alias("shared"))
    # Popular tweets are among the best of many others.
    ranked = _most_alike(whole, n).checkpoint()
    named = salted_join(ranked, numbers.toDF("other_tweet_id", "other"), "other", ["tweet_id"])
    named = named.withColumnRenamed("tweet_id", "number").join(numbers, "number")
    return named.select("tweet_id", "rank", "other_tweet_id", F.col("shared").alias("shared_viewers"), "overlap")
