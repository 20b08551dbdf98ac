"""Words whose use in posts rises from one day to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.functions.hashtags import WORD_SEPARATORS
from chirpflow.schemas import TRACKED_TERMS


def trending_terms(posts: DataFrame, n: int = 10, left_out: Sequence[str] = TRACKED_TERMS) -> DataFrame:
    """Per conference and UTC day, the ``n`` words whose use rose most against the day before.

    A word's use is the number of posts (tweet ids) that hold it in any version;
    words ignore case, and the conferences' own names are left out.  The rise is
    weighed as (posts - before)² / (posts + before), so neither rare words nor
    words that are always common come first.
    """
    words = F.explode(F.array_distinct(F.split(F.lower("text"), WORD_SEPARATORS))).alias("term")
    used = posts.where(F.col("conference").isNotNull()).select("conference", F.to_date("rec_ts").alias("day"), "tweet_id", words)
    used = used.where((F.col("term") != "") & ~F.col("term").isin(*left_out))
    daily = used.groupBy("conference", "day", "term").agg(F.count_distinct("tweet_id").alias("n"))
    # Each count speaks for its own day and, as the count before, for the next one.
    sides = F.inline(F.array(
        F.struct(F.col("day").alias("on"), F.col("n").alias("posts"), F.lit(0).cast("long").alias("before")),
        F.struct(F.date_add("day", 1).alias("on"), F.lit(0).cast("long").alias("posts"), F.col("n").alias("before")),
    ))
    compared = daily.select("conference", "term", sides).groupBy("conference", F.col("on").alias("day"), "term")
    compared = compared.agg(F.sum("posts").alias("posts"), F.sum("before").alias("posts_before")).where("posts > posts_before")
    rise = F.col("posts") - F.col("posts_before")
    surging = compared.withColumn("surge", (rise * rise) / (F.col("posts") + F.col("posts_before")))
    first = Window.partitionBy("conference", "day").orderBy(F.desc("surge"), F.desc("posts"), "term")
    ranked = surging.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= n)
    return ranked.select("conference", "day", "rank", "term", "posts", "posts_before", "surge")
