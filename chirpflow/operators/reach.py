"""Reports on who likes what, when and how often."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.operators.clicks import with_click_tweet_id
from chirpflow.plans.sequence import rank_within_groups
from chirpflow.schemas import LIKE_REQUEST_MARKER


def with_viewers(likes: DataFrame, viewers: DataFrame) -> DataFrame:
    """``likes`` with the ``viewer_id`` of their request, null if unknown; repeated rows of ``viewers`` count once."""
    return likes.join(viewers.select("request_id", "viewer_id").distinct(), "request_id", "left")


def with_rank(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add ``name``: 1 plus the number of rows of the same ``group`` with a greater ``value``.

    Only the distinct values of a group are put in order, not its rows.
    """
    sizes = rows.groupBy(group, value).agg(F.count("*").alias("_rows"))
    greater = Window.partitionBy(group).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sizes.select(group, value, (F.coalesce(F.sum("_rows").over(greater), F.lit(0)) + 1).alias(name))
    return rows.join(ranks, [group, value])


def hourly_peaks(counts: DataFrame) -> DataFrame:
    """The largest window count of each conference and UTC hour; the one that ended first wins a tie."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("window_start") / 3600) * 3600)
    burst = F.max_by(F.struct("tweet_id", "like_count", "window_start"), F.struct("like_count", -F.col("last_seq")))
    peaks = counts.where(F.col("conference").isNotNull()).groupBy("conference", hour.alias("hour_start")).agg(burst.alias("burst"))
    return peaks.select("conference", "hour_start", "burst.*")


def viewer_like_totals(clicks: DataFrame, viewers: DataFrame) -> DataFrame:
    """Per known viewer: likes, tweets liked, repeated likes, and the most on one tweet."""
    by_tweet = with_viewers(clicks, viewers).where(F.col("viewer_id").isNotNull()).groupBy("viewer_id", "tweet_id").agg(F.count("*").alias("n"))
    totals = by_tweet.groupBy("viewer_id").agg(F.sum("n").alias("likes"), F.count("*").alias("tweets"), F.max("n").alias("most_on_one_tweet"))
    return totals.select("viewer_id", "likes", "tweets", (F.col("likes") - F.col("tweets")).alias("repeated_likes"), "most_on_one_tweet")


def session_like_ranking(sessions: DataFrame, likes: DataFrame) -> DataFrame:
    """Every catalog session with the likes of its posts and its rank in its conference."""
    counts = likes.groupBy("conference", F.col("tweet_id").alias("session_id")).agg(F.count("*").alias("likes"))
    listed = sessions.select("conference", F.col("sessionID").alias("session_id"), "code", "title")
    ranked = with_rank(listed.join(counts, ["conference", "session_id"], "left").fillna(0, ["likes"]), "conference", "likes", "rank")
    return ranked.select("conference", "session_id", "code", "title", "likes", "rank")


def tweet_reach_ranking(likes: DataFrame, viewers: DataFrame) -> DataFrame:
    """Each conference's tweets ranked by likes and by how many different viewers liked them."""
    known = with_viewers(likes.where(F.col("conference").isNotNull()), viewers)
    by_viewer = known.groupBy("conference", "tweet_id", "viewer_id").agg(F.count("*").alias("n"))
    tweets = by_viewer.groupBy("conference", "tweet_id").agg(F.sum("n").alias("likes"), F.count("viewer_id").alias("viewers"))
    ranked = with_rank(with_rank(tweets, "conference", "likes", "like_rank"), "conference", "viewers", "viewer_rank")
    return ranked.select("conference", "tweet_id", "likes", "viewers", "like_rank", "viewer_rank")


def liked_post_age(likes: DataFrame, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Per conference, the ages of posts (like time minus ``rec_ts``) that so many percent of likes do not exceed.

    Likes are ranked over several tasks, and only those at the wanted ranks are kept.
    """
    age = (F.unix_micros("received_at") - F.unix_micros("rec_ts")).alias("age")
    ranked = rank_within_groups(likes.select("conference", "request_id", age), ["conference"], [F.col("age"), F.col("request_id")])
    sizes = likes.groupBy("conference").agg(F.count("*").alias("likes"))
    same = F.col("r.conference").eqNullSafe(F.col("s.conference"))
    placed = ranked.alias("r").join(F.broadcast(sizes).alias("s"), same).select("s.conference", "likes", "age", "rank")
    at = {p: F.expr(f"(likes * {p} + 99) div 100") for p in percents}
    kept = placed.where(F.col("rank").isin(*at.values()))
    return kept.groupBy("conference", "likes").agg(
        *[(F.max(F.when(F.col("rank") == rank, F.col("age"))) / 1_000_000).alias(f"p{p}_seconds") for p, rank in at.items()]
    )


def viewer_visits(requests: DataFrame, viewers: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each known viewer's requests split into visits: a pause longer than ``gap_seconds`` ends one.

    Requests within one span of that length always belong together, so they are
    summed up first.  What is then put in order per viewer grows with the time
    covered, not with the number of requests.
    """
    # Only messages that may be likes are parsed.
    message = F.when(F.col("message").contains(LIKE_REQUEST_MARKER), F.col("message"))
    marked = with_click_tweet_id(requests.withColumn("message", message))
    once = marked.select("request_id", "received_at", F.col("tweet_id").isNotNull().cast("long").alias("like")).distinct()
    known = with_viewers(once, viewers).where(F.col("viewer_id").isNotNull())
    gap = gap_seconds * 1_000_000
    span = F.floor(F.unix_micros("received_at") / gap).alias("span")
    spans = known.groupBy("viewer_id", span).agg(
        F.min("received_at").alias("start"), F.max("received_at").alias("end"), F.count("*").alias("requests"), F.sum("like").alias("likes")
    )
    in_order = Window.partitionBy("viewer_id").orderBy("span")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    visits = spans.withColumn("opens", (pause > gap).cast("int")).withColumn("visit", F.sum("opens").over(in_order))
    return visits.groupBy("viewer_id", F.coalesce("visit", F.lit(0)).alias("visit")).agg(
        F.min("start").alias("visit_start"), F.max("end").alias("visit_end"), F.sum("requests").alias("requests"), F.sum("likes").alias("likes")
    ).drop("visit")
