"""Batch jobs over a dataset folder: each takes (spark, root) and returns a DataFrame.

``root`` is a folder holding the landed tables as ``<name>.parquet``.  Jobs
are lazy plans; nothing runs until the caller acts on the result, except
the small sampling steps some plans need to size their buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.codecs import long_to_bytes
from chirpflow.functions.events import VALID, event_json
from chirpflow.operators import analytics, archive, catalog, catch_up, clicks, dashboard, decode, ingest, posts, ranking, reach, reposts, suggestions, trends, windows
from chirpflow.operators.board_history import leaderboard_history
from chirpflow.operators.lateness import late_records
from chirpflow.schemas import BOARDS_TOPIC, COUNTS_TOPIC, LIKE_EVENT_TYPE
from chirpflow.session import run_folder
from chirpflow.sources import logs, tables

# ---------------------------------------------------------------- inputs


def _tweet_log(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_log(spark, root, "tweet_log")


def _like_log(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_log(spark, root, "like_log")


def _analytics_log(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_log(spark, root, "analytics_log")


def valid_posts(spark: SparkSession, root: str) -> DataFrame:
    """Valid post records with a tweet id, each once."""
    return decode.valid_posts(_tweet_log(spark, root))


KEY_FIELDS = ("tweet_id", "conference")


def valid_likes(spark: SparkSession, root: str, fields: tuple[str, ...] = decode.LIKE_FIELDS) -> DataFrame:
    """Valid like records, each once, with the requested like fields."""
    return decode.valid_likes(_like_log(spark, root), fields)


def numbered_likes(spark: SparkSession, root: str) -> DataFrame:
    """Valid likes with ``seq``, their arrival number among all like-log records."""
    raw = _like_log(spark, root)
    decoded = decode.decoded_likes(raw, dedupe=False, fields=KEY_FIELDS).drop("key")
    numbered = logs.with_arrival_seq(decoded, raw=raw)
    return numbered.where(F.col("status") == VALID).drop("status")


def like_clicks(spark: SparkSession, root: str) -> DataFrame:
    return clicks.parse_like_requests(tables.read_like_requests(spark, root))


def click_key_sample(spark: SparkSession, root: str) -> DataFrame:
    """Keys and times of a 2% sample of like requests, to balance work cheaply."""
    return clicks.sample_click_keys(tables.read_like_requests(spark, root))


def resolved_clicks(spark: SparkSession, root: str, post_columns: list[str] | None = None) -> DataFrame:
    return clicks.resolve_likes(
        like_clicks(spark, root),
        valid_posts(spark, root),
        post_columns,
        key_sample=click_key_sample(spark, root),
    )


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to ``path`` and read back, so that several uses do not work them out again."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# ---------------------------------------------------------------- decoding and codecs


def tweet_record_decode(spark: SparkSession, root: str) -> DataFrame:
    return decode.tweet_record_decode(_tweet_log(spark, root))


def like_record_decode(spark: SparkSession, root: str) -> DataFrame:
    return decode.like_record_decode(_like_log(spark, root))


def topic_record_scan(spark: SparkSession, root: str) -> DataFrame:
    return logs.topic_record_scan(_like_log(spark, root))


def post_event_encode(spark: SparkSession, root: str) -> DataFrame:
    events = ingest.normalize_posts(tables.read_raw_posts(spark, root))
    return ingest.post_event_records(events)


def conference_post_count(spark: SparkSession, root: str) -> DataFrame:
    posts_all = decode.valid_posts(_tweet_log(spark, root), require_tweet_id=False)
    return analytics.conference_post_count(posts_all)


def count_record_encode(spark: SparkSession, root: str) -> DataFrame:
    counts = conference_post_count(spark, root)
    return counts.select(
        F.encode("conference", "UTF-8").alias("rec_key"), long_to_bytes(F.col("post_count")).alias("rec_value")
    )


def _topic_records(spark: SparkSession, root: str, topic: str) -> DataFrame:
    return logs.distinct_records(_analytics_log(spark, root).where(F.col("topic") == topic))


def count_record_decode(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.decode_count_records(_topic_records(spark, root, COUNTS_TOPIC))


def leaderboard_decode(spark: SparkSession, root: str) -> DataFrame:
    return ranking.decode_leaderboards(_topic_records(spark, root, BOARDS_TOPIC))


def leaderboard_unpack(spark: SparkSession, root: str) -> DataFrame:
    return ranking.unpack_leaderboards(leaderboard_decode(spark, root))


def latest_update_per_conference(spark: SparkSession, root: str) -> DataFrame:
    counts = count_record_decode(spark, root)
    boards = ranking.decode_leaderboards(
        _topic_records(spark, root, BOARDS_TOPIC).withColumn("board", F.col("rec_value").cast("string"))
    )
    return dashboard.latest_updates(counts, boards)


# ---------------------------------------------------------------- raw posts and catalogs


def tracked_post_filter(spark: SparkSession, root: str) -> DataFrame:
    kept = ingest.tracked_post_filter(tables.read_raw_posts(spark, root))
    return kept.select(ingest.post_id().alias("post_id"), "text")


def post_conference(spark: SparkSession, root: str) -> DataFrame:
    return ingest.post_conference(tables.read_raw_posts(spark, root))


def post_extra_hashtag(spark: SparkSession, root: str) -> DataFrame:
    return ingest.post_extra_hashtag(tables.read_raw_posts(spark, root))


def retweet_lineage(spark: SparkSession, root: str) -> DataFrame:
    return ingest.retweet_lineage(tables.read_raw_posts(spark, root))


def post_normalize(spark: SparkSession, root: str) -> DataFrame:
    return ingest.normalize_posts(tables.read_raw_posts(spark, root))


def raw_post_events(spark: SparkSession, root: str) -> DataFrame:
    """Tracked raw posts with an id, flattened (the published part of ingest)."""
    events, _ = ingest.ingest_raw_posts(tables.read_raw_posts(spark, root))
    return events


def session_speakers(spark: SparkSession, root: str) -> DataFrame:
    return catalog.session_speakers(tables.read_session_catalog(spark, root))


def catalog_posts(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_posts(tables.read_session_catalog(spark, root), tables.read_post_prefixes(spark, root))


def catalog_weighted_draw(spark: SparkSession, root: str, n: int = 10_000, seed: int = 0) -> DataFrame:
    return catalog.weighted_draw(spark, tables.read_session_catalog(spark, root), n, seed)


def catalog_post_generation(
    spark: SparkSession, root: str, n: int = 10_000, seed: int = 0, post_log: str | None = None, run: int | None = None
) -> DataFrame:
    """Posts drawn from the session catalogs, also added to ``post_log`` (a fresh one if not given).

    ``run`` numbers the additions to a given log; only a retry repeats a number,
    and leaves an addition that is complete as it is.
    """
    if post_log is not None and run is None:
        raise ValueError("adding to a given post_log needs the number of the run")
    posts = catalog.generate_catalog_posts(
        spark, tables.read_session_catalog(spark, root), tables.read_post_prefixes(spark, root), n, seed
    )
    ingest.publish_post_events(posts, post_log or run_folder(spark, "post_log"), run=run or 0)
    return posts


def post_source_merge(spark: SparkSession, root: str) -> DataFrame:
    return catalog.merge_post_sources(raw_post_events(spark, root), catalog_posts(spark, root))


# ---------------------------------------------------------------- clicks


def like_request_parse(spark: SparkSession, root: str) -> DataFrame:
    return like_clicks(spark, root)


def like_resolve(spark: SparkSession, root: str) -> DataFrame:
    resolved = resolved_clicks(spark, root)
    return resolved.select(
        "request_id", F.col("received_at").alias("ts"), "tweet_id", "conference", "author", "text", "hashtag"
    )


def unresolved_like_requests(spark: SparkSession, root: str) -> DataFrame:
    return clicks.unresolved_likes(
        like_clicks(spark, root), valid_posts(spark, root), key_sample=click_key_sample(spark, root)
    )


def click_outcomes_by_server(spark: SparkSession, root: str) -> DataFrame:
    parsed = like_clicks(spark, root)
    dropped = clicks.unresolved_likes(parsed, valid_posts(spark, root), key_sample=click_key_sample(spark, root))
    return clicks.outcomes_by_server(parsed, dropped)


_EVENT_COLUMNS = [
    "event_type",
    "text",
    "is_retweet_flag",
    "author",
    "conference",
    "hashtag",
    "language",
    "created_at",
    "original_tweet_id",
]


def _matched_event_json(event_type: F.Column) -> F.Column:
    return event_json(
        event_type,
        F.col("text"),
        F.col("tweet_id"),
        F.col("is_retweet_flag"),
        F.col("author"),
        F.col("conference"),
        F.col("hashtag"),
        F.col("language"),
        F.col("created_at"),
        F.col("original_tweet_id"),
    )


def like_event_encode(spark: SparkSession, root: str) -> DataFrame:
    resolved = resolved_clicks(spark, root, _EVENT_COLUMNS)
    return resolved.select(
        "request_id",
        F.col("tweet_id").alias("rec_key"),
        _matched_event_json(F.lit(LIKE_EVENT_TYPE)).alias("rec_value"),
    )


def like_notice_feed(spark: SparkSession, root: str) -> DataFrame:
    """Write a notice of every resolved click to a feed, and return the notices in it."""
    resolved = resolved_clicks(spark, root, _EVENT_COLUMNS)
    notices = resolved.select(
        "request_id",
        F.col("received_at").alias("ts"),
        F.lit(dashboard.NOTICE_EVENT).alias("event_type"),
        _matched_event_json(F.col("event_type")).alias("liked_tweet"),
    )
    path = run_folder(spark, "notice-feed")
    dashboard.write_feed(notices, path)
    return spark.read.schema(notices.schema).parquet(path).select(notices.columns)


def top_liked_authors(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    resolved = resolved_clicks(spark, root, ["conference"])
    likes = resolved.select(
        F.col("received_at").alias("rec_ts"),
        F.lit(0).alias("rec_partition"),
        F.col("request_id").alias("rec_offset"),
        "conference",
        "tweet_id",
    )
    top = ranking.top_liked(windows.window_like_count(likes), n)
    return dashboard.enrich_leaderboard(top, valid_posts(spark, root))


# ---------------------------------------------------------------- window counts and rankings


def window_like_count(spark: SparkSession, root: str) -> DataFrame:
    counts = windows.window_like_count(numbered_likes(spark, root))
    return counts.drop("last_pos")


def like_count_changelog(spark: SparkSession, root: str) -> DataFrame:
    return windows.like_count_changelog(numbered_likes(spark, root))


def _counts(spark: SparkSession, root: str) -> DataFrame:
    return windows.window_like_count(valid_likes(spark, root, KEY_FIELDS))


def like_count_frequency(spark: SparkSession, root: str) -> DataFrame:
    return windows.count_frequency(_counts(spark, root))


def like_count_frequency_per_event(spark: SparkSession, root: str) -> DataFrame:
    return windows.count_frequency_per_event(_counts(spark, root))


def conference_like_total(spark: SparkSession, root: str) -> DataFrame:
    return windows.like_totals(valid_likes(spark, root, ("conference",)))


def conference_like_total_per_event(spark: SparkSession, root: str) -> DataFrame:
    return windows.like_totals_per_event(_counts(spark, root))


def tweet_like_total(spark: SparkSession, root: str) -> DataFrame:
    return windows.likes_per_tweet(valid_likes(spark, root, KEY_FIELDS))


def top_liked(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return ranking.top_liked(_counts(spark, root), n)


def top_liked_per_event(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return ranking.top_liked_per_event(like_count_changelog(spark, root), n)


def top_liked_per_window(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return ranking.top_liked_per_window(_counts(spark, root), n)


def leaderboard_pack(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return ranking.pack_leaderboard(top_liked(spark, root, n), n)


def leaderboard_encode(spark: SparkSession, root: str) -> DataFrame:
    return ranking.leaderboard_records(leaderboard_pack(spark, root))


def leaderboard_changelog(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    counts = windows.window_like_count(numbered_likes(spark, root))
    return leaderboard_history(counts, n)


def leaderboard_enrich(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.enrich_leaderboard(top_liked(spark, root), valid_posts(spark, root))


def leaderboard_enrichment_feed(spark: SparkSession, root: str) -> DataFrame:
    """Publish one message for each board to a feed, and return the entries in it."""
    path = run_folder(spark, "board-feed")
    dashboard.write_feed(dashboard.board_messages(leaderboard_decode(spark, root), valid_posts(spark, root)), path)
    return dashboard.message_slots(dashboard.read_feed(spark, path, dashboard.BOARD_EVENT))


def recent_likes(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    newest = ranking.newest_first(valid_likes(spark, root), n)
    return newest.select(
        F.col("rank").cast("int"), "rec_ts", "conference", "tweet_id", "text", "hashtag"
    )


def post_timeline(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    posts_all = decode.valid_posts(_tweet_log(spark, root), require_tweet_id=False)
    listed = ranking.newest_first(posts_all, limit)
    return listed.select(
        F.col("rank").cast("bigint"), "rec_ts", "tweet_id", "conference", "author", "text", "hashtag"
    )


# ---------------------------------------------------------------- posts and reports


def latest_post_version(spark: SparkSession, root: str) -> DataFrame:
    return posts.latest_post_versions(valid_posts(spark, root))


def post_version_history(spark: SparkSession, root: str) -> DataFrame:
    return posts.post_version_history(valid_posts(spark, root))


def post_language_mix(spark: SparkSession, root: str) -> DataFrame:
    return posts.language_mix(latest_post_version(spark, root))


def retweet_share(spark: SparkSession, root: str) -> DataFrame:
    return posts.retweet_share(latest_post_version(spark, root))


def conference_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    posts_all = decode.valid_posts(_tweet_log(spark, root), require_tweet_id=False)
    return analytics.daily_activity(posts_all, valid_likes(spark, root, KEY_FIELDS))


def author_like_totals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.author_like_totals(valid_likes(spark, root, ("tweet_id", "conference", "author")))


def hashtag_like_totals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hashtag_like_totals(valid_likes(spark, root, ("tweet_id", "conference", "hashtag")))


def tweet_like_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.tweet_like_summary(valid_likes(spark, root, KEY_FIELDS), latest_post_version(spark, root))


def approx_distinct_liked_tweets(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_liked(valid_likes(spark, root, KEY_FIELDS))


def approx_heavy_hitter_tweets(spark: SparkSession, root: str, phi: float = 0.01) -> DataFrame:
    return analytics.heavy_hitters(valid_likes(spark, root, ("tweet_id",)), phi)


def approx_window_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.window_count_quantiles(_counts(spark, root))


def late_record_report(spark: SparkSession, root: str, delay: str = "1 minute") -> DataFrame:
    return late_records(_like_log(spark, root), delay)


def conference_hourly_peaks(spark: SparkSession, root: str) -> DataFrame:
    return reach.hourly_peaks(windows.window_like_count(numbered_likes(spark, root)))


def viewer_like_totals(spark: SparkSession, root: str) -> DataFrame:
    return reach.viewer_like_totals(like_clicks(spark, root), tables.read_request_viewers(spark, root))


def session_like_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reach.session_like_ranking(tables.read_session_catalog(spark, root), valid_likes(spark, root, KEY_FIELDS))


def tweet_reach_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reach.tweet_reach_ranking(resolved_clicks(spark, root, ["conference"]), tables.read_request_viewers(spark, root))


def liked_post_age(spark: SparkSession, root: str) -> DataFrame:
    return reach.liked_post_age(resolved_clicks(spark, root, ["conference", "rec_ts"]))


def viewer_visits(spark: SparkSession, root: str) -> DataFrame:
    return reach.viewer_visits(tables.read_like_requests(spark, root), tables.read_request_viewers(spark, root))


def co_liked_posts(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return suggestions.co_liked_posts(resolved_clicks(spark, root, ["conference"]), tables.read_request_viewers(spark, root), n)


def viewer_catch_up(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Write each viewer a message with the most liked posts since their last visit, and return these posts."""
    folder = run_folder(spark, "catch-up")
    path = f"{folder}/messages"
    viewers = tables.read_request_viewers(spark, root)
    records = _stored(valid_posts(spark, root), f"{folder}/posts")
    resolved = clicks.resolve_likes(like_clicks(spark, root), records, ["conference"], key_sample=click_key_sample(spark, root))
    liked = reach.with_viewers(resolved, viewers)
    liked = liked.groupBy("viewer_id", "conference", "tweet_id").agg(F.count("*").alias("likes")).checkpoint()
    requests = reach.with_viewers(tables.read_like_requests(spark, root).select("request_id", "received_at"), viewers)
    last_seen = requests.groupBy("viewer_id").agg(F.max("received_at").alias("last_seen"))
    follows = liked.select("viewer_id", "conference").dropna().distinct().join(last_seen, "viewer_id")

    latest = posts.latest_post_versions(records, with_versions=False)
    first = records.groupBy("tweet_id").agg(F.min("rec_ts").alias("first_ts"))
    likes = liked.groupBy("tweet_id").agg(F.sum("likes").alias("likes"))
    counted = latest.where(F.col("conference").isNotNull()).join(first, "tweet_id").join(likes, "tweet_id", "left").fillna(0, ["likes"])
    missed = catch_up.missed_posts(counted.select("conference", "tweet_id", "first_ts", "likes"), follows, n)
    missed = _stored(missed, f"{folder}/missed")

    catch_up.catch_up_messages(missed, latest).write.parquet(path)
    written = spark.read.parquet(path).select("viewer_id", F.explode("posts").alias("post"))
    return written.select("viewer_id", "post.conference", "post.rank", "post.tweet_id", "post.likes")


def repost_chain_depth(spark: SparkSession, root: str) -> DataFrame:
    return reposts.repost_chain_depth(tables.read_raw_posts(spark, root))


def trending_terms(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return trends.trending_terms(valid_posts(spark, root), n)


def message_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive both logs in a fresh folder, and return what it holds by log, partition and day."""
    path = run_folder(spark, "archive")
    archive.archive_logs(_tweet_log(spark, root), _like_log(spark, root), path, run=0)
    return archive.archive_summary(spark, path)


# ---------------------------------------------------------------- dashboard


def dashboard_message_relay(spark: SparkSession, root: str) -> DataFrame:
    """Write every log record's message to a feed, and return the parts of the messages in it."""
    posts_all = decode.valid_posts(_tweet_log(spark, root), require_tweet_id=False)
    boards = dashboard.board_messages(leaderboard_decode(spark, root), valid_posts(spark, root))
    messages = dashboard.relayed_messages(posts_all, count_record_decode(spark, root), boards)
    path = run_folder(spark, "message-feed")
    dashboard.write_feed(messages, path)
    return spark.read.schema(messages.schema).parquet(path).select([c for c in messages.columns if c != "payload"])


def dashboard_feed(spark: SparkSession, root: str) -> DataFrame:
    """Write the feed, each event type apart, and return its rows without their messages."""
    posts_all = decode.valid_posts(_tweet_log(spark, root), require_tweet_id=False)
    feed = dashboard.dashboard_feed(posts_all, conference_post_count(spark, root), leaderboard_enrich(spark, root))
    path = run_folder(spark, "dashboard-feed")
    dashboard.write_feed(feed, path)
    return spark.read.schema(feed.schema).parquet(path).select([c for c in feed.columns if c != "payload"])


def dashboard_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.snapshot(
        conference_post_count(spark, root), conference_like_total(spark, root), leaderboard_enrich(spark, root)
    )
