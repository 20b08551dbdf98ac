"""Top-n rankings, leaderboard packing and ordered listings.

Per-conference rankings use ``row_number() <= n`` directly over the window
so Spark plans a WindowGroupLimit: every task keeps only its n best rows
per conference before the shuffle, and a conference holding most rows
never funnels them all into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.functions.codecs import board_json, board_slots
from chirpflow.functions.events import parse_once
from chirpflow.plans.sequence import number_in_order

SLOTS = 4


def top_liked(counts: DataFrame, n: int = 3) -> DataFrame:
    """The n highest window counts ever reached per conference.

    Ties go to the entry whose last like came first; one tweet may hold
    several ranks through different windows.
    """
    order = Window.partitionBy("conference").orderBy(F.col("like_count").desc(), F.col("last_pos"))
    ranked = counts.where(F.col("conference").isNotNull()).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select(
        "conference", F.col("rank").cast("int"), "tweet_id", "like_count", "window_start"
    )


def top_liked_per_event(changelog: DataFrame, n: int = 3) -> DataFrame:
    """Top n per conference over every emitted count (ties: earlier like first)."""
    order = Window.partitionBy("conference").orderBy(F.col("like_count").desc(), F.col("seq"))
    ranked = changelog.where(F.col("conference").isNotNull()).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select(
        "conference", F.col("rank").cast("int"), "tweet_id", "like_count", "window_start", "seq"
    )


def top_liked_per_window(counts: DataFrame, n: int = 3) -> DataFrame:
    """The n most liked tweets of each conference within each window."""
    order = Window.partitionBy("window_start", "conference").orderBy(
        F.col("like_count").desc(), F.col("last_pos")
    )
    ranked = counts.where(F.col("conference").isNotNull()).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select(
        "window_start", "conference", F.col("rank").cast("int"), "tweet_id", "like_count"
    )


def board_entry() -> F.Column:
    return F.struct(
        F.col("tweet_id").alias("tweetId"),
        F.col("conference").alias("conference"),
        F.col("like_count").cast("bigint").alias("count"),
        F.lit(None).cast("string").alias("window"),
    )


def pack_leaderboard(ranked: DataFrame, n: int = 3) -> DataFrame:
    """Each conference's ranking as n + 1 ordered slots, unused slots null."""
    slots = [F.max(F.when(F.col("rank") == i, board_entry())).alias(f"_s{i}") for i in range(1, n + 1)]
    packed = ranked.groupBy("conference").agg(*slots)
    empty = F.lit(None).cast("struct<tweetId:string,conference:string,count:bigint,window:string>")
    nrs = F.array(*[F.col(f"_s{i}") for i in range(1, n + 1)], empty)
    return packed.select("conference", nrs.alias("nrs"))


def leaderboard_records(packed: DataFrame) -> DataFrame:
    """Packed boards as leaderboard records: key conference, JSON value."""
    return packed.select(F.col("conference").alias("rec_key"), board_json(F.col("nrs")).alias("rec_value"))


def decode_leaderboards(records: DataFrame) -> DataFrame:
    """Leaderboard records that hold a JSON object with an array ``nrs``.

    A ``board`` column on the input (the raw value text) is carried along.
    """
    extra = ["board"] if "board" in records.columns else []
    decoded = records.select(
        "rec_partition",
        "rec_offset",
        "rec_ts",
        F.col("rec_key").cast("string").alias("conference"),
        board_slots(F.col("rec_value")).alias("nrs"),
        *extra,
    )
    return parse_once(decoded, "nrs").where(F.col("nrs").isNotNull())


def unpack_leaderboards(boards: DataFrame) -> DataFrame:
    """Board slots in order, skipping null slots and null or zero counts."""
    slots = boards.select(
        "rec_partition", "rec_offset", "conference", F.posexplode("nrs").alias("slot", "entry")
    )
    shown = slots.where(
        F.col("entry").isNotNull()
        & F.col("entry.count").isNotNull()
        & (F.col("entry.count") != 0)
    )
    return shown.select(
        "rec_partition",
        "rec_offset",
        "conference",
        F.col("slot").cast("int"),
        F.col("entry.tweetId").alias("tweet_id"),
        F.col("entry.count").alias("like_count"),
    )


def newest_first(df: DataFrame, n: int | None = None) -> DataFrame:
    """Rows in (rec_ts, rec_partition, rec_offset) order, newest first, ranked from 1.

    With ``n`` only the newest n are kept: a top-k that each task prunes
    before anything is gathered.  Without it the whole input is numbered.
    """
    if n is not None:
        newest = df.orderBy(
            F.col("rec_ts").desc(), F.col("rec_partition").desc(), F.col("rec_offset").desc()
        ).limit(n)
        order = Window.orderBy(
            F.col("rec_ts").desc(), F.col("rec_partition").desc(), F.col("rec_offset").desc()
        )
        # At most n rows remain, so one ordered window is cheap.
        return newest.withColumn("rank", F.row_number().over(order))
    return number_in_order(df, ["rec_ts", "rec_partition", "rec_offset"], name="rank", descending=True)
