"""Small hand-built inputs for window edges, ties, lookups, wire formats and the scale helpers."""

import random
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from chirpflow.functions.events import with_decoded_event
from chirpflow.functions.hashtags import last_other_tag, last_tracked_tag
from chirpflow.operators import catalog, ranking, windows
from chirpflow.plans.sequence import number_in_order, rank_within_groups

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _likes(spark):
    rows = [(1, 1, "A", "oow17"), (2, 2, "B", "oow17"), (3, 5, "A", "oow17"), (4, 9, "A", "oow17"),
            (5, 12, "B", "oow17"), (6, 15, "C", "oow17"), (7, 19.999, "D", "oow17"), (8, 20, "A", "oow17"),
            (9, 25, "A", "oow17"), (10, 30, "E", "javaone"), (11, 35, "F", None)]
    data = [(T0 + timedelta(seconds=s), 0, seq, seq, t, c) for seq, s, t, c in rows]
    return spark.createDataFrame(data, "rec_ts timestamp, rec_partition int, rec_offset long, seq long, tweet_id string, conference string")


def test_window_edges_and_rankings(spark):
    counts = windows.window_like_count(_likes(spark))
    got = {(r.window_start.replace(tzinfo=None) - T0.replace(tzinfo=None)).seconds // 20: None for r in counts.collect()}
    assert set(got) == {0, 1}
    per = {(r.tweet_id, r.like_count) for r in counts.collect()}
    assert per == {("A", 3), ("B", 2), ("C", 1), ("D", 1), ("A", 2), ("E", 1), ("F", 1)}
    top = {(r.conference, r.rank): (r.tweet_id, r.like_count) for r in ranking.top_liked(counts).collect()}
    assert top == {("oow17", 1): ("A", 3), ("oow17", 2): ("B", 2), ("oow17", 3): ("A", 2), ("javaone", 1): ("E", 1)}
    changelog = windows.like_count_changelog(_likes(spark))
    per_event = {(r.conference, r.rank): (r.tweet_id, r.like_count) for r in ranking.top_liked_per_event(changelog).collect()}
    assert per_event == {("oow17", 1): ("A", 3), ("oow17", 2): ("A", 2), ("oow17", 3): ("B", 2), ("javaone", 1): ("E", 1)}
    totals = {r.conference: r.like_total for r in windows.like_totals_per_event(counts).collect()}
    assert totals == {"oow17": 14, "javaone": 1}
    freq = {(r.like_count, r.frequency) for r in windows.count_frequency(counts).collect() if r.tweet_id == "A"}
    assert freq == {(2, 1), (3, 1)}
    freq_ev = {(r.like_count, r.frequency) for r in windows.count_frequency_per_event(counts).collect() if r.tweet_id == "A"}
    assert freq_ev == {(1, 2), (2, 2), (3, 1)}


def test_hashtag_rules(spark):
    rows = [(["Cloud", "OOW17"],), (["JavaOne", "x", "OOW17", "Y"],), (["javaone"],), (["javaone2017"],), ([],), (None,),
            (["oow17 ", None],)]
    df = spark.createDataFrame([(None if t is None else [None if x is None else {"text": x} for x in t],) for (t,) in rows],
                               "tags array<struct<text:string>>")
    got = [(r.c, r.h) for r in df.select(last_tracked_tag(F.col("tags")).alias("c"), last_other_tag(F.col("tags")).alias("h")).collect()]
    assert got == [("oow17", "cloud"), ("oow17", "y"), ("javaone", None), (None, "javaone2017"), (None, None), (None, None), (None, "oow17 ")]


def test_wire_formats(spark):
    # Made-up message values, including deliberately broken ones.
    values = ['{"tweetId":900000000000000123}', "*", "[]", None, "", '{"tweetId":"1","hashtags":[]}',
              '{"tweetId":"1","extra":"x"}', '{"text":"{not nested}","tweetId":"7"}', '{"tweetId":"2","text":{"a":1}}']
    df = spark.createDataFrame([(None if v is None else v.encode(),) for v in values], "rec_value binary")
    got = [(r.status, r.tweet_id, r.text) for r in with_decoded_event(df).collect()]
    assert got == [("valid", "900000000000000123", None), ("malformed", None, None), ("malformed", None, None),
                   ("empty", None, None), ("empty", None, None), ("malformed", None, None),
                   ("unknown_field", None, None), ("valid", "7", "{not nested}"), ("malformed", None, None)]


def test_catalog_post_text(spark):
    cat = spark.createDataFrame(
        [("S1", "CON1", "Fast Joins", [{"firstName": "Sam", "lastName": "Lee"}, {"firstName": "Kim", "lastName": "Roy"}], "javaone"),
         ("S2", "C2", "t", None, "javaone"), ("S3", "C3", "t", [], "oow17"), ("S4", "C4", "t", [None], "oow17")],
        "sessionID string, code string, title string, participants array<struct<firstName:string,lastName:string>>, conference string",
    )
    prefixes = spark.createDataFrame([(1, "Join us")], "prefix_id int, prefix string")
    got = catalog.catalog_posts(cat, prefixes).collect()
    assert [(r.tweet_id, r.text, r.author, r.hashtag) for r in got] == [("S1", "Join us at #javaone Fast Joins", "Sam Lee", "CON1")]


def test_number_in_order_with_copies_and_ties(spark):
    random.seed(5)
    rows = []
    for i in range(3000):
        ts = T0 + timedelta(seconds=random.choice([0, 1, 1, 1, 2, 50, 51, 3600]))
        rows.append(("t", random.randint(0, 3), i, ts))
    rows += rows[:200]  # exact copies of some records
    df = spark.createDataFrame(rows, "topic string, rec_partition int, rec_offset long, rec_ts timestamp")
    got = number_in_order(df, ["rec_ts", "rec_partition", "rec_offset"], distinct_on=["topic", "rec_partition", "rec_offset"], buckets=7)
    pdf = pd.DataFrame(rows, columns=["topic", "rec_partition", "rec_offset", "rec_ts"]).drop_duplicates()
    pdf = pdf.sort_values(["rec_ts", "rec_partition", "rec_offset"]).reset_index(drop=True)
    exp = dict(zip(pdf.rec_offset, range(1, len(pdf) + 1)))
    assert {r.rec_offset: r.seq for r in got.collect()} == exp
    desc = number_in_order(df.distinct(), ["rec_ts", "rec_partition", "rec_offset"], name="rank", descending=True, buckets=5)
    assert {r.rec_offset: r["rank"] for r in desc.collect()} == {k: len(exp) + 1 - v for k, v in exp.items()}


def test_rank_within_groups_matches_window(spark):
    random.seed(9)
    rows = [(random.choice(["a", "b", None]), random.randint(0, 20), f"n{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int, name string")
    got = rank_within_groups(df, ["g"], [F.col("v").desc(), F.col("name")], partitions=6)
    exp = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc(), "name")))
    assert sorted((r.name, r["rank"]) for r in got.collect()) == sorted((r.name, r["rank"]) for r in exp.collect())


def test_heavy_hitter_summary_prunes_within_bounds(spark):
    from chirpflow.operators.analytics import heavy_hitters

    random.seed(11)
    ids = ["h1"] * 3000 + ["h2"] * 1200 + ["m"] * 500 + [f"t{random.randint(0, 4000)}" for _ in range(6000)]
    random.shuffle(ids)
    likes = spark.createDataFrame([(t,) for t in ids], "tweet_id string").repartition(6)
    n, phi = len(ids), 0.2
    exact = pd.Series(ids).value_counts()
    got = {r.tweet_id: r.likes for r in heavy_hitters(likes, phi).collect()}
    for tid, c in exact.items():
        if c >= phi * n:
            assert tid in got
        if c < phi * n / 2:
            assert tid not in got
    for tid, est in got.items():
        assert exact[tid] - n * phi / 10 <= est <= exact[tid]


def test_numbering_splits_one_shared_timestamp(spark):
    from chirpflow.plans.sequence import bucket_bounds

    rows = [("t", i % 3, i, T0) for i in range(3000)]
    df = spark.createDataFrame(rows, "topic string, rec_partition int, rec_offset long, rec_ts timestamp")
    order = ["rec_ts", "rec_partition", "rec_offset"]
    assert len(bucket_bounds(df, order, 6)) >= 3
    got = {r.rec_offset: r.seq for r in number_in_order(df, order, buckets=6).collect()}
    exp = sorted(rows, key=lambda r: (r[3], r[1], r[2]))
    assert got == {r[2]: i for i, r in enumerate(exp, start=1)}


def test_leaderboard_history_with_small_slices(spark):
    from chirpflow.operators.board_history import leaderboard_history

    random.seed(21)
    rows, seq = [], 0
    for _ in range(3000):
        seq += random.randint(1, 3)
        rows.append((random.choice(["a", "b"]), seq, f"t{random.randint(0, 300)}", T0 + timedelta(seconds=seq), random.randint(1, 40)))
    counts = spark.createDataFrame(rows, "conference string, last_seq long, tweet_id string, window_start timestamp, like_count long")
    exp = []
    for conf in ("a", "b"):
        board = []
        for c, s_, t, ws, n in rows:
            if c != conf:
                continue
            new = sorted(board + [(-n, s_, t)])[:3]
            if new != board:
                exp.append((conf, s_, tuple((tt, -nn) for nn, _, tt in new)))
            board = new
    got = [(r.conference, r.seq, tuple((x["tweetId"], x["count"]) for x in r.nrs if x is not None))
           for r in leaderboard_history(counts, slice_size=16).collect()]
    assert sorted(got) == sorted(exp)
