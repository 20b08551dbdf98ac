"""Posts that viewers missed, compared with a search through all posts for each viewer."""

import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from chirpflow.operators.catch_up import catch_up_messages, missed_posts
from chirpflow.plans import batch

POSTS = "conference string, tweet_id string, first_ts timestamp, likes long"
FOLLOWS = "viewer_id long, conference string, last_seen timestamp"


def _expected(posts, follows, n=3):
    rows = []
    for viewer, conference, last_seen in follows:
        new = sorted((-likes, tweet) for c, tweet, ts, likes in posts if c == conference and ts > last_seen)
        rows += [(viewer, conference, rank, tweet, -likes) for rank, (likes, tweet) in enumerate(new[:n], 1)]
    return sorted(rows)


def test_missed_posts_equal_a_full_search(spark):
    draw, start = random.Random(3), datetime(2017, 10, 1)
    # Older posts have more likes, many share a time, and one conference has a single post.
    posts = [("a", f"t{i}", start + timedelta(seconds=i // 3), (600 - i) // 7) for i in range(600)]
    posts += [("b", f"u{i}", start + timedelta(seconds=draw.randrange(50)), draw.randrange(4)) for i in range(40)] + [("c", "v", start, 0)]
    times = [start + timedelta(seconds=s) for s in (-1, 0, 5, 49, 85, 198, 199, 300)] + [start + timedelta(microseconds=1)]
    follows = [(v, c, times[v % len(times)]) for v in range(60) for c in ("a", "b", "c", "without posts") if draw.random() < 0.8]
    got = missed_posts(spark.createDataFrame(posts, POSTS), spark.createDataFrame(follows, FOLLOWS))
    assert sorted(map(tuple, got.collect())) == _expected(posts, follows)


def test_no_posts_or_no_viewers(spark):
    post, follow = [("a", "t", datetime(2017, 10, 1), 1)], [(1, "a", datetime(2017, 9, 1))]
    for posts, follows in (([], follow), (post, []), ([], [])):
        assert missed_posts(spark.createDataFrame(posts, POSTS), spark.createDataFrame(follows, FOLLOWS)).isEmpty()


def test_messages_hold_all_posts_of_a_viewer(spark):
    missed = spark.createDataFrame([(1, "b", 1, "t", 5), (1, "a", 2, "u", 0), (1, "a", 1, "t", 5), (2, "a", 1, "t", 5)],
                                   "viewer_id long, conference string, rank int, tweet_id string, likes long")
    latest = spark.createDataFrame([("t", "said", "ann"), ("u", None, None), ("w", "x", "y")], "tweet_id string, text string, author string")
    found = {r.viewer_id: [tuple(p) for p in r.posts] for r in catch_up_messages(missed, latest).collect()}
    assert found == {1: [("a", 1, "t", 5, "said", "ann"), ("a", 2, "u", 0, None, None), ("b", 1, "t", 5, "said", "ann")],
                     2: [("a", 1, "t", 5, "said", "ann")]}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_viewer_catch_up(spark, data_root, name):
    root = os.path.join(data_root, name)
    viewers = {r.request_id: r.viewer_id for r in spark.read.parquet(f"{root}/request_viewers.parquet").collect() if r.viewer_id is not None}
    last_seen, follows, likes, first = {}, defaultdict(set), Counter(), {}
    for r in spark.read.parquet(f"{root}/like_requests.parquet").collect():
        if r.request_id in viewers:
            viewer = viewers[r.request_id]
            last_seen[viewer] = max(last_seen.get(viewer, r.received_at), r.received_at)
    for r in batch.like_resolve(spark, root).collect():
        likes[r.tweet_id] += 1
        if r.request_id in viewers and r.conference is not None:
            follows[viewers[r.request_id]].add(r.conference)
    for r in batch.valid_posts(spark, root).collect():
        first[r.tweet_id] = min(first.get(r.tweet_id, r.rec_ts), r.rec_ts)
    latest = batch.latest_post_version(spark, root).collect()
    posts = [(r.conference, r.tweet_id, first[r.tweet_id], likes[r.tweet_id]) for r in latest if r.conference is not None]
    followed = [(viewer, conference, last_seen[viewer]) for viewer, found in follows.items() for conference in found]
    assert sorted(map(tuple, batch.viewer_catch_up(spark, root).collect())) == _expected(posts, followed)


def test_posts_are_decoded_once(spark, data_root, monkeypatch):
    used = []
    decoded = batch.valid_posts

    def counted(*args):
        used.append(args)
        return decoded(*args)

    monkeypatch.setattr(batch, "valid_posts", counted)
    assert not batch.viewer_catch_up(spark, os.path.join(data_root, "sf0.001")).isEmpty()
    assert len(used) == 1
