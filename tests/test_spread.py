"""Repost chains, trending words, visits and relayed messages, compared with plain loops."""

import json
import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from chirpflow.operators import reach, reposts
from chirpflow.plans import batch
from tests.brute import TERMS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def _sorted(rows):
    return sorted((tuple(row) for row in rows), key=repr)


def _chains(links):
    """Shortest ways from every post to its originals, one step at a time."""
    onward = defaultdict(set)
    for post, other in links:
        onward[post].add(other)
    found = {}
    for post in onward:
        seen, edge, steps = set(), {post}, 0
        while edge:
            steps += 1
            edge = {o for p in edge for o in onward.get(p, ())} - seen
            seen |= edge
            found.update({(post, o): steps for o in edge if o not in onward})
    return found


def test_steps_along_chains_circles_and_forks(spark):
    long_chain = [(f"c{i}", f"c{i + 1}") for i in range(37)]
    circle = [("a", "b"), ("b", "a"), ("d", "a"), ("self", "self")]
    way_out = [("e", "f"), ("f", "e"), ("f", "g"), ("g", "h"), ("e", "h")]
    links = long_chain + circle + way_out + [("c5", "c30"), ("x", "c0"), ("x", "c0")]
    got = reposts.steps_to_originals(spark.createDataFrame(links, "post_id string, next string"))
    assert _sorted(got.collect()) == _sorted((*pair, steps) for pair, steps in _chains(links).items())


def test_chains_without_reposts(spark):
    none = spark.createDataFrame([], "post_id string, next string")
    assert reposts.steps_to_originals(none).collect() == []


def test_repost_chain_depth(spark, root):
    lineage = [r for r in batch.retweet_lineage(spark, root).collect() if r.post_id is not None]
    tracked = {r.post_id for r in batch.tracked_post_filter(spark, root).collect()}
    depth, kept = defaultdict(int), Counter()
    for (post, original), steps in _chains((r.post_id, r.original_tweet_id) for r in lineage if r.original_tweet_id is not None).items():
        depth[original] = max(depth[original], steps)
        kept[original] += post in tracked
    expected = [(original, kept[original], steps) for original, steps in depth.items()]
    assert expected and _sorted(batch.repost_chain_depth(spark, root).collect()) == _sorted(expected)


def test_trending_terms(spark, root):
    users = defaultdict(set)
    for r in batch.valid_posts(spark, root).collect():
        if r.conference is not None and r.text is not None:
            for term in set(re.split(r"\W+", r.text.lower())) - TERMS - {""}:
                users[r.conference, r.rec_ts.date(), term].add(r.tweet_id)
    rising = defaultdict(list)
    for (conference, day, term), ids in users.items():
        now, before = len(ids), len(users.get((conference, day - timedelta(days=1), term), ()))
        if now > before:
            rising[conference, day].append((-((now - before) ** 2) / (now + before), -now, term, before))
    expected = [
        (*key, rank, term, -now, before, -surge)
        for key, terms in rising.items()
        for rank, (surge, now, term, before) in enumerate(sorted(terms)[:10], 1)
    ]
    assert _sorted(batch.trending_terms(spark, root).collect()) == _sorted(expected)


def _visits(times, gap):
    """(start, end, requests, likes) of each visit in a viewer's (time, like) pairs."""
    visits = []
    for time, like in sorted(times):
        if not visits or time - visits[-1][1] > gap:
            visits.append([time, time, 0, 0])
        visits[-1][1] = time
        visits[-1][2] += 1
        visits[-1][3] += like
    return visits


def test_viewer_visits(spark, root):
    viewers = {r.request_id: r.viewer_id for r in spark.read.parquet(f"{root}/request_viewers.parquet").collect()}
    likes = {r.request_id for r in batch.like_request_parse(spark, root).collect()}
    times = defaultdict(list)
    for r in spark.read.parquet(f"{root}/like_requests.parquet").select("request_id", "received_at").distinct().collect():
        if viewers.get(r.request_id) is not None:
            times[viewers[r.request_id]].append((r.received_at, r.request_id in likes))
    expected = [(viewer, *visit) for viewer, seen in times.items() for visit in _visits(seen, timedelta(minutes=30))]
    assert _sorted(batch.viewer_visits(spark, root).collect()) == _sorted(expected)


def test_a_pause_of_exactly_the_gap_continues_a_visit(spark):
    start = datetime(2017, 10, 1, 23, 45)
    seconds = [0, 1800, 3600.000001, 5400.000001, 7200.000002]
    rows = [(i, start + timedelta(seconds=s), "web", None) for i, s in enumerate(seconds)]
    requests = spark.createDataFrame(rows, "request_id long, received_at timestamp, server string, message string")
    viewers = spark.createDataFrame([(i, 7) for i in range(5)] * 2, "request_id long, viewer_id long")
    got = reach.viewer_visits(requests, viewers).orderBy("visit_start").collect()
    assert [(r.visit_start, r.requests) for r in got] == [(rows[0][1], 2), (rows[2][1], 2), (rows[4][1], 1)]


def test_relayed_messages(spark, root):
    got = batch.dashboard_message_relay(spark, root).collect()
    latest = {r.tweet_id: (r.text, r.author) for r in batch.latest_post_version(spark, root).collect()}
    by_type = defaultdict(dict)
    for r in got:
        by_type[r.event_type][r.rec_partition, r.rec_offset] = r
    assert sum(map(len, by_type.values())) == len(got)

    posts = [r for r in batch.tweet_record_decode(spark, root).collect() if r.status == "valid"]
    assert len(posts) == len(by_type["tweetEvent"])
    for p in posts:
        r = by_type["tweetEvent"][p.rec_partition, p.rec_offset]
        assert (r.conference, r.post.text, r.post.tweetId, r.post.createdAt) == (p.conference, p.text, p.tweet_id, p.created_at)
        assert r.tweet_count is None and r.nrs is None
    counts = {(c.rec_partition, c.rec_offset): (c.conference, str(c.tweet_count)) for c in batch.count_record_decode(spark, root).collect()}
    assert counts == {key: (r.conference, r.tweet_count) for key, r in by_type["tweetAnalytics"].items()}
    boards = batch.leaderboard_decode(spark, root).collect()
    assert len(boards) == len(by_type["tweetLikesAnalytics"])
    for b in boards:
        r = by_type["tweetLikesAnalytics"][b.rec_partition, b.rec_offset]
        known = [latest.get(slot.tweetId, (None, None)) if slot and i < 3 else (None, None) for i, slot in enumerate(b.nrs)]
        assert r.nrs == [slot and (*slot, *more) for slot, more in zip(b.nrs, known)]
        assert r.conference == (b.nrs[0].conference if b.nrs and b.nrs[0] else None)


def test_notices_carry_the_liked_post(spark, root):
    resolved = {r.request_id: r for r in batch.like_resolve(spark, root).collect()}
    notices = batch.like_notice_feed(spark, root).where(F.col("event_type") == "tweetLiked").collect()
    assert {n.request_id for n in notices} == resolved.keys() and len(notices) == len(resolved)
    for n in notices:
        post, r = json.loads(n.liked_tweet), resolved[n.request_id]
        assert (post["tweetId"], post["tagFilter"], post["author"], post["text"], n.ts) == (r.tweet_id, r.conference, r.author, r.text, r.ts)
