"""Reports on viewers, sessions and peaks, compared with plain loops over the rows they build on."""

import math
import os
from collections import Counter, defaultdict

import pytest

from chirpflow.plans import batch


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def resolved(spark, root):
    return batch.resolved_clicks(spark, root, ["conference", "rec_ts"]).collect()


@pytest.fixture(scope="module")
def viewers(spark, root):
    return {r.request_id: r.viewer_id for r in spark.read.parquet(f"{root}/request_viewers.parquet").collect()}


def _sorted(rows):
    return sorted((tuple(row) for row in rows), key=repr)


def test_hourly_peaks(spark, root):
    best = {}
    for r in batch.window_like_count(spark, root).collect():
        key = r.conference, r.window_start.replace(minute=0, second=0)
        if r.conference is not None:
            best[key] = min(best.get(key, (0,)), (-r.like_count, r.last_seq, r.tweet_id, r.window_start))
    expected = [(*key, tweet, -count, start) for key, (count, _, tweet, start) in best.items()]
    assert _sorted(batch.conference_hourly_peaks(spark, root).collect()) == _sorted(expected)


def test_viewer_totals(spark, root, viewers):
    tweets = defaultdict(Counter)
    for r in batch.like_request_parse(spark, root).collect():
        if viewers.get(r.request_id) is not None:
            tweets[viewers[r.request_id]][r.tweet_id] += 1
    expected = [(v, c.total(), len(c), c.total() - len(c), max(c.values())) for v, c in tweets.items()]
    assert _sorted(batch.viewer_like_totals(spark, root).collect()) == _sorted(expected)


def test_sessions_are_ranked_with_ties(spark, root):
    likes = Counter((r.conference, r.tweet_id) for r in batch.valid_likes(spark, root).collect())
    rows = [(r.conference, r.sessionID, r.code, r.title, likes[r.conference, r.sessionID]) for r in spark.read.parquet(f"{root}/session_catalog.parquet").collect()]
    by_conference = defaultdict(list)
    for r in rows:
        by_conference[r[0]].append(r[4])
    expected = [(*r, 1 + sum(other > r[4] for other in by_conference[r[0]])) for r in rows]
    assert _sorted(batch.session_like_ranking(spark, root).collect()) == _sorted(expected)


def test_tweets_are_ranked_by_likes_and_viewers(spark, root, resolved, viewers):
    likes, known = Counter(), defaultdict(set)
    for r in resolved:
        if r.conference is not None:
            likes[r.conference, r.tweet_id] += 1
            known[r.conference, r.tweet_id] |= {viewers.get(r.request_id)} - {None}
    expected = [
        (*key, n, len(known[key]), 1 + sum(m > n for k, m in likes.items() if k[0] == key[0]),
         1 + sum(len(v) > len(known[key]) for k, v in known.items() if k[0] == key[0]))
        for key, n in likes.items()
    ]
    assert _sorted(batch.tweet_reach_ranking(spark, root).collect()) == _sorted(expected)


def test_ages_of_liked_posts(spark, root, resolved):
    ages = defaultdict(list)
    for r in resolved:
        ages[r.conference].append((r.received_at - r.rec_ts).total_seconds())
    expected = [(c, len(a), *(sorted(a)[math.ceil(p * len(a) / 100) - 1] for p in (50, 90, 99))) for c, a in ages.items()]
    assert _sorted(batch.liked_post_age(spark, root).collect()) == _sorted(expected)
