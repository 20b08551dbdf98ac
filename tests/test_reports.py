"""Post versions, per-conference reports and approximations against pandas."""

import math
from datetime import datetime

import pandas as pd

from chirpflow.plans import batch
from tests import brute


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return "<null>"
    if isinstance(v, pd.Timestamp):
        return str(v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC"))
    return str(v)


def _rows(records):
    return sorted(tuple(_norm(v) for v in r) for r in records)


def _latest(posts):
    p = posts.sort_values(["rec_ts", "rec_partition", "rec_offset"])
    last = p.groupby("tweet_id").tail(1).set_index("tweet_id")
    last["versions"] = p.groupby("tweet_id").size()
    return last.reset_index()


def _as_utc(v):
    """Spark returns timestamps as naive datetimes in the session zone (UTC here)."""
    if isinstance(v, datetime) and v.tzinfo is None:
        return pd.Timestamp(v).tz_localize("UTC")
    return v


def _spark_rows(df, cols):
    return _rows(tuple(_as_utc(v) for v in r) for r in df.select(*cols).collect())


def test_latest_post_version_and_history(spark, dataset):
    posts = brute.posts(dataset)
    last = _latest(posts)
    flag = last.f_isARetweet.map(lambda f: True if f in ("y", "Y") else False if f in ("n", "N") else None)
    exp = _rows(zip(last.tweet_id, last.f_text, last.f_author, last.f_tagFilter, flag, last.rec_ts, last.versions))
    got = _spark_rows(batch.latest_post_version(spark, dataset),
                      ["tweet_id", "text", "author", "conference", "is_retweet", "last_ts", "versions"])
    assert got == exp
    hist = []
    p = posts.sort_values(["rec_ts", "rec_partition", "rec_offset"])
    for tid, g in p.groupby("tweet_id"):
        if len(g) >= 2:
            hist.append((tid, len(g), g.f_text.dropna().nunique(), g.rec_ts.iloc[0], g.rec_ts.iloc[-1], g.f_text.iloc[-1]))
    got = _spark_rows(batch.post_version_history(spark, dataset),
                      ["tweet_id", "versions", "distinct_texts", "first_ts", "last_ts", "last_text"])
    assert got == _rows(hist)


def test_language_mix_and_retweet_share(spark, dataset):
    last = _latest(brute.posts(dataset))
    mix = {}
    for r in batch.post_language_mix(spark, dataset).collect():
        mix[(r.conference, r.language)] = (r.posts, r.share)
    counts = last.groupby(["f_tagFilter", "f_language"], dropna=False).size()
    totals = last.groupby("f_tagFilter", dropna=False).size()
    assert len(mix) == len(counts)
    for (conf, lang), n in counts.items():
        conf = None if conf != conf else conf
        lang = None if lang != lang else lang
        posts, share = mix[(conf, lang)]
        tot = totals[conf] if conf is not None else totals[totals.index.isna()].iloc[0]
        assert posts == n and math.isclose(share, n / tot)
    tracked = last[last.f_tagFilter.notna()]
    rt = tracked.f_isARetweet.isin(["y", "Y"])
    exp = {}
    for conf, g in tracked.groupby("f_tagFilter"):
        is_rt = g.f_isARetweet.isin(["y", "Y"])
        exp[conf] = (len(g), int(is_rt.sum()), g[is_rt].f_originalTweetId.dropna().nunique())
    got = {r.conference: (r.tweets, r.reposts, r.originals) for r in batch.retweet_share(spark, dataset).collect()}
    assert got == exp and rt is not None


def test_daily_activity_and_like_totals(spark, dataset):
    lk = brute.likes(dataset)
    posts = brute.posts(dataset, require_tweet_id=False)
    lk_t = lk[lk.conference.notna()].assign(day=lambda d: d.rec_ts.dt.date)
    ps_t = posts[posts.conference.notna()].assign(day=lambda d: d.rec_ts.dt.date)
    exp = {}
    for (day, conf), g in ps_t.groupby(["day", "conference"]):
        exp[(str(day), conf)] = [len(g), 0, 0]
    for (day, conf), g in lk_t.groupby(["day", "conference"]):
        e = exp.setdefault((str(day), conf), [0, 0, 0])
        e[1], e[2] = len(g), g.tweet_id.nunique()
    got = {(str(r.day), r.conference): [r.posts, r.likes, r.liked_tweets]
           for r in batch.conference_daily_activity(spark, dataset).collect()}
    assert got == exp
    approx = batch.approx_distinct_liked_tweets(spark, dataset).collect()
    assert len(approx) == len(lk_t.groupby(["day", "conference"]))
    for r in approx:
        _, likes, distinct = exp[(str(r.day), r.conference)]
        assert r.likes == likes
        if distinct < 100:
            assert r.distinct_tweets == distinct
        else:
            assert abs(r.distinct_tweets - distinct) <= 0.05 * distinct
    per_tweet = lk.groupby(["conference", "tweet_id"], dropna=False).size()
    got = {(r.conference, r.tweet_id): r.like_count for r in batch.tweet_like_total(spark, dataset).collect()}
    exp_t = {(None if c != c else c, t): n for (c, t), n in per_tweet.items()}
    assert got == exp_t


def test_author_and_hashtag_totals(spark, dataset):
    lk = brute.likes(dataset)
    lk["author"] = lk.f_author
    a = lk[lk.conference.notna() & lk.author.notna()]
    rows = []
    for conf, g in a.groupby("conference"):
        agg = g.groupby("author").agg(likes=("seq", "size"), tweets=("tweet_id", "nunique")).reset_index()
        agg["key"] = agg.author.map(lambda s: s.encode("utf-8"))
        agg = agg.sort_values(["likes", "key"], ascending=[False, True])
        for rank, r in enumerate(agg.itertuples(), start=1):
            rows.append((conf, r.author, r.likes, r.tweets, rank))
    got = [tuple(r) for r in batch.author_like_totals(spark, dataset).collect()]
    assert sorted(got) == sorted(rows)
    h = lk[lk.f_hashtag.notna()]
    exp = {}
    for (conf, tag), g in h.groupby(["conference", "f_hashtag"], dropna=False):
        exp[(None if conf != conf else conf, tag)] = (len(g), g.tweet_id.nunique())
    got = {(r.conference, r.hashtag): (r.likes, r.tweets) for r in batch.hashtag_like_totals(spark, dataset).collect()}
    assert got == exp


def test_tweet_like_summary_and_approximations(spark, dataset):
    lk = brute.likes(dataset)
    counts = brute.window_counts(lk)
    last = _latest(brute.posts(dataset)).set_index("tweet_id")
    got = {r.tweet_id: r for r in batch.tweet_like_summary(spark, dataset).collect()}
    assert len(got) == lk.tweet_id.nunique()
    lk = lk.assign(ws=lk.rec_ts.dt.floor("20s"))
    for tid, g in lk.groupby("tweet_id"):
        r = got[tid]
        assert (r.likes, r.windows, r.peak_count) == (len(g), g.ws.nunique(), counts[counts.tweet_id == tid].like_count.max())
        assert pd.Timestamp(r.first_like_ts).tz_localize("UTC") == g.rec_ts.min()
        text = last.f_text.get(tid) if tid in last.index else None
        assert r.text == (None if text is None or text != text else text)
    n = len(lk)
    exact = lk.groupby("tweet_id").size()
    heavy = {r.tweet_id: r for r in batch.approx_heavy_hitter_tweets(spark, dataset).collect()}
    for tid, c in exact.items():
        if c >= 0.01 * n:
            assert tid in heavy
        if c < 0.005 * n:
            assert tid not in heavy
    for tid, r in heavy.items():
        assert abs(r.likes - exact[tid]) <= n * 0.001 and math.isclose(r.share, r.likes / n)
        assert r.likes <= exact[tid]
    tracked = counts[counts.conference.notna()]
    for r in batch.approx_window_count_quantiles(spark, dataset).collect():
        vals = tracked[tracked.conference == r.conference].like_count
        assert r.windows == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in set(vals)
            assert (vals < v).sum() <= (q + 0.01) * len(vals)
            assert (vals <= v).sum() >= (q - 0.01) * len(vals)


def test_post_timeline_and_recent_likes(spark, dataset):
    posts = brute.posts(dataset, require_tweet_id=False).sort_values(
        ["rec_ts", "rec_partition", "rec_offset"], ascending=False)
    exp = [(i, t, c) for i, (t, c) in enumerate(zip(posts.tweet_id, posts.conference), start=1)]
    got = [(r["rank"], r.tweet_id, r.conference) for r in batch.post_timeline(spark, dataset).orderBy("rank").collect()]
    assert [(_norm(a), _norm(b), _norm(c)) for a, b, c in got] == [(_norm(a), _norm(b), _norm(c)) for a, b, c in exp]
    limited = batch.post_timeline(spark, dataset, limit=5).orderBy("rank").collect()
    assert [r.tweet_id for r in limited] == [r[1] for r in got[:5]]
    likes = brute.likes(dataset).sort_values(["rec_ts", "rec_partition", "rec_offset"], ascending=False).head(4)
    recent = batch.recent_likes(spark, dataset).orderBy("rank").collect()
    assert [(r["rank"], r.tweet_id, r.hashtag) for r in recent] == [
        (i, t, None if h is None or h != h else h) for i, (t, h) in enumerate(zip(likes.tweet_id, likes.f_hashtag), start=1)]
