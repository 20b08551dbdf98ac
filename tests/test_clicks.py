"""Click parsing and as-of resolution against a brute-force replay."""
from chirpflow.plans import batch
from tests import brute


def test_like_request_parse(spark, dataset):
    exp = brute.parse_clicks(dataset)
    got = batch.like_request_parse(spark, dataset).toPandas()
    assert len(got) == len(exp)
    m = got.merge(exp, on="request_id", suffixes=("", "_e"))
    assert len(m) == len(exp)
    assert (m.tweet_id == m.tweet_id_e).all()


def test_like_resolve_and_unresolved(spark, dataset):
    clicks = brute.parse_clicks(dataset)
    resolved, dropped = brute.resolve(clicks, brute.posts(dataset))
    got = batch.like_resolve(spark, dataset).toPandas()
    assert len(got) == len(resolved)
    m = got.merge(resolved, on="request_id", suffixes=("", "_e"))
    assert len(m) == len(resolved)
    for c in ["tweet_id", "conference", "author", "text", "hashtag"]:
        assert ((m[c] == m[f"{c}_e"]) | (m[c].isna() & m[f"{c}_e"].isna())).all(), c
    un = batch.unresolved_like_requests(spark, dataset).toPandas()
    assert len(un) == len(dropped)
    if len(dropped):
        m = un.merge(dropped, on="request_id", suffixes=("", "_e"))
        assert len(m) == len(dropped) and (m.reason == m.reason_e).all()
    assert len(set(un.request_id) | set(got.request_id)) == len(clicks)


def test_like_events_decode_back(spark, dataset):
    enc = batch.like_event_encode(spark, dataset).toPandas()
    res = batch.like_resolve(spark, dataset).toPandas().set_index("request_id")
    for r in enc.head(300).itertuples():
        status, f = brute.decode_value(r.rec_value.encode("utf-8"), require_tweet_id=True)
        assert status == "valid" and f["eventType"] == "tweetLikeEvent"
        assert f["tweetId"] == r.rec_key
        exp = res.loc[r.request_id]
        assert (f["tagFilter"], f["author"], f["text"]) == (exp.conference, exp.author, exp.text)


def test_click_outcomes_by_server(spark, dataset):
    clicks = brute.parse_clicks(dataset)
    _, dropped = brute.resolve(clicks, brute.posts(dataset))
    reasons = dict(zip(dropped.request_id, dropped.reason)) if len(dropped) else {}
    exp = {}
    for c in clicks.itertuples():
        e = exp.setdefault(c.server, [0, 0, 0, 0])
        e[0] += 1
        r = reasons.get(c.request_id)
        e[1 if r is None else (2 if r == "unknown_tweet" else 3)] += 1
    got = {r.server: [r.clicks, r.resolved, r.unknown_tweet, r.before_post]
           for r in batch.click_outcomes_by_server(spark, dataset).collect()}
    assert got == exp
