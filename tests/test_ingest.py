"""Raw-post classification, lineage and flattening against plain Python rules."""

import re
from datetime import datetime, timezone

from chirpflow.plans import batch
from tests import brute

SHAPE = re.compile(r"^[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}$")


def _raw(dataset):
    return brute.table(dataset, "raw_posts")


def _pid(r):
    if r["id_str"] is not None:
        return r["id_str"]
    return None if r["id"] is None or r["id"] != r["id"] else str(int(r["id"]))


def _tags(r):
    e = r["entities"]
    return None if e is None else e.get("hashtags")


def _multiset(rows):
    out = {}
    for r in rows:
        out[r] = out.get(r, 0) + 1
    return out


def test_conference_and_extra_hashtag(spark, dataset):
    raw = _raw(dataset).to_dict("records")
    exp = _multiset((_pid(r), brute.last_tracked(_tags(r))) for r in raw)
    got = _multiset(tuple(r) for r in batch.post_conference(spark, dataset).collect())
    assert got == exp
    exp = _multiset((_pid(r), brute.last_other(_tags(r))) for r in raw)
    got = _multiset(tuple(r) for r in batch.post_extra_hashtag(spark, dataset).collect())
    assert got == exp


def test_retweet_lineage(spark, dataset):
    rows = []
    for r in _raw(dataset).to_dict("records"):
        rt = r["retweeted_status"]
        orig = None
        if rt is not None:
            orig = rt.get("id_str") if rt.get("id_str") is not None else (None if rt.get("id") is None else str(int(rt["id"])))
        rows.append((_pid(r), rt is not None, "y" if rt is not None else "n", orig))
    got = _multiset(tuple(r) for r in batch.retweet_lineage(spark, dataset).collect())
    assert got == _multiset(rows)


def _tracked(r):
    tags = _tags(r)
    by_tag = tags is not None and any(
        t is not None and t["text"] is not None and t["text"].lower() in brute.TERMS for t in tags
    )
    return by_tag or any(w in brute.TERMS for w in brute.words(r["text"]))


def test_tracked_post_filter(spark, dataset):
    exp = _multiset((_pid(r), r["text"]) for r in _raw(dataset).to_dict("records") if _tracked(r))
    got = _multiset(tuple(r) for r in batch.tracked_post_filter(spark, dataset).collect())
    assert got == exp


def _created(s):
    if s is None or not SHAPE.match(s):
        return None
    try:
        return datetime.strptime(s, "%a %b %d %H:%M:%S +0000 %Y").replace(tzinfo=timezone.utc)
    except ValueError:
        return None


def test_post_normalize_and_ingest(spark, dataset):
    raw = _raw(dataset).to_dict("records")
    got = batch.post_normalize(spark, dataset).collect()
    assert len(got) == len(raw)
    exp = _multiset(
        (_pid(r), brute.last_tracked(_tags(r)), brute.last_other(_tags(r)), r["text"],
         None if r["user"] is None else r["user"]["name"], r["lang"], r["retweeted_status"] is not None,
         r["created_at"], _created(r["created_at"]))
        for r in raw
    )
    norm = _multiset(
        (g.tweet_id, g.conference, g.hashtag, g.text, g.author, g.language, g.is_retweet, g.created_at,
         None if g.created_ts is None else g.created_ts.astimezone(timezone.utc))
        for g in got
    )
    assert norm == exp
    assert all(g.event_type == "tweetEvent" for g in got)
    kept = [r for r in raw if _tracked(r) and _pid(r) is not None]
    events = batch.raw_post_events(spark, dataset)
    assert events.count() == len(kept)


def test_post_event_encode_round_trip(spark, dataset):
    enc = batch.post_event_encode(spark, dataset).collect()
    norm = [r for r in batch.post_normalize(spark, dataset).collect() if r.tweet_id is not None]
    assert len(enc) == len(norm)
    by_id = {}
    for r in norm:
        by_id.setdefault(r.tweet_id, []).append(r)
    for e in enc:
        status, f = brute.decode_value(e.rec_value.encode("utf-8"))
        assert status == "valid" and f["tweetId"] == e.rec_key
        assert f["isARetweet"] in ("y", "n")
        assert any(
            (f["text"], f["author"], f["tagFilter"], f["hashtag"]) == (n.text, n.author, n.conference, n.hashtag)
            for n in by_id[e.rec_key]
        )
