"""Straightforward single-machine models of the jobs, used as test oracles.

They read whole tables with pyarrow and follow the rules record by record,
with none of the distributed planning of the library.
"""

from __future__ import annotations

import json
import math
import re

import pandas as pd
import pyarrow.parquet as pq

FIELDS = [
    "eventType", "text", "tweetId", "isARetweet", "author",
    "tagFilter", "hashtag", "language", "createdAt", "originalTweetId",
]
TERMS = {"oraclecode", "javaone", "oow17"}


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pandas()


def _reject_constant(_):
    raise ValueError("not JSON")


def parse_object(text):
    """The JSON object in ``text`` with numbers kept as written, else None."""
    try:
        obj = json.loads(text, parse_int=str, parse_float=str, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def decode_value(value, require_tweet_id=False):
    """(status, fields dict) of one message value."""
    if value is None or len(value) == 0:
        return "empty", {}
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "malformed", {}
    obj = parse_object(text)
    if obj is None or any(isinstance(v, (dict, list)) for v in obj.values()):
        return "malformed", {}
    if set(obj) - set(FIELDS):
        return "unknown_field", {}
    if require_tweet_id and obj.get("tweetId") is None:
        return "no_tweet", {}
    return "valid", {f: as_text(obj.get(f)) for f in FIELDS}


def records(root, name):
    df = table(root, name)
    return df.drop_duplicates(["topic", "rec_partition", "rec_offset"]).reset_index(drop=True)


def decoded(root, name, require_tweet_id=False):
    recs = records(root, name)
    rows = []
    for r in recs.itertuples(index=False):
        status, f = decode_value(r.rec_value, require_tweet_id)
        rows.append({
            "topic": r.topic, "rec_partition": r.rec_partition, "rec_offset": r.rec_offset,
            "rec_ts": r.rec_ts, "key": None if r.rec_key is None else bytes(r.rec_key).decode("utf-8", "replace"),
            "status": status,
            **{f"f_{k}": f.get(k) for k in FIELDS},
        })
    out = pd.DataFrame(rows)
    out = out.sort_values(["rec_ts", "rec_partition", "rec_offset"]).reset_index(drop=True)
    out["seq"] = range(1, len(out) + 1)
    return out


def likes(root):
    d = decoded(root, "like_log", require_tweet_id=True)
    v = d[d.status == "valid"].copy()
    v["tweet_id"] = v.f_tweetId
    v["conference"] = v.f_tagFilter
    return v


def posts(root, require_tweet_id=True):
    d = decoded(root, "tweet_log")
    v = d[d.status == "valid"].copy()
    if require_tweet_id:
        v = v[v.f_tweetId.notna()]
    v["tweet_id"] = v.f_tweetId
    v["conference"] = v.f_tagFilter
    return v


def window_start(ts, seconds=20):
    micros = ts.astype("int64") // 1000 if str(ts.dtype).endswith("[ns, UTC]") else None
    return ts.dt.floor(f"{seconds}s")


def window_counts(lk):
    lk = lk.copy()
    lk["window_start"] = lk.rec_ts.dt.floor("20s")
    g = lk.groupby(["window_start", "conference", "tweet_id"], dropna=False)
    return g.agg(like_count=("seq", "size"), last_seq=("seq", "max")).reset_index()


def top_liked(counts, n=3):
    c = counts[counts.conference.notna()].sort_values(
        ["conference", "like_count", "last_seq"], ascending=[True, False, True]
    )
    c["rank"] = c.groupby("conference").cumcount() + 1
    return c[c["rank"] <= n]


def parse_clicks(root):
    req = table(root, "like_requests").drop_duplicates("request_id")
    rows = []
    for r in req.itertuples(index=False):
        m = r.message
        if m is None or "tweetLike" not in m:
            continue
        obj = parse_object(m)
        if obj is None:
            continue
        tid = obj.get("tweetId")
        if tid is None or isinstance(tid, (bool, dict, list)):
            continue
        rows.append({"request_id": r.request_id, "received_at": r.received_at, "server": r.server, "tweet_id": str(tid)})
    return pd.DataFrame(rows)


def resolve(clicks, posts_df):
    """As-of match by brute force per tweet."""
    by_tweet = {}
    for p in posts_df.sort_values(["rec_ts", "rec_partition", "rec_offset"]).itertuples(index=False):
        by_tweet.setdefault(p.tweet_id, []).append(p)
    out, dropped = [], []
    for c in clicks.itertuples(index=False):
        versions = [p for p in by_tweet.get(c.tweet_id, []) if p.rec_ts <= c.received_at]
        if versions:
            p = versions[-1]
            out.append({"request_id": c.request_id, "ts": c.received_at, "tweet_id": c.tweet_id,
                        "conference": p.f_tagFilter, "author": p.f_author, "text": p.f_text, "hashtag": p.f_hashtag})
        else:
            reason = "before_post" if c.tweet_id in by_tweet else "unknown_tweet"
            dropped.append({"request_id": c.request_id, "tweet_id": c.tweet_id, "reason": reason})
    return pd.DataFrame(out), pd.DataFrame(dropped)


def last_tracked(tags):
    if tags is None:
        return None
    hit = [t["text"].lower() for t in tags if t is not None and t["text"] is not None and t["text"].lower() in TERMS]
    return hit[-1] if hit else None


def last_other(tags):
    if tags is None:
        return None
    hit = [t["text"].lower() for t in tags if t is not None and t["text"] is not None and t["text"].lower() not in TERMS]
    return hit[-1] if hit else None


WORD_SPLIT = re.compile(r"[^\w]+|_", re.UNICODE)


def words(text):
    """Words split at every character that is not a letter, digit or underscore."""
    if text is None:
        return []
    out, cur = [], []
    for ch in text.lower():
        if ch == "_" or ch.isalnum() or _is_number(ch):
            cur.append(ch)
        else:
            out.append("".join(cur))
            cur = []
    out.append("".join(cur))
    return out


def _is_number(ch):
    import unicodedata

    return unicodedata.category(ch).startswith("N") or unicodedata.category(ch).startswith("L")


def isclose(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9))
