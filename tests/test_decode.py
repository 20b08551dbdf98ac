"""Record decoding matches a record-by-record model on whole tables."""

import pandas as pd

from chirpflow.functions.events import with_decoded_event
from chirpflow.plans import batch
from tests import brute


def _cmp(got, exp, cols):
    m = got.merge(exp, on=["rec_partition", "rec_offset"], how="outer", indicator=True, suffixes=("", "_e"))
    assert (m["_merge"] == "both").all()
    for c in cols:
        a, b = m[c], m[f"{c}_e"]
        same = (a == b) | (a.isna() & b.isna())
        assert same.all(), (c, m.loc[~same, ["rec_offset", c, f"{c}_e"]].head())


def test_tweet_record_decode(spark, dataset):
    got = batch.tweet_record_decode(spark, dataset).toPandas()
    d = brute.decoded(dataset, "tweet_log")
    exp = pd.DataFrame({
        "rec_partition": d.rec_partition, "rec_offset": d.rec_offset, "status": d.status,
        "tweet_id": d.f_tweetId, "text": d.f_text, "author": d.f_author, "conference": d.f_tagFilter,
        "hashtag": d.f_hashtag, "language": d.f_language, "created_at": d.f_createdAt,
        "original_tweet_id": d.f_originalTweetId, "event_type": d.f_eventType,
    })
    assert len(got) == len(exp)
    _cmp(got, exp, ["status", "tweet_id", "text", "author", "conference", "hashtag", "language",
                    "created_at", "original_tweet_id", "event_type"])
    flag = d.f_isARetweet.map(lambda f: True if f in ("y", "Y") else False if f in ("n", "N") else None)
    chk = got.merge(pd.DataFrame({"rec_partition": d.rec_partition, "rec_offset": d.rec_offset, "e": flag}),
                    on=["rec_partition", "rec_offset"])
    assert ((chk.is_retweet == chk.e) | (chk.is_retweet.isna() & chk.e.isna())).all()


def test_like_record_decode(spark, dataset):
    got = batch.like_record_decode(spark, dataset).toPandas()
    d = brute.decoded(dataset, "like_log", require_tweet_id=True)
    exp = pd.DataFrame({
        "rec_partition": d.rec_partition, "rec_offset": d.rec_offset, "status": d.status, "key": d.key,
        "tweet_id": d.f_tweetId, "conference": d.f_tagFilter, "author": d.f_author, "text": d.f_text,
    })
    assert len(got) == len(exp)
    _cmp(got, exp, ["status", "key", "tweet_id", "conference", "author", "text"])
    assert set(got.status) <= {"empty", "malformed", "unknown_field", "no_tweet", "valid"}


def test_topic_record_scan_numbers_in_arrival_order(spark, dataset):
    got = batch.topic_record_scan(spark, dataset).toPandas()
    d = brute.decoded(dataset, "like_log")
    m = got.merge(d[["rec_partition", "rec_offset", "seq"]], on=["rec_partition", "rec_offset"], suffixes=("", "_e"))
    assert len(m) == len(d) == len(got)
    assert (m.seq == m.seq_e).all()
    assert sorted(got.seq) == list(range(1, len(got) + 1))


def test_each_record_is_parsed_and_judged_once(spark):
    records = spark.createDataFrame([(b'{"tweetId":"1"}',)], "rec_value binary")
    valid = with_decoded_event(records).where("status = 'valid'").select("tweet_id")
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1 and plan.count("map_keys(") == 1
    assert [row.tweet_id for row in valid.collect()] == ["1"]
