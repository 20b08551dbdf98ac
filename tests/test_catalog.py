"""Catalog sessions, generated posts and seeded draws."""

import math

from chirpflow.plans import batch
from tests import brute


def test_session_speakers(spark, dataset):
    cat = brute.table(dataset, "session_catalog").to_dict("records")
    exp = []
    for r in cat:
        ps = r["participants"]
        if ps is None or len(ps) == 0 or ps[0] is None:
            continue
        exp.append((r["sessionID"], r["conference"], r["code"], r["title"], ps[0]["firstName"], ps[0]["lastName"],
                    sum(p is not None for p in ps)))
    got = [tuple(r) for r in batch.session_speakers(spark, dataset).collect()]
    assert sorted(map(str, got)) == sorted(map(str, exp))


def test_catalog_posts(spark, dataset):
    prefixes = set(brute.table(dataset, "post_prefixes").prefix)
    speakers = {(r.sessionID, r.conference): r for r in batch.session_speakers(spark, dataset).collect()}
    got = batch.catalog_posts(spark, dataset).collect()
    assert len(got) == len(speakers)
    for g in got:
        s = speakers[(g.tweet_id, g.conference)]
        tail = f" at #{g.conference} {s.title}"
        assert g.text.endswith(tail) and g.text[: -len(tail)] in prefixes
        first = "null" if s.speaker_first is None else s.speaker_first
        last = "null" if s.speaker_last is None else s.speaker_last
        assert g.author == f"{first} {last}"
        assert (g.hashtag, g.language, g.is_retweet, g.event_type) == (s.code, "en", False, "tweetEvent")
    again = sorted(tuple(r) for r in batch.catalog_posts(spark, dataset).collect())
    assert again == sorted(tuple(r) for r in got)


def test_weighted_draw(spark, dataset):
    n = 10_000
    cat = brute.table(dataset, "session_catalog")
    pairs = set(zip(cat.sessionID, cat.conference))
    got = batch.catalog_weighted_draw(spark, dataset, n=n, seed=7).collect()
    assert sorted(r.draw for r in got) == list(range(n))
    assert all((r.sessionID, r.conference) in pairs for r in got)
    share = sum(r.conference == "oow17" for r in got) / n
    assert abs(share - 0.7) <= 4 * math.sqrt(0.21 / n)
    for conf in ("oow17", "javaone"):
        rows = cat[cat.conference == conf].drop_duplicates(["sessionID"])
        k = len(rows)
        draws = [r for r in got if r.conference == conf]
        m = len(draws)
        p = 1 / k
        counts = {}
        for r in draws:
            counts[r.sessionID] = counts.get(r.sessionID, 0) + 1
        sd = math.sqrt(m * p * (1 - p))
        for sid in rows.sessionID:
            assert abs(counts.get(sid, 0) - m * p) <= 5 * sd + 1e-9
    again = sorted(tuple(r) for r in batch.catalog_weighted_draw(spark, dataset, n=n, seed=7).collect())
    assert again == sorted(tuple(r) for r in got)


def test_catalog_post_generation_and_merge(spark, dataset):
    events = {(r.tweet_id, r.conference): r for r in batch.catalog_posts(spark, dataset).collect()}
    draws = {r.draw: r for r in batch.catalog_weighted_draw(spark, dataset, n=2000, seed=3).collect()}
    gen = batch.catalog_post_generation(spark, dataset, n=2000, seed=3).collect()
    expected = [d for d in draws.values() if (d.sessionID, d.conference) in events]
    assert len(gen) == len(expected)
    for g in gen:
        e = events[(g.tweet_id, g.conference)]
        assert (g.text, g.author, g.hashtag) == (e.text, e.author, e.hashtag)
    merged = batch.post_source_merge(spark, dataset)
    live = batch.raw_post_events(spark, dataset).count()
    assert merged.count() == live + len(events)
    assert {r.source for r in merged.select("source").distinct().collect()} <= {"live", "catalog"}


def test_each_run_of_generated_posts_is_added_once(spark, data_root, tmp_path):
    source, log = f"{data_root}/sf0.001", str(tmp_path / "post_log")
    added = [batch.catalog_post_generation(spark, source, n=n, post_log=log, run=run).count() for n, run in ((50, 0), (80, 1), (80, 1))]
    assert spark.read.parquet(log).count() == added[0] + added[1]
