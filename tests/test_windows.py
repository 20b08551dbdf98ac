"""Window counts, rankings and derived totals against a pandas model."""

import pandas as pd

from chirpflow.plans import batch
from tests import brute


def _key(df, cols):
    sub = df[cols].astype(object)
    sub = sub.where(sub.notna(), None)
    return sub.astype(str).apply(tuple, axis=1).value_counts().to_dict()


def test_window_like_count(spark, dataset):
    got = batch.window_like_count(spark, dataset).toPandas()
    exp = brute.window_counts(brute.likes(dataset))
    cols = ["window_start", "conference", "tweet_id", "like_count", "last_seq"]
    got["window_start"] = pd.to_datetime(got.window_start, utc=True)
    assert _key(got, cols) == _key(exp, cols)
    assert (pd.to_datetime(got.window_end, utc=True) - got.window_start == pd.Timedelta(seconds=20)).all()


def test_like_count_changelog(spark, dataset):
    got = batch.like_count_changelog(spark, dataset).toPandas()
    lk = brute.likes(dataset)
    lk["window_start"] = lk.rec_ts.dt.floor("20s")
    lk = lk.sort_values("seq")
    lk["like_count"] = lk.groupby(["window_start", "conference", "tweet_id"], dropna=False).cumcount() + 1
    m = got.merge(lk[["seq", "like_count"]], on="seq", suffixes=("", "_e"))
    assert len(m) == len(lk) == len(got)
    assert (m.like_count == m.like_count_e).all()


def test_top_liked_and_pack(spark, dataset):
    exp = brute.top_liked(brute.window_counts(brute.likes(dataset)))
    got = batch.top_liked(spark, dataset).toPandas()
    cols = ["conference", "rank", "tweet_id", "like_count"]
    assert _key(got, cols) == _key(exp, cols)
    packed = {r.conference: r.nrs for r in batch.leaderboard_pack(spark, dataset).collect()}
    for conf, grp in exp.groupby("conference"):
        slots = packed[conf]
        assert len(slots) == 4 and slots[3] is None
        for r in grp.itertuples():
            s = slots[r.rank - 1]
            assert (s["tweetId"], s["count"], s["window"]) == (r.tweet_id, r.like_count, None)


def test_top_liked_per_event(spark, dataset):
    lk = brute.likes(dataset)
    lk["window_start"] = lk.rec_ts.dt.floor("20s")
    lk = lk.sort_values("seq")
    lk["like_count"] = lk.groupby(["window_start", "conference", "tweet_id"], dropna=False).cumcount() + 1
    c = lk[lk.conference.notna()].sort_values(["conference", "like_count", "seq"], ascending=[True, False, True])
    c["rank"] = c.groupby("conference").cumcount() + 1
    exp = c[c["rank"] <= 3]
    got = batch.top_liked_per_event(spark, dataset).toPandas()
    cols = ["conference", "rank", "tweet_id", "like_count", "seq"]
    assert _key(got, cols) == _key(exp, cols)


def test_frequencies_and_totals(spark, dataset):
    counts = brute.window_counts(brute.likes(dataset))
    freq = counts.groupby(["conference", "tweet_id", "like_count"], dropna=False).size().reset_index(name="frequency")
    got = batch.like_count_frequency(spark, dataset).toPandas()
    cols = ["conference", "tweet_id", "like_count", "frequency"]
    assert _key(got, cols) == _key(freq, cols)
    rows = []
    for r in counts.itertuples():
        rows += [(r.conference, r.tweet_id, c) for c in range(1, r.like_count + 1)]
    per_event = pd.DataFrame(rows, columns=["conference", "tweet_id", "like_count"])
    per_event = per_event.groupby(["conference", "tweet_id", "like_count"], dropna=False).size().reset_index(name="frequency")
    got = batch.like_count_frequency_per_event(spark, dataset).toPandas()
    assert _key(got, cols) == _key(per_event, cols)
    tracked = counts[counts.conference.notna()]
    totals = tracked.groupby("conference").like_count.sum().to_dict()
    got = {r.conference: r.like_total for r in batch.conference_like_total(spark, dataset).collect()}
    assert got == totals
    tri = tracked.assign(t=tracked.like_count * (tracked.like_count + 1) // 2).groupby("conference").t.sum().to_dict()
    got = {r.conference: r.like_total for r in batch.conference_like_total_per_event(spark, dataset).collect()}
    assert got == tri


def test_top_liked_per_window(spark, dataset):
    counts = brute.window_counts(brute.likes(dataset))
    c = counts[counts.conference.notna()].sort_values(
        ["window_start", "conference", "like_count", "last_seq"], ascending=[True, True, False, True])
    c["rank"] = c.groupby(["window_start", "conference"]).cumcount() + 1
    exp = c[c["rank"] <= 3]
    got = batch.top_liked_per_window(spark, dataset).toPandas()
    got["window_start"] = pd.to_datetime(got.window_start, utc=True)
    cols = ["window_start", "conference", "rank", "tweet_id", "like_count"]
    assert _key(got, cols) == _key(exp, cols)


def test_leaderboard_changelog_replays_boards(spark, dataset):
    counts = brute.window_counts(brute.likes(dataset))
    entries = counts[counts.conference.notna()].sort_values("last_seq")
    exp = []
    for conf, grp in entries.groupby("conference"):
        board = []
        for r in grp.itertuples():
            new = sorted(board + [(-r.like_count, r.last_seq, r.tweet_id)])[:3]
            if new != board:
                exp.append((conf, r.last_seq, tuple((t, -c) for c, _, t in new)))
            board = new
    got = []
    for r in batch.leaderboard_changelog(spark, dataset).collect():
        assert len(r.nrs) == 4 and r.nrs[3] is None
        got.append((r.conference, r.seq, tuple((s["tweetId"], s["count"]) for s in r.nrs if s is not None)))
    assert sorted(got) == sorted(exp)
