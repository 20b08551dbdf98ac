"""The history of each conference's leaderboard, one row per change.

Window counts are taken per conference in the order their last like
arrived; after each one the board is the top n of all so far.  A count
can only ever join the board if, when it arrives, fewer than n earlier
counts of its conference are at least as high.  That test, applied inside
fixed slices of the arrival order, keeps only a few candidates per slice
(about n times the log of the slice size).  The same test is applied
again to the candidates of coarser ranges (a count that fails among the
candidates also fails among all counts, since whatever beats it is beaten
by n candidates first), and the exact replay then runs over the few
candidates of a conference that remain.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = 1 << 20
# Each coarser level joins this many ranges of the level below.
FAN_IN = 1 << 10
LEVELS = 2

_ENTRY_SCHEMA = "conference string, last_seq long, tweet_id string, window_start timestamp, like_count long"


def _qualifiers(entries: pd.DataFrame, n: int) -> list[int]:
    """Row positions (in arrival order) of the entries that join a running top n."""
    best: list[int] = []  # counts on the board, highest first
    keep = []
    for i, c in enumerate(entries["like_count"].to_numpy()):
        if len(best) < n or c > best[-1]:
            keep.append(i)
            pos = len(best)
            while pos > 0 and best[pos - 1] < c:
                pos -= 1
            best.insert(pos, int(c))
            del best[n:]
    return keep


def _slice_candidates(n: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("last_seq", kind="stable").reset_index(drop=True)
        return pdf.iloc[_qualifiers(pdf, n)][["conference", "last_seq", "tweet_id", "window_start", "like_count"]]

    return run


def _replay(n: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("last_seq", kind="stable").reset_index(drop=True)
        board: list[tuple] = []  # (-count, seq, tweet_id, window_start)
        rows = []
        for rec in pdf.itertuples(index=False):
            entry = (-int(rec.like_count), int(rec.last_seq), rec.tweet_id, rec.window_start)
            if len(board) < n or entry < board[-1]:
                board = sorted([*board, entry])[:n]
                row = {"conference": rec.conference, "seq": int(rec.last_seq)}
                for i in range(n):
                    slot = board[i] if i < len(board) else None
                    row[f"t{i}"] = slot[2] if slot else None
                    row[f"c{i}"] = -slot[0] if slot else None
                rows.append(row)
        cols = ["conference", "seq"] + [f"{k}{i}" for i in range(n) for k in ("t", "c")]
        return pd.DataFrame(rows, columns=cols)

    return run


def leaderboard_history(counts: DataFrame, n: int = 3, slice_size: int = SLICE) -> DataFrame:
    """Per conference, each board change: ``seq`` of the entry and the packed board ``nrs``."""
    entries = counts.where(F.col("conference").isNotNull()).select(
        "conference", "last_seq", "tweet_id", "window_start", "like_count"
    )
    candidates = entries
    width = slice_size
    for _ in range(LEVELS):
        sliced = candidates.withColumn("_slice", F.floor(F.col("last_seq") / F.lit(width)))
        candidates = sliced.groupBy("conference", "_slice").applyInPandas(_slice_candidates(n), _ENTRY_SCHEMA)
        width *= FAN_IN
    out_schema = "conference string, seq long, " + ", ".join(
        f"t{i} string, c{i} long" for i in range(n)
    )
    changes = candidates.groupBy("conference").applyInPandas(_replay(n), out_schema)
    empty = F.lit(None).cast("struct<tweetId:string,conference:string,count:bigint,window:string>")
    slots = [
        F.when(
            F.col(f"t{i}").isNotNull() | F.col(f"c{i}").isNotNull(),
            F.struct(
                F.col(f"t{i}").alias("tweetId"),
                F.col("conference").alias("conference"),
                F.col(f"c{i}").alias("count"),
                F.lit(None).cast("string").alias("window"),
            ),
        ).otherwise(empty)
        for i in range(n)
    ]
    return changes.select("conference", "seq", F.array(*slots, empty).alias("nrs"))
