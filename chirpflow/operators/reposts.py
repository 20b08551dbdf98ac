"""How far posts spread: chains of reposts followed back to their originals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.ingest import original_post_id, post_id, tracked_post_filter
from chirpflow.plans.skew import salted_join
from chirpflow.schemas import TRACKED_TERMS
from chirpflow.session import checkpoint_root


def steps_to_originals(reposts: DataFrame) -> DataFrame:
    """``post_id``, ``original`` and ``steps`` for each original that a post leads to.

    ``reposts`` holds links from a ``post_id`` to the post it reposts (``next``).
    An original is reposted but reposts nothing; ``steps`` counts the shortest
    way to it.  Each turn doubles the distance looked at, so a chain of a
    million reposts takes about twenty turns.  Every post on a shortest way has
    a shorter one of its own, hence a turn that finds no new pair is the last;
    circles need no special care.
    """
    checkpoint_root(reposts.sparkSession)
    links = reposts.distinct()
    reposting = links.select(F.col("post_id").alias("next"), F.lit(True).alias("_goes_on")).distinct()
    links = salted_join(links, reposting, "next", ["post_id"], "left").checkpoint()
    found = links.where("_goes_on IS NULL").select("post_id", F.col("next").alias("original"), F.lit(1).alias("steps"))
    # Where each post has got to after exactly `span` steps, if that is no original.
    ahead, span = links.where("_goes_on").select("post_id", "next"), 1
    while True:
        beyond = salted_join(ahead, found.toDF("next", "original", "steps"), "next", ["post_id"])
        nearest = beyond.groupBy("post_id", "original").agg((F.min("steps") + span).alias("steps"))
        new = nearest.join(found, ["post_id", "original"], "left_anti").checkpoint()
        if new.isEmpty():
            return found
        found = found.union(new)
        jumps = salted_join(ahead, ahead.toDF("next", "after"), "next", ["post_id"])
        ahead, span = jumps.select("post_id", F.col("after").alias("next")).distinct().checkpoint(), 2 * span


def repost_chain_depth(raw: DataFrame, terms: Sequence[str] = TRACKED_TERMS) -> DataFrame:
    """Per original: its direct and indirect reposts that mention a tracked term, and the longest chain.

    Posts without an id are left out.  Rows with the same id are one post, which
    belongs to the originals of all of them.  Posts that only lead round a circle
    belong to none.
    """
    links = raw.select(post_id().alias("post_id"), original_post_id().alias("next")).dropna()
    tracked = tracked_post_filter(raw, terms).select(post_id().alias("post_id"), F.lit(1).alias("tracked")).distinct()
    chains = steps_to_originals(links).join(tracked, "post_id", "left")
    return chains.groupBy(F.col("original").alias("original_tweet_id")).agg(
        F.count("tracked").alias("tracked_reposts"), F.max("steps").alias("chain_depth")
    )
