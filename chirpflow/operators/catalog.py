"""Session catalogs turned into generated post events.

Random choices use a seeded hash of the draw number, so the same seed and
inputs always give the same rows, on any cluster and after any retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.plans.sequence import number_in_order, rank_within_groups
from chirpflow.schemas import POST_EVENT_TYPE

# Catalog weights of the generated traffic.
CATALOG_WEIGHTS = (("oow17", 0.7), ("javaone", 0.3))

_UNIT = float(1 << 53)


def _uniform(seed: int, *cols: Column) -> Column:
    """A deterministic uniform number in [0, 1) from a seeded hash."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_UNIT)


def session_speakers(catalog: DataFrame) -> DataFrame:
    """Sessions whose first participant is present, with that speaker's names."""
    first = F.get(F.col("participants"), 0)
    speakers = F.size(F.filter("participants", lambda p: p.isNotNull()))
    return catalog.where(first.isNotNull()).select(
        "sessionID",
        "conference",
        "code",
        "title",
        first.getField("firstName").alias("speaker_first"),
        first.getField("lastName").alias("speaker_last"),
        speakers.cast("int").alias("speakers"),
    )


def numbered_prefixes(prefixes: DataFrame) -> DataFrame:
    """Prefixes numbered 0..k-1 by prefix_id, with k alongside."""
    numbered = number_in_order(prefixes.select("prefix_id", "prefix"), ["prefix_id"], name="_i")
    return numbered.select((F.col("_i") - 1).alias("prefix_index"), "prefix")


def catalog_posts(catalog: DataFrame, prefixes: DataFrame, seed: int = 0) -> DataFrame:
    """One announcing post event per session that has a first speaker.

    Text: ``<prefix> at #<conference> <title>``; the prefix is picked by a
    seeded hash of the session, so reruns pick the same one.  Author: the
    first speaker's first and last name (a missing part reads ``null``).
    """
    k = prefixes.agg(F.count(F.lit(1))).scalar()
    first = F.get(F.col("participants"), 0)
    sessions = catalog.where(first.isNotNull()).select(
        "sessionID",
        "conference",
        "code",
        "title",
        F.concat_ws(
            " ",
            F.coalesce(first.getField("firstName"), F.lit("null")),
            F.coalesce(first.getField("lastName"), F.lit("null")),
        ).alias("author"),
        F.pmod(F.xxhash64(F.lit(seed), "sessionID", "conference"), k).alias("prefix_index"),
    )
    with_prefix = sessions.join(numbered_prefixes(prefixes), "prefix_index")
    return with_prefix.select(
        F.col("sessionID").alias("tweet_id"),
        "conference",
        F.lit(POST_EVENT_TYPE).alias("event_type"),
        F.concat(F.col("prefix"), F.lit(" at #"), F.col("conference"), F.lit(" "), F.col("title")).alias("text"),
        "author",
        F.col("code").alias("hashtag"),
        F.lit("en").alias("language"),
        F.lit(False).alias("is_retweet"),
        F.lit(None).cast("string").alias("created_at"),
        F.lit(None).cast("string").alias("original_tweet_id"),
    )


def weighted_draw(spark: SparkSession, catalog: DataFrame, n: int = 10_000, seed: int = 0) -> DataFrame:
    """n draws with replacement: a catalog by weight, then a uniform session of it.

    Sessions are numbered within their catalog in sessionID order; each draw
    maps its second uniform number to an index and joins on it.
    """
    sessions = catalog.select("sessionID", "conference").dropDuplicates()
    numbered = rank_within_groups(sessions, ["conference"], [F.col("sessionID")], name="_i")
    sizes = sessions.groupBy("conference").agg(F.count(F.lit(1)).alias("_k"))
    draws = spark.range(n).withColumnRenamed("id", "draw")
    u_conf = _uniform(seed, F.col("draw"), F.lit(1))
    pick = F.lit(CATALOG_WEIGHTS[-1][0])
    edge = 0.0
    for name, weight in CATALOG_WEIGHTS[:-1]:
        edge += weight
        pick = F.when(u_conf < F.lit(edge), F.lit(name)).otherwise(pick)
    draws = draws.select("draw", pick.alias("conference"), _uniform(seed, F.col("draw"), F.lit(2)).alias("_u"))
    # One row per catalog; adaptive execution broadcasts it once measured small.
    sized = draws.join(sizes, "conference").withColumn(
        "_i", F.floor(F.col("_u") * F.col("_k")).cast("bigint") + 1
    )
    return sized.join(numbered, ["conference", "_i"]).select("draw", "sessionID", "conference")


def generate_catalog_posts(
    spark: SparkSession,
    catalog: DataFrame,
    prefixes: DataFrame,
    n: int = 10_000,
    seed: int = 0,
    prefix_seed: int = 0,
) -> DataFrame:
    """Drawn sessions turned into post events; draws of speakerless sessions give nothing.

    Each drawn session posts its :func:`catalog_posts` event (prefix chosen
    with ``prefix_seed``), so a session announces itself the same way
    whichever draw picks it.
    """
    draws = weighted_draw(spark, catalog, n, seed)
    events = catalog_posts(catalog.dropDuplicates(["sessionID", "conference"]), prefixes, prefix_seed)
    events = events.withColumnRenamed("tweet_id", "sessionID")
    joined = draws.join(events, ["sessionID", "conference"])
    return joined.select(
        "draw",
        F.col("sessionID").alias("tweet_id"),
        "conference",
        "text",
        "author",
        "hashtag",
        "language",
        "is_retweet",
    )


def merge_post_sources(live: DataFrame, generated: DataFrame) -> DataFrame:
    """Live and catalog post events as one stream, tagged by source."""
    cols = [
        "tweet_id",
        "conference",
        "hashtag",
        "text",
        "author",
        "language",
        "is_retweet",
        "original_tweet_id",
        "created_at",
    ]
    return live.select(F.lit("live").alias("source"), *cols).unionByName(
        generated.select(F.lit("catalog").alias("source"), *cols)
    )


# Reference SQL (DuckDB, tables as views) stating what session_speakers returns.
SESSION_SPEAKERS_SQL = """
SELECT sessionID, conference, code, title,
       participants[1].firstName AS speaker_first,
       participants[1].lastName AS speaker_last,
       CAST(len(list_filter(participants, lambda p: p IS NOT NULL)) AS INTEGER) AS speakers
FROM session_catalog
WHERE participants[1] IS NOT NULL
"""
