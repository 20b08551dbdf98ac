"""Allow and block rules for URLs, looked up in Bloom filter cascades.

A rule is a host and the start of a path, such as ``example.org/en/``.  The
first filter of a cascade holds the listed keys; the next one holds the keys of
the corpus that pass the first by mistake, the next the listed keys that pass
that one by mistake, and so on until no mistake is left.  As the keys of the
whole corpus are known, every answer is exact, without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.tables import staged

HASHES = 3
BITS_PER_KEY = 8
SEGMENT = 256
#: A cascade is sent to every task; a list beyond this size is joined instead.
MOST_LISTED = 20_000_000


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _places(key: Column, level: int, words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + i)), F.lit(words * 64)) for i in range(HASHES)]


def _filter(keys: DataFrame, level: int, words: int) -> DataFrame:
    """One row with the bits of all ``keys`` as an array of 64-bit words."""
    place = F.explode(F.array(*_places(F.col("key"), level, words))).alias("place")
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    set_words = keys.select(place).groupBy(F.floor(F.col("place") / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    # Words are looked up within short segments, so the work grows in proportion to the filter.
    segment = F.floor(F.col("word") / SEGMENT).alias("segment")
    by_word = F.map_from_entries(F.collect_list(F.struct(F.col("word") % SEGMENT, "bits"))).alias("by_word")
    segments = keys.sparkSession.range(-(-words // SEGMENT)).withColumnRenamed("id", "segment")
    found = segments.join(set_words.groupBy(segment).agg(by_word), "segment", "left")
    filled = F.transform(F.sequence(F.lit(0), F.lit(SEGMENT - 1)), lambda word: F.coalesce(F.try_element_at("by_word", word.cast("long")), F.lit(0).cast("long")))
    in_order = F.sort_array(F.collect_list(F.struct("segment", filled.alias("words"))))
    return found.agg(F.flatten(in_order["words"]).alias("words"))


class Cascade:
    """Exact membership of ``listed`` keys among the keys of ``universe`` (both: key)."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels: list[tuple[DataFrame, int]] = []
        inside = staged(listed.select("key").distinct(), "listed")
        outside = staged(universe.select("key").distinct().join(inside, "key", "left_anti"), "unlisted")
        while size := inside.count():
            words = size * BITS_PER_KEY // 64 + 1
            level = len(self.levels)
            self.levels.append((staged(_filter(inside, level, words), "filter"), words))
            # Those that pass by mistake go into the next level.
            inside, outside = staged(outside.where(self._passes(F.col("key"), level)), "mistaken"), inside

    def _passes(self, key: Column, level: int) -> Column:
        bits, words = self.levels[level]
        found = F.lit(True)
        for place in _places(key, level, words):
            word = F.element_at(bits.scalar(), (F.floor(place / 64) + 1).cast("int"))
            found = found & (F.getbit(word, (place % 64).cast("int")) == 1)
        return found

    def holds(self, key: Column) -> Column:
        """Whether ``key``, one of the universe, is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._passes(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for ``pages`` (page_id, url).

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  A rule
    fits its host and all subdomains if the path starts with the rule's; the
    longest one that fits decides; one listed with both verdicts blocks.  URLs that no rule fits are not listed and so
    allowed.  A null URL or one without ``://`` has an empty host and path.
    """
    parts = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    rules = rules.select(F.concat("host", "path").alias("key"), F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"), "verdict")
    # A rule can only be found under its own number of host labels and path characters.
    shapes = sorted(map(tuple, rules.select("labels", "chars").distinct().collect()), key=lambda s: (-s[0] - s[1], s))
    keys = [
        F.when(
            (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= chars),
            F.concat(F.substring_index("host", ".", -labels), F.left("path", F.lit(chars))),
        )
        for labels, chars in shapes
    ]
    keyed = parts.withColumn("keys", F.array_compact(F.array(*keys)) if keys else F.array().cast("array<string>"))
    universe = staged(keyed.select(F.explode("keys").alias("key")).distinct(), "url-keys")
    if rules.count() > MOST_LISTED:
        return _judged_by_join(keyed, rules)
    listed, blocked = Cascade(rules, universe), Cascade(rules.where("verdict = 'block'"), universe)
    longest = F.greatest(F.lit(None), F.lit(None), *(F.when(listed.holds(key), F.struct(F.length(key).alias("chars"), key.alias("key"))) for key in keys))
    ruled = keyed.withColumn("rule", longest["key"] if keys else F.lit(None).cast("string"))
    return ruled.select("page_id", "host", "path", "rule", F.when(F.col("rule").isNotNull() & blocked.holds(F.col("rule")), "block").otherwise("allow").alias("verdict"))


def _judged_by_join(keyed: DataFrame, rules: DataFrame) -> DataFrame:
    """The same verdicts for a list that is too long to send to every task."""
    rules = rules.groupBy("key").agg(F.max("verdict").alias("verdict"))  # block comes after allow
    fitting = keyed.select("page_id", F.explode("keys").alias("key")).join(rules, "key")
    best = fitting.groupBy("page_id").agg(F.max_by(F.struct("key", "verdict"), F.struct(F.length("key"), "key")).alias("best"))
    return keyed.join(best, "page_id", "left").select("page_id", "host", "path", F.col("best.key").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
