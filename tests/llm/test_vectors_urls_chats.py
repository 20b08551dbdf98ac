"""Vectors, URL rules and packed chats against plain models on small made-up rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from chirpflow.llm import chat, links, search, urls, vectors

VECTORS = "vec_id long, embedding array<float>, label int"


def _vectors(spark):
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(300, 16))
    rows[100:160] = rows[7] + 0.05 * rng.normal(size=(60, 16))  # near copies
    rows[160:170] = rows[8]  # exact copies
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [math.nan] * 16, [math.inf] + [1.0] * 15]
    listed = [row.astype(np.float32).tolist() for row in rows] + odd
    return [(i, row, i % 2 if i < 295 else None) for i, row in enumerate(listed)], rows.astype(np.float32).astype(float)


def test_near_duplicate_vectors_equal_comparing_all(spark):
    listed, rows = _vectors(spark)
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    label = np.array([row[2] if row[2] is not None else -i - 1 for i, row in enumerate(listed[:300])])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = np.arange(len(listed))
    for a, b in zip(*np.nonzero(linked)):
        group[(group == group[a]) | (group == group[b])] = min(group[a], group[b])
    expected = [(i, int(linked[i].sum()) if i < 300 else 0, int(group[i]), bool(group[i] == i)) for i in range(len(listed))]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(listed, VECTORS)).orderBy("vec_id").collect()
    assert [tuple(row) for row in found] == expected


def test_nearest_vectors_are_found(spark):
    listed, rows = _vectors(spark)
    found = search.nearest_vectors(spark.createDataFrame(listed, VECTORS), F.col("vec_id") % 20 == 0, most=5).collect()
    hits = 0
    for query in range(0, 300, 20):
        scores = rows @ rows[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(300), -np.round(scores, 9)))[:5]
        hits += len({(r.rank, r.vec_id) for r in found if r.query_id == query} & {(i + 1, int(v)) for i, v in enumerate(best)})
    assert hits >= 0.9 * 15 * 5 and len(found) == 15 * 5
    assert search.nearest_vectors(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def test_nearest_vectors_miss_none_in_a_full_block(spark):
    rng = np.random.default_rng(1)
    equal = rng.normal(size=(4090, 64))
    equal /= np.linalg.norm(equal, axis=1)[:, None]
    for rows in (equal, equal * (1 + 0.15 * rng.normal(size=(4090, 1)))):
        table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
        found = search.nearest_vectors(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").toPandas()
        scores = rows[::20] @ rows.T
        scores[np.arange(205), np.arange(0, 4090, 20)] = -np.inf
        assert found["vec_id"].tolist() == np.argsort(-scores, axis=1)[:, :20].ravel().tolist()


def test_nearest_vectors_of_each_length(spark):
    table = spark.createDataFrame([(i, [1.0 + i] * (2 if i < 6 else 3)) for i in range(10)], "vec_id long, embedding array<double>")
    found = search.nearest_vectors(table, F.col("vec_id").isin(0, 6), most=2).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(0, 1, 5, 12.0), (0, 2, 4, 10.0), (6, 1, 9, 210.0), (6, 2, 8, 189.0)]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(6, 60)] + [(59, 3)]
    found = dict(links.components(spark.createDataFrame(chain + star + [(1, 1)], "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 3 for i in [3, *range(5, 60)]}}


def test_longest_rule_decides(spark):
    rules = [("org", "/", "allow"), ("example.org", "/en/1", "block"), ("com", "/de/", "block")]
    pages = [None, "no scheme", "http://a.EXAMPLE.org/en/12?x", "http://example.org/en/2", "http://notexample.org/en/1", "https://x.com/de/a#b", "https://x.com", "http://com/de/"]
    found = urls.judge_urls(
        spark.createDataFrame(list(enumerate(pages)), "page_id long, url string"), spark.createDataFrame(rules, "host string, path string, verdict string")
    ).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in found] == [
        (None, "allow"), (None, "allow"), ("example.org/en/1", "block"), ("org/", "allow"), ("org/", "allow"), ("com/de/", "block"), (None, "allow"), ("com/de/", "block"),
    ]
    assert found[2].host == "a.example.org" and found[2].path == "/en/12"


def test_cascade_is_exact(spark):
    keys = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"))
    cascade = urls.Cascade(keys.where("key like '%7'"), keys)
    assert keys.where(cascade.holds(F.col("key")) != F.col("key").endswith("7")).count() == 0 and len(cascade.levels) > 1


def test_filter_of_many_keys_holds_them_all(spark):
    keys = spark.range(400_000).select(F.concat(F.lit("k"), "id").alias("key"))
    cascade = urls.Cascade(keys.where("crc32(key) % 4 = 0"), keys)
    assert keys.where(cascade.holds(F.col("key")) != (F.crc32("key") % 4 == 0)).isEmpty()


def test_rule_with_both_verdicts_blocks(spark, monkeypatch):
    pages = spark.createDataFrame([(1, "http://a.org/x")], "page_id long, url string")
    rules = spark.createDataFrame([("org", "/", "block"), ("org", "/", "allow")], "host string, path string, verdict string")
    for most in (urls.MOST_LISTED, 0):  # looked up in filters, then joined
        monkeypatch.setattr(urls, "MOST_LISTED", most)
        assert [r.verdict for r in urls.judge_urls(pages, rules).collect()] == ["block"]


def test_chats_share_beginnings_and_read_back(spark, tmp_path):
    # Made-up chats, some with the template's own marks in their texts.
    marks = "</s>[INST] \\ok <s> [/INST]\\"
    chats = {1: ["hello", "hi", "more"], 2: ["hello", "hi", "other", marks], 3: ["hello", "hi"], 4: [marks, None], 5: ["hello", "hi", "more"]}
    rows = [(c, t, "assistant" if t % 2 else "user", text) for c, texts in chats.items() for t, text in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chat.write_chats(turns, str(tmp_path))
    for row in chat.read_chats(spark, str(tmp_path)).collect():
        assert [text for _, text in chat.parse_turns(row.formatted)] == [text or "" for text in chats[row.conv_id]]
        assert [chat.unescape(row.formatted[s.start : s.stop]) for s in row.loss] == [text or "" for text in chats[row.conv_id][1::2]]
    segments = spark.read.parquet(str(tmp_path / "segments")).orderBy("start").collect()
    assert sum("hello" in s.text for s in segments) == 1
    end = 0
    for s in segments:  # one stream without gaps; ancestors come first
        assert s.start == end and all(span.stop <= s.start for span in s.attends) and s.position == sum(a.stop - a.start for a in s.attends)
        end += s.length
