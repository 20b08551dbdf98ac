"""Word tokens, clusters and ranked search, compared with plain versions on small made-up rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from chirpflow.llm import clusters, lexical, word_bpe

ODD = [None, "", " ", "a", "THE the's don'T", "Σ ΑΣ. İ. straße", "é é x\x1c\x85y", "漢字🎉½ 12345", "a<|endoftext|>b<|", "ab" * 4000, "word, " * 3000]


@pytest.fixture(scope="module")
def words_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_tokens_are_those_of_the_library(spark, words_path):
    tokenizer = Tokenizer.from_file(words_path)
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("aeinorsthERST .,'1\né漢<|", k=60)) for _ in range(400)]
    docs = spark.createDataFrame([(i, text, "kept") for i, text in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = docs.select("text", word_bpe.encode_words("text", words_path).alias("ids"))
    for row in encoded.withColumn("back", word_bpe.decode_words("ids", words_path)).collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert list(row.ids) == ids
        assert row.back == tokenizer.decode(ids, skip_special_tokens=False)


def test_words_without_fitting_longest_matches_are_encoded_by_going_back(words_path):
    encoder, tokenizer = word_bpe.WordEncoder(words_path), Tokenizer.from_file(words_path)
    rng, went_back = random.Random(2), 0
    for _ in range(500):
        word = "".join(rng.choices("thenrsiong", k=12))
        ids = tokenizer.encode(word, add_special_tokens=False).ids
        assert encoder.vocabulary.go_back(word + word_bpe.END) == ids
        longest = [token for _, token in encoder.vocabulary.matches.iter_long(word + word_bpe.END)]
        went_back += longest != ids
    assert went_back > 50


def _plain_clusters(rows, count, turns):
    rows = sorted(rows, key=lambda row: (hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(), row[1]))
    points = np.array([[math.floor(1024 * x) for x in vector] for _, vector in rows])
    centroids = points[:count].copy()
    for turn in range(turns + 1):
        apart = ((points[:, None] - centroids) ** 2).sum(axis=2)
        near = apart.argmin(axis=1)
        if turn < turns:
            centroids = np.array([points[near == c].sum(axis=0) // (near == c).sum() if (near == c).any() else place for c, place in enumerate(centroids)])
    distance = apart.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    return sorted((row[0], int(c), int(d), int(distance[near == c].sum()), int(distance.sum()), digests[c]) for row, c, d in zip(rows, near, distance))


@pytest.mark.parametrize("count", [1, 2, 5])
def test_clusters_equal_comparing_every_vector_with_every_centroid(spark, count):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=4).round(i % 3).tolist()) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 320)] + [rows[7]] * 3  # ties and repeated rows
    odd = [(400, None), (401, []), (402, [1.0, None, 1.0, 1.0]), (403, [float("nan")] * 4), (404, [float("inf")] * 4), (405, [1.0] * 5)]
    vectors = spark.createDataFrame([(*row, 1) for row in rows + odd], "vec_id long, embedding array<double>, cluster int")
    found = clusters.cluster_vectors(vectors, count=count, turns=6, size=4)
    assert sorted(map(tuple, found.collect())) == _plain_clusters(rows, count, 6)


def test_no_vectors_give_no_clusters_and_few_give_fewer(spark):
    vectors = spark.createDataFrame([(None, [0.5, 1.0]), (2, [3.0, 1.0])], "vec_id long, embedding array<float>")
    assert clusters.cluster_vectors(vectors.limit(0), size=2).count() == 0
    assert sorted((row.vec_id or 0, row.cluster) for row in clusters.cluster_vectors(vectors, size=2).collect()) == [(0, 0), (2, 0)]


def _plain_search(docs, items, most):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def terms(text):
        return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(lower))

    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    count, words = len(held), sum(sum(found.values()) for _, found in held)
    common = Counter(term for _, found in held for term in found)
    ranked = []
    for item_id, text in items:
        scores = []
        for doc_id, found in held:
            length = 10 + 90 * sum(found.values()) * count // words
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * common[term] + 1))) * (1_000_000_000 * found[term] // (1000 * found[term] + 8 * length))
                for term in set(terms(text)) & found.keys()
            )
            scores.append((-score, doc_id))
        ranked += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1) if score]
    return ranked


def test_ranked_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical, "MOST_TERMS", 30)  # several blocks of items
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("Ka", "mi", "é", "tu") for b in ("len", "sor", "9", "dan", " pol")]
    docs = [(i, " ".join(rng.choices(words, weights=range(1, 21), k=rng.randrange(1, 60)))) for i in range(400)]
    docs += [(i, docs[3][1]) for i in range(400, 440)] + [(500, None), (501, "?! "), (502, "kalen " * 20_000)]
    items = [(i, " ".join(rng.choices(words, k=6))) for i in range(12)] + [(20, "unknown"), (21, None), (22, ""), (23, docs[3][1])]
    corpus = spark.createDataFrame([(*row, 7) for row in docs], "doc_id long, text string, score int")
    found = lexical.best_documents(corpus, spark.createDataFrame(items + items[:2], "item_id long, text string"), most=10)
    assert sorted(map(tuple, found.collect())) == _plain_search(docs, items, 10)


def test_reading_stops_before_the_end_of_the_lists():
    # One document holds the rare term; all others only score for the common one.
    sizes = np.array([2] + [1] * 9999)
    terms = np.array([0, 1] + [1] * 9999, dtype=np.int32)
    impacts = np.array([900, 90] + list(range(9999, 0, -1))) // 100 + 1
    segment = lexical.Segment(np.arange(10_000), sizes, terms, impacts, 2)
    looked_up, look_up = [], segment.look_up
    segment.look_up = lambda docs, wanted: looked_up.extend(docs) or look_up(docs, wanted)
    ids, scores = segment.best(np.array([0, 1]), 3, 1)
    assert len(looked_up) < 1000 and scores.min() >= np.sort(np.bincount(np.repeat(np.arange(10_000), sizes), impacts))[-3]


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "text")], "item_id long, text string")
    assert lexical.best_documents(docs, items.limit(0)).count() == 0
    assert lexical.best_documents(docs.limit(0), items).count() == 0
    assert [tuple(row)[:3] for row in lexical.best_documents(docs, items).collect()] == [(1, 1, 1)]
