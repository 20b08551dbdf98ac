"""Tokenising, near duplicates, languages, toxicity and mixing on small made-up documents."""

import os
import random
import sys
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from chirpflow.llm import bpe, language, mixing, shingles, token_files, toxicity

ODD = [None, "", " ", "a", "  two  spaces ", "line\n\n  break\tand tab ", "it's 12½ 漢字 🎉<|endoftext|>", "word, " * 3000, "x" * 5000]
DOCS = "doc_id long, text string, lang string, extra string"


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _docs(spark, texts, lang=None):
    return spark.createDataFrame([(i, t, lang, "extra") for i, t in enumerate(texts)], DOCS)


def _sentence(rng, words, size):
    return " ".join(rng.choices(words, k=size))


def test_encoding_is_that_of_plain_merging_and_decodes(spark, ranks_path):
    encoding = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.load_ranks(ranks_path), special_tokens={})
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab .,'s\n\t1é漢<|>", k=40)) for _ in range(300)]
    rows = _docs(spark, texts).withColumn("ids", bpe.encode_bpe("text", ranks_path)).withColumn("bytes", bpe.decode_bpe("ids", ranks_path))
    for row in rows.collect():
        assert list(row.ids) == encoding.encode_ordinary(row.text or "")
        assert bytes(row["bytes"]).decode() == (row.text or "")


def test_an_encoder_that_met_many_words_stays_small(ranks_path):
    encoder = bpe.BytePairEncoder(bpe.load_ranks(ranks_path))
    encoder.known.encode = lambda chunks: [b"\0\0"] * len(chunks)
    for start in range(0, 700_000, 1000):
        list(encoder.known.of_texts([" ".join(f"made-up-{i}" for i in range(start, start + 1000))]))
    known = encoder.known.known
    assert sys.getsizeof(known) + sum(sys.getsizeof(word) + sys.getsizeof(ids) for word, ids in known.items()) < 80 << 20
    assert "made-up-1" in known and "made-up-699999" in known


def test_new_words_need_few_of_their_prefixes(ranks_path, monkeypatch):
    rng, asked = random.Random(3), []
    parts = ["than", "tion", "able", "ing", "ouen", "straße", "слово", "漢字"]
    words = [" " + "".join(rng.choices(parts, k=rng.randint(2, 9))) for _ in range(500)]  # made up
    encoder = bpe.BytePairEncoder(bpe.load_ranks(ranks_path))
    real = bpe.Merges.sizes_ending  # called once for each prefix that is worked out
    monkeypatch.setattr(bpe.Merges, "sizes_ending", lambda self, end: asked.append(end) or real(self, end))
    found = [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.known.encode(words)]
    assert found == [encoder.merges.merge(word.encode()) for word in words]
    assert len(asked) < sum(len(word.encode()) for word in words) / 3


def test_edits_and_appends_equal_a_fresh_encoding(ranks_path):
    merges = bpe.Merges(bpe.load_ranks(ranks_path))
    rng = random.Random(2)
    for _ in range(50):
        data = bytes(rng.choices(b"thenrs", k=30))
        encoding = bpe.PrefixEncoding(merges, data)
        encoding.append(b"ing")
        start, stop = sorted(rng.choices(range(30), k=2))
        encoding.edit(start, stop, b"ther")
        changed = (data + b"ing")[:start] + b"ther" + (data + b"ing")[stop:]
        assert encoding.data == changed and encoding.ids() == merges.merge(changed)


def test_token_files_hold_every_document_in_order(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    out = str(tmp_path / "tokens")
    token_files.write_token_files(_docs(spark, ODD), out, path, end_id=2)
    start = 0
    for row in token_files.with_start(token_files.index_token_files(spark, out)).orderBy("doc_id").collect():
        ids = [*tokenizer.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        with open(row.file.removeprefix("file:"), "rb") as file:  # a shuffled read of one record
            file.seek(row.offset + 12 + 8)
            assert np.frombuffer(file.read(row.length - 8), "<u2").tolist() == ids


def test_new_words_are_encoded_as_one_text(monkeypatch):
    path, asked = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), []

    class Counting:
        def __init__(self):
            self.real = Tokenizer.from_file(path)

        def __getattr__(self, name):
            return getattr(self.real, name)

        def encode_batch_fast(self, texts, **options):
            asked.append(len(texts))
            return self.real.encode_batch_fast(texts, **options)

    monkeypatch.setattr(token_files, "Tokenizer", type("", (), {"from_file": staticmethod(lambda _: Counting())}))
    known = token_files._known_ids.__wrapped__(path, "<u2")
    asked.clear()
    texts = ["one zwei trois, 4 \u0120x it's\ttab \u00e9", "two  spaces \n here "]  # made up
    expected = [np.array(Tokenizer.from_file(path).encode(text).ids, "<u2").tobytes() for text in texts]
    assert list(known.of_texts(texts[:1])) == expected[:1] and asked == [1, 1]
    assert list(known.of_texts(texts)) == expected


def test_damaged_records_are_found():
    record = token_files.frame(b"payload") + b"\n"
    assert list(token_files.payloads(record)) == [(0, b"payload")]
    with pytest.raises(ValueError):
        list(token_files.payloads(record.replace(b"load", b"lord")))


def test_groups_of_similar_documents_equal_comparing_all(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = list(ODD)
    for size in (3, 8, 60, 300):
        base = _sentence(rng, words, size).split()
        for edits in range(12):  # from exact copies to texts that are no longer similar
            changed = list(base)
            for at in rng.sample(range(size), min(size, edits * size // 60)):
                changed[at] = rng.choice(words)
            texts.append(" ".join(changed))
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = shingles.similar_documents(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(row) for row in found] == [(i, len(sets[i]), group[i]) for i in range(len(texts))]
    assert shingles.similar_documents(_docs(spark, texts).limit(0)).count() == 0


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    words = {"aa": ["kala", "maka", "laka"], "bb": ["shiru", "nushi", "rushi"]}
    rows = [(i, _sentence(rng, words[lang], 20), lang, "") for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows, DOCS)
    model = language.fit_language_model(docs.where("doc_id < 60"))
    found = docs.where("doc_id >= 60").select("lang", language.language_of("text", model).alias("f")).collect()
    assert all(row.f.lang == row.lang and 0.5 < row.f.score <= 1 for row in found)
    assert [model.predict(text) for text in (None, "", " 12 !")] == [(language.UNKNOWN, 0.0)] * 3
    assert language.fit_language_model(docs.limit(0)).predict("text") == (language.UNKNOWN, 0.0)


def test_insults_are_learned_and_clauses_weighed(spark):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "mi", "ro", "tu") for b in ("len", "sor", "vik", "dan", "pol")]
    rows = []
    for i in range(200):
        text = _sentence(rng, words, 30).split()
        if i % 2:
            text[rng.randrange(30)] = rng.choice(["grobnik", "grobnak", "grobnuk"])  # made-up insults
        rows.append((i, " ".join(text), i % 2))
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.fit_toxicity_grammar(texts)
    assert grammar.score("kalen you grobnik") >= 0.7 > grammar.score("kalen misor") and grammar.score(None) < 0.7
    assert grammar.score("misor. He said: you are no grobnil") < grammar.score("you grobnil")
    assert toxicity.fit_toxicity_grammar(texts.limit(0)).score("kalen") < 0.7


def test_rates_meet_the_targets(spark):
    rng = random.Random(6)
    rows = [(i, _sentence(rng, ["abc", "cab"] if i % 4 else ["xyz", "zyx"], 50), "common" if i % 4 else "rare") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    rated = mixing.mixing_rates(docs.select("doc_id", "text"), docs, {"common": 1, "rare": 1})
    total = rated.selectExpr("sum(tokens) t", "sum(tokens * rate * chances[0]) a", "sum(tokens * rate * chances[1]) b", "min(rate) least").first()
    assert abs(total.a - total.t / 2) < 0.01 * total.t and abs(total.b - total.t / 2) < 0.01 * total.t and total.least >= 0
    assert rated.first().missed < mixing.NEAR and 150 < mixing.drawn(rated).count() < 250
    by_label = dict(rated.join(docs.select("doc_id", "domain"), "doc_id").groupBy("domain").agg({"rate": "sum"}).collect())
    assert abs(by_label["common"] - by_label["rare"]) < 20  # 150 and 50 documents of the same length
    assert mixing.mixing_rates(docs.select("doc_id", "text").limit(0), docs.limit(0), {"common": 1}).count() == 0


def test_targets_that_no_rates_meet_are_reported(spark):
    docs = spark.createDataFrame([(i, "abc cab", "only") for i in range(20)], "doc_id long, text string, domain string")
    with pytest.warns(UserWarning, match="misses a target"):
        rated = mixing.mixing_rates(docs, docs, {"only": 1, "unknown": 3})
    assert rated.first().missed > 0.1


def test_hints_tell_only_where_they_stand_close_together():
    grammar = toxicity.ToxicityGrammar(frozenset({"grobnik"}), frozenset({"kar*"}))  # made-up words
    apart = " ".join(["karel", *["und"] * 300]) + "."
    assert grammar.score(apart * 5) < 0.1 and grammar.score("") < 0.1 and grammar.score(None) < 0.1
    assert grammar.score(apart + " karin so karol. Und karul.") >= 0.7
    assert grammar.score(apart + " Ein grobnik.") >= 0.7


def test_one_of_each_keeps_rows_without_an_id_of_their_own(spark):
    # Made-up texts; the second and third are near copies of the first.
    words = [f"word{i}" for i in range(60)]
    near, other = " ".join(words), "quite another text about nothing much at all"
    rows = [(1, near), (2, near + " end"), (None, near + " stop"), (2, other), (None, "only here and without any id"), (None, "only here and without any id"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, near), (2, other), (None, "only here and without any id"), (3, None)]))
