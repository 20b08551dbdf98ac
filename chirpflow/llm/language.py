"""Language identification from character n-grams.

A sparse multinomial logistic regression on hashed, TF-IDF weighted n-grams of
one to three characters, trained with the follow-the-regularised-leader rule
under an elastic-net penalty; a temperature then calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.tables import sample_by_class

UNKNOWN = "und"
BUCKETS = 1 << 15
_LETTER = regex.compile(r"\p{L}")
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of a whole text and how often each occurs."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    hashed, found = np.zeros(len(codes), dtype=np.uint32), np.zeros(BUCKETS, dtype=np.int64)
    for n, mix in enumerate(_MIX):
        hashed = (hashed[: len(codes) - n] + codes[n:] + np.uint32(n)) * mix
        found += np.bincount(hashed >> np.uint32(17), minlength=BUCKETS)
        hashed = hashed[:-1]
    used = np.flatnonzero(found)
    return used, found[used]


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, used: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf[used]
        return values / max(np.linalg.norm(values), 1e-12)

    def logits(self, used: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.features(used, counts) @ self.weights[used]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or _LETTER.search(text) is None:
            return UNKNOWN, 0.0
        chances = softmax(self.logits(*ngram_counts(text)) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """How many texts there are and how many of them hold each n-gram bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                found[ngram_counts(text)[0]] += 1
            found[BUCKETS] += len(batch)
        used = np.flatnonzero(found)
        yield pd.DataFrame({"bucket": used, "texts": found[used]})

    counts = texts.select("text").mapInPandas(count, "bucket long, texts long").groupBy("bucket").sum("texts")
    found = np.zeros(BUCKETS + 1, dtype=np.int64)
    for bucket, texts_with in counts.collect():  # at most one row for each bucket
        found[bucket] = texts_with
    return int(found[BUCKETS]), found[:BUCKETS]


def train(
    model: LanguageModel,
    rows: list[tuple[int, np.ndarray, np.ndarray]],
    epochs: int = 3,
    step: float = 2.0,
    l1: float = 2e-3,
    l2: float = 1e-3,
) -> None:
    """Follow the regularised leader over ``rows`` of (language, n-grams, counts)."""
    lead, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)

    def leader(used: np.ndarray) -> np.ndarray:
        z = lead[used]
        rate = (1.0 + np.sqrt(squares[used])) / step + l2
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / rate)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            language, used, counts = rows[i]
            values, weights = model.features(used, counts), leader(used)
            error = softmax(values @ weights)
            error[language] -= 1.0
            slope = values[:, None] * error
            seen = squares[used]
            lead[used] += slope - (np.sqrt(seen + slope**2) - np.sqrt(seen)) / step * weights
            squares[used] = seen + slope**2
    model.weights[:] = leader(np.arange(BUCKETS))


def calibrate(model: LanguageModel, rows: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
    """Choose the temperature under which ``rows`` are likeliest."""
    logits = np.array([model.logits(used, counts) for _, used, counts in rows])
    truth = np.array([language for language, _, _ in rows])

    def loss(temperature: float) -> float:
        return -np.log(softmax(logits / temperature)[np.arange(len(truth)), truth] + 1e-12).mean()

    model.temperature = float(min(np.geomspace(0.02, 20, 100), key=loss))


def fit_language_model(docs: DataFrame, most_per_language: int = 500) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows without a language are left out.

    N-gram statistics cover all of these documents.  The weights are fitted on
    about ``most_per_language`` documents of each language, a fifth of which
    only serve for the temperature.  Without labelled rows the model knows no
    language.
    """
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [ngram_counts(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"], "used": [u for u, _ in found], "counts": [c for _, c in found]})

    sample = sample_by_class(docs, "lang", "doc_id", most_per_language)
    rows = sample.mapInPandas(features, "doc_id long, lang string, used array<int>, counts array<int>").collect()
    rows.sort(key=lambda row: (row.doc_id is None, row.doc_id or 0, row.lang))
    languages = sorted({row.lang for row in rows})
    total, texts_with = document_frequencies(docs)
    idf = np.log((1 + total) / (1 + texts_with)) + 1
    model = LanguageModel(languages, idf.astype(np.float32), np.zeros((BUCKETS, len(languages)), dtype=np.float32))
    examples = [(languages.index(row.lang), np.array(row.used), np.array(row.counts)) for row in rows]
    if examples:
        train(model, [x for i, x in enumerate(examples) if i % 5])
        calibrate(model, examples[::5])
    return model


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """A struct of the predicted language and its probability, from the whole text.

    Texts that are null or hold no letter are ``und`` with probability 0.
    """

    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(text) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())],
            names=["lang", "score"],
        )

    return F.arrow_udf(predict, "lang string, score double").asNondeterministic()(text)
