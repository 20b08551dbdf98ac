"""Rates at which documents are taken so that a mixture meets its target weights.

No document belongs to one domain only: a classifier, learned from a labelled
table, gives each a chance of being in every domain.  Projected gradient steps
then fit one rate for each document, zero or more, so that the expected tokens
of every domain come to its target in the least-squares sense.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.tables import staged

#: How far domains may be from their targets, as a share of the mixture.
NEAR = 1e-3
_SPACE = [0x20, *range(0x09, 0x0E)]


def byte_profile(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words of a whole text, which count as its tokens, and the shares of all bytes."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.bincount(data, minlength=256)
    words = int(counts[_SPACE].sum()) + 1 if len(data) else 0
    return words, np.append(np.sqrt(counts / max(1, len(data))), np.log1p(len(data)) / 10)


@dataclass
class DomainModel:
    domains: list[str]
    weights: np.ndarray

    def chances(self, profiles: np.ndarray) -> np.ndarray:
        logits = np.column_stack([profiles, np.ones(len(profiles))]) @ self.weights
        raised = np.exp(logits - logits.max(axis=1, keepdims=True))
        return raised / raised.sum(axis=1, keepdims=True)


def fit_domain_model(labelled: DataFrame, domains: list[str]) -> DomainModel:
    """Learn the chances of ``domains`` from all of ``labelled`` (text, domain), a sample of bounded size.

    If it has ``stands_for``, each text counts that often, so that the chances
    match how common the domains are among all labelled documents.
    """
    weight = F.col("stands_for") if "stands_for" in labelled.columns else F.lit(1.0)
    known = labelled.where(F.col("domain").isin(domains)).select("text", "domain", weight.alias("weight"))

    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"domain": batch["domain"], "weight": batch["weight"], "profile": [byte_profile(text)[1] for text in batch["text"]]})

    rows = known.mapInPandas(profiles, "domain string, weight double, profile array<double>").collect()
    model = DomainModel(domains, np.zeros((258, len(domains))))
    if not rows:
        return model
    inputs = np.array([row.profile for row in rows])
    truth = np.array([[float(row.domain == domain) for domain in domains] for row in rows])
    weight = np.array([row.weight for row in rows])
    weight /= weight.sum()
    inputs_1 = np.column_stack([inputs, np.ones(len(inputs))])
    pace, held = 1.0 / np.square(inputs_1).sum(axis=1).max(), model.weights.copy()
    for step in range(1000):  # gradient descent with momentum
        ahead = model.weights + step / (step + 3) * (model.weights - held)
        held = model.weights
        slope = inputs_1.T @ (weight[:, None] * (DomainModel(domains, ahead).chances(inputs) - truth)) + 1e-5 * ahead
        model.weights = ahead - 2 * pace * slope
    return model


def with_domains(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Add ``tokens`` and ``chances``, in the order of the model's domains, from the whole ``text``."""

    def judge(texts: pa.Array) -> pa.Array:
        found = [byte_profile(text) for text in texts.to_pylist()]
        chances = model.chances(np.array([profile for _, profile in found])) if found else np.zeros((0, len(model.domains)))
        return pa.StructArray.from_arrays(
            [pa.array([words for words, _ in found], pa.int64()), pa.array(list(chances), pa.list_(pa.float64()))], names=["tokens", "chances"]
        )

    judged = F.arrow_udf(judge, "tokens long, chances array<double>").asNondeterministic()("text")
    return docs.withColumn("judged", judged).select(*docs.columns, "judged.tokens", "judged.chances")


def fit_rates(docs: DataFrame, targets: list[float], steps: int = 30, near: float = NEAR) -> tuple[Column, list[float]]:
    """The rate of a document as an expression on ``chances``, and the expected tokens of each domain.

    ``docs`` has ``tokens`` and ``chances``; ``targets`` are tokens by domain.
    All rates start at one.  Each step is a pass over all documents that sums
    the domains' expected tokens; it ends when all are within ``near`` of the
    targets' sum, or after ``steps`` if the targets cannot be met.
    """
    count = len(targets)
    chance = [F.col("chances")[k] for k in range(count)]
    moments = [F.coalesce(F.sum(F.col("tokens") * chance[i] * chance[j]), F.lit(0.0)) for i in range(count) for j in range(count)]
    spread = np.array(docs.agg(*[m.alias(f"m{i}") for i, m in enumerate(moments)]).first(), dtype=float).reshape(count, count)
    # Misses are weighed by how the domains overlap, so that a full step never overshoots.
    weigh = np.linalg.pinv(spread + 1e-9 * max(1.0, np.trace(spread)) * np.eye(count))
    rate = F.lit(1.0)
    for step in range(steps + 1):
        sums = [F.coalesce(F.sum(F.col("tokens") * rate * chance[k]), F.lit(0.0)).alias(f"d{k}") for k in range(count)]
        reached = np.array(docs.agg(*sums).first(), dtype=float)
        missed = reached - np.array(targets)
        if step == steps or np.abs(missed).max() <= near * max(1.0, sum(targets)):
            break
        slope = weigh @ missed
        rate = F.greatest(F.lit(0.0), rate - sum((chance[k] * float(slope[k]) for k in range(count)), F.lit(0.0)))
    return rate, reached.tolist()


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float], size: float = 1.0) -> DataFrame:
    """``docs`` (doc_id, text and others) with ``tokens``, ``chances`` and the ``rate`` of each document.

    ``labelled`` (text, domain, and stands_for if it is a sample) teaches the
    domains; ``weights`` are their shares of the mixture, which has ``size``
    times the tokens of ``docs``.  A rate of 2.5 means that a document is wanted
    two or three times.  Empty documents have no tokens and get a rate like any
    other.  ``missed`` is how far the expected tokens of a domain are from their
    target at most, as a share of the mixture; a warning tells if that is much.
    Columns of ``docs`` with these names are replaced.
    """
    domains, total = sorted(weights), sum(weights.values())
    fresh = [name for name in docs.columns if name not in ("tokens", "chances", "rate", "missed", "judged")]
    judged = with_domains(docs.select(*fresh), fit_domain_model(labelled, domains))
    # Only numbers are stored for the steps; the texts are read again in the end.
    numbers = staged(judged.select("tokens", "chances"), "domains")
    tokens = size * (numbers.agg(F.sum("tokens")).first()[0] or 0)
    targets = [tokens * weights[domain] / total for domain in domains]
    rate, reached = fit_rates(numbers, targets)
    missed = max(abs(a - b) for a, b in zip(reached, targets)) / max(1.0, tokens)
    if missed > NEAR:
        warnings.warn(f"the mixture misses a target by {missed:.1%} of its tokens", stacklevel=2)
    return judged.withColumn("rate", rate).withColumn("missed", F.lit(missed))


def drawn(rated: DataFrame) -> DataFrame:
    """Each row as often as its ``rate`` says; what is left of a whole number is decided by a hash of doc_id."""
    chance = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000)) / 1_000_000
    times = F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")
    return rated.withColumn("_turn", F.explode(F.array_repeat(F.lit(1), times.cast("int")))).drop("_turn")
