"""Toxicity of texts by a weighted grammar of small transducers.

Words become symbols: insult, hint, threat, target, negation, reporting, other.
One transducer for each of these roles reads the symbols of a clause; composed
they tell what the clause says, such as an insult at someone or a denied one.
Only clauses that hold an insult, a hint or a threat count.  Hints are words
that also stand in harmless texts, but rarely; they tell by how densely they
stand.  Which words insult or hint and what each kind of clause weighs is
learned from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.tables import staged

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORTING, HINT, END = 0, 1, 2, 3, 4, 5, 6, 8

# Words that set the role of an insult or threat, in the languages of the corpus.
ROLE_WORDS = {
    THREAT: "kill hurt destroy stab shoot strangle töten umbringen zerstören tuer frapper matar destruir",
    TARGET: "you your he him she her they them du dich dein ihr euch tu te toi vous tú te usted vosotros",
    NEGATION: "not never no isn't aren't don't nicht kein keine nie pas jamais ne no nunca jamás",
    REPORTING: "said says wrote quoted called claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
_WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:,]['\")\]]*$")
_TRIGGERS = bytes([INSULT, THREAT, HINT, INSULT | END, THREAT | END, HINT | END])
_HAS_TRIGGER = re.compile(b"[" + re.escape(_TRIGGERS) + b"]")


@dataclass(frozen=True)
class Transducer:
    """States and what a symbol turns them into; other symbols leave a state as it is."""

    arcs: dict[tuple[int, int], int]
    says: dict[int, str]


# Each reads a clause from state 0 and says the word of the state it ends in.
ROLES = (
    Transducer({(0, INSULT): 1}, {1: "insult"}),
    Transducer({(0, THREAT): 1}, {1: "threat"}),
    Transducer({(0, HINT): 1}, {1: "hint"}),
    Transducer({(0, TARGET): 1}, {1: "target"}),
    Transducer({(0, NEGATION): 1, (1, INSULT): 2, (1, THREAT): 2}, {2: "negated"}),
    Transducer({(0, REPORTING): 1, (1, INSULT): 2, (1, THREAT): 2}, {2: "reported"}),
)


def compose(parts: Iterable[Transducer]) -> tuple[dict[tuple[int, int], int], list[str]]:
    """One transducer that runs all ``parts`` at once: its arcs and what each state says."""
    parts = tuple(parts)
    states = [(0,) * len(parts)]
    arcs = {}
    for state in states:
        for symbol in range(1, 7):
            after = tuple(part.arcs.get((s, symbol), s) for part, s in zip(parts, state))
            if after not in states:
                states.append(after)
            arcs[states.index(state), symbol] = states.index(after)
    return arcs, [" ".join(part.says[s] for part, s in zip(parts, state) if s in part.says) for state in states]


_ARCS, _SAYS = compose(ROLES)
#: Hints count as dense if there is one in so many words.
DENSE = 64


def hinted(places: list[int]) -> str:
    """What clauses with hints only say together, by how closely the hints follow each other."""
    if any(third - first < 3 * DENSE for first, third in zip(places, places[2:])):
        return "dense hints"
    return "two hints" if any(second - first < DENSE for first, second in zip(places, places[1:])) else "lone hints"


_HINTED = {"dense hints": 0.9, "two hints": 0.3, "lone hints": 0.04}


def prior(clause: str) -> float:
    """How likely a clause of this kind is toxic before any text was seen."""
    if not clause or clause in _HINTED:
        return _HINTED.get(clause, 0.02)
    return (0.9 if "target" in clause else 0.8) - 0.4 * ("negated" in clause) - 0.3 * ("reported" in clause)


@dataclass
class ToxicityGrammar:
    """Insulting and hinting words, or word starts that end in ``*``, and a chance for each kind of clause."""

    insults: frozenset[str]
    hints: frozenset[str] = frozenset()
    chances: dict[str, float] = field(default_factory=lambda: {says: prior(says) for says in [*_SAYS, *_HINTED]})
    symbols: dict[str, int] = field(default_factory=dict, repr=False)

    def symbol(self, written: str) -> int:
        """The symbol of a word as written in a text, marked if a clause ends with it."""
        end = END if _CLAUSE_END.search(written) else 0
        for word in _WORD.findall(written):
            terms = {word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n)}
            if not terms.isdisjoint(self.hints):
                return HINT | end
            if not terms.isdisjoint(self.insults):
                return INSULT | end
            for role, words in _ROLE_OF.items():
                if word in words:
                    return role | end
        return OTHER | end

    def read(self, text: str | None) -> bytes:
        """The whole text as symbols."""
        words = (text or "").lower().split()
        for word in set(words).difference(self.symbols):
            if len(self.symbols) >= 400_000:
                self.symbols.clear()
            self.symbols[word] = self.symbol(word)
        try:
            return bytes(map(self.symbols.__getitem__, words))
        except KeyError:  # the memory was emptied half-way
            return bytes(map(self.symbol, words))

    def clauses(self, text: str | None) -> set[str]:
        """What the clauses with an insult or threat say, and the hints of all others together."""
        found, symbols, at, hints = set(), self.read(text), 0, []
        while trigger := _HAS_TRIGGER.search(symbols, at):
            start = trigger.start()
            while start > at and not symbols[start - 1] & END:
                start -= 1
            state, at = 0, start
            while at < len(symbols):
                state = _ARCS.get((state, symbols[at] & ~END), state)
                at += 1
                if symbols[at - 1] & END:
                    break
            if "insult" in _SAYS[state] or "threat" in _SAYS[state]:
                found.add(_SAYS[state])
            else:
                hints.extend(i for i in range(start, at) if symbols[i] & ~END == HINT)
        if hints:
            found.add(hinted(hints))
        return found or {""}

    def score(self, text: str | None) -> float:
        """The chance that the text is toxic, by its worst clause."""
        return max(map(self.chances.__getitem__, self.clauses(text)))


_ROLE_OF = {role: frozenset(words.split()) for role, words in ROLE_WORDS.items()}
STEMS = (3, 4, 5)


def learn_insults(texts: DataFrame, purity: float = 0.9, hinting: float = 0.4, mistakes: float = 0.1) -> tuple[frozenset[str], frozenset[str]]:
    """Insults and hints: words and word starts that are found mostly in toxic ``texts`` (text, toxic).

    Of the texts that hold an insult, a share of ``purity`` is toxic; of those
    with a hint ``hinting`` is enough, and only word starts are hints.

    A term counts once in a text and once between the same two neighbours, so
    neither one long text nor copies of a text are more evidence.  The start of
    a word counts only if no single word makes up most of it.  Its
    log-likelihood ratio against being spread over all texts alike must be so
    large that of all terms about ``mistakes`` would reach it by chance.
    """
    words = texts.select("toxic", F.xxhash64("text").alias("doc"), F.array_remove(F.split(F.lower("text"), r"[^\p{L}]+"), "").alias("word"))
    shifted = F.concat(F.array(F.lit("")), "word").alias("before"), F.expr("slice(word, 2, size(word))").alias("after")
    placed = words.where(F.size("word") > 0).select("toxic", "doc", F.arrays_zip("word", *shifted).alias("at"))
    placed = placed.select("toxic", "doc", F.inline("at")).where(F.col("word").isNotNull())
    stems = [F.when(F.length("word") >= n, F.concat(F.left("word", F.lit(n)), F.lit("*"))) for n in STEMS]
    terms = placed.select("toxic", "doc", "word", F.xxhash64("before", "after").alias("around"), F.explode(F.array_compact(F.array("word", *stems))).alias("term"))
    once = terms.groupBy("toxic", "term", "around").agg(F.min("doc").alias("doc"), F.min("word").alias("word"))
    by_text = once.groupBy("toxic", "term", "doc").agg(F.min("word").alias("word"))
    by_word = by_text.groupBy("term", "word").agg(F.sum("toxic").cast("double").alias("bad"), F.count("*").cast("double").alias("all"))
    totals = by_word.groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("all").alias("all"), F.max("bad").alias("most"))
    counts = staged(totals, "terms")
    share, tried = counts.agg(F.try_divide(F.sum("bad"), F.sum("all")), F.count("*")).first()
    share, evidence = share or 0.0, math.log(max(1, tried) / mistakes)
    if not 0 < share < 1:
        return frozenset(), frozenset()
    good = F.col("all") - F.col("bad")
    ratio = F.col("bad") * F.log(F.col("bad") / (F.col("all") * share)) + F.when(
        good > 0, good * F.log(good / (F.col("all") * (1 - share)))
    ).otherwise(0.0)
    start, pure = F.col("term").endswith("*"), F.col("bad") >= purity * F.col("all")
    strong = counts.where((ratio >= evidence) & F.when(start, (F.col("bad") >= hinting * F.col("all")) & (2 * F.col("most") <= F.col("bad"))).otherwise(pure))
    found = strong.select("term", pure.alias("pure")).collect()  # a lexicon, from a bounded sample
    return frozenset(row.term for row in found if row.pure), frozenset(row.term for row in found if not row.pure)


def fit_toxicity_grammar(labelled: DataFrame) -> ToxicityGrammar:
    """Learn from all of ``labelled`` (text, toxic 0 or 1), a stored sample of bounded size.

    Without labelled texts only the built-in threats and prior chances remain.
    """
    sample = labelled.where(F.col("text").isNotNull() & F.col("toxic").isin(0, 1)).select("text", "toxic")
    grammar = ToxicityGrammar(*learn_insults(sample))

    def kinds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            worst = [max(grammar.clauses(text), key=grammar.chances.__getitem__) for text in batch["text"]]
            yield pd.DataFrame({"says": worst, "toxic": batch["toxic"]})

    seen = sample.mapInPandas(kinds, "says string, toxic long").groupBy("says").agg(F.sum("toxic"), F.count("*"))
    for says, toxic, texts in seen.collect():  # at most one row for each kind of clause
        grammar.chances[says] = (toxic + 2 * prior(says)) / (texts + 2)
    grammar.symbols.clear()
    return grammar


def toxicity_of(text: Column | str, grammar: ToxicityGrammar) -> Column:
    """The chance, 0 to 1, that a whole text is toxic; null counts as an empty text."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([grammar.score(text) for text in texts.to_pylist()], pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text)
