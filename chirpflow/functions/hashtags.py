"""Conference classification of raw posts by their hashtags and words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chirpflow.schemas import TRACKED_TERMS

# Splits text into words at every character that is not a Unicode letter,
# digit or underscore, the way the live feed's track filter sees words.
WORD_SEPARATORS = r"[^\p{L}\p{N}_]+"


def _terms(terms: Sequence[str]) -> Column:
    return F.array(*[F.lit(t) for t in terms])


def lower_tags(hashtags: Column) -> Column:
    """Hashtag texts in order, lower-cased, with null elements and texts skipped."""
    lowered = F.transform(hashtags, lambda tag: F.lower(tag.getField("text")))
    return F.filter(lowered, lambda t: t.isNotNull())


def last_tracked_tag(hashtags: Column, terms: Sequence[str] = TRACKED_TERMS) -> Column:
    """The last hashtag equal to a tracked term (ignoring case), else null."""
    tracked = F.filter(lower_tags(hashtags), lambda t: F.array_contains(_terms(terms), t))
    return F.try_element_at(tracked, F.lit(-1))


def last_other_tag(hashtags: Column, terms: Sequence[str] = TRACKED_TERMS) -> Column:
    """The last hashtag that is not a tracked term, lower-cased, else null."""
    other = F.filter(lower_tags(hashtags), lambda t: ~F.array_contains(_terms(terms), t))
    return F.try_element_at(other, F.lit(-1))


def mentions_tracked(text: Column, hashtags: Column, terms: Sequence[str] = TRACKED_TERMS) -> Column:
    """True when a hashtag or a word of the text is a tracked term, ignoring case."""
    by_tag = F.exists(lower_tags(hashtags), lambda t: F.array_contains(_terms(terms), t))
    words = F.split(F.lower(text), WORD_SEPARATORS)
    by_word = F.exists(words, lambda w: F.array_contains(_terms(terms), w))
    return F.coalesce(by_tag, F.lit(False)) | F.coalesce(by_word, F.lit(False))
