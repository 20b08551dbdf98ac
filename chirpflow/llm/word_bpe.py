"""BPE with word ends: encoding by backtracking over longest matches, and decoding.

Any two neighbouring tokens of an encoding are also the encoding of their own
characters.  So an encoding can be found from the left without merging: take
the longest token that fits the one before it, and go back to a shorter one
where none fits.  No point of a word is tried twice, which keeps this linear.
"""

from __future__ import annotations

import json
import unicodedata
from functools import cache
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from chirpflow.llm.chunks import ChunkIds, id_lists

END = "\n"  # stands for the end of a word; no byte is written like this

def byte_letters() -> dict[int, str]:
    """The visible letter that byte-level vocabularies write for each byte."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


class WordVocabulary:
    """The tokens of a vocabulary file, and which of them may stand side by side."""

    def __init__(self, stated: dict, most_pairs: int = 300_000):
        mark = stated["model"]["end_of_word_suffix"]

        def letters(token: str) -> str:
            return token.removesuffix(mark) + END if token.endswith(mark) else token

        ids = {letters(token): number for token, number in stated["model"]["vocab"].items()}
        merges = [(ids[letters(left)], ids[letters(right)], ids[letters(left) + letters(right)]) for left, right in stated["model"]["merges"]]
        self.merged = {(left, right): turn for turn, (left, right, _) in enumerate(merges)}
        # The turn in which a token was merged, and from what; -1 for single letters.
        self.turn = dict.fromkeys(ids.values(), -1)
        self.halves = {}
        never = set()
        for turn, (left, right, token) in enumerate(merges):
            self.turn[token], self.halves[token] = turn, (left, right)
            if left in never or right in never or not self._stays_apart(left, right, turn):
                never.add(token)  # its letters are always merged in another way
        self.size = {number: len(token) for token, number in ids.items()}
        self.matches = ahocorasick.Automaton()
        for token, number in ids.items():
            if number not in never:
                self.matches.add_word(token, number)
        self.matches.make_automaton()
        #: The longest token that each token begins with, besides itself.
        self.shorter = {
            number: next((start for size in range(len(token) - 1, 0, -1) if (start := self.matches.get(token[:size], None)) is not None), None)
            for token, number in ids.items()
        }
        self.pairs: dict[tuple[int, int], bool] = {}
        self.most_pairs = most_pairs

    def _stays_apart(self, left: int, right: int, until: int) -> bool:
        """Whether nothing merges across the border of two tokens before the turn ``until``.

        Merges are taken back, the latest first, to see every pair that ever met there.
        """
        while self.merged.get((left, right), until) >= until:
            if self.turn[left] > self.turn[right]:
                until, left = self.turn[left], self.halves[left][1]
            elif self.turn[right] >= 0:
                # Of equal pairs the left one merges first.
                until, right = self.turn[right] + 1, self.halves[right][0]
            else:
                return True
        return False

    def fits(self, before: int, token: int) -> bool:
        """Whether two tokens are the encoding of their own letters."""
        pair = before, token
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= self.most_pairs:
                self.pairs.clear()
            known = self.pairs[pair] = self._stays_apart(before, token, len(self.merged))
        return known

    def encode(self, words: list[str]) -> list[list[int]]:
        """Token ids of words, each given as letters for its bytes and ``END``."""
        matches, encoded = self.matches.iter_long("".join(words)), []
        end = -1
        for word in words:
            end += len(word)
            found = []
            for last, token in matches:
                found.append(token)
                if last >= end - 1:
                    break
            whole = last == end and all(map(self.fits, found, found[1:]))
            encoded.append(found if whole else self.go_back(word))
        return encoded

    def go_back(self, word: str) -> list[int]:
        """The ids of a word whose longest matches do not all fit together."""
        found, at, tried = [], 0, set()  # no encoding goes on from a point that was tried
        token = self._longest(word, 0)
        while at < len(word):
            while token is not None and (at + self.size[token] in tried or found and not self.fits(found[-1], token)):
                token = self.shorter[token]
            if token is not None:
                found.append(token)
                at += self.size[token]
                token = self._longest(word, at)
            else:
                tried.add(at)
                last = found.pop()
                at -= self.size[last]
                token = self.shorter[last]
        return found

    def _longest(self, word: str, at: int) -> int | None:
        """The longest token that stands at ``at``; none begins with the end of a word."""
        return next(self.matches.iter_long(word, at))[1] if at < len(word) - 1 else None


class WordEncoder:
    """Encodes texts as words in lower case, without their white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        self.vocabulary = WordVocabulary(stated)
        self.special = {token["content"]: token["id"] for token in stated["added_tokens"]}
        self.words = regex.compile(stated["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letters = byte_letters()
        self.dtype = "<u2" if len(stated["model"]["vocab"]) + len(self.special) <= 1 << 16 else "<u4"
        self.known = ChunkIds(self.encode)

    def split(self, text: str) -> list[str]:
        """The words of a text in lower case, as letters for their bytes and ``END``."""
        if text.isascii():
            plain = text.lower()
            return [plain + END] if plain.isalpha() else [word.translate(self.letters) + END for word in self.words.findall(plain)]
        # Letters are lowered one by one, so a last sigma is like any other.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return [word.encode("utf-8", "replace").decode("latin-1").translate(self.letters) + END for word in self.words.findall(plain)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as raw bytes."""
        split = [self.split(text.strip(" ")) if "<|" not in text else None for text in texts]
        ids = iter(self.vocabulary.encode([word for words in split for word in words or ()]))
        return [
            np.fromiter(self._with_specials(text) if words is None else chain.from_iterable(islice(ids, len(words))), self.dtype).tobytes()
            for text, words in zip(texts, split)
        ]

    def _with_specials(self, text: str) -> list[int]:
        ids = []
        for i, part in enumerate(self.specials.split(text)):
            ids.extend([self.special[part]] if i % 2 else chain.from_iterable(self.vocabulary.encode(self.split(part))))
        return ids


class TokenTexts:
    """All tokens in one run of bytes, each after a space, and where each begins."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        tokens = {number: token for token, number in stated["model"]["vocab"].items()}
        tokens |= {token["id"]: token["content"] for token in stated["added_tokens"]}
        written = [(" " + tokens[i]).encode() if i in tokens else b"" for i in range(max(tokens) + 1)]
        self.data = np.frombuffer(b"".join(written), dtype=np.uint8)
        self.starts = np.concatenate([[0], np.cumsum([len(token) for token in written])]).astype(np.int32)

    def decode(self, ids: np.ndarray, at_once: int = 100_000) -> str:
        found = []
        for first in range(0, len(ids), at_once):
            some = ids[first : first + at_once]
            sizes = self.starts[some + 1] - self.starts[some]
            ends = np.cumsum(sizes, dtype=np.int32)
            places = np.arange(ends[-1], dtype=np.int32) + np.repeat(self.starts[some] - ends + sizes, sizes)
            found.append(self.data[places].tobytes())
        return b"".join(found)[1:].decode()


@cache
def _encoder(path: str) -> WordEncoder:
    """One encoder for each worker process, kept between tasks."""
    return WordEncoder(path)


@cache
def _token_texts(path: str) -> TokenTexts:
    return TokenTexts(path)


def _encode(texts: pa.Array, path: str) -> pa.Array:
    encoder = _encoder(path)
    return id_lists(list(encoder.known.of_texts(texts.to_pylist())), encoder.dtype)


def _decode(lists: pa.Array, path: str) -> pa.Array:
    texts = _token_texts(path)
    return pa.array([texts.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in lists], pa.string())


def encode_words(text: Column | str, path: str) -> Column:
    """Token ids of whole texts; null and empty texts give an empty list.

    ``path`` names the vocabulary on every worker.  Special tokens written in a
    text become their own ids.
    """
    # Marked as nondeterministic, so that the optimizer never runs it twice for two uses.
    return F.arrow_udf(lambda texts: _encode(texts, path), "array<int>").asNondeterministic()(text)


def decode_words(ids: Column | str, path: str) -> Column:
    """The tokens as written in the vocabulary, joined by spaces; null gives null."""
    return F.arrow_udf(lambda lists: _decode(lists, path), "string")(ids)


def encode_and_decode_words(text: Column | str, path: str) -> Column:
    """``ids`` as from :func:`encode_words`, and the text that they are ``decoded`` to, by one worker process."""

    def both(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, path)
        return pa.StructArray.from_arrays([ids, _decode(ids, path)], names=["ids", "decoded"])

    return F.arrow_udf(both, "ids array<int>, decoded string").asNondeterministic()(text)
