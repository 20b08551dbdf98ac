"""Byte-level BPE by dynamic programming over prefixes, and decoding.

For every prefix of a piece exactly one token can end its encoding: the token
that fits the last token of the prefix before it.  Storing that token for each
prefix gives the encoding of all prefixes at once, so appended bytes cost only
their own work, and after an edit everything before it is kept.  Short pieces
need few of their prefixes and share them with others, so for these only the
prefixes asked for are worked out.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from chirpflow.llm.chunks import ChunkIds, first_known, id_lists

# Split pattern of the byte-level vocabularies: contractions, words, numbers,
# other signs, white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Longer pieces hardly share their beginnings with others.
_SHORT_BYTES = 64


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 text and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """A vocabulary of merge ranks and which two tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int], most_pairs: int = 100_000):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        # The two tokens that the last merge joined; a single byte stands for itself.
        self.halves = {rank: self._halves(token, rank) for token, rank in ranks.items()}
        sizes = defaultdict(lambda: {1, 2})
        for token in ranks:
            sizes[token[-3:]].add(len(token))
        self._sizes = {end: tuple(sorted(found, reverse=True)) for end, found in sizes.items()}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.most_pairs = most_pairs

    def merge(self, data: bytes, below: int | None = None) -> list[int]:
        """Merge the adjacent pair of lowest rank until none of rank ``below`` is left."""
        get, none = self.ranks.get, len(self.ranks) if below is None else below
        parts = [data[i : i + 1] for i in range(len(data))]
        found = [get(a + b, none) for a, b in zip(parts, parts[1:])]
        while found and (rank := min(found)) < none:
            i = found.index(rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del found[i]
            if i:
                found[i - 1] = get(parts[i - 1] + parts[i], none)
            if i < len(found):
                found[i] = get(parts[i] + parts[i + 1], none)
        return [self.ranks[part] for part in parts]

    def _halves(self, token: bytes, rank: int) -> tuple[int, int]:
        parts = self.merge(token, rank) if len(token) > 1 else [rank]
        return (parts[0], parts[-1]) if len(parts) <= 2 else (-1, -1)

    def fits(self, before: int, token: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two again."""
        pair = before, token
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= self.most_pairs:
                self.pairs = first_known(self.pairs)
            known = self.pairs[pair] = self._stays_apart(before, token)
        return known

    def _stays_apart(self, before: int, token: int) -> bool:
        """Whether nothing merges across the border of two tokens.

        Merges are taken back, the latest first, to see every pair that ever met
        at the border; none may have been due before the merge that used it up.
        """
        ranks, text, halves = self.ranks, self.token, self.halves
        due = len(ranks)
        while True:
            if ranks.get(text[before] + text[token], due) < due:
                return False
            if len(text[before]) > 1 and (before > token or len(text[token]) == 1):
                due, before = before, halves[before][1]
            elif len(text[token]) > 1:
                # Of equal pairs the left one merges first.
                due, token = token + 1, halves[token][0]
            else:
                return True

    def sizes_ending(self, end: bytes) -> tuple[int, ...]:
        """Lengths that tokens may have which end in these three bytes, or are the last of them."""
        return self._sizes.get(end, (2, 1))


class PrefixEncoding:
    """The encoding of every prefix of some bytes, by its last token."""

    def __init__(self, merges: Merges, data: bytes = b""):
        self.merges, self.data, self.last = merges, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        self.data += more
        for end in range(len(self.last), len(self.data) + 1):
            self.last.append(self._last_token(end))

    def edit(self, start: int, stop: int, new: bytes) -> None:
        """Replace ``data[start:stop]``; prefixes that end before it are kept."""
        tail = new + self.data[stop:]
        self.data = self.data[:start]
        del self.last[start + 1 :]
        self.append(tail)

    def _last_token(self, end: int) -> int:
        data, ranks = self.data, self.merges.ranks
        for size in self.merges.sizes_ending(data[max(0, end - 3) : end]):
            if size > end:
                continue
            token = ranks.get(data[end - size : end])
            if token is None or self.merges.halves[token][0] < 0:
                continue  # no such token, or one that merging never reaches
            if size == end or self.merges.fits(self.last[end - size], token):
                return token
        raise ValueError("the vocabulary lacks a single byte")

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.merges.token[found[-1]])
        return found[::-1]


class SharedPrefixes:
    """Encodes short pieces from their prefixes, each worked out when first asked for.

    Ids are raw bytes of the type ``dtype``.
    """

    def __init__(self, merges: Merges, dtype: str, most: int):
        self.merges, self.most = merges, most
        # Without the tokens that merging never reaches.
        self.tokens = {token: (rank, np.array(rank, dtype).tobytes()) for token, rank in merges.ranks.items() if merges.halves[rank][0] >= 0}
        self.known: dict[bytes, tuple[int, bytes]] = {}

    def encode(self, piece: bytes) -> bytes:
        if len(self.known) > self.most:
            self.known = first_known(self.known)
        return self._encoding(piece)[1]

    def _encoding(self, data: bytes) -> tuple[int, bytes]:
        """The last token of ``data``, and all its ids."""
        for size in self.merges.sizes_ending(data[-3:]):
            token = self.tokens.get(data[-size:])
            if token is None:
                continue
            rest = data[:-size]
            if not rest:
                return token
            before = self.known.get(rest)
            if before is None:
                before = self.known[rest] = self._encoding(rest)
            if self.merges.fits(before[0], token[0]):
                return token[0], before[1] + token[1]
        raise ValueError("the vocabulary lacks a single byte")


class BytePairEncoder:
    """Encodes texts piece by piece, as the split pattern cuts them.

    What it remembers takes at most about ``room`` bytes for words, 250 for each
    of ``prefix_limit`` prefixes and 13 MB for pairs of tokens.  Worker processes
    hold on to that while they run later jobs, so it has to be small beside what
    those need.
    """

    def __init__(self, ranks: dict[bytes, int], prefix_limit: int = 60_000, room: int = 64 << 20):
        self.merges = Merges(ranks)
        self.pieces = regex.compile(SPLIT_PATTERN)
        self.dtype = "<u2" if len(ranks) <= 1 << 16 else "<u4"
        self.prefixes = SharedPrefixes(self.merges, self.dtype, prefix_limit)
        self.known = ChunkIds(lambda chunks: list(map(self.encode, chunks)), room)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as raw bytes of the type ``dtype``."""
        # Letters after a space are one piece.
        pieces = [text] if text[:1] == " " and text[1:].isalpha() else self.pieces.findall(text)
        return b"".join([self._piece(piece.encode("utf-8", "replace")) for piece in pieces])

    def _piece(self, data: bytes) -> bytes:
        whole = self.merges.ranks.get(data)
        if whole is None and len(data) <= _SHORT_BYTES:
            return self.prefixes.encode(data)
        return np.array(PrefixEncoding(self.merges, data).ids() if whole is None else [whole], self.dtype).tobytes()


@cache
def _encoder(path: str) -> BytePairEncoder:
    """One encoder for each worker process, kept between tasks."""
    return BytePairEncoder(load_ranks(path))


@cache
def _tokens(path: str) -> list[bytes]:
    """The bytes of each token: all that decoding needs."""
    return [token for token, _ in sorted(load_ranks(path).items(), key=lambda entry: entry[1])]


def _encode(texts: pa.Array, ranks_path: str) -> pa.Array:
    encoder = _encoder(ranks_path)
    # One text at a time, as a batch of them takes much room in Python.
    return id_lists(list(encoder.known.of_texts(text.as_py() for text in texts)), encoder.dtype)


def _decode(lists: pa.Array, ranks_path: str) -> pa.Array:
    token = _tokens(ranks_path).__getitem__
    # One row at a time, as numbers take far more room in Python than in Arrow.
    return pa.array([b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else None for ids in lists], pa.binary())


def encode_bpe(text: Column | str, ranks_path: str) -> Column:
    """Token ids of whole texts; null and empty texts give an empty list.

    ``ranks_path`` names the vocabulary on every worker.
    """
    # Marked as nondeterministic, so that the optimizer never runs it twice for two uses.
    return F.arrow_udf(lambda texts: _encode(texts, ranks_path), "array<int>").asNondeterministic()(text)


def decode_bpe(ids: Column | str, ranks_path: str) -> Column:
    """The bytes that token ids stand for; null gives null."""
    return F.arrow_udf(lambda lists: _decode(lists, ranks_path), "binary")(ids)


def encode_and_decode_bpe(text: Column | str, ranks_path: str) -> Column:
    """``ids`` as from :func:`encode_bpe`, and the bytes that they are ``decoded`` to.

    Both are done by one worker process, which takes half the memory of two.
    """

    def both(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, ranks_path)
        return pa.StructArray.from_arrays([ids, _decode(ids, ranks_path)], names=["ids", "decoded"])

    return F.arrow_udf(both, "ids array<int>, decoded binary").asNondeterministic()(text)
