"""Cutting texts where no token can span, and remembering each chunk's ids."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

# Vocabularies attach at most one space to the word after it, so a token
# never spans the point before a space that precedes a visible character.
_CUT = re.compile(r" (?=\S)")
_SPACE_RUN = re.compile(r" (?:\s|$)")
#: Chunks with more characters than this are hardly ever met again.
LONGEST_KEPT = 40
#: What Python needs for an entry besides its characters and ids.
_ENTRY_BYTES = 200


def cut(text: str) -> list[str]:
    """Chunks of ``text`` that can be encoded one by one, less the space before each.

    The first chunk has no such space; joined with spaces they give ``text``.
    """
    return text.split(" ") if _SPACE_RUN.search(text) is None else _CUT.split(text)


def first_known(known: dict) -> dict:
    """The quarter of ``known`` that was learned first: common words turn up early, most later ones never again."""
    return dict(islice(known.items(), len(known) // 4))


def _size(found: dict[str, bytes]) -> int:
    return sum(map(len, found)) + sum(map(len, found.values())) + _ENTRY_BYTES * len(found)


class ChunkIds:
    """Ids of chunks as raw bytes; when they would take more than ``room`` bytes, the later ones are forgotten.

    ``encode`` takes chunks that are not known yet and returns the ids of each.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], room: int = 220 << 20):
        self.encode, self.room, self.taken = encode, room, 0
        self.known: dict[str, bytes] = {}
        self.stops = dict(zip(".,", encode([".", ","])))

    def of_texts(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; null and empty texts have none."""
        for text in texts:
            first, *chunks = cut(text) if text else [""]
            ids = list(map(self.known.get, chunks))
            if None in ids:
                missing = [i for i, known in enumerate(ids) if known is None]
                new = self._learn({chunks[i] for i in missing})
                for i in missing:
                    ids[i] = new[chunks[i]]
            start = self.encode([first]) if first else []
            yield b"".join([*start, *ids])

    def _learn(self, new: set[str]) -> dict[str, bytes]:
        """The ids of ``new`` chunks; a token never spans a letter and the full stop or comma after it.

        Only İ may do so, as its lower case is a letter and a sign.
        """
        words = {chunk: chunk[:-1] for chunk in new if chunk[-1:] in self.stops and chunk[:-1].isalpha() and "İ" not in chunk}
        found = {word: self.known.get(word) for word in {words.get(chunk, chunk) for chunk in new}}
        fresh = [word for word, ids in found.items() if ids is None]
        found.update(zip(fresh, self.encode([" " + chunk for chunk in fresh])))
        found.update([(chunk, found[word] + self.stops[chunk[-1]]) for chunk, word in words.items()])
        self._keep({chunk: ids for chunk, ids in found.items() if len(chunk) <= LONGEST_KEPT})
        return found

    def _keep(self, found: dict[str, bytes]) -> None:
        size = _size(found)
        if self.taken + size > self.room:
            self.known = first_known(self.known)
            self.taken = _size(self.known)
        if self.taken + size <= self.room:
            self.known.update(found)
            self.taken += size


def id_lists(encoded: list[bytes], dtype: str) -> pa.ListArray:
    """One list of integers for each entry of ``encoded``."""
    sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)) // np.dtype(dtype).itemsize
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(encoded), dtype=dtype).astype(np.int32))
