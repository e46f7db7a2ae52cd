"""Cached encoding of text by independent pieces.

Byte-level BPE splits a text by a pattern first and encodes each match alone.
No match spans the start of a run of white space, nor the last space before a
word.  So a text can be cut at single spaces and each cut piece encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Callable

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space inside a longer run of white space is no place to cut.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
#: What mostly follows a word; the pattern parts it from letters.
ENDS = tuple(".,;:!?)")

#: What a cache may take, and what an entry takes besides its text and ids.
CACHE_BYTES = 192 << 20
ENTRY_BYTES = 200


class Cache(dict):
    """Encoded pieces by their text, in about ``CACHE_BYTES`` at most; ``make`` encodes one that is not there."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make, self.room = make, CACHE_BYTES

    def __missing__(self, piece: str) -> bytes:
        return self.make(piece)

    def keep(self, piece: str, ids: bytes) -> bytes:
        self.room -= ENTRY_BYTES + len(piece) + len(ids)
        if self.room < 0:
            self.forget()  # frequent pieces return at once
        self[piece] = ids
        return ids

    def forget(self) -> None:
        self.clear()
        self.room = CACHE_BYTES


class PieceEncoder:
    """Encodes whole texts to little-endian 32-bit ids, given ``encode_match`` for one match of the pattern."""

    def __init__(self, split: Callable[[str], list[str]], encode_match: Callable[[str], bytes]):
        self.split, self.encode_match = split, encode_match
        self.matches = Cache(self._match)
        self.spaced = Cache(self._after_space)

    def _match(self, match: str) -> bytes:
        return self.matches.keep(match, self.encode_match(match))

    def _after_space(self, piece: str) -> bytes:
        """Encode a piece with the space before it; a word with its punctuation uses the entry of the word."""
        if piece.isascii():
            if piece.isalpha():
                return self.spaced.keep(piece, self.encode_match(" " + piece))
            if piece[-1:] in ENDS and (word := piece[:-1]).isalpha():
                return self.spaced[word] + self.matches[piece[-1]]
        first, *rest = self.split(" " + piece)
        if not rest:
            return self.spaced.keep(piece, self.encode_match(first))
        return self.spaced.keep(piece, b"".join([self.spaced[first[1:]], *map(self.matches.__getitem__, rest)]))

    def forget(self) -> None:
        """Empty the caches, so that an idle worker holds little memory."""
        self.matches.forget()
        self.spaced.forget()

    def __call__(self, text: str) -> bytes:
        if INNER_SPACE.search(text):
            return b"".join(map(self.matches.__getitem__, self.split(text)))
        first, *rest = text.split(" ")
        return b"".join([*map(self.matches.__getitem__, self.split(first)), *map(self.spaced.__getitem__, rest)])
