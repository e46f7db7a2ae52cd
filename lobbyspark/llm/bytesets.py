"""Vectorised splitting and hashing of UTF-8 text inside Arrow batches.

Words are runs of bytes other than 0x20 and 0x09-0x0D.  These bytes never occur
inside a multi-byte UTF-8 character, so splitting bytes splits characters right.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20
_M1, _M2, _STEP = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x5851F42D4C957F2D)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
#: The same with A-Z valued as a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


def powers(n: int) -> np.ndarray:
    """``_BASE`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(max(n, 1), _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_pieces(batch: pa.RecordBatch, column: str = "text",
                piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of about ``piece_bytes`` of text each.

    Yields the rows, their text as one array of bytes, and the n + 1 offsets of
    the rows in it.  A longer text makes a piece of its own, whole.
    """
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
    n = len(texts)
    if not n:
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + piece_bytes, "right")) - 1)
        end = min(end, n)
        yield batch.slice(row, end - row), raw[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


class Spans(NamedTuple):
    """Words or lines of a piece: byte ranges, hashes, and the rows' ranges among them."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def words(raw: np.ndarray, offsets: np.ndarray, values: np.ndarray = FOLDED_VALUES) -> Spans:
    """All words of a piece; ``rows[i]:rows[i + 1]`` are those of row i."""
    inside = ~SPACE[raw]
    first = np.ones(len(raw) + 1, bool)
    first[1:] = ~np.append(inside[:-1], False) if len(raw) else True
    first[offsets] = True
    starts = np.flatnonzero(inside & first[:-1])
    last = np.append(~inside[1:], True) if len(raw) else np.zeros(0, bool)
    cuts = offsets[1:-1]
    last[cuts[cuts > 0] - 1] = True
    ends = np.flatnonzero(inside & last) + 1
    return Spans(starts, ends, hash_spans(raw, starts, ends, values), np.searchsorted(starts, offsets))


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges that are in order and do not overlap; empty ones get that of length 0."""
    out = np.zeros(len(starts), np.uint64)
    lengths = ends - starts
    full = np.flatnonzero(lengths > 0)
    if len(full):
        s, n = starts[full], lengths[full]
        first = np.cumsum(n) - n
        within = np.arange(int(n.sum())) - np.repeat(first, n)
        terms = values[raw[within + np.repeat(s, n)]] * powers(int(n.max()))[within]
        out[full] = np.add.reduceat(terms, first)
    return mix(out + lengths.astype(np.uint64) * _STEP)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n neighbours; none if there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * _BASE + hashes[k:k + count]
    return mix(total + np.uint64(n))
