"""A pair of Bloom filters, for hashes seen once and seen again.

Each task fills a pair of its own.  Merged bit by bit, what two tasks have both
seen once counts as seen again.  The filters have a set size at most; a fuller
filter lets more through and never loses a repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from zstandard import ZstdCompressor, ZstdDecompressor

from lobbyspark.llm.bytesets import PIECE_BYTES, mix, text_pieces

BITS_PER_HASH = 12
PROBES = 4
MAX_FILTER_BITS = 1 << 28
PART_BYTES = 1 << 17


class BitSet:
    """A Bloom filter over 64-bit hashes."""

    def __init__(self, bits: int, data: np.ndarray | None = None):
        self.mask = np.uint64(bits - 1)
        self.data = np.zeros(bits // 8, np.uint8) if data is None else data

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        step = mix(hashes) | np.uint64(1)
        return (hashes[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) & self.mask

    def add(self, hashes: np.ndarray) -> None:
        places = np.unique(self._places(hashes))
        if len(places):
            at = (places >> np.uint64(3)).astype(np.int64)
            first = np.flatnonzero(np.diff(at, prepend=-1))
            bits = np.left_shift(1, (places & np.uint64(7)).astype(np.int64))
            self.data[at[first]] |= np.bitwise_or.reduceat(bits, first).astype(np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        places = self._places(hashes)
        return np.all(self.data[(places >> np.uint64(3)).astype(np.int64)] >> (places & np.uint64(7)).astype(np.uint8) & 1, axis=1)


def repeat_filter(texts: DataFrame, expected: int, hashes_of: Callable[[np.ndarray, np.ndarray], np.ndarray],
                  piece_bytes: int = PIECE_BYTES) -> BitSet:
    """A filter that knows every hash found twice in ``texts``, and by chance a few more.

    ``hashes_of`` gives the hashes of a piece of text from its bytes and row
    offsets; ``expected`` is about their number over all texts.
    """
    bits = min(MAX_FILTER_BITS, max(PART_BYTES * 8, 1 << int(expected * BITS_PER_HASH - 1).bit_length()))
    columns = "part int, once binary, twice binary"
    pack = lambda data: ZstdCompressor(level=1).compress(data)

    def emit(once: BitSet, twice: BitSet) -> Iterator[pa.RecordBatch]:
        for part, start in enumerate(range(0, bits // 8, PART_BYTES)):
            a, b = once.data[start:start + PART_BYTES], twice.data[start:start + PART_BYTES]
            if a.any():
                # The filters of single tasks are nearly empty.
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "once": [pack(a.tobytes())], "twice": [pack(b.tobytes())]})

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = BitSet(bits), BitSet(bits)
        for batch in batches:
            for _, raw, offsets in text_pieces(batch, piece_bytes=piece_bytes):
                found, counts = np.unique(hashes_of(raw, offsets), return_counts=True)
                twice.add(found[(counts > 1) | once.has(found)])
                once.add(found)
        yield from emit(once, twice)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for part, *pair in zip(*(c.to_pylist() for c in batch.columns)):
                a, b = (np.frombuffer(ZstdDecompressor().decompress(x), np.uint8) for x in pair)
                once, twice = parts.setdefault(part, [np.zeros_like(a), np.zeros_like(b)])
                twice |= b | (once & a)
                once |= a
        for part, (once, twice) in parts.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "once": [b""], "twice": [twice.tobytes()]})

    merged = texts.select("text").mapInArrow(fill, columns).repartition("part").mapInArrow(merge, columns)
    out = BitSet(bits)
    for part in merged.select("part", "twice").toLocalIterator():
        out.data[part.part * PART_BYTES:(part.part + 1) * PART_BYTES] = np.frombuffer(part.twice, np.uint8)
    return out
