"""Token-id files: one concatenated id array with Elias-Fano document boundaries.

A table of blocks holds the corpus in ascending order of document id.  Each block
is a binary file of its own: a header, the boundaries, then the ids of its
documents end to end.  Boundaries take about two bits a document plus the low
bits of their spacing, and any one of them is found without reading the others.
"""

from __future__ import annotations

import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lobbyspark.llm.bpe import vocabulary_file
from lobbyspark.llm.pieces import PATTERN, PieceEncoder

END_ID = 2
BLOCK_IDS = 1 << 20
SELECT_EVERY = 64
MAGIC = b"EFTOKEN1"
HEADER = struct.Struct("<8sIIQB")
_UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
#: How byte-level vocabularies write bytes: printable ones as they are, the others from U+0100 on.
BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate(_UNPRINTED)}


class EliasFano:
    """A non-decreasing sequence of integers in near-minimal space, with access to any element."""

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        ones = np.flatnonzero(np.unpackbits(high, bitorder="little"))[:n]
        #: Place of every 64th one among the high bits: where a search starts.
        self.samples = ones[::SELECT_EVERY].astype(np.int64)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((top >> low_bits) + n + 1, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"), np.packbits(high, bitorder="little"))

    def select(self, i: int) -> int:
        """Element ``i``, read from its own bits."""
        place = int(self.samples[i // SELECT_EVERY])
        for _ in range(i % SELECT_EVERY):
            place += 1
            while not self.high[place >> 3] >> (place & 7) & 1:
                place += 1
        low = sum(int(self.low[b >> 3] >> (b & 7) & 1) << k for k, b in enumerate(range(i * self.low_bits, (i + 1) * self.low_bits)))
        return (place - i) << self.low_bits | low

    def all(self) -> np.ndarray:
        """All elements at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n]
        low = np.unpackbits(self.low, bitorder="little")[:self.n * self.low_bits].reshape(self.n, self.low_bits)
        return (ones - np.arange(self.n) << self.low_bits) + low.astype(np.int64) @ (1 << np.arange(self.low_bits))


def pack_block(documents: list[bytes]) -> bytes:
    """The binary form of documents, each given as little-endian 32-bit ids.

    Ids are stored in 16 bits when they all fit.
    """
    bounds = EliasFano.of(np.cumsum([0, *(len(x) // 4 for x in documents)]))
    ids = np.frombuffer(b"".join(documents), "<u4")
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    header = HEADER.pack(MAGIC, len(documents), len(bounds.high), len(bounds.low), bounds.low_bits | (64 if width == 4 else 0))
    return header + bounds.high.tobytes() + bounds.low.tobytes() + ids.astype(f"<u{width}").tobytes()


def unpack_block(data: bytes) -> tuple[EliasFano, np.ndarray]:
    """Document boundaries and ids of a block."""
    magic, n, n_high, n_low, bits = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token-id block")
    raw = np.frombuffer(data, np.uint8)
    a, b = HEADER.size + n_high, HEADER.size + n_high + n_low
    return EliasFano(n + 1, bits & 63, raw[a:b], raw[HEADER.size:a]), np.frombuffer(data, "<u4" if bits & 64 else "<u2", offset=b)


@lru_cache(1)
def _encoder(path: str) -> PieceEncoder:
    tokenize = Tokenizer.from_file(path).model.tokenize
    space = chr(BYTE_SYMBOLS[32])

    def encode(match: str) -> bytes:
        # Printable ASCII but the space stands for itself.
        plain = match.isascii() and match.isprintable()
        symbols = match.replace(" ", space) if plain else match.encode().decode("latin-1").translate(BYTE_SYMBOLS)
        return array("I", [token.id for token in tokenize(symbols)]).tobytes()

    return PieceEncoder(regex.compile(PATTERN).findall, encode)


def write_token_blocks(docs: DataFrame, path: str, tokenizer_path: str | None = None) -> None:
    """Encode every whole text, append ``END_ID``, and write the blocks as a new table at ``path``.

    Documents are dealt to tasks by ranges of doc_id and sorted inside each;
    equal ids stay side by side, ordered by text, and rows without an id come
    last.  A null text has the end id alone.  A block ends after ``BLOCK_IDS``
    ids, so a task holds one block at a time.
    """
    source = vocabulary_file(tokenizer_path, "byte_bpe_50k.json")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(source), np.array([END_ID], "<u4").tobytes()
        ids, found, size, start = [], [], 0, 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "start": pa.array([start], pa.int64()),
                "n_ids": pa.array([size], pa.int64()), "doc_ids": pa.array([ids], pa.list_(pa.int64())), "data": [pack_block(found)]})

        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                for doc_id, encoded in zip(rows.column(0).to_pylist(), map(encoder, rows.column(1).to_pylist())):
                    ids.append(doc_id)
                    found.append(encoded + end)
                    size += len(found[-1]) // 4
                    if size >= BLOCK_IDS:
                        yield block()
                        ids, found, size, start = [], [], 0, start + size
        if ids:
            yield block()

    ordered = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange(F.col("doc_id").asc_nulls_last())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    )
    blocks = ordered.mapInArrow(encode, "part int, start bigint, n_ids bigint, doc_ids array<bigint>, data binary")
    blocks.write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Documents read back from blocks: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it.  Only one total per
    writing task is summed up in a single place.
    """
    blocks = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task that wrote blocks, so it fits any executor.
    parts = F.broadcast(blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, data in zip(*(c.to_pylist() for c in batch.columns)):
                bounds, ids = unpack_block(data)
                ends = bounds.all()
                raw = memoryview(ids.astype("<u4").tobytes())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(start + ends[:-1], pa.int64()),
                    "n_tokens": pa.array(np.diff(ends), pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends.tolist(), ends[1:].tolist())], pa.int64())})

    placed = blocks.join(parts, "part").select((F.col("start") + F.col("before")).alias("start"), "doc_ids", "data")
    return placed.mapInArrow(unpack, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
