"""Exact byte-level BPE by longest matches and backtracking.

A sequence of tokens is the BPE encoding of its bytes exactly when no two
neighbours would have merged differently across their border.  So a text can be
encoded by taking the longest token at each position and stepping back to a
shorter one whenever it does not fit its neighbour.  Each position is given up at
most once, which keeps the time linear.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyspark.llm.pieces import PATTERN, PieceEncoder

PAIRS = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BacktrackingBpe:
    """Encodes and decodes single matches of the split pattern."""

    def __init__(self, ranks: dict[bytes, int]):
        # Latin-1 maps each byte to the character of the same number.
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.fits = lru_cache(PAIRS)(self._fits)
        self.shorter = lru_cache(None)(self._shorter)
        self.halves = lru_cache(None)(self._halves)

    def _shorter(self, token: str) -> str:
        """The longest token that starts ``token``, itself excluded; empty if none."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), "")

    def _halves(self, token: str) -> tuple[str, str]:
        """The two tokens whose merge makes ``token``."""
        parts = list(token)
        while len(parts) > 2:
            ranked = [(self.ranks.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(ranked)
            if rank == np.inf:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) != 2:
            raise ValueError(f"token {token!r} is no merge of two tokens")
        return parts[0], parts[1]

    def _edge(self, token: str, right: bool) -> list[tuple[str, float]]:
        """What stands at one end of ``token`` while it forms, each with the rank of the merge that ends it."""
        out = [(token, np.inf)]
        while len(token) > 1:
            rank = self.ranks[token]
            token = self.halves(token)[right]
            out.append((token, rank))
        return out[::-1]

    def _fits(self, left: str, right: str) -> bool:
        """Whether the two tokens stay apart when their joined bytes are encoded."""
        a, b = iter(self._edge(left, True)), iter(self._edge(right, False))
        (x, x_end), (y, y_end) = next(a), next(b)
        while True:
            # Of equal merges the leftmost comes first.
            across = self.ranks.get(x + y)
            if across is not None and across < x_end and across <= y_end:
                return False
            if x_end == y_end == np.inf:
                return True
            if x_end <= y_end:
                x, x_end = next(a)
            else:
                y, y_end = next(b)

    def encode(self, data: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        text = data.decode("latin-1")
        if text in self.ranks:
            return [self.ranks[text]]
        # Mostly the longest tokens, taken one after another, fit as they are.
        out = [token for _, token in self.automaton.iter_long(text)]
        fit = next((i for i, pair in enumerate(zip(out, out[1:])) if not self.fits(*pair)), None)
        if fit is None:
            return [self.ranks[token] for token in out]
        token, out = out[fit + 1], out[:fit + 1]
        at, closed = sum(map(len, out)), set()
        while at < len(text):
            end = at + len(token)
            if end not in closed and (not out or self.fits(out[-1], token)):
                out.append(token)
                at = end
                if at < len(text):
                    token = next(self.automaton.iter_long(text, at))[1]
                continue
            token = self.shorter(token)
            if not token:
                if not out:
                    raise ValueError("the vocabulary lacks single bytes")
                # Nothing fits here: the token before must end elsewhere.
                closed.add(at)
                token = out.pop()
                at -= len(token)
        return [self.ranks[token] for token in out]

    def decode(self, ids: np.ndarray) -> bytes:
        return "".join(map(self.tokens.__getitem__, ids.tolist())).encode("latin-1")


@lru_cache(2)
def _vocabulary(path: str) -> tuple[BacktrackingBpe, PieceEncoder]:
    """Built once in each Python worker, then reused by its later tasks."""
    bpe = BacktrackingBpe(read_ranks(path))
    match = lambda text: pack("<%dI" % len(ids := bpe.encode(text.encode())), *ids)
    return bpe, PieceEncoder(regex.compile(PATTERN).findall, match)


def vocabulary_file(path: str | None, name: str) -> str:
    """``path``, or the file called ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def _arrow_ids(encoded: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(x) // 4 for x in encoded)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def encode_texts(docs: DataFrame, ranks_path: str | None = None, decode: bool = False) -> DataFrame:
    """Token ids of each text: doc_id, ids; with ``decode`` also ``decoded``, the bytes that those ids stand for.

    One row per input row; a null text counts as empty and has no ids.  Other
    columns are left out.  Each executor reads the vocabulary file itself, and
    forgets the words it met when a task ends.
    """
    path = vocabulary_file(ranks_path, "byte_bpe_50k.tiktoken")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, encoder = _vocabulary(path)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                rows = batch.slice(start, 1000)
                found = [encoder(text) for text in rows.column(1).to_pylist()]
                columns = {"doc_id": rows.column(0), "ids": _arrow_ids(found)}
                if decode:
                    columns["decoded"] = pa.array([bpe.decode(np.frombuffer(ids, "<i4")) for ids in found], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)
        encoder.forget()
        bpe.fits.cache_clear()

    slim = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(encode, f"doc_id {kind}, ids array<int>" + (", decoded binary" if decode else ""))


def decode_ids(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """The bytes that token ids stand for: doc_id, ids, decoded.  Null ids give no bytes."""
    path = vocabulary_file(ranks_path, "byte_bpe_50k.tiktoken")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, _ = _vocabulary(path)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                rows = batch.slice(start, 1000)
                ids = rows.column(1)
                flat, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
                texts = [bpe.decode(flat[a:b]) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([rows.column(0), ids, pa.array(texts, pa.binary())],
                                                 ["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    slim = encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return slim.mapInArrow(decode, f"doc_id {kind}, ids array<int>, decoded binary")


def bpe_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every text; per row the number of ids, and hashes of ids and decoded bytes."""
    return encode_texts(docs, ranks_path, decode=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
