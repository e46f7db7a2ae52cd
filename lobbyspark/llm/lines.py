"""Line deduplication: a line that other documents hold too stays only in the first of them.

Two Bloom filters find the suspects: one holds the hashes of lines seen once,
the other of those seen again.  Only lines that the second filter knows are
shuffled, by an exact digest, to confirm the repeats and choose the document
that keeps each.  The filters have a set size at most; a fuller filter suspects
more lines, and the result stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lobbyspark.llm.bloom import repeat_filter
from lobbyspark.llm.bytesets import FOLDED_VALUES, SPACE, hash_spans, text_pieces
from lobbyspark.session import stage

MIN_CHARS = 10


def line_keys(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines of a piece: row of each, byte range of its key, hash of the key, and whether it is long enough to count."""
    breaks = np.flatnonzero(raw == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(breaks, offsets)) + 1)
    solid = np.append(np.flatnonzero(~SPACE[raw]), len(raw))
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    filled = last > first
    a = np.where(filled, solid[first], starts)
    b = np.where(filled, solid[np.maximum(last, 1) - 1] + 1, a)
    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80, dtype=np.int64)])
    return row, a, b, hash_spans(raw, a, b, FOLDED_VALUES), chars[b] - chars[a] >= MIN_CHARS


def _distinct(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes with each one once per row."""
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new]


def _long_keys(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    row, _, _, hashes, long = line_keys(raw, offsets)
    return _distinct(row[long], hashes[long])


def _digest(key: memoryview) -> bytes:
    return blake2b(bytes(key).lower(), digest_size=16).digest()


def repeated_line_keys(texts: DataFrame) -> DataFrame:
    """Lines that a document must lose: (doc, keys), ``keys`` being digests of line keys.

    ``texts`` has ``doc``, a struct that orders documents, and ``text``.
    """
    lines = texts.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1)).first()[0]
    suspected = texts.sparkSession.sparkContext.broadcast(repeat_filter(texts, lines or 1, _long_keys))
    kind = texts.schema["doc"].dataType.simpleString()

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = suspected.value
        for batch in batches:
            for rows, raw, offsets in text_pieces(batch):
                row, a, b, hashes, long = line_keys(raw, offsets)
                at = np.flatnonzero(long)
                at = at[known.has(hashes[at])]
                data = memoryview(raw.tobytes())
                keys = [_digest(data[i:j]) for i, j in zip(a[at].tolist(), b[at].tolist())]
                yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(row[at])), pa.array(keys, pa.binary())], ["doc", "key"])

    found = stage(texts.select("doc", "text").mapInArrow(suspects, f"doc {kind}, key binary").distinct())
    first = found.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first != last")
    return (found.join(first.select("key", "first"), "key").where("doc != first")
            .groupBy("doc").agg(F.collect_list("key").alias("keys")))


def document_order(doc_id: str = "doc_id") -> Column:
    """A struct that orders documents by id, those without one last."""
    return F.struct(F.col(doc_id).isNull().alias("unnamed"), F.coalesce(F.col(doc_id), F.lit(0)).alias("id"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Texts without the lines that an earlier document holds: doc_id, kept, n_lines, n_dropped, and ``other``.

    ``other`` is a struct of the remaining columns.  A line's key is the line
    without white space at its ends, with A-Z in lower case; keys under 10 code
    points never count.  Rows with equal ids are one document, and so are rows
    without an id, which comes last.  A null text is one empty line.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    other = F.struct(*(F.col(f"`{c}`") for c in others)) if others else F.struct(F.lit(None).cast("int").alias("none"))
    texts = docs.select(document_order().alias("doc"), F.coalesce("text", F.lit("")).alias("text"), other.alias("other"))
    slim = docs.select(document_order().alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    joined = texts.join(repeated_line_keys(slim), "doc", "left")
    kinds = {f.name: f for f in joined.schema}

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, drops = batch.column(1).to_pylist(), batch.column(3).to_pylist()
            kept, n_lines, n_dropped = [], [], []
            for text, drop in zip(texts, drops):
                lines = text.encode().split(b"\n")
                stay = lines
                if drop:
                    gone = set(drop)
                    stay = [x for x in lines if len(x) < MIN_CHARS or _digest(x.strip(b" \t\n\v\f\r")) not in gone]
                kept.append(b"\n".join(stay))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(stay))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), batch.column(2), pa.array(n_lines, pa.int64()),
                 pa.array(n_dropped, pa.int64())], ["doc", "kept", "other", "n_lines", "n_dropped"])

    out = joined.select("doc", "text", "other", "keys").mapInArrow(
        rewrite, StructType([kinds["doc"], StructField("kept", StringType()), kinds["other"],
                             StructField("n_lines", LongType()), StructField("n_dropped", LongType())]))
    return out.select(F.when(~F.col("doc.unnamed"), F.col("doc.id")).alias("doc_id"), "kept", "n_lines", "n_dropped", "other")


def line_digests(docs: DataFrame) -> DataFrame:
    """Per row: lines, dropped lines, and the hash of the text that stays."""
    return drop_repeated_lines(docs.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with their texts cut down, all columns as before; ``n_chars`` follows the new text."""
    cut = drop_repeated_lines(docs)
    return cut.select(*(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias(c) if c == "doc_id" else F.col("kept").alias(c) if c == "text"
        else F.length("kept").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(f"other.`{c}`") for c in docs.columns))
