"""Toxicity: subword embeddings, averaged and fed to a linear softmax, trained jointly.

A word's vector is the mean of the vectors of its character n-grams, so a
misspelling shares most of it.  A text is read in short windows of words: each
window's average goes through the softmax, and the text scores as its worst
windows do.  An average over the whole text would drown a few insults.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lobbyspark.llm.bytesets import FOLDED_VALUES, mix, text_pieces, words

BUCKETS = 1 << 17
DIMENSION = 8
SIZES = (3, 4, 5, 6, 7)
WINDOW = 2
#: Labelled documents of each class that training reads at most.
CLASS_DOCUMENTS = 1200
#: Passes over the sample; a small sample is read more often, for ``STEPS`` batches at least.
EPOCHS = 10
STEPS = 450
BATCH = 32
RATE = 0.02
THRESHOLD = 0.3


class Subwords(NamedTuple):
    """N-gram buckets of words, end to end, and where each word's begin."""

    buckets: np.ndarray
    starts: np.ndarray


def subwords(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Subwords:
    """N-grams of ``SIZES`` bytes of each word between border marks, hashed into ``BUCKETS``.

    Every word has at least the one n-gram made of its first bytes.
    """
    lengths = ends - starts + 2
    first = np.cumsum(lengths) - lengths
    total = int(lengths.sum())
    word = np.repeat(np.arange(len(starts)), lengths)
    inside = np.arange(total) - first[word]
    place = np.clip(starts[word] + inside - 1, 0, max(len(raw) - 1, 0))
    border = (inside == 0) | (inside == lengths[word] - 1)
    codes = np.where(border, np.uint64(7), FOLDED_VALUES[raw[place]]) if total else np.zeros(0, np.uint64)
    left = lengths[word] - inside
    owners, found, code = [], [], codes
    for n in range(2, max(SIZES) + 1):
        code = mix(code[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:]) if len(code) else code
        if n in SIZES:
            at = np.flatnonzero(left[:len(code)] >= n)
            owners.append(word[at])
            found.append((code[at] % np.uint64(BUCKETS)).astype(np.int64))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return Subwords(np.concatenate(found)[order], np.searchsorted(owner[order], np.arange(len(starts))))


class Model(NamedTuple):
    """What scoring needs: each n-gram's share of the difference of the two class logits, and the bias.

    ``usual`` is the mean number of windows of the texts that the model was fitted on.
    """

    weights: np.ndarray
    bias: float
    usual: float = 1.0


def _window_means(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means over consecutive windows of ``WINDOW`` words that never leave a row, and where each row's begin."""
    sizes = np.diff(rows)
    counts = -(-sizes // WINDOW)
    ends = np.cumsum(counts)
    first = np.repeat(rows[:-1], counts) + WINDOW * (np.arange(int(ends[-1]) if len(ends) else 0) - np.repeat(ends - counts, counts))
    sums = np.add.reduceat(values, first, axis=0) if len(first) else values[:0]
    lengths = np.minimum(WINDOW, np.repeat(rows[1:], counts) - first)
    return sums / (lengths if values.ndim == 1 else lengths[:, None]), np.concatenate([[0], ends])


def train(texts: list[bytes], labels: np.ndarray, toxic: float = 0.5, seed: int = 7) -> Model:
    """Fit embeddings and softmax together on whole texts with labels 0 and 1.

    Both classes weigh the same while the model learns.  The bias then goes half the
    way to what ``toxic``, the share of such texts, asks for: to miss one is worse
    than to flag a clean text.

    Each text's logit is the soft maximum over its windows.  The maximum hardens
    from epoch to epoch: first all windows learn, at the end those that decide.
    """
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (BUCKETS, DIMENSION)).astype(np.float32)
    softmax = rng.normal(0, 0.3, (2, DIMENSION)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    squares = np.full(BUCKETS, 1e-8, np.float32)
    weights = len(labels) / 2 / np.where(labels == 1, max(labels.sum(), 1), max((1 - labels).sum(), 1))
    epochs = max(EPOCHS, -(-STEPS * BATCH // len(texts)))
    for epoch in range(epochs):
        sharp = 1.0 + 10.0 * epoch / epochs
        order = rng.permutation(len(texts))
        for begin in range(0, len(order), BATCH):
            chosen = order[begin:begin + BATCH]
            raw = np.frombuffer(b" ".join(texts[i] for i in chosen), np.uint8)
            sizes = np.array([len(texts[i]) for i in chosen])
            found = words(raw, np.concatenate([[0], np.cumsum(sizes + 1)[:-1], [len(raw)]]))
            if not len(found.starts):
                continue
            _, one, word = np.unique(found.hashes, return_index=True, return_inverse=True)
            grams = subwords(raw, found.starts[one], found.ends[one])
            counts = np.diff(np.append(grams.starts, len(grams.buckets)))
            vectors = np.add.reduceat(table[grams.buckets], grams.starts, axis=0) / counts[:, None]
            windows, rows = _window_means(vectors[word], found.rows)
            way = softmax[1] - softmax[0]
            logits = windows @ way + bias[1] - bias[0]
            per_row = np.diff(rows)
            full = np.flatnonzero(per_row)
            heads, row = rows[full], np.repeat(np.arange(len(full)), per_row[full])
            top = np.maximum.reduceat(logits, heads)
            share = np.exp(sharp * (logits - top[row]))
            total = np.add.reduceat(share, heads)
            score = top + np.log(total / per_row[full]) / sharp
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[chosen][full]) * weights[chosen][full]
            slope = (error[row] * share / total[row]).astype(np.float32)
            # Back from windows to words to n-grams.
            step = slope @ windows
            spans = np.minimum(WINDOW, np.repeat(found.rows[1:][full], per_row[full]) - (
                np.repeat(found.rows[:-1][full], per_row[full]) + WINDOW * (np.arange(len(slope)) - heads[row])))
            of_word = np.bincount(word, np.repeat(slope / spans, spans), len(one)) / counts
            of_gram = np.bincount(grams.buckets, np.repeat(of_word, counts), BUCKETS).astype(np.float32)
            squares += of_gram ** 2
            used = np.flatnonzero(of_gram)
            table[used] -= RATE * 10 * (of_gram[used] / np.sqrt(squares[used]))[:, None] * way
            softmax += RATE * np.array([[1], [-1]], np.float32) * step / len(chosen)
            bias += RATE * 10 * np.array([1, -1], np.float32) * slope.sum() / len(chosen)
    usual = np.mean([len(text.split()) for text in texts]) / WINDOW
    return Model(table @ (softmax[1] - softmax[0]), float(bias[1] - bias[0] + np.log(toxic / (1 - toxic)) / 2), max(float(usual), 1.0))


def score_piece(model: Model, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of toxicity of each row of a piece; 0 for a row without words."""
    found = words(raw, offsets)
    out = np.zeros(len(offsets) - 1)
    if not len(found.starts):
        return out
    _, one, word = np.unique(found.hashes, return_index=True, return_inverse=True)
    grams = subwords(raw, found.starts[one], found.ends[one])
    counts = np.diff(np.append(grams.starts, len(grams.buckets)))
    value = np.add.reduceat(model.weights[grams.buckets], grams.starts) / counts
    windows, rows = _window_means(value[word], found.rows)
    full = np.flatnonzero(np.diff(rows))
    # The worst of many windows is worse by chance alone, so it counts less in a text longer than usual.
    longer = np.log(np.maximum(np.diff(rows)[full] / model.usual, 1))
    out[full] = 1 / (1 + np.exp(-np.clip(np.maximum.reduceat(windows, rows[full]) + model.bias - longer, -30, 30)))
    return out


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the ids, kept from training so that scores can be tested."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on a fixed draw of labelled documents that are not held out.

    Each class gives its ``CLASS_DOCUMENTS`` documents with the smallest hashed
    ids, or all if it has fewer.  A document labelled twice counts by its largest
    label; null labels are left out.  Without both classes every text scores as the
    only class there is, or 0.
    """
    known = (labels.where(~held_out() & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").alias("label")))
    share = known.agg(F.avg("label")).first()[0]
    drawn = [known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id")).limit(CLASS_DOCUMENTS) for label in (0, 1)]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(drawn[0].union(drawn[1]), "doc_id").dropDuplicates(
        ["doc_id"]).orderBy("doc_id").select("label", "text").collect()
    classes = {row.label for row in rows}
    if len(classes) < 2:
        return Model(np.zeros(BUCKETS, np.float32), 30.0 if classes == {1} else -30.0)
    return train([row.text.encode() for row in rows], np.array([row.label for row in rows], np.float32), share)


def _score_rows(docs: DataFrame, model: Model) -> DataFrame:
    """``docs``, of which the first column is the text, with a column ``score`` behind the others."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [*docs.columns, "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([pc.fill_null(batch.column(0), "")], ["text"])
            at = 0
            for rows, raw, offsets in text_pieces(texts):
                scored = [*batch.slice(at, len(rows)).columns, pa.array(score_piece(shared.value, raw, offsets))]
                yield pa.RecordBatch.from_arrays(scored, names)
                at += len(rows)

    return docs.mapInArrow(score, StructType([*docs.schema, StructField("score", DoubleType())]))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Score every whole text: doc_id, score.  Null and empty texts and those without words score 0."""
    return _score_rows(docs.select("text", "doc_id"), model).select("doc_id", "score")


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row: doc_id, whether its label was kept from training, score, and the verdict at ``THRESHOLD``."""
    scored = score_texts(docs, fit(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``THRESHOLD``, with all their columns, whatever their names."""
    place = docs.columns.index("text")
    numbered = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    scored = _score_rows(numbered.select(f"c{place}", *(c for i, c in enumerate(numbered.columns) if i != place)), fit(docs, labels))
    return scored.where(F.col("score") < THRESHOLD).select(numbered.columns).toDF(*docs.columns)
