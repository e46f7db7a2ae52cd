"""Alignment of two tokenizers over the same texts.

One is a byte-level BPE (A), the other a sentence-piece BPE with byte fallback (B).
Both tile the bytes of a text.  Where tokens of both end at the same byte, the text
falls into groups; tokens that share a byte are linked.  Copies of a text are
tokenised and aligned once, and count as often as they occur.

Neither tokenizer joins anything across a single space between two words.  So a
text is cut there, and each distinct word of a block of texts is aligned once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lobbyspark.llm.bpe import vocabulary_file
from lobbyspark.llm.tokenfile import BYTE_SYMBOLS
from lobbyspark.llm.uneven import attach
from lobbyspark.session import scratch_dir, stage

#: A space between two characters that are no white space.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Characters of text that are aligned together.
BLOCK_CHARS = 6 << 20
#: Words that the tokenizers see as one text.
JOINED_WORDS = 500
#: An id pair is one number: A's id times this, plus B's id.
PAIR = 1 << 32
BLOCK = """block bigint, texts array<string>, copies array<bigint>, sizes array<struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint>>,
    digests array<string>, words array<int>, word_ends array<int>, links array<int>, link_ends array<int>,
    pairs array<bigint>, times array<bigint>"""
MEASURES = "text string, copies bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


class Tokenizers(NamedTuple):
    """Both tokenizers, with the bytes of each of their tokens."""

    a: Tokenizer
    a_bytes: list[bytes]
    a_sizes: np.ndarray
    b: SentencePieceProcessor
    b_bytes: list[bytes]
    b_sizes: np.ndarray


@lru_cache(1)
def load(a_path: str, b_path: str) -> Tokenizers:
    """Read once in each Python worker."""
    # Spark runs a task on each core already.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    a = Tokenizer.from_file(a_path)
    a.encode_special_tokens = True  # their strings in a text are plain text
    plain = {chr(BYTE_SYMBOLS.get(i, i)): i for i in range(256)}
    a_bytes = [bytes(plain[c] for c in a.id_to_token(i)) if all(c in plain for c in a.id_to_token(i)) else b""
               for i in range(a.get_vocab_size())]
    b = SentencePieceProcessor(model_file=b_path)
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in range(b.get_piece_size())]
    return Tokenizers(a, a_bytes, np.array(list(map(len, a_bytes))), b, b_bytes, np.array(list(map(len, b_bytes))))


class Aligned(NamedTuple):
    """Words with a space before each: what both tokenizers make of them.

    ``sizes`` has a row per word: A tokens, B tokens, groups, links.  The links of
    word i are ``pairs[ends[i]:ends[i + 1]]``.  Words whose tokens do not spell
    them have no groups, no links and False in ``whole``.
    """

    whole: np.ndarray
    sizes: np.ndarray
    groups: list[str]
    pairs: np.ndarray
    ends: np.ndarray


def _spell(texts: list[str], both: Tokenizers) -> tuple[np.ndarray, np.ndarray] | None:
    """The ids of both tokenizers for texts with a space before each, end to end, or None if they do not spell them."""
    data = "".join(" " + text for text in texts).encode()
    a = [i for x in both.a.encode_batch_fast([" " + text for text in texts], add_special_tokens=False) for i in x.ids]
    b = [i for ids in both.b.encode(texts, num_threads=1) for i in ids]
    same = all(b"".join(map(names.__getitem__, ids)) == data for ids, names in ((a, both.a_bytes), (b, both.b_bytes)))
    return (np.array(a, np.int64), np.array(b, np.int64)) if same else None


def _bad_words(words: list[str], both: Tokenizers) -> list[bool]:
    return [not word or _spell([word], both) is None for word in words]


def align_words(words: list[str], both: Tokenizers) -> Aligned:
    """Tokenise and align ``words``, each on its own with a space before it.

    Words without white space at their ends are encoded many at a time, as one text.
    """
    found, bad = [], np.zeros(len(words), bool)
    for at in range(0, len(words), JOINED_WORDS):
        part = words[at:at + JOINED_WORDS]
        joined = part if any(word.strip() != word for word in part) else [" ".join(part)]
        ids = _spell(joined, both)
        if ids is None:
            bad[at:at + len(part)] = _bad_words(part, both)
            ids = _spell([word for word, wrong in zip(part, bad[at:]) if not wrong], both)
        found.append(ids)
    a_ids, b_ids = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*found) if found else ((), ())))
    # Both tile the same bytes, so places in all words end to end can be compared.
    a_ends, b_ends = np.cumsum(both.a_sizes[a_ids]), np.cumsum(both.b_sizes[b_ids])
    word_ends = np.cumsum([0 if wrong else len(word.encode()) + 1 for word, wrong in zip(words, bad)])
    count = lambda ends: np.diff(np.searchsorted(ends, word_ends, "right"), prepend=0)
    shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
    # Two tokens overlap in one stretch of bytes, which ends where the first of them does.
    stretches = np.union1d(a_ends, b_ends)
    pairs = a_ids[np.searchsorted(a_ends, stretches)] * PAIR + b_ids[np.searchsorted(b_ends, stretches)]
    sizes = np.stack([count(ends) for ends in (a_ends, b_ends, shared, stretches)], 1)
    a_names, b_names = list(map(str, a_ids.tolist())), list(map(str, b_ids.tolist()))
    named, i, j = [], 0, 0
    for k, m in zip((np.searchsorted(a_ends, shared) + 1).tolist(), (np.searchsorted(b_ends, shared) + 1).tolist()):
        named.append(f"{a_names[i] if k == i + 1 else ','.join(a_names[i:k])}|{b_names[j] if m == j + 1 else ','.join(b_names[j:m])}")
        i, j = k, m
    bounds = np.cumsum(sizes[:, 2]).tolist()
    groups = [";".join(named[s:e]) for s, e in zip([0, *bounds], bounds)]
    return Aligned(~bad, sizes, groups, pairs, np.concatenate([[0], np.cumsum(sizes[:, 3])]))


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums over ``values[ends[i]:ends[i + 1]]``."""
    return np.diff(np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, 0)])[ends], axis=0)


def align_block(texts: list[str], copies: np.ndarray, both: Tokenizers) -> dict[str, list]:
    """Align distinct texts; all columns of ``BLOCK`` but the number of the block.

    Texts whose tokens do not spell them are left out.
    """
    split = [CUT.split(text) for text in texts]
    # Words with white space at an end come last, so that few are encoded beside them.
    numbers = {word: i for i, word in enumerate(sorted(set(chain.from_iterable(split)), key=lambda word: word.strip() != word))}
    cut = [list(map(numbers.__getitem__, words)) for words in split]
    found = align_words(list(numbers), both)
    good = [i for i, words in enumerate(cut) if found.whole[words].all()]
    words = np.array([w for i in good for w in cut[i]], np.int64)
    word_ends = np.concatenate([[0], np.cumsum([len(cut[i]) for i in good])]).astype(np.int64)
    digests = [sha256(";".join(map(found.groups.__getitem__, cut[i])).encode()).hexdigest() for i in good]
    pairs, links = np.unique(found.pairs, return_inverse=True)
    of_word = np.zeros(len(numbers), np.int64)
    np.add.at(of_word, words, np.repeat(copies[good], np.diff(word_ends)))
    times = np.zeros(len(pairs), np.int64)
    np.add.at(times, links, np.repeat(of_word, np.diff(found.ends)))
    n_a, n_b, n_groups, n_links = _sums(found.sizes[words], word_ends).T.tolist()
    return {
        "texts": [sha256(texts[i].encode()).hexdigest() for i in good], "copies": copies[good],
        "sizes": [{"n_a": w, "n_b": x, "n_groups": y, "n_links": z} for w, x, y, z in zip(n_a, n_b, n_groups, n_links)],
        "digests": digests, "words": words, "word_ends": word_ends, "links": links, "link_ends": found.ends, "pairs": pairs, "times": times}


def aligned_blocks(texts: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Blocks of aligned texts, given distinct texts (text, copies)."""
    # In the order of BLOCK.
    sizes = pa.struct([(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")])
    items = {"texts": pa.string(), "copies": pa.int64(), "sizes": sizes, "digests": pa.string(), "words": pa.int32(),
             "word_ends": pa.int32(), "links": pa.int32(), "link_ends": pa.int32(), "pairs": pa.int64(), "times": pa.int64()}

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, number = load(a_path, b_path), TaskContext.get().partitionId() << 32
        held, copies, size = [], [], 0

        def block() -> pa.RecordBatch:
            out = align_block(held, np.array(copies, np.int64), both)
            return pa.RecordBatch.from_pydict({"block": pa.array([number], pa.int64()), **{c: pa.array([out[c]], pa.list_(t)) for c, t in items.items()}})

        for batch in batches:
            for text, n in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(text)
                copies.append(n)
                size += len(text)
                if size >= BLOCK_CHARS:
                    yield block()
                    number, held, copies, size = number + 1, [], [], 0
        if held:
            yield block()

    return texts.select("text", "copies").mapInArrow(align, BLOCK)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """How many links hold each id pair linked (pair, count), and whether no other pair of its B id has more (best)."""
    pairs = blocks.select(F.explode(F.arrays_zip("pairs", "times")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(
        F.sum("x.times").alias("count"))
    b = F.col("pair") % PAIR
    most = pairs.groupBy(b.alias("b")).agg(F.max("count").alias("most"))
    return pairs.join(most, b == F.col("b")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def text_measures(blocks: DataFrame) -> DataFrame:
    """What the links of each distinct text come to, given the counts over all texts; ``text`` is its SHA-256."""
    wanted = blocks.select("block", F.explode("pairs").alias("pair"))
    known = wanted.join(pair_counts(blocks), "pair").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("pair", "count", "best"))).alias("known"))
    joined = blocks.join(known, "block").select(
        "texts", "copies", "sizes", "digests", "words", "word_ends", "links", "link_ends", "known.count", F.col("known.best").cast("array<int>").alias("best"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                texts, copies, sizes, digests, *rest = (c[i].values for c in batch.columns)
                words, word_ends, links, link_ends, count, best = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in rest)
                n_best, count_sum = (_sums(_sums(x[links], link_ends)[words], word_ends) for x in (best, count))
                yield pa.RecordBatch.from_arrays([texts, copies, *sizes.flatten(), pa.array(n_best), pa.array(count_sum), digests],
                                                 [c.split()[0] for c in MEASURES.split(", ")])

    return joined.mapInArrow(measure, MEASURES)


def align_tokenizers(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """Per document: tokens of both tokenizers, groups, links, and how usual the links are.

    Columns: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.
    Both tokenizers see the text with a space before it.  ``count_sum`` adds up, over
    the links, how many links of the whole corpus hold the same two ids; ``n_best``
    counts the links that are the most usual of their B id.  One row per input row.
    Null and empty texts, and those that the tokens do not spell, have zeros and ''.
    """
    spark = docs.sparkSession
    a_path, b_path = vocabulary_file(a_path, "byte_bpe_50k.json"), vocabulary_file(b_path, "piece_bpe_32k.model")
    distinct = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    path = scratch_dir(spark, "aligned-blocks")
    aligned_blocks(distinct, a_path, b_path).write.parquet(path)
    measures = stage(text_measures(spark.read.parquet(path)))
    rows = docs.select("doc_id", F.sha2("text", 256).alias("text"))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return attach(rows, measures, "text", "copies", "doc_id").select(
        "doc_id", *(F.coalesce(f"found.{c}", F.lit(0)).alias(c) for c in numbers), F.coalesce("found.groups_sha256", F.lit("")).alias("groups_sha256"))
