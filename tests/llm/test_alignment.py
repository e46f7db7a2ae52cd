"""Alignment of two tokenizers against a walk over both, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lobbyspark.llm import alignment, uneven
from lobbyspark.llm.tokenfile import BYTE_SYMBOLS

TEXTS = [
    (1, None), (2, ""), (3, " "), (4, "  a  b\n c"), (5, "▁is no space"), (6, "<0x41> <s> </s> <|endoftext|> b"),
    (7, "wide　space\x1cand narrow\x85one"), (8, "x" * 5000), (8, "x" * 5000), (9, "a b " * 30000), (10, "\n"), (11, " \x00 nul "),
    (None, "你好 世界 🙂"), (12, "don't  it's 'll  12 34 ..  ! "), (13, "é́ ́x"), *((i, "the same short text") for i in range(20, 50)),
]
NOTHING = (0, 0, 0, 0, 0, 0, "")


def walk(text, a, b):
    """Token counts, groups and links of one text, or None if its tokens do not spell it."""
    plain = {chr(BYTE_SYMBOLS.get(i, i)): i for i in range(256)}
    spelled = (" " + text).encode()
    left = [(i, bytes(plain[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
             for i in b.encode(text)]
    if not text or any(b"".join(x for _, x in side) != spelled for side in (left, right)):
        return None
    owners = [[i for i, (_, x) in enumerate(side) for _ in x] for side in (left, right)]
    pairs = list(dict.fromkeys(zip(*owners)))
    groups, group = [], (set(), set())
    for at, (i, j) in enumerate(pairs):
        group[0].add(i), group[1].add(j)
        if at + 1 == len(pairs) or (pairs[at + 1][0] != i and pairs[at + 1][1] != j):
            groups.append("|".join(",".join(str(side[k][0]) for k in sorted(ks)) for side, ks in zip((left, right), group)))
            group = (set(), set())
    return len(left), len(right), groups, [(left[i][0], right[j][0]) for i, j in pairs]


@pytest.mark.parametrize("block_chars, heavy_parts", [(1, 3), (1 << 22, 10_000)])
def test_alignment_equals_a_walk(spark, monkeypatch, block_chars, heavy_parts):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(uneven, "HEAVY_PARTS", heavy_parts)
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    walked = [(i, walk(t or "", a, b)) for i, t in TEXTS]
    counts = Counter(pair for _, found in walked if found for pair in found[3])
    most = defaultdict(int)
    for (_, right), n in counts.items():
        most[right] = max(most[right], n)
    expected = [(i, *(NOTHING if not found else (
        *found[:2], len(found[2]), len(found[3]), sum(counts[p] == most[p[1]] for p in found[3]), sum(counts[p] for p in found[3]),
        hashlib.sha256(";".join(found[2]).encode()).hexdigest()))) for i, found in walked]
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in TEXTS], "doc_id long, text string, found string, copies int, light string")
    assert sorted(map(tuple, alignment.align_tokenizers(docs).collect()), key=repr) == sorted(expected, key=repr)


def test_alignment_of_no_documents(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).count() == 0
