"""Quality rules: text counts, and the divergence of a text from its language's usual make-up.

A reference holds, for each language, how often its common words and each class
of characters occur over all documents.  A document is rejected when either
histogram lies far from those of every language, by Jensen-Shannon distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyspark.llm.bytesets import BYTE_VALUES, SPACE, Spans, grams, hash_spans, text_pieces, words

#: Frequent function words of each reference language.
COMMON_WORDS = {
    "en": "the of and to in a is that it for on with as was by are at be this from or an",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "de la le et les des en un une que est pour qui dans par sur pas au plus avec ce du",
    "es": "de la que el en y a los del se las por un para con no una su al lo como es",
}
ALL_WORDS = sorted({word for line in COMMON_WORDS.values() for word in line.split()})

# Classes of characters: letters, letters beyond ASCII, digits, white space,
# sentence marks, and other symbols.
CLASSES = 6
BYTE_CLASS = np.full(256, 5)
BYTE_CLASS[[*range(65, 91), *range(97, 123)]] = 0
BYTE_CLASS[128:] = 1
BYTE_CLASS[48:58] = 2
BYTE_CLASS[SPACE] = 3
BYTE_CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = 4
CONTINUES = (np.arange(256) & 0xC0) == 0x80
SYMBOL = np.zeros(256, bool)
SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
#: In shorter texts a single number or address shifts the character classes.
MIN_CLASS_WORDS = 20
#: Shorter texts may have none of their language's common words by chance.
MIN_DIVERGENCE_WORDS = 80
MAX_CLASS_DISTANCE = 0.25
#: Of the word distance that a text without any common word has, the share that rejects.
MAX_WORD_SHARE = 0.98


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the rows that ``offsets`` bound."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _word_keys() -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(" ".join(ALL_WORDS).encode(), np.uint8)
    keys = words(raw, np.array([0, len(raw)]), BYTE_VALUES).hashes
    order = np.argsort(keys)
    return keys[order], order


def histograms(raw: np.ndarray, offsets: np.ndarray, found: Spans) -> np.ndarray:
    """Per row: counts of each character class, of each common word, and of all other words."""
    n = len(offsets) - 1
    lengths = np.diff(offsets)
    kinds = np.where(CONTINUES[raw], CLASSES, BYTE_CLASS[raw]) + np.repeat(np.arange(n) * (CLASSES + 1), lengths)
    classes = np.bincount(kinds, minlength=n * (CLASSES + 1)).reshape(n, -1)[:, :CLASSES]
    keys, order = _word_keys()
    at = np.minimum(np.searchsorted(keys, found.hashes), len(keys) - 1)
    width = len(keys) + 1
    word = np.where(keys[at] == found.hashes, order[at], len(keys))
    row = np.repeat(np.arange(n), np.diff(found.rows))
    common = np.bincount(word + row * width, minlength=n * width).reshape(n, width)
    return np.hstack([classes, common])


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts from one reference row."""
    p = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = (np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)) / 2
    return np.sqrt(np.clip(terms.sum(1), 0, 1))


def language_references(docs: DataFrame) -> dict[str, np.ndarray]:
    """Summed histograms of all documents of each language in ``COMMON_WORDS``, in one pass.

    Each task sends one short row per language.  A language without documents
    has no reference.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {lang: 0 for lang in COMMON_WORDS}
        for batch in batches:
            for rows, raw, offsets in text_pieces(batch):
                counts = histograms(raw, offsets, words(raw, offsets, BYTE_VALUES))
                langs = rows.column(1).to_numpy(zero_copy_only=False)
                for lang in total:
                    total[lang] = total[lang] + counts[langs == lang].sum(0)
        kept = {lang: counts for lang, counts in total.items() if np.any(counts)}
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array(kept, pa.string()),
            "counts": pa.array([c.tolist() for c in kept.values()], pa.list_(pa.int64()))})

    slim = docs.where(F.col("lang").isin(*COMMON_WORDS)).select(F.coalesce("text", F.lit("")).alias("text"), "lang")
    parts = slim.mapInArrow(count, "lang string, counts array<bigint>")
    sums = (parts.select("lang", F.posexplode("counts").alias("i", "n")).groupBy("lang", "i").agg(F.sum("n").alias("n"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "n"))).alias("counts")))
    return {row.lang: np.array([c.n for c in row.counts], float) for row in sums.collect()}


def repeated_lines(raw: np.ndarray, offsets: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Per row, the lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(raw == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    row = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    total = np.concatenate([[0], np.cumsum(filled, dtype=np.int64)])
    keys = hash_spans(raw, starts, ends, BYTE_VALUES)
    keep = total[ends] > total[starts]
    return np.array([np.count_nonzero(k := keep[a:b]) - len(np.unique(keys[a:b][k])) for a, b in zip(row, row[1:])], np.int64)


def repeated_words(hashes: np.ndarray) -> int:
    """Words inside windows of ``REPEAT_WINDOW`` words that occur twice or more in the text."""
    windows = grams(hashes, REPEAT_WINDOW)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    steps = np.zeros(len(hashes) + 1, np.int64)
    twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    steps[twice] += 1
    steps[twice + REPEAT_WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(steps) > 0))


COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict per row: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, class_distance, word_distance, kept.

    ``base_failed``: under 10 words, or over 20% of them in repeated five-word
    windows.  The distances are those from the nearest language.  They are null
    when no language has documents, and below ``MIN_CLASS_WORDS`` words for the
    classes and ``MIN_DIVERGENCE_WORDS`` for the words; a null distance rejects
    nothing.  A null text counts as empty.
    """
    references = language_references(docs)
    bare = np.zeros((1, len(ALL_WORDS) + 1))
    bare[0, -1] = 1
    most = MAX_WORD_SHARE * min((float(distance(bare, ref[CLASSES:])[0]) for ref in references.values()), default=1.0)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_pieces(batch):
                found = words(raw, offsets, BYTE_VALUES)
                n_words = np.diff(found.rows)
                chars = ~CONTINUES[raw]
                columns = [
                    n_words,
                    row_sums(chars & ~SPACE[raw], offsets),
                    row_sums(SYMBOL[raw], offsets),
                    repeated_lines(raw, offsets, ~SPACE[raw]),
                    np.array([repeated_words(found.hashes[a:b]) for a, b in zip(found.rows, found.rows[1:])], np.int64),
                ]
                counts = histograms(raw, offsets, found)
                short = [(n_words < least) | (not references) for least in (MIN_CLASS_WORDS, MIN_DIVERGENCE_WORDS)]
                nearest = [np.min([distance(counts[:, part], ref[part]) for ref in references.values()]
                                  or [np.zeros(len(rows))], axis=0)
                           for part in (slice(CLASSES), slice(CLASSES, None))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *(pa.array(c, pa.int64()) for c in columns),
                     *(pa.array(d, pa.float64(), mask=m) for d, m in zip(nearest, short))],
                    ["doc_id", *COLUMNS, "class_distance", "word_distance"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    slim = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    measured = slim.mapInArrow(measure, f"doc_id {kind}, " + ", ".join(f"{c} bigint" for c in COLUMNS)
                               + ", class_distance double, word_distance double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    usual = F.coalesce((F.col("class_distance") <= MAX_CLASS_DISTANCE) & (F.col("word_distance") < most),
                       F.lit(True))
    return measured.select("doc_id", *COLUMNS, failed.alias("base_failed"), "class_distance", "word_distance",
                           (~failed & usual).alias("kept"))
