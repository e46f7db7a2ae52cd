"""Removal of long repeated byte strings, across and within documents.

Every window of ``LENGTH`` bytes has an anchor: the first place in it where a hash of
the next bytes is smallest.  Neighbouring windows with one anchor make a context.
Equal windows have equal anchors, so only contexts of anchors that occur twice are
compared.  They are sorted as suffixes, and neighbours with a long enough common
prefix are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from lobbyspark.llm.bloom import repeat_filter
from lobbyspark.llm.bytesets import BYTE_VALUES, mix, powers, text_pieces
from lobbyspark.llm.suffixes import common_with_previous, suffix_order
from lobbyspark.session import scratch_dir, stage

LENGTH = 100
ANCHOR = 32
REACH = LENGTH - ANCHOR  # a window starts so far before its anchor at most
DENSITY = 35
#: Text hashed at once; the arrays then fit a core's cache.
PIECE_BYTES = 1 << 17
#: Context bytes sorted at once.
BLOCK_BYTES = 1 << 20
#: Contexts of one anchor that are sorted together at most; more are compared window by window.
HOT_CONTEXTS = 10_000
#: Anchors that a task looks through at once for equal contexts.
HELD_ANCHORS = 1 << 20
CONTEXT = "doc struct<unnamed:boolean,id:bigint,text:bigint>, anchor bigint, context bigint, at bigint, end bigint"
SPAN = "doc struct<unnamed:boolean,id:bigint,text:bigint>, start bigint, end bigint"


def rolling(raw: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes, built from halves."""
    base = powers(length + 1)
    parts, width, done = BYTE_VALUES[raw], 1, 0
    total = np.zeros(len(raw) + 1, np.uint64)
    rest = length
    while rest:
        if rest & 1:
            n = len(raw) - done - width + 1
            if n <= 0:
                return np.zeros(0, np.uint64)
            total = total[:n] + parts[done:done + n] * base[done]
            done += width
        rest >>= 1
        if rest:
            if len(parts) <= width:
                return np.zeros(0, np.uint64)
            parts = parts[:-width] + parts[width:] * base[width]
            width *= 2
    return mix(total)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def contexts_of(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Contexts of all windows that stay in a row: hashes of their anchors, starts, ends, rows."""
    if len(raw) < LENGTH:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    hashes = rolling(raw, ANCHOR)
    least = _sliding(hashes, REACH + 1, np.minimum)
    full = np.diff(offsets) >= LENGTH
    change = np.zeros(len(least) + 1, np.int64)
    np.add.at(change, offsets[:-1][full], 1)
    np.add.at(change, offsets[1:][full] - LENGTH + 1, -1)
    inside = np.cumsum(change)[:-1] > 0
    # The next window has another anchor if its hash differs, or if this window starts at its anchor.
    parted = ~inside[1:] | ~inside[:-1] | (least[1:] != least[:-1]) | (hashes[:len(least) - 1] == least[:-1])
    starts = np.flatnonzero(inside & np.append(True, parted))
    ends = np.flatnonzero(inside & np.append(parted, True)) + LENGTH
    return least[starts], starts, ends, np.searchsorted(offsets, starts, "right") - 1


def suspect_anchors(texts: DataFrame) -> DataFrame:
    """Contexts of anchors that occur twice: doc, anchor, context (its hash), at, end.

    Of equal contexts that one task holds together only the first keeps its anchor.
    The others repeat it; they are joined to ranges of bytes without an anchor.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    known = texts.sparkSession.sparkContext.broadcast(
        repeat_filter(texts, size // DENSITY + 1, lambda raw, offsets: contexts_of(raw, offsets)[0], PIECE_BYTES))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for rows, raw, offsets in text_pieces(batch, piece_bytes=PIECE_BYTES):
                hashes, starts, ends, row = contexts_of(raw, offsets)
                keep = known.value.has(hashes)
                hashes, starts, ends, row = hashes[keep], starts[keep], ends[keep], row[keep]
                data = raw.tobytes()
                contexts = np.array([xxh3_64_intdigest(data[i:j]) for i, j in zip(starts.tolist(), ends.tolist())], np.uint64)
                held.append((rows.column(0), row, hashes.view(np.int64), contexts.view(np.int64), starts - offsets[row], ends - offsets[row]))
                size += len(row) + rows.num_rows
                if size >= HELD_ANCHORS:
                    yield _part_copies(held)
                    held, size = [], 0
        if held:
            yield _part_copies(held)

    return texts.mapInArrow(find, CONTEXT)


def _part_copies(held: list[tuple]) -> pa.RecordBatch:
    """Leave the first of equal contexts, and join the others to ranges of bytes."""
    docs = pa.concat_arrays([x[0] for x in held])
    before = np.cumsum([0, *(len(x[0]) for x in held)])
    row = np.concatenate([x[1] + n for x, n in zip(held, before)])
    hashes, contexts, at, end = (np.concatenate([x[i] for x in held]) for i in (2, 3, 4, 5))
    fields = [f.to_numpy(zero_copy_only=False) for f in docs.flatten()]
    rank = np.empty(len(docs), np.int64)
    rank[np.lexsort(fields[::-1])] = np.arange(len(docs))
    order = np.lexsort((at, rank[row], contexts))
    later = np.zeros(len(order), bool)
    later[order[1:]] = contexts[order[1:]] == contexts[order[:-1]]
    # Contexts of a row are in order, so ranges that touch are neighbours.
    copy, first = np.flatnonzero(later), np.flatnonzero(~later)
    begins, ends = np.ones(len(copy), bool), np.ones(len(copy), bool)
    begins[1:] = (row[copy[1:]] != row[copy[:-1]]) | (at[copy[1:]] > end[copy[:-1]])
    ends[:-1] = begins[1:]
    blank = pa.nulls(int(begins.sum()), pa.int64())
    return pa.RecordBatch.from_arrays(
        [docs.take(pa.array(np.concatenate([row[first], row[copy[begins]]]))), *(pa.concat_arrays([pa.array(x[first]), blank]) for x in (hashes, contexts)),
         pa.array(np.concatenate([at[first], at[copy[begins]]])), pa.array(np.concatenate([end[first], end[copy[ends]]]))],
        ["doc", "anchor", "context", "at", "end"])


def repeated_spans(docs: np.ndarray, begins: np.ndarray, contexts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges (positions in ``docs``, starts, ends) made of strings that another context holds earlier.

    ``docs`` ranks the documents, ``begins`` says where in them the contexts begin.
    """
    sizes = np.array([len(c) for c in contexts])
    # 0xFF never occurs in UTF-8; with it no suffix of a context is too short to compare.
    raw = np.frombuffer(b"".join(contexts) + b"\xff" * LENGTH, np.uint8)
    first = np.cumsum(sizes) - sizes
    order = suffix_order(raw, LENGTH + 4)
    owner = np.repeat(np.arange(len(sizes)), sizes + np.where(np.arange(len(sizes)) == len(sizes) - 1, LENGTH, 0))[order]
    # Strings that leave their context do not count, and cannot part those that stay.
    whole = order + LENGTH <= first[owner] + sizes[owner]
    group = np.cumsum(~common_with_previous(raw, order, LENGTH))
    shared = whole & (np.bincount(group[whole], minlength=group[-1] + 1)[group] > 1)
    order, owner, group = order[shared], owner[shared], group[shared]
    place = begins[owner] + order - first[owner]
    rank = np.lexsort((place, docs[owner], group))
    group, owner, place = group[rank], owner[rank], place[rank]
    head = np.ones(len(group), bool)
    head[1:] = group[1:] != group[:-1]
    lead = np.flatnonzero(head)[np.cumsum(head) - 1]
    later = np.flatnonzero((docs[owner] != docs[owner[lead]]) | (place != place[lead]))
    later = later[np.lexsort((place[later], owner[later]))]
    owner, place = owner[later], place[later]
    # Strings of one context that touch make one range.
    begin, end = np.ones(len(later), bool), np.ones(len(later), bool)
    begin[1:] = (np.diff(place) > LENGTH) | (np.diff(owner) != 0)
    end[:-1] = begin[1:]
    return owner[begin], place[begin], place[end] + LENGTH


def _sorted_spans(contexts: DataFrame) -> DataFrame:
    """Repeats among contexts (doc, anchor, begin, bytes), which meet by anchor and are sorted block by block."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def spans() -> pa.RecordBatch:
            ranked = {key: i for i, key in enumerate(sorted({tuple(doc.values()) for doc, *_ in held}))}
            docs = np.array([ranked[tuple(doc.values())] for doc, *_ in held])
            at, starts, ends = repeated_spans(docs, np.array([x[2] for x in held]), [x[3] for x in held])
            return pa.RecordBatch.from_arrays(
                [pa.array([held[i][0] for i in at.tolist()], kind), pa.array(starts), pa.array(ends)], ["doc", "start", "end"])

        kind = None
        for batch in batches:
            kind = batch.schema.field("doc").type
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= BLOCK_BYTES and row[1] != held[-1][1]:
                    yield spans()
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield spans()

    return contexts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, SPAN)


def _hot_spans(contexts: DataFrame) -> DataFrame:
    """The same for anchors with very many contexts: each window is a row, summed up before it is shuffled."""
    at = F.explode(F.sequence(F.lit(0), F.length("bytes") - LENGTH)).alias("i")
    windows = contexts.where(F.length("bytes") >= LENGTH).select("doc", "begin", "bytes", at).select(
        F.struct("doc", (F.col("begin") + F.col("i")).alias("start")).alias("place"),
        F.sha2(F.substring("bytes", F.col("i") + 1, F.lit(LENGTH)), 256).alias("window"))
    first = windows.groupBy("window").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first != last")
    later = windows.join(first.select("window", "first"), "window").where("place != first")
    return later.select("place.doc", "place.start", (F.col("place.start") + LENGTH).alias("end"))


def packed(texts: DataFrame) -> DataFrame:
    """Texts compressed for a shuffle: doc, packed."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = ZstdCompressor(level=1).compress
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([compress(text.encode()) for text in batch.column(1).to_pylist()], pa.binary())], ["doc", "packed"])

    return texts.select("doc", "text").mapInArrow(pack, f"doc {texts.schema['doc'].dataType.simpleString()}, packed binary")


def _cut_contexts(texts: DataFrame, places: DataFrame) -> DataFrame:
    """The text of some contexts: doc, anchor, begin, bytes, hot."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = ZstdDecompressor().decompress
        for batch in batches:
            for i, (text, found) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                raw = unpack(text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([i] * len(found))), pa.array([p["anchor"] for p in found], pa.int64()),
                     pa.array([p["at"] for p in found], pa.int64()), pa.array([raw[p["at"]:p["end"]] for p in found], pa.binary()),
                     pa.array([p["hot"] for p in found], pa.bool_())], ["doc", "anchor", "begin", "bytes", "hot"])

    by_doc = places.groupBy("doc").agg(F.collect_list(F.struct("anchor", "at", "end", "hot")).alias("places"))
    return packed(texts).join(by_doc, "doc").select("doc", "packed", "places").mapInArrow(
        cut, f"doc {texts.schema['doc'].dataType.simpleString()}, anchor bigint, begin bigint, bytes binary, hot boolean")


def _met_contexts(anchors_found: DataFrame, hot_contexts: int) -> DataFrame:
    """Let equal anchors meet, in one shuffle: doc, anchor, at, end, copy, hot.

    A context seen before is a copy.  Of the others those remain whose anchor has
    several; it is hot if it has more than ``hot_contexts``.
    """
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = (None, None)  # anchor and context of the row before
        pending: pa.Table | None = None  # first contexts of the last anchor, while they are few
        hot_anchor = None
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, context = (batch.column(i).to_numpy() for i in (1, 2))
            fresh = np.ones(len(anchor), bool)
            fresh[1:] = (anchor[1:] != anchor[:-1]) | (context[1:] != context[:-1])
            fresh[0] = (anchor[0], context[0]) != last
            last = (anchor[-1], context[-1])
            rows = pa.Table.from_batches([batch]).select(["doc", "anchor", "at", "end"])
            yield from _marked(rows.filter(pa.array(~fresh)), True, False)
            firsts = rows.filter(pa.array(fresh))
            if pending is not None:
                firsts = pa.concat_tables([pending, firsts])
            names = firsts.column("anchor").to_numpy()
            begins = np.flatnonzero(np.append(True, names[1:] != names[:-1])) if len(names) else np.zeros(0, np.int64)
            kinds = np.repeat(np.diff(np.append(begins, len(names))), np.diff(np.append(begins, len(names))))
            hot = (kinds > hot_contexts) | (names == hot_anchor if hot_anchor is not None else False)
            open_ = (names == last[0]) & ~hot
            yield from _marked(firsts.filter(pa.array(hot)), False, True)
            yield from _marked(firsts.filter(pa.array(~hot & ~open_ & (kinds > 1))), False, False)
            pending = firsts.filter(pa.array(open_)).combine_chunks()
            hot_anchor = last[0] if hot_anchor == last[0] or (len(names) and hot[-1] and names[-1] == last[0]) else None
        if pending is not None and pending.num_rows > 1:
            yield from _marked(pending, False, False)

    kind = anchors_found.schema["doc"].dataType.simpleString()
    return anchors_found.repartition("anchor").sortWithinPartitions("anchor", "context", "doc", "at").mapInArrow(
        meet, f"doc {kind}, anchor bigint, at bigint, end bigint, copy boolean, hot boolean")


def _marked(rows: pa.Table, copy: bool, hot: bool) -> list[pa.RecordBatch]:
    for name, value in (("copy", copy), ("hot", hot)):
        rows = rows.append_column(name, pa.array(np.full(rows.num_rows, value)))
    return rows.combine_chunks().to_batches() if rows.num_rows else []


def find_repeats(texts: DataFrame, hot_contexts: int = HOT_CONTEXTS) -> DataFrame:
    """Ranges of bytes to remove: doc, start, end.  They may overlap.

    Equal contexts are found by their hashes; only different ones around one anchor
    are sorted as suffixes.
    """
    spark = texts.sparkSession
    path, met_path = scratch_dir(spark, "anchors"), scratch_dir(spark, "met-anchors")
    suspect_anchors(texts).write.parquet(path)
    found = spark.read.parquet(path)
    _met_contexts(found.where("anchor IS NOT NULL"), hot_contexts).write.parquet(met_path)
    met = spark.read.parquet(met_path)
    copies = found.where("anchor IS NULL").select("doc", F.col("at").alias("start"), "end").union(met.where("copy").select("doc", "at", "end"))
    contexts = stage(_cut_contexts(texts, met.where("NOT copy").drop("copy")))
    return (copies.union(_sorted_spans(contexts.where("not hot").drop("hot")))
            .union(_hot_spans(contexts.where("hot").drop("hot"))))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Bytes of each text that no earlier string of ``LENGTH`` bytes covers: doc_id, n_bytes, n_removed, n_spans, kept.

    Earlier means in a document with a smaller id, or further ahead in the same
    one.  Strings are compared as the texts came, not as they are left.  Rows without
    an id come last, rows with equal ids follow a hash of their text, and rows that
    repeat both are one document.  A null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id"),
                   F.xxhash64(text).alias("text"))
    texts = docs.select(key.alias("doc"), text.alias("text"))
    spans = find_repeats(texts).groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = packed(texts).join(spans, "doc", "left").select("doc", "packed", "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, unpack = [], ZstdDecompressor().decompress
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                raw = np.frombuffer(unpack(text), np.uint8)
                gone = np.zeros(len(raw) + 1, bool)
                for span in found or ():
                    gone[span["start"]:span["end"]] = True
                begins = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
                rows.append((len(raw), int(gone.sum()), begins, raw[~gone[:-1]].tobytes()))
            sizes, removed, runs, kept = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, runs)), pa.array(kept, pa.binary())],
                ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = texts.schema["doc"].dataType.simpleString()
    out = joined.mapInArrow(remove, f"doc {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return out.select(F.when(~F.col("doc.unnamed"), F.col("doc.id")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per row: bytes, removed bytes and runs, and the hash of the bytes that stay."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
