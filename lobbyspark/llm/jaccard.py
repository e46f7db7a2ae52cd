"""Near-duplicate groups by an exact join in the metric space of word-shingle sets.

The distance of two sets is the number of shingles in which they differ, and
sets that link lie within a small radius.  Sets that share a whole slice of
their shingles meet in a region.  The region's pivot is the set of shingles that
most of its members have, and each member is described by its differences from
it.  Two members that link either are close enough to the pivot for the triangle
inequality to say so, or share a difference.  So a region splits by differences
into regions of half its members at most, until each fits one task.

Close copies share many slices, so a few of these connect most of them first.
After that only regions where different groups meet are compared, without the
members whose sketches show that they link to no other group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyspark.llm.bytesets import grams, mix, text_pieces, words
from lobbyspark.llm.decontamination import broadcast_if_small
from lobbyspark.operators.graphs import connected_components
from lobbyspark.session import scratch_dir, stage

#: Shingles in a region that one task compares; larger regions are split first.
REGION_SHINGLES = 4_000_000
#: Members of a region up to which their sketches are compared, each with all.
SKETCHED_MEMBERS = 2_000
#: Keys of each set by which close sets are connected before all keys are compared.
FIRST_KEYS = 3


class Likeness(NamedTuple):
    """When two texts link: of all their different shingles, both have so many percent.

    That holds exactly when ``far`` times the shingles in which they differ is no
    more than ``near`` times their summed sizes.
    """

    shingle_words: int = 3
    percent: int = 90

    @property
    def near(self) -> int:
        return 100 - self.percent

    @property
    def far(self) -> int:
        return 100 + self.percent

    def reach(self, sizes: np.ndarray) -> np.ndarray:
        """One more than the differences that sets of these sizes can have from any linked set."""
        return sizes * self.near // self.percent + 1


@lru_cache
def class_sizes(percent: int) -> np.ndarray:
    """Upper set sizes of the classes that share a number of slices; linked sets are at most one class apart."""
    sizes = [9]
    while sizes[-1] < 1 << 40:
        # Wide classes leave few sets near a top, which have keys in two.
        sizes.append(max(sizes[-1] * 3 // 2, sizes[-1] * 100 ** 4 // percent ** 4))
    return np.array(sizes)


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, shingle_words: int) -> list[np.ndarray]:
    """Per row the sorted distinct shingle hashes; fewer words make one shingle, none make none."""
    found = words(raw, offsets)
    runs = (found.hashes[a:b] for a, b in zip(found.rows, found.rows[1:]))
    return [np.unique(grams(run, min(shingle_words, len(run)))) if len(run) else run for run in runs]


def set_id(shingles: np.ndarray) -> int:
    """One 64-bit name for a set, the same for equal sets."""
    total = shingles.sum(dtype=np.uint64, keepdims=True)
    return int(mix(total ^ mix(np.array([len(shingles)], np.uint64))).view(np.int64)[0])


def slice_keys(shingles: np.ndarray, alike: Likeness) -> np.ndarray:
    """Keys of slices of the shingle space, one of which any linked set has in common.

    With more slices than two linked sets can have differences, one slice is the
    same in both.  The first such slice in an order common to all sets comes after
    no more slices than there are differences, so a set needs only its first few.
    A set near the top of its size class has keys in the next, too.
    """
    n = len(shingles)
    limits = class_sizes(alike.percent)
    home = int(np.searchsorted(limits, n))
    classes = [home] if 100 * n <= alike.percent * limits[home] else [home, home + 1]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles, dtype=np.uint64)])
    keys = []
    for k in classes:
        limit = int(limits[k])
        most = 2 * limit * alike.near // alike.far
        # Small slices are often empty; some more make up for those.
        count = most + 2 + 2 * most * alike.near // alike.far
        edges = (np.arange(1, count, dtype=np.float64) * (2.0 ** 64 / count)).astype(np.uint64)
        ends = np.concatenate([[0], np.searchsorted(shingles, edges), [n]])
        sums = total[ends[1:]] - total[ends[:-1]]
        names = mix(np.uint64(k << 32) + np.arange(count, dtype=np.uint64))
        found = mix(sums + names)
        # Slices of few shingles are common to many sets, so they come last.
        order = np.lexsort((found, ends[:-1] - ends[1:]))
        largest = min(limit, 100 * n // alike.percent)
        keys.append(found[order[:(n + largest) * alike.near // alike.far + 1]])
    return np.concatenate(keys)


def sketch(shingles: np.ndarray, alike: Likeness) -> bytes:
    """One bit per part of the shingle space: whether the set has an odd number of shingles there.

    Two sets differ in at least as many shingles as bits.
    """
    bits = max(64, 1 << int(3 * len(shingles) * alike.near // alike.percent).bit_length())
    counts = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(counts & 1).tobytes()


def may_link(sizes: np.ndarray, groups: np.ndarray, sketches: list[bytes], alike: Likeness) -> np.ndarray:
    """Which sets can, by their sketches, link to one of another group."""
    # A sketch folds to half its length by adding its halves.
    shortest = min(map(len, sketches))
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint8).reshape(-1, shortest), 0) for s in sketches]).view(np.uint64)
    found = np.zeros(len(sizes), bool)
    for i in range(len(sizes)):
        apart = np.bitwise_count(bits ^ bits[i]).sum(1, dtype=np.int64)
        found[i] = ((alike.far * apart <= alike.near * (sizes + sizes[i])) & (groups != groups[i])).any()
    return found


class View(NamedTuple):
    """A region seen from its pivot."""

    #: ``far`` times the differences from the pivot, less ``near`` times the set size.
    #: Two members whose slacks sum to 0 or less link, by the triangle inequality.
    slack: np.ndarray
    #: Keys of smaller regions, and which member each belongs to.
    keys: np.ndarray
    owners: np.ndarray


def majority(flat: np.ndarray, members: int) -> np.ndarray:
    """The shingles that more than half of the members have."""
    shingles, counts = np.unique(flat, return_counts=True)
    return shingles[2 * counts > members]


def differences(flat: np.ndarray, sizes: np.ndarray, pivot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in which sets, given end to end, differ from the pivot, and the set that each belongs to."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.minimum(np.searchsorted(pivot, flat), max(len(pivot) - 1, 0))
    common = pivot[at] == flat if len(pivot) else np.zeros(len(flat), bool)
    lacks = np.ones((len(sizes), len(pivot)), bool)
    lacks[owner[common], at[common]] = False
    whose, missing = np.nonzero(lacks)
    return np.concatenate([flat[~common], pivot[missing]]), np.concatenate([owner[~common], whose])


def view(flat: np.ndarray, sizes: np.ndarray, pivot: np.ndarray, alike: Likeness = Likeness()) -> View:
    """What splits a region that is too large for one task.

    Linked members that share a difference share one of their first few, one more
    than the differences that a link allows.  Those that share none link to the
    member closest to the pivot.  At most half of the members have any difference.
    """
    keys, owners = differences(flat, sizes, pivot)
    apart = np.bincount(owners, minlength=len(sizes))
    keys, owners = _first(keys, owners, alike.reach(sizes))
    return View(alike.far * apart - alike.near * sizes, keys, owners)


def _first(keys: np.ndarray, owners: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest ``reach`` keys of each owner."""
    order = np.lexsort((keys, owners))
    keys, owners = keys[order], owners[order]
    rank = np.arange(len(owners)) - np.searchsorted(owners, owners)
    return keys[rank < reach[owners]], owners[rank < reach[owners]]


def region_links(sets: list[np.ndarray], alike: Likeness = Likeness()) -> list[tuple[int, int]]:
    """Connect linked sets of a region: pairs of a position and the smallest one that links reach from it.

    Members that the triangle inequality links to the one closest to the pivot are
    connected.  Each other member is compared with all at once, by counting the
    differences from the pivot that it shares with them.
    """
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    keys, owners = differences(flat, sizes, majority(flat, len(sets)))
    apart = np.bincount(owners, minlength=len(sets))
    slack = alike.far * apart - alike.near * sizes
    closest = int(np.argmin(slack))
    core = slack + slack[closest] <= 0
    core[closest] = True
    _, name, counts = np.unique(keys, return_inverse=True, return_counts=True)
    holders = owners[np.argsort(name, kind="stable")]
    begins = np.cumsum(counts) - counts
    own = name[np.argsort(owners, kind="stable")]
    own_at = np.concatenate([[0], np.cumsum(apart)])
    for i in range(len(sets)):
        if core[i]:
            found = [closest]
        else:
            mine = own[own_at[i]:own_at[i + 1]]
            n = counts[mine]
            places = np.arange(int(n.sum())) + np.repeat(begins[mine] - np.cumsum(n) + n, n)
            shared = np.bincount(holders[places], minlength=len(sets))
            found = np.flatnonzero(slack[i] + slack <= 2 * alike.far * shared).tolist()
        for j in found:
            a, b = root(i), root(j)
            parent[max(a, b)] = min(a, b)
    return [(i, root(i)) for i in range(len(sets)) if root(i) != i]


def _profiles(docs: DataFrame, alike: Likeness) -> DataFrame:
    """doc_id, set name, set size, sketch and slice keys of every row; a text without words has no name."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_pieces(batch):
                sets = shingle_sets(raw, offsets, alike.shingle_words)
                keys = [slice_keys(s, alike).view(np.int64) if len(s) else np.zeros(0, np.int64) for s in sets]
                ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                     pa.array([len(s) for s in sets], pa.int64()), pa.array([sketch(s, alike) for s in sets], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))], ["doc_id", "node", "n", "sketch", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    slim = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return slim.mapInArrow(profile, f"doc_id {kind}, node bigint, n bigint, sketch binary, keys array<bigint>")


def _sets(docs: DataFrame, profiles: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """The shingle sets of some nodes, from the text of one document each: node, n, shingles."""
    wanted = stage(profiles.select("doc_id", "node").join(broadcast_if_small(nodes), "node").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")).alias("d")).select("node", F.col("d.doc_id").alias("doc")))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_pieces(batch):
                found = [(set_id(s), s) for s in shingle_sets(raw, offsets, shingle_words) if len(s)]
                yield pa.RecordBatch.from_pydict({"node": pa.array([i for i, _ in found], pa.int64()),
                                                  "n": pa.array([len(s) for _, s in found], pa.int64()),
                                                  "shingles": pa.array([s.tobytes() for _, s in found], pa.binary())})

    ids = broadcast_if_small(stage(wanted.select("doc").distinct()))
    texts = docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc"]), "left_semi").select("text").where(F.col("text").isNotNull())
    built = texts.mapInArrow(rebuild, "node bigint, n bigint, shingles binary")
    return built.join(broadcast_if_small(nodes), "node", "left_semi").dropDuplicates(["node"])


def _region_links(rows: pd.DataFrame, alike: Likeness) -> pd.DataFrame:
    rows = rows.sort_values("node")
    pairs = region_links([np.frombuffer(s, np.uint64) for s in rows["shingles"]], alike)
    nodes = rows["node"].to_numpy()
    return pd.DataFrame({"src": [nodes[i] for i, _ in pairs], "dst": [nodes[j] for _, j in pairs]}, dtype="int64")


def _split(members: DataFrame, sets: DataFrame, sizes: DataFrame, alike: Likeness) -> DataFrame:
    """See the members of large regions from their pivots: region, node, slack, and keys of new regions."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(s, np.int64) for s in batch.column(1).to_pylist()]
            regions = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(s) for s in found])))
            yield pa.RecordBatch.from_arrays([regions, pa.array(np.concatenate(found))], ["region", "shingle"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slacks, keys = [], []
            for region, own, pivot in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                own = np.frombuffer(own, np.uint64)
                seen = view(own, np.array([len(own)]), np.sort(np.array(pivot or [], np.int64).view(np.uint64)), alike)
                slacks.append(int(seen.slack[0]))
                keys.append(mix(seen.keys ^ mix(np.array([region], np.int64).view(np.uint64))).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(slacks, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["region", "node", "slack", "keys"])

    rows = members.join(sets, "node")
    counts = rows.select("region", "shingles").mapInArrow(spread, "region bigint, shingle bigint").groupBy("region", "shingle").count()
    pivots = counts.join(sizes, "region").where(2 * F.col("count") > F.col("members")).groupBy("region").agg(
        F.collect_list("shingle").alias("pivot"))
    return rows.join(pivots, "region", "left").select("region", "node", "shingles", "pivot").mapInArrow(
        compare, "region bigint, node bigint, slack bigint, keys array<bigint>")


def _different_regions(spread: DataFrame) -> DataFrame:
    """The distinct rows (region, node) of regions with two members or more, of regions with the same members only one.

    Copies with few changes, and members of one template, meet in many regions.
    """
    shared = spread.groupBy("region").agg(F.min("node").alias("a"), F.max("node").alias("b"), F.count("*").alias("members"),
                                          F.bit_xor(F.xxhash64("node")).alias("all")).where("a != b")
    different = shared.groupBy("a", "b", "members", "all").agg(F.min("region").alias("region"))
    return spread.join(different, "region", "left_semi").select("region", "node")


def _links(members: DataFrame, sets: DataFrame, alike: Likeness = Likeness(), most: int = REGION_SHINGLES) -> DataFrame:
    """Links (src, dst) that connect all linked sets which meet in a region (region, node)."""
    found = []
    while True:
        sizes = stage(members.join(sets.select("node", "n"), "node").groupBy("region").agg(
            F.sum("n").alias("size"), F.count("*").alias("members")))
        small = members.join(sizes.where(F.col("size") <= most), "region", "left_semi")
        found.append(sets.join(broadcast_if_small(small), "node").select("region", "node", "shingles").groupBy("region").applyInPandas(
            lambda rows: _region_links(rows, alike), "src bigint, dst bigint"))
        large = sizes.where((F.col("size") > most) & (F.col("members") > 1))
        if large.isEmpty():
            break
        seen = stage(_split(members.join(large, "region", "left_semi"), sets, large, alike))
        closest = seen.groupBy("region").agg(F.min(F.struct("slack", "node")).alias("c"))
        found.append(seen.join(closest, "region").where(F.col("slack") + F.col("c.slack") <= 0).select(
            F.col("node").alias("src"), F.col("c.node").alias("dst")))
        members = stage(_different_regions(seen.select("node", F.explode("keys").alias("region")).distinct()))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links.distinct()


def _may_link(members: DataFrame, facts: DataFrame, alike: Likeness) -> DataFrame:
    """The members (region, node) that can link to one of another group; all of a large region.

    ``facts`` has node, group, n and sketch.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for region, sets in zip(batch.column(0), batch.column(1)):
                nodes, groups, sizes = (sets.values.field(c).to_numpy() for c in ("node", "group", "n"))
                near = nodes[may_link(sizes, groups, sets.values.field("sketch").to_pylist(), alike)]
                yield pa.RecordBatch.from_arrays([pa.repeat(region, len(near)), pa.array(near)], ["region", "node"])

    sizes = stage(members.groupBy("region").agg(F.count("*").alias("members")).where(F.col("members") > SKETCHED_MEMBERS))
    large = F.broadcast(sizes.select("region"))
    known = members.join(large, "region", "left_anti").join(facts, "node").groupBy("region").agg(
        F.collect_list(F.struct("node", "group", "n", "sketch")).alias("sets"))
    return known.mapInArrow(choose, "region bigint, node bigint").union(members.join(large, "region", "left_semi"))


def _meeting_links(docs: DataFrame, profiles: DataFrame, members: DataFrame, alike: Likeness) -> DataFrame:
    """Links that connect the linked sets among the members of regions (region, node)."""
    sets = stage(_sets(docs, profiles, stage(members.select("node").distinct()), alike.shingle_words))
    return stage(_links(members, sets, alike))


def near_duplicate_groups(docs: DataFrame, alike: Likeness = Likeness()) -> DataFrame:
    """Groups of documents connected by links: doc_id, n_shingles, component_id.

    One row per input row.  ``component_id`` is the smallest id in the group; a
    document without words stands alone.  Rows with equal ids are compared by
    their own texts.  Null ids never name a group that has another.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "shingle-profiles")
    _profiles(docs, alike).write.parquet(path)
    profiles = spark.read.parquet(path)
    # Most linked sets share one of their first keys.  Once those are connected, only
    # regions where different groups meet can hold links that matter.
    first = profiles.select("node", F.explode(F.slice(F.array_sort("keys"), 1, FIRST_KEYS)).alias("region")).distinct()
    close = _meeting_links(docs, profiles, stage(_different_regions(first)), alike)
    groups = connected_components(close)
    grouped = profiles.join(broadcast_if_small(groups), "node", "left").withColumn("group", F.coalesce("component", "node"))
    keys = grouped.select("node", "group", F.explode("keys").alias("region"))
    mixed = stage(keys.groupBy("region").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a != b").select("region"))
    meeting = stage(keys.select("region", "node").join(broadcast_if_small(mixed), "region").distinct())
    facts = grouped.where(F.col("node").isNotNull()).select("node", "group", "n", "sketch").dropDuplicates(["node"])
    rest = stage(_may_link(stage(_different_regions(meeting)), facts, alike))
    far = _meeting_links(docs, profiles, stage(_different_regions(rest)), alike)
    labels = connected_components(close.union(far))
    named = profiles.select("doc_id", "node", "n").join(broadcast_if_small(labels), "node", "left").select(
        "doc_id", "n", F.coalesce("component", "node").alias("component"))
    named = stage(named)
    smallest = named.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, alike: Likeness = Likeness()) -> DataFrame:
    """The documents that are the smallest id of their group, with all their columns; rows without an id stay."""
    gone = stage(near_duplicate_groups(docs, alike).where("doc_id != component_id").select(F.col("doc_id").alias("_copy")).distinct())
    return docs.join(broadcast_if_small(gone), docs["doc_id"] == gone["_copy"], "left_anti")
