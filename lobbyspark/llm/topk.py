"""Exact top-k search by inner product, in tiles.

The corpus is dealt into shards of bounded size.  Each shard's task holds it as one
matrix and streams all queries past it, a tile at a time: one matrix product gives
all scores of a tile, and a partial selection keeps the best of each query.  The
lists of all shards then merge as a tree, a few at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyspark.llm.vectors import integer_rows, usable

SHARD_ROWS = 8192
TILE_QUERIES = 512
#: Lists that one merge joins.
FAN_IN = 16
#: Doubles hold all integers up to here.
EXACT = 1 << 53


def best_of_tile(queries: np.ndarray, shard: np.ndarray, same: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``shard`` and scores of the k best rows for each query, best first, ties to the first row.

    ``same`` is the place of a row that a query must not find, or -1.
    """
    n = len(shard)
    k = min(k, n)
    hidden = np.flatnonzero(same >= 0)
    norms = [float(np.sqrt((x.astype(float) ** 2).sum(1).max(initial=0))) for x in (queries, shard)]
    if (norms[0] * norms[1] + 1) * n < EXACT:
        # An extra column lowers each product by the row's place, so no two are equal.
        left = np.column_stack([queries * n, np.ones(len(queries))])
        keys = left @ np.column_stack([shard, -np.arange(n)]).astype(float).T
        keys[hidden, same[hidden]] = -np.inf
        top = np.argpartition(keys, n - k, axis=1)[:, n - k:]
        top = np.take_along_axis(top, np.argsort(-np.take_along_axis(keys, top, 1), axis=1), 1)
    else:
        keys = queries @ shard.T
        keys[hidden, same[hidden]] = np.iinfo(np.int64).min
        top = np.argsort(-1 - keys, axis=1, kind="stable")[:, :k]
    return top, np.einsum("qd,qkd->qk", queries, shard[top])


def shard_lists(rows: DataFrame, dimension: int, k: int) -> DataFrame:
    """The best of each shard for each query (query_id, shard, top), the best first in ``top``.

    ``rows`` holds corpus rows (query false) and, for each shard, all queries; it
    must be dealt by shard and ordered by query, vec_id and embedding inside one.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, parts, current, waiting = None, None, [], None, []

        def tile() -> Iterator[pa.RecordBatch]:
            nonlocal shard, ids, parts, waiting
            if parts:
                ids, shard = (np.concatenate(x) for x in zip(*parts))
                # Rows are in order, so of an id given twice the first vector counts.
                ids, first = np.unique(ids, return_index=True)
                shard, parts = shard[first], []
            if waiting and ids is not None and len(ids):
                names, queries = (np.concatenate(x) for x in zip(*waiting))
                for at in range(0, len(names), TILE_QUERIES):
                    name, tiled = names[at:at + TILE_QUERIES], queries[at:at + TILE_QUERIES]
                    place = np.minimum(np.searchsorted(ids, name), len(ids) - 1)
                    same = np.where(ids[place] == name, place, -1)
                    top, scores = best_of_tile(tiled, shard, same, k)
                    found = top != same[:, None]
                    ends = np.concatenate([[0], np.cumsum(found.sum(1))]).astype(np.int32)
                    best = pa.StructArray.from_arrays([pa.array(-scores[found]), pa.array(ids[top[found]])], ["lost", "vec_id"])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(name), pa.array(np.full(len(name), current, np.int32)), pa.ListArray.from_arrays(pa.array(ends), best)],
                        ["query_id", "shard", "top"])
            waiting = []

        for batch in batches:
            shards, asks, vec_ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            # Runs of one shard and one kind of row.
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                if shards[a] != current:
                    yield from tile()
                    current, shard, ids = shards[a], None, None
                (waiting if asks[a] else parts).append((vec_ids[a:b], integer_rows(batch.column(3).slice(a, b - a), dimension)))
            if waiting:
                yield from tile()
        yield from tile()

    return rows.select("shard", "query", "vec_id", "embedding").mapInArrow(
        search, "query_id bigint, shard int, top array<struct<lost:bigint,vec_id:bigint>>")


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding.  Entries count as ``floor(1024 * entry)``,
    so scores are exact integers; ties go to the smaller vec_id.  A query never
    finds rows of its own id.  With fewer than ``k`` other rows it gets them all.
    Vectors that are null or hold an entry that is null or not finite take no part,
    nor do rows without an id.  An id given more than once counts once, by its
    smallest vector.
    """
    named, asked = (x.where(F.col("vec_id").isNotNull() & usable()).select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
                    for x in (vectors, queries))
    n, dimension = named.agg(F.count("*"), F.max(F.size("embedding"))).first()
    shards = max(1, -(-n // SHARD_ROWS))
    asked = asked.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    corpus = named.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("query"), "vec_id", "embedding")
    # Every shard sees every query.
    streamed = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("query"), "vec_id", "embedding")
    dealt = corpus.union(streamed).repartitionById(shards, "shard").sortWithinPartitions("shard", "query", "vec_id", "embedding")
    lists = shard_lists(dealt, dimension or 0, k)
    while shards > 1:
        shards = -(-shards // FAN_IN)
        lists = lists.groupBy("query_id", F.floor(F.col("shard") / FAN_IN).cast("int").alias("shard")).agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k).alias("top"))
    return lists.select("query_id", F.posexplode("top").alias("place", "x")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "x.vec_id", (-F.col("x.lost")).alias("score"))
