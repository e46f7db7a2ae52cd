"""Benchmark decontamination with spaced seeds.

A seed mask looks at some token positions of a window and ignores the others.
Test items and documents that agree on the positions looked at get the same
hash, whatever stands between.  Each hit is then checked token by token along
the same alignment, which tolerates substitutions.  Everything runs as built-in
Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbyspark.session import stage

#: An overlap is a window of so many tokens with at most ``SUBSTITUTIONS`` that differ.
OVERLAP = 13
SUBSTITUTIONS = 2
#: Wherever two of 13 tokens differ, at least one of these masks fits between them.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
#: In items of fewer tokens one difference can hit every mask, so runs of tokens beside it are looked up instead.
SHORT_ITEM = 10
#: Texts hold shorter items by chance, such as a single word; they are reported, but no document goes for them.
TELLING_ITEM = 8
#: A side of a join is broadcast up to so many rows of a few numbers; a larger one is shuffled.
BROADCAST_ROWS = 1_000_000


def tokens(text: Column) -> Column:
    """Hashes of the lower-case runs of letters and digits of a text."""
    return F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda t: F.xxhash64(t))


def broadcast_if_small(side: DataFrame) -> DataFrame:
    """Mark a staged side of a join for broadcast if its rows are few; else leave it to the planner."""
    return F.broadcast(side) if side.count() <= BROADCAST_ROWS else side


def seeds(texts: DataFrame, *keys: str, masks: tuple[tuple[int, ...], ...] = MASKS) -> DataFrame:
    """Seed hashes of ``tokens`` wherever a mask fits: the key columns, position and seed."""
    columns = [F.slice("tokens", k + 1, F.greatest(F.size("tokens") - k, F.lit(0))).alias(f"t{k}") for k in range(max(map(max, masks)) + 1)]
    windows = texts.select(*keys, F.posexplode(F.arrays_zip(*columns)).alias("at", "w"))
    hashes = F.array(*(F.when(F.col(f"w.t{mask[-1]}").isNotNull(), F.xxhash64(F.lit(sum(1 << k for k in mask)), *(F.col(f"w.t{k}") for k in mask)))
                       for mask in masks))
    return windows.select(*keys, "at", F.explode(hashes).alias("seed")).where(F.col("seed").isNotNull())


def item_seeds(items: DataFrame) -> tuple[DataFrame, tuple[tuple[int, ...], ...]]:
    """Seeds by which items are found (item, at, seed), and the masks that texts need for them.

    A short item without allowed differences is one run of tokens; with one, its
    first or its last half is left whole.
    """
    n = F.size("tokens")
    found = seeds(items.where(n >= SHORT_ITEM), "item")
    short = items.where(n < SHORT_ITEM).withColumn("n", n).withColumn("run", F.expr(f"n div (1 + n * {SUBSTITUTIONS} div {OVERLAP})"))
    runs = [tuple(range(row.run)) for row in short.select("run").distinct().collect()]
    for run in runs:
        ends = seeds(short.where(F.col("run") == len(run)), "item", "n", masks=(run,))
        found = found.union(ends.where((F.col("at") == 0) | (F.col("at") == F.col("n") - len(run))).select("item", "at", "seed"))
    return found, (*MASKS, *runs)


def contaminated_pairs(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that repeat part of a benchmark item: doc_id, item_id, n_matched, n_item.

    ``n_matched`` counts the item's tokens found at their place in the document.
    An item of fewer than ``OVERLAP`` tokens must be found along its whole length
    with as few differences in proportion, so an item of one word is in each text
    with that word.  A null or empty text matches nothing.  Rows with equal ids count as one document or
    item, and so do rows without an id.
    """
    texts = docs.select("doc_id", tokens(F.col("text")).alias("tokens"))
    trimmed = F.regexp_replace(F.coalesce("text", F.lit("")), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    items = benchmark.where(trimmed != "").select("item_id", tokens(trimmed).alias("tokens")).distinct().withColumn("item", F.xxhash64("item_id", "tokens"))
    known, masks = item_seeds(items)
    wanted = broadcast_if_small(stage(known.withColumnRenamed("at", "item_at").distinct()))
    hits = (seeds(texts, "doc_id", masks=masks).join(wanted, "seed")
            .select("doc_id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    hits = broadcast_if_small(stage(hits)).alias("h")
    found = texts.alias("d").join(hits, F.col("d.doc_id").eqNullSafe(F.col("h.doc_id"))).select(
        "d.doc_id", "item", "shift", F.col("tokens").alias("doc_tokens"))
    size = F.size("tokens")
    begin = F.greatest(F.lit(0), -F.col("shift"))
    length = F.greatest(F.least(size - begin, F.size("doc_tokens") - begin - F.col("shift")), F.lit(0))
    same = F.zip_with(F.slice("tokens", begin + 1, length), F.slice("doc_tokens", begin + F.col("shift") + 1, length),
                      lambda a, b: (a == b).cast("int"))
    window = F.least(size, F.lit(OVERLAP))
    add = lambda values: F.aggregate(values, F.lit(0), lambda a, x: a + x)
    enough = F.exists(F.sequence(F.lit(0), F.size("same") - F.col("window")), lambda i: (
        add(F.slice("same", i + 1, F.col("window"))) >= F.col("window") - F.floor(F.col("window") * SUBSTITUTIONS / OVERLAP)))
    return (
        found.join(items, "item")
        .select("doc_id", "item_id", size.alias("n_item"), window.alias("window"), same.alias("same"))
        .where(F.when(F.size("same") >= F.col("window"), enough).otherwise(F.lit(False)))
        .groupBy("doc_id", "item_id")
        .agg(F.max(add("same")).cast("bigint").alias("n_matched"), F.max("n_item").cast("bigint").alias("n_item"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark item of ``TELLING_ITEM`` tokens or more, with all their columns."""
    leaks = contaminated_pairs(docs, benchmark).where(F.col("n_item") >= TELLING_ITEM)
    found = stage(leaks.select(F.col("doc_id").alias("_leaked")).distinct())
    return docs.join(broadcast_if_small(found), docs["doc_id"].eqNullSafe(found["_leaked"]), "left_anti")
