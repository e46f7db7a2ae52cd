"""Secret scans: single credentials by pattern, and weak parts confirmed by their complements.

An access identifier, a bare 40-character secret and a service endpoint say
little alone.  Within the same scope they make up a working credential, so a
bare secret or an endpoint is reported only when an access identifier lies near,
and a short identifier only when a secret does; these two confirm each other.  Everything runs as built-in
Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LONG_ACCESS = r"AKIA[A-Z0-9]{16,}"
LONG_HEX = r"[0-9a-f]{24,}"
BARE_SECRET = r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?"
SHORT_ACCESS = r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{4,15}(?![A-Za-z0-9])"
#: Code points between parts of one credential at most.
SCOPE = 200
KINDS = ("assign", "access", "hex", "secret", "endpoint", "short_access")
SPAN = "array<struct<start:bigint,rank:int,end:bigint>>"


def spans(text: Column, found: Column, pattern: str, rank: int) -> Column:
    """Code-point spans of the matches ``found``, from their lengths and those of the text between them."""
    sizes = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found, lambda gap, match: F.struct(
        F.length(gap).cast("bigint").alias("gap"), F.length(match).cast("bigint").alias("size")))
    zero = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("out"))

    def place(state: Column, s: Column) -> Column:
        start = state["at"] + s["gap"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + s["size"]).alias("end"))
        return F.struct((start + s["size"]).alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    return F.when(F.size(found) > 0, F.aggregate(sizes, zero, place)["out"]).otherwise(F.array().cast(SPAN))


def joined(found: Column) -> Column:
    """kind:start:end of spans in order, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.sort_array(found), lambda s: F.concat_ws(
        ":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ",")


def secret_spans(docs: DataFrame) -> DataFrame:
    """Spans per row: doc_id and ``found``, sorted structs (start, rank of the kind in ``KINDS``, end).

    Assignments need a value of 6 characters, access identifiers 20 and
    hexadecimal runs 24.  Bare secrets, endpoints and short identifiers are kept
    when no such span covers them and a complement lies within ``SCOPE``: an access
    identifier of any length for a secret, a full one or an assignment for an
    endpoint, a secret for a short identifier.  The parts of a text
    are joined in order of their place, so the work grows with their number and
    not with its square.  A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = (ASSIGN, LONG_ACCESS, LONG_HEX, BARE_SECRET, ENDPOINT, SHORT_ACCESS)
    matches = docs.select(
        "doc_id", text.alias("text"),
        *(F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(k) for k, p in zip(KINDS, patterns)),
        F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)).alias("values"),
    )
    # A match whose value is too short still takes its text: the next one starts behind it.
    assigned = F.filter(F.zip_with(spans(F.col("text"), F.col("assign"), ASSIGN, 0), F.col("values"),
                                   lambda s, value: F.when(F.length(value) >= 6, s)), lambda s: s.isNotNull())
    placed = [spans(F.col("text"), F.col(k), p, i) for i, (k, p) in enumerate(zip(KINDS, patterns)) if i]
    parts = (
        matches.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(assigned, *placed).alias("parts"))
        .select("row", "doc_id", F.explode_outer("parts").alias("p"))
        .select("row", "doc_id", "p", "p.start", "p.rank", "p.end")
    )
    near = Window.partitionBy("row").orderBy("start", "rank")
    before = near.rowsBetween(Window.unboundedPreceding, -1)
    after = near.rowsBetween(1, Window.unboundedFollowing)
    strong, access, assign = F.col("rank") < 3, F.col("rank") == 1, F.col("rank") == 0

    def close(kind: Column) -> Column:
        left = F.col("start") - F.max(F.when(kind, F.col("end"))).over(before) <= SCOPE
        right = F.min(F.when(kind, F.col("start"))).over(after) - F.col("end") <= SCOPE
        return F.coalesce(left, F.lit(False)) | F.coalesce(right, F.lit(False))

    covered = (F.coalesce(F.max(F.when(strong, F.col("end"))).over(before) > F.col("start"), F.lit(False))
               | F.coalesce(F.min(F.when(strong, F.col("start"))).over(after) < F.col("end"), F.lit(False)))
    secret, short = F.col("rank") == 3, F.col("rank") == 5
    linked = F.when(secret, close(access | short)).when(short, close(secret)).otherwise(close(access) | close(assign))
    return (
        parts.withColumn("keep", F.coalesce(strong | (~covered & linked), F.lit(False)))
        .groupBy("row")
        .agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.when(F.col("keep"), F.col("p")))).alias("found"))
        .select("doc_id", "found")
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """Per row: counts of assignments, access identifiers and hexadecimal runs, their hash, and all spans as text."""
    count = lambda rank: F.size(F.filter("found", lambda s: s["rank"] == rank)).cast("bigint")
    return secret_spans(docs).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(joined(F.filter("found", lambda s: s["rank"] < 3)), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
