"""Approximate aggregates and random samples that stay cheap at any scale.

All of them are single aggregates with bounded per-group state: a
HyperLogLog++ sketch for distinct counts, a Greenwald-Khanna summary for
quantiles, a top-k limit applied per task before the shuffle for samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbyspark.functions import agency_list


def approx_distinct_registrants(filings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct registrants per company (HyperLogLog++, relative standard deviation ``rsd``)."""
    f = filings.where(F.col("company").isNotNull())
    return f.groupBy("company").agg(
        F.approx_count_distinct("registrant_name", rsd).cast("long").alias("registrants_est"))


def approx_spend_quantiles(filings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 90th percentile of spend per filing, with the exact filing count.

    ``percentile_approx`` keeps a quantile summary whose rank error is at
    most n / accuracy.
    """
    f = filings.where(F.col("company").isNotNull()).select("company", F.col("spend").cast("double").alias("s"))
    a = f.groupBy("company").agg(
        F.count(F.lit(1)).alias("filings"),
        F.percentile_approx("s", [0.5, 0.9], accuracy).alias("_q"),
    )
    return a.select("company", "filings", F.col("_q")[0].alias("p50_est"), F.col("_q")[1].alias("p90_est"))


def approx_top_agencies(filings: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Agencies named on at least ``min_share`` of filings, with their filing counts, in one pass.

    Each filing contributes its distinct agencies plus one marker row that
    counts the filing itself, so a single aggregate (partially combined per
    task, at most one row per agency per task crossing the shuffle) yields
    both the per-agency counts and the total.  The counts are exact, which
    is within any error an approximate heavy-hitter sketch would allow.
    """
    marker = F.array(F.lit(None).cast("string"))
    f = filings.select(F.explode(F.concat(F.array_distinct(F.coalesce(
        agency_list("agencies"), F.array().cast("array<string>"))), marker)).alias("agency"))
    counts = f.groupBy("agency").agg(F.count(F.lit(1)).alias("filings_est"))
    # The total rides along as the marker row; a window over the per-agency
    # counts (one row per agency) hands it to every row without a join.
    total = F.max(F.when(F.col("agency").isNull(), F.col("filings_est"))).over(Window.partitionBy(F.lit(0)))
    scale = int(round(1 / min_share))
    j = counts.withColumn("_n", total).where(F.col("agency").isNotNull())
    return j.where(F.col("filings_est") * F.lit(scale) >= F.col("_n")).select("agency", "filings_est")


def sample_per_company(filings: DataFrame, k: int = 20, seed: int = 17) -> DataFrame:
    """A uniform random sample of up to ``k`` filings per company.

    Each filing gets a pseudo-random key from a seeded hash of its id, and
    the ``k`` smallest keys per company are kept.  Spark limits each task to
    its own ``k`` best rows per company before the shuffle, so a company
    holding a third of all filings still moves only ``k`` rows per task.
    """
    f = filings.where(F.col("company").isNotNull()).select(
        "filing_uuid", "company", "year", F.col("spend").cast("double").alias("spend"),
        F.xxhash64(F.lit(seed), F.col("filing_uuid")).alias("_key"))
    w = Window.partitionBy("company").orderBy("_key", "filing_uuid")
    return f.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).select(
        "filing_uuid", "company", "year", "spend")
