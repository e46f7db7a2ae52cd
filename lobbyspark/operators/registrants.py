"""Registrants: the outside firms (or in-house filers) that lobby for each company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _dbl(c):
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def registrant_spread(filings: DataFrame) -> DataFrame:
    """Per company: distinct registrants (exact names) and filings."""
    a = filings.where(F.col("company").isNotNull()).groupBy("company").agg(
        F.countDistinct("registrant_name").alias("registrants"),
        F.count(F.lit(1)).alias("filings"),
    )
    return a


def company_registrant_edges(filings: DataFrame) -> DataFrame:
    """Exact filings, spend and year span per (company, registrant), both known."""
    f = filings.where(F.col("company").isNotNull() & F.col("registrant_name").isNotNull())
    return f.groupBy("company", F.col("registrant_name").alias("registrant")).agg(
        F.count(F.lit(1)).alias("filings"),
        F.sum("spend").alias("usd"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def registrant_company_network(filings: DataFrame) -> DataFrame:
    """Company-registrant edges weighted by filings and spend, with first and last year."""
    e = company_registrant_edges(filings)
    return e.select("company", "registrant", "filings", _dbl("usd").alias("spend"),
                    "first_year", "last_year")


def registrant_concentration(filings: DataFrame) -> DataFrame:
    """Per company: registrants, Herfindahl index of spend shares (0-10000) and the top firm's share.

    Shares use filings with positive spend and a known registrant.  The top
    firm is picked inside the aggregate (largest spend, then name), so no
    window over a hot company's rows is needed.
    """
    f = filings.where(F.col("company").isNotNull() & F.col("registrant_name").isNotNull()
                      & (F.col("spend") > 0))
    per = f.groupBy("company", F.col("registrant_name").alias("r")).agg(F.sum("spend").alias("usd"))
    totals = per.groupBy("company").agg(F.sum("usd").alias("_total"))
    j = per.join(totals, "company").withColumn("_s", _dbl("usd") / _dbl("_total"))
    a = j.groupBy("company").agg(
        F.count(F.lit(1)).alias("registrants"),
        (F.lit(10000.0) * F.sum(F.col("_s") * F.col("_s"))).alias("hhi"),
        F.min(F.struct((-F.col("usd")).alias("neg"), F.col("r"), F.col("_s"))).alias("_top"),
    )
    return a.select("company", "registrants", "hhi", F.col("_top.r").alias("top_registrant"),
                    (F.col("_top._s") * F.lit(100.0)).alias("top_share_pct"))


def registrant_market_share(filings: DataFrame) -> DataFrame:
    """Per registrant and year: filings, spend and share of that year's total spend in percent.

    Year totals include filings without a registrant; they are one small
    aggregate joined back by year.
    """
    by_year = filings.groupBy("year").agg(F.sum("spend").alias("_year_total"))
    f = filings.where(F.col("registrant_name").isNotNull())
    a = f.groupBy(F.col("registrant_name").alias("registrant"), "year").agg(
        F.count(F.lit(1)).alias("filings"), F.sum("spend").alias("usd"))
    j = a.join(by_year, "year")
    return j.select(
        "registrant", "year", "filings", _dbl("usd").alias("spend"),
        F.when(F.col("_year_total") != 0,
               _dbl("usd") / _dbl("_year_total") * F.lit(100.0)).alias("share_pct"),
    )


def registrant_switching(filings: DataFrame) -> DataFrame:
    """Outside firms a company took on and dropped from one year to the next, with the spend moved.

    For each company and year whose previous year also has filings with a
    known registrant: firms new this year and their spend, firms used the
    year before but not this year and their spend that year, and firms kept.
    Works on (company, registrant, year) aggregates, so the year-to-year
    join is over firms, not filings.
    """
    f = filings.where(F.col("company").isNotNull() & F.col("registrant_name").isNotNull())
    per = f.groupBy("company", F.col("registrant_name").alias("r"), "year").agg(F.sum("spend").alias("usd"))
    years = per.select("company", "year").distinct()
    pairs = years.join(years.select("company", (F.col("year") + 1).alias("year")), ["company", "year"])
    cur = per.select("company", "r", "year", F.col("usd").alias("cur"))
    prev = per.select("company", "r", (F.col("year") + 1).alias("year"), F.col("usd").alias("prev"))
    both = cur.join(prev, ["company", "r", "year"], "full_outer").join(pairs, ["company", "year"], "left_semi")
    a = both.groupBy("company", "year").agg(
        F.count(F.when(F.col("prev").isNull(), F.lit(1))).alias("registrants_new"),
        F.count(F.when(F.col("cur").isNull(), F.lit(1))).alias("registrants_dropped"),
        F.count(F.when(F.col("cur").isNotNull() & F.col("prev").isNotNull(), F.lit(1))).alias("registrants_kept"),
        F.sum(F.when(F.col("prev").isNull(), F.col("cur"))).alias("_new"),
        F.sum(F.when(F.col("cur").isNull(), F.col("prev"))).alias("_dropped"),
    )
    return a.select(
        "company", "year", "registrants_new", "registrants_dropped", "registrants_kept",
        _dbl(F.coalesce(F.col("_new"), F.lit(0))).alias("spend_new"),
        _dbl(F.coalesce(F.col("_dropped"), F.lit(0))).alias("spend_dropped"),
    )
