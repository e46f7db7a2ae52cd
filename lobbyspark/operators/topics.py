"""Topic exposure: a keyword definition over issue text and an issue-code definition.

Both flags are column expressions evaluated where the rows are; every
report is then a flagged filter plus an aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyspark import params
from lobbyspark.functions import code_flag, code_list, is_missing_text, keyword_flag, keyword_hit
from lobbyspark.functions import round_half_even as rnd

MILLION = 1e6


def _dbl(c):
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def with_keyword_flag(filings: DataFrame, keywords: Sequence[str] = params.TOPIC_KEYWORDS,
                      name: str = "topic_flag") -> DataFrame:
    return filings.withColumn(name, keyword_flag("specific_issues", keywords))


def with_code_flag(filings: DataFrame, codes: Sequence[str] = params.TOPIC_CODES,
                   name: str = "topic_flag") -> DataFrame:
    return filings.withColumn(name, code_flag("issue_codes", codes))


def keyword_flags(filings: DataFrame, keywords: Sequence[str] = params.TOPIC_KEYWORDS) -> DataFrame:
    """One row per filing: whether its issue text mentions any topic keyword."""
    return filings.select("filing_uuid", keyword_flag("specific_issues", keywords).alias("topic_flag"))


def issue_code_flags(filings: DataFrame, codes: Sequence[str] = params.TOPIC_CODES) -> DataFrame:
    """One row per filing: whether it carries any topic issue code."""
    return filings.select("filing_uuid", code_flag("issue_codes", codes).alias("topic_flag"))


def keyword_exposure(filings: DataFrame, keywords: Sequence[str] = params.TOPIC_KEYWORDS,
                     sample_chars: int = params.EXPOSURE_SAMPLE_CAP) -> DataFrame:
    """Per company with a keyword-flagged filing: count, spend and a text sample.

    The sample is the text of the flagged filing earliest in the file; taking
    the minimum of (line_no, text) is an ordinary partial aggregate.
    """
    flagged = filings.where(F.col("company").isNotNull() & keyword_flag("specific_issues", keywords))
    a = flagged.groupBy("company").agg(
        F.count(F.lit(1)).alias("topic_filings"),
        F.sum("spend").alias("_usd"),
        F.min(F.struct("line_no", "specific_issues")).alias("_first"),
    )
    return a.select(
        "company", "topic_filings", _dbl("_usd").alias("topic_spend_usd"),
        F.substring(F.col("_first.specific_issues"), 1, sample_chars).alias("sample_issue"),
        rnd(_dbl("_usd") / MILLION, 2).alias("topic_spend_m"),
    )


def topic_trend(filings: DataFrame, codes: Sequence[str] = params.TOPIC_CODES) -> DataFrame:
    """Code-flagged spend per company, year and sector, in dollars and millions (2 places)."""
    known = filings.where(F.col("company").isNotNull() & F.col("sector").isNotNull()
                          & code_flag("issue_codes", codes))
    a = known.groupBy("company", "year", "sector").agg(F.sum("spend").alias("_usd"))
    return a.select("company", "year", "sector", _dbl("_usd").alias("spend"),
                    rnd(_dbl("_usd") / MILLION, 2).alias("spend_m"))


def topic_share(filings: DataFrame, codes: Sequence[str] = params.TOPIC_CODES) -> DataFrame:
    """Per company: total and code-flagged spend in millions, the share and the remainder.

    Share and remainder use the rounded millions, as the published dashboard does.
    """
    known = filings.where(F.col("company").isNotNull() & F.col("sector").isNotNull())
    flag = code_flag("issue_codes", codes)
    a = known.groupBy("company").agg(
        F.sum("spend").alias("_total"),
        F.sum(F.when(flag, F.col("spend"))).alias("_topic"),
    )
    total_m = rnd(_dbl("_total") / MILLION, 1)
    topic_m = rnd(_dbl(F.coalesce(F.col("_topic"), F.lit(0))) / MILLION, 1)
    b = a.select("company", total_m.alias("total_spend_m"), topic_m.alias("topic_spend_m"))
    return b.select(
        "company", "total_spend_m", "topic_spend_m",
        F.when(F.col("total_spend_m") != 0.0,
               rnd(F.col("topic_spend_m") / F.col("total_spend_m") * F.lit(100.0), 1)).alias("share_pct"),
        rnd(F.col("total_spend_m") - F.col("topic_spend_m"), 1).alias("non_topic_m"),
    )


def sector_topic_rollup(filings: DataFrame, codes: Sequence[str] = params.TOPIC_CODES) -> DataFrame:
    """Code-flagged spend in millions per sector and overall, as one rollup."""
    known = filings.where(F.col("company").isNotNull() & F.col("sector").isNotNull()
                          & code_flag("issue_codes", codes))
    per = known.groupBy("sector").agg(F.sum("spend").alias("_usd")).withColumn("is_total", F.lit(False))
    # Summed from the sectors; a total over nothing is a row as well.
    total = per.agg(F.coalesce(F.sum("_usd"), F.lit(0)).alias("_usd")).select(
        F.lit(None).cast("string").alias("sector"), "_usd", F.lit(True).alias("is_total"))
    return per.unionByName(total).select("sector", "is_total", rnd(_dbl("_usd") / MILLION, 1).alias("spend_m"))


def keyword_hits_by_term(filings: DataFrame,
                         keywords: Sequence[str] = params.TOPIC_KEYWORDS) -> DataFrame:
    """For each keyword: filings whose text contains it and their spend (0 when none).

    One scan computes every keyword's count and sum side by side; a stack
    then turns the single row into one row per keyword, in list order.
    """
    usable = ~is_missing_text("specific_issues")
    aggs = []
    for i, k in enumerate(keywords):
        hit = usable & keyword_hit("specific_issues", k)
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"_n{i}"))
        aggs.append(F.sum(F.when(hit, F.col("spend"))).alias(f"_s{i}"))
    wide = filings.agg(*aggs)
    rows = [
        F.struct(F.lit(i).alias("ord"), F.lit(k).alias("keyword"), F.col(f"_n{i}").alias("filings"),
                 _dbl(F.coalesce(F.col(f"_s{i}"), F.lit(0))).alias("spend"))
        for i, k in enumerate(keywords)
    ]
    long = wide.select(F.explode(F.array(*rows)).alias("r"))
    return long.select("r.keyword", "r.filings", "r.spend")


def topic_definition_agreement(filings: DataFrame,
                               keywords: Sequence[str] = params.TOPIC_KEYWORDS,
                               codes: Sequence[str] = params.TOPIC_CODES) -> DataFrame:
    """Filings and spend per combination of the keyword flag and the code flag."""
    f = filings.select(
        keyword_flag("specific_issues", keywords).alias("keyword_flag"),
        code_flag("issue_codes", codes).alias("code_flag"), "spend")
    a = f.groupBy("keyword_flag", "code_flag").agg(
        F.count(F.lit(1)).alias("filings"), F.sum("spend").alias("_usd"))
    return a.select("keyword_flag", "code_flag", "filings", _dbl("_usd").alias("spend"))


def issue_code_spend(filings: DataFrame) -> DataFrame:
    """Filings, spend and companies per issue code and year; each code gets the filing's whole spend."""
    e = filings.select("year", "company", "spend", F.explode(code_list("issue_codes")).alias("code"))
    a = e.groupBy("code", "year").agg(
        F.count(F.lit(1)).alias("filings"),
        F.sum("spend").alias("_usd"),
        F.countDistinct("company").alias("companies"),
    )
    return a.select("code", "year", "filings", _dbl("_usd").alias("spend"), "companies")


def issue_code_pairs(filings: DataFrame) -> DataFrame:
    """How often two codes are filed together, and the spend of those filings.

    Pairs are formed inside each filing's own short code list (a handful of
    codes), never across filings, then counted like any other key.
    """
    codes = code_list("issue_codes")
    pairs = F.flatten(F.transform(
        codes, lambda a: F.transform(F.filter(codes, lambda b: b > a),
                                     lambda b: F.struct(a.alias("code_a"), b.alias("code_b")))))
    e = filings.select("spend", F.explode(pairs).alias("p"))
    a = e.groupBy(F.col("p.code_a").alias("code_a"), F.col("p.code_b").alias("code_b")).agg(
        F.count(F.lit(1)).alias("filings"), F.sum("spend").alias("_usd"))
    return a.select("code_a", "code_b", "filings", _dbl("_usd").alias("spend"))
