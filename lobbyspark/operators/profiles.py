"""Company profiles, brief headers and prompts, and report rankings.

A profile gathers each company's totals, growth, top agencies, topic
exposure and a text sample.  Each part is a per-company aggregate, so the
profile is a chain of left joins between tables of one row per company; no
per-company loop and nothing collected to the driver.
"""

from __future__ import annotations

import re

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbyspark import params
from lobbyspark.functions import is_missing_text
from lobbyspark.functions import round_half_even as rnd
from lobbyspark.operators.agencies import top_agencies
from lobbyspark.operators.spend import annual_totals, growth_rates, lobbying_intensity, yoy_growth
from lobbyspark.operators.topics import keyword_exposure

MILLION = 1e6
#: What a profile reads of the filings.  Its parts each read them, so callers stage these columns once.
PROFILE_COLUMNS = ("company", "sector", "year", "spend", "specific_issues", "agencies", "line_no")


def _dbl(c):
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def company_profiles(filings: DataFrame, split_year: int = params.SPLIT_YEAR,
                     keywords: Sequence[str] = params.TOPIC_KEYWORDS,
                     sample_chars: int = params.PROFILE_SAMPLE_CAP,
                     top_k: int = params.TOP_AGENCIES) -> DataFrame:
    """One profile per company with a name.

    Defaults apply only to a company missing from a part: growth 0 and
    'UNKNOWN' when it has no growth row (a present null growth stays null),
    'N/A' without agencies, 0 and 0.0 without flagged filings, total 0.0
    without a sector.
    """
    named = filings.where(F.col("company").isNotNull())
    base = named.groupBy("company").agg(
        F.max("sector").alias("_sector"),
        F.min(F.when(~is_missing_text("specific_issues"),
                     F.struct("line_no", "specific_issues"))).alias("_sample"),
    )
    annual = annual_totals(filings)
    totals = annual.groupBy("company").agg(F.sum("usd").alias("_usd"))
    growth = growth_rates(annual, split_year).select(
        "company", "growth_pct", "signal", F.lit(True).alias("_has_growth"))
    tops = top_agencies(filings, top_k)
    expo = keyword_exposure(filings, keywords).select("company", "topic_filings", "topic_spend_m")
    j = (base.join(totals, "company", "left").join(growth, "company", "left")
         .join(tops, "company", "left").join(expo, "company", "left"))
    has_growth = F.col("_has_growth").isNotNull()
    return j.select(
        "company",
        F.coalesce(F.col("_sector"), F.lit(params.SIGNAL_UNKNOWN)).alias("sector"),
        rnd(F.coalesce(_dbl("_usd"), F.lit(0.0)) / MILLION, 1).alias("total_spend_m"),
        F.when(has_growth, F.col("growth_pct")).otherwise(F.lit(0.0)).alias("growth_pct"),
        F.when(has_growth, F.col("signal")).otherwise(F.lit(params.SIGNAL_UNKNOWN)).alias("signal"),
        F.coalesce(F.col("top_agencies"), F.lit("N/A")).alias("top_agencies"),
        F.coalesce(F.col("topic_filings"), F.lit(0)).cast("long").alias("topic_filings"),
        F.coalesce(F.col("topic_spend_m"), F.lit(0.0)).alias("topic_spend_m"),
        F.coalesce(F.substring(F.col("_sample.specific_issues"), 1, sample_chars),
                   F.lit("")).alias("sample_issue"),
    )


def brief_header(filings: DataFrame, split_year: int = params.SPLIT_YEAR) -> DataFrame:
    """Header fields of each company brief: upper-case name, sector, total, signal, latest year-on-year %."""
    annual = annual_totals(filings)
    per = annual.groupBy("company").agg(F.max("sector").alias("sector"), F.sum("usd").alias("_usd"))
    sig = growth_rates(annual, split_year).select("company", "signal")
    latest = yoy_growth(annual).groupBy("company").agg(
        F.max(F.struct("year", "yoy_pct")).alias("_last"))
    j = per.join(sig, "company", "left").join(latest, "company", "left")
    return j.select(
        "company", F.upper("company").alias("company_upper"), "sector",
        rnd(_dbl("_usd") / MILLION, 1).alias("total_spend_m"), "signal",
        F.col("_last.yoy_pct").alias("latest_yoy_pct"),
    )


# A reader must be able to trace each sentence of a briefing to a figure, so the
# figures come first, each under a key, and the task refers to the keys.
BRIEF_TEMPLATE = """\
company={company}; sector={sector}; signal={signal}
spend_musd={total_spend_m}; growth_pct={growth_pct}; growth_from={split_year}
bodies={top_agencies}
topic_filings={topic_filings}; topic_spend_musd={topic_spend_m}
excerpt={sample_issue}

Draft a memo for someone who meets this company next week. Cite the key behind every claim, \
and list the keys marked n/a as open questions."""


def _num_text(c, fmt: str, missing: str = "n/a"):
    return F.when(c.isNull(), F.lit(missing)).otherwise(F.format_string(fmt, c))


def brief_prompts(profiles: DataFrame, split_year: int = params.SPLIT_YEAR,
                  template: str = BRIEF_TEMPLATE) -> DataFrame:
    """One prompt text per profile: ``template`` with each ``{field}`` filled in, nulls as 'n/a'."""
    formats = {"total_spend_m": "%.1f", "growth_pct": "%+.1f", "topic_filings": "%d", "topic_spend_m": "%.2f"}
    fields = {name: _num_text(F.col(name), fmt) for name, fmt in formats.items()}
    fields |= {name: F.coalesce(F.col(name), F.lit("n/a"))
               for name in ("company", "sector", "signal", "top_agencies", "sample_issue")}
    fields["split_year"] = F.lit(str(split_year))
    # Split at the placeholders, so that braces inside a value stay as they are.
    parts = re.split(r"\{(\w+)\}", template)
    filled = F.concat(*(fields[part] if i % 2 else F.lit(part) for i, part in enumerate(parts)))
    return profiles.select("company", filled.alias("prompt"))


def first_seen_company(filings: DataFrame) -> DataFrame:
    """Exactly one row: the company of the earliest filing in file order that has a company."""
    first = filings.where(F.col("company").isNotNull()).agg(
        F.min(F.struct("line_no", "company")).alias("_f"))
    return first.select(F.col("_f.company").alias("company"), F.col("_f.line_no").alias("line_no"))


def ranked_reports(filings: DataFrame, split_year: int = params.SPLIT_YEAR,
                   keywords: Sequence[str] = params.TOPIC_KEYWORDS) -> DataFrame:
    """Companies ranked within the growth, topic and intensity reports (largest first, nulls last)."""
    annual = annual_totals(filings)
    g = growth_rates(annual, split_year).select(
        F.lit("growth").alias("report"), "company", F.col("growth_pct").alias("value"))
    t = keyword_exposure(filings, keywords).select(
        F.lit("topic").alias("report"), "company", F.col("topic_spend_usd").alias("value"))
    i = lobbying_intensity(filings).select(
        F.lit("intensity").alias("report"), "company", F.col("spend_per_filing_k").alias("value"))
    u = g.unionByName(t).unionByName(i)
    w = Window.partitionBy("report").orderBy(F.col("value").desc_nulls_last(), F.col("company").asc())
    return u.select("report", "company", "value", F.row_number().over(w).cast("int").alias("rank"))
