"""Spend reports over loaded filings.

Money is summed as exact decimals and cast to double only at the end, so a
total does not depend on how Spark split the rows.  Every report aggregates
before it looks across rows: windows (year-on-year, percentiles) run over
per-company aggregates, never over raw filings partitioned by a hot company.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbyspark import params
from lobbyspark.functions import round_half_even as rnd
from lobbyspark.session import checkpoint_dir, stage

MILLION = 1e6


def _dbl(c):
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def annual_totals(filings: DataFrame) -> DataFrame:
    """Exact spend per (company, year, sector) over filings whose company and sector are known.

    Columns: company, year, sector, usd (decimal).  Years without filings have no row.
    """
    known = filings.where(F.col("company").isNotNull() & F.col("sector").isNotNull())
    return known.groupBy("company", "year", "sector").agg(F.sum("spend").alias("usd"))


def annual_spend(filings: DataFrame) -> DataFrame:
    """Annual spend per company, year and sector, in dollars and in millions (2 places)."""
    a = annual_totals(filings)
    return a.select(
        "company", "year", "sector",
        _dbl("usd").alias("annual_spend_usd"),
        rnd(_dbl("usd") / MILLION, 2).alias("annual_spend_m"),
    )


def growth_signal(growth, pre=None, post=None,
                  high: float = params.HIGH_URGENCY_ABOVE,
                  elevated: float = params.ELEVATED_ABOVE):
    """Signal from rounded growth; a zero baseline followed by positive spend counts as high urgency."""
    sig = (
        F.when(growth > F.lit(high), F.lit(params.SIGNAL_HIGH))
        .when(growth > F.lit(elevated), F.lit(params.SIGNAL_ELEVATED))
    )
    if pre is not None and post is not None:
        sig = sig.when(growth.isNull() & (pre == F.lit(0.0)) & (post > F.lit(0.0)),
                       F.lit(params.SIGNAL_HIGH))
    return sig.otherwise(F.lit(params.SIGNAL_STABLE))


def period_means(annual: DataFrame, split_year: int = params.SPLIT_YEAR) -> DataFrame:
    """Mean annual spend before and from the split year, over the years present (gaps are not zero).

    One pass per company: both periods are conditional aggregates, which
    keeps companies seen in only one period (a full outer join in effect).
    """
    before = F.col("year") < F.lit(split_year)
    agg = annual.groupBy("company").agg(
        F.sum(F.when(before, F.col("usd"))).alias("_pre_sum"),
        F.count(F.when(before, F.lit(1))).alias("_pre_n"),
        F.sum(F.when(~before, F.col("usd"))).alias("_post_sum"),
        F.count(F.when(~before, F.lit(1))).alias("_post_n"),
        F.min("year").alias("first_year"),
    )
    return agg.select(
        "company", "first_year",
        F.when(F.col("_pre_n") > 0, _dbl("_pre_sum") / F.col("_pre_n")).alias("pre_avg"),
        F.when(F.col("_post_n") > 0, _dbl("_post_sum") / F.col("_post_n")).alias("post_avg"),
    )


def growth_rates(annual: DataFrame, split_year: int = params.SPLIT_YEAR) -> DataFrame:
    """Before/after means, growth in percent (1 place) and its signal, per company with annual rows.

    Columns: company, pre_avg, post_avg, growth_pct, signal, first_year.
    """
    m = period_means(annual, split_year)
    pre, post = F.col("pre_avg"), F.col("post_avg")
    growth = F.when(pre.isNotNull() & post.isNotNull() & (pre != F.lit(0.0)),
                    rnd((post - pre) / pre * F.lit(100.0), 1))
    return m.withColumn("growth_pct", growth).withColumn(
        "signal", growth_signal(F.col("growth_pct"), pre, post))


def emerging_signal(annual: DataFrame, split_year: int = params.SPLIT_YEAR) -> DataFrame:
    """Growth signal, but companies with no annual row before the split year are 'EMERGING PRESENCE'."""
    g = growth_rates(annual, split_year)
    return g.select(
        "company",
        F.when(F.col("pre_avg").isNull(), F.lit(params.SIGNAL_EMERGING))
        .otherwise(F.col("signal")).alias("signal"),
    )


def yoy_growth(annual: DataFrame) -> DataFrame:
    """Change on the previous year in percent (1 place) from unrounded dollars.

    Null when the company has no row for the year before or that year sums
    to 0.  The window runs over annual rows (a few per company), not filings.
    """
    w = Window.partitionBy("company").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_usd = F.lag("usd").over(w)
    a = annual.select("company", "year", "usd", prev_year.alias("_py"), prev_usd.alias("_pu"))
    ok = (F.col("_py") == F.col("year") - 1) & (F.col("_pu") != 0)
    return a.select(
        "company", "year",
        _dbl("usd").alias("annual_spend_usd"),
        F.when(ok, rnd((_dbl("usd") - _dbl("_pu")) / _dbl("_pu") * F.lit(100.0), 1)).alias("yoy_pct"),
    )


def annualize_partial_year(annual: DataFrame, partial_year: int = params.PARTIAL_YEAR,
                           periods_seen: int = params.PERIODS_SEEN,
                           periods_per_year: int = params.PERIODS_PER_YEAR) -> DataFrame:
    """Run rate of the partial year: its spend in millions (1 place), scaled to a full year.

    The rounded figure is scaled, as the published briefs do; the run rate
    never feeds growth or year-on-year figures.
    """
    spend_m = rnd(_dbl("usd") / MILLION, 1)
    a = annual.where(F.col("year") == F.lit(partial_year)).groupBy("company").agg(
        F.sum("usd").alias("usd"))
    return a.select("company", spend_m.alias("spend_m")).withColumn(
        "run_rate_m", F.col("spend_m") * F.lit(periods_per_year) / F.lit(periods_seen))


def spend_pivot(annual: DataFrame, years: Sequence[int] = params.YEARS) -> DataFrame:
    """Company by year matrix of annual spend in millions (2 places, then 1 place); gaps stay null.

    The years are passed explicitly, so the pivot is one hash aggregate with
    no extra pass to discover them.
    """
    cell = rnd(rnd(_dbl("usd") / MILLION, 2), 1)
    p = annual.select("company", "year", cell.alias("m")).groupBy("company").pivot(
        "year", list(years)).agg(F.first("m"))
    return p.select("company", *[F.col(str(y)).alias(f"y{y}") for y in years])


def lobbying_intensity(filings: DataFrame) -> DataFrame:
    """Per company: filings, total spend and spend per filing in thousands (1 place)."""
    a = filings.where(F.col("company").isNotNull()).groupBy("company").agg(
        F.count(F.lit(1)).alias("total_filings"), F.sum("spend").alias("_usd"))
    return a.select(
        "company", "total_filings", _dbl("_usd").alias("total_spend"),
        rnd(_dbl("_usd") / F.col("total_filings") / F.lit(1000.0), 1).alias("spend_per_filing_k"),
    )


def company_totals(filings: DataFrame) -> DataFrame:
    """Total spend in millions (1 place) per company, ranked by the unrounded total.

    The rank window runs over one row per company after aggregation.
    """
    a = filings.where(F.col("company").isNotNull()).groupBy("company").agg(
        F.sum("spend").alias("_usd"))
    w = Window.orderBy(F.col("_usd").desc(), F.col("company").asc())
    return a.select(
        "company", rnd(_dbl("_usd") / MILLION, 1).alias("spend_m"),
        F.row_number().over(w).alias("rank"),
    )


def dataset_summary(filings: DataFrame) -> DataFrame:
    """One row: filings, distinct companies, first and last year, total spend in millions."""
    return filings.agg(
        F.count(F.lit(1)).alias("filings"),
        F.countDistinct("company").alias("companies"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        rnd(_dbl(F.sum("spend")) / MILLION, 1).alias("total_spend_m"),
    )


def sector_annual_spend(filings: DataFrame) -> DataFrame:
    """Spend per sector and year with the companies and filings behind it."""
    known = filings.where(F.col("company").isNotNull() & F.col("sector").isNotNull())
    a = known.groupBy("sector", "year").agg(
        F.sum("spend").alias("_usd"),
        F.countDistinct("company").alias("companies"),
        F.count(F.lit(1)).alias("filings"),
    )
    return a.select(
        "sector", "year", _dbl("_usd").alias("spend_usd"),
        rnd(_dbl("_usd") / MILLION, 2).alias("spend_m"), "companies", "filings",
    )


def quarterly_spend(filings: DataFrame) -> DataFrame:
    """Filings and spend per company, year and reporting period; a null period is its own group."""
    a = filings.where(F.col("company").isNotNull()).groupBy("company", "year", "filing_period").agg(
        F.count(F.lit(1)).alias("filings"), F.sum("spend").alias("_usd"))
    return a.select("company", "year", "filing_period", "filings", _dbl("_usd").alias("spend"))


def period_coverage(filings: DataFrame) -> DataFrame:
    """Per company and year: distinct reporting periods present, filings and spend."""
    a = filings.where(F.col("company").isNotNull()).groupBy("company", "year").agg(
        F.countDistinct("filing_period").alias("periods"),
        F.count(F.lit(1)).alias("filings"),
        F.sum("spend").alias("_usd"),
    )
    return a.select("company", "year", "periods", "filings", _dbl("_usd").alias("spend"))


def _rank_at(n, pct: int):
    """1-based rank ceil(pct/100 * n) in exact integer arithmetic."""
    return ((n * F.lit(pct) + F.lit(99)) / F.lit(100)).cast("long")


def spend_percentiles(filings: DataFrame, percents: Sequence[int] = (50, 90), buckets: int = 100) -> DataFrame:
    """Exact percentiles of spend per filing for each company, plus count, max and mean.

    pXX is the value at 1-based rank ceil(XX/100 * n) of the sorted values.
    The selection is exact but never sorts a whole company in one task:

    1. filings are counted per (company, amount), combined map-side;
    2. a quantile summary per company cuts its distinct amounts into
       ``buckets`` ranges of about equal size;
    3. prefix counts over the buckets (at most ``buckets`` rows per company)
       locate the bucket holding each target rank;
    4. only those buckets are ranked exactly, each holding about 1/buckets
       of the company's amounts.

    A company holding a third of all filings is thus ranked in slices.
    """
    f = filings.where(F.col("company").isNotNull()).select("company", "spend")
    checkpoint_dir(filings.sparkSession)
    counts = stage(f.groupBy("company", "spend").agg(F.count(F.lit(1)).alias("_c")))
    # Everything below reads this one checkpointed aggregate of distinct
    # amounts, so the filings are read once.  Cuts split each company's distinct amounts,
    # which is what bounds every later sort.
    probs = [i / buckets for i in range(1, buckets)]
    cuts = counts.groupBy("company").agg(
        F.percentile_approx(F.col("spend").cast("double"), probs, 10000).alias("_cuts"),
        F.sum("_c").alias("_n"),
        F.max("spend").alias("_max"),
        F.sum(F.col("spend") * F.col("_c")).alias("_sum"),
    )
    placed = counts.join(cuts.select("company", "_cuts"), "company").select(
        "company", "spend", "_c",
        F.size(F.filter("_cuts", lambda b: b < F.col("spend").cast("double"))).alias("_b"))
    per_bucket = placed.groupBy("company", "_b").agg(F.sum("_c").alias("_nb"))
    w = Window.partitionBy("company").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix = per_bucket.withColumn("_upto", F.sum("_nb").over(w)).join(
        cuts.select("company", "_n"), "company")
    targets = None
    for p in percents:
        t = prefix.where((F.col("_upto") >= _rank_at(F.col("_n"), p))
                         & (F.col("_upto") - F.col("_nb") < _rank_at(F.col("_n"), p))).select(
            "company", "_b", F.lit(p).alias("_p"),
            (_rank_at(F.col("_n"), p) - (F.col("_upto") - F.col("_nb"))).alias("_rank_in"))
        targets = t if targets is None else targets.unionByName(t)
    inside = placed.join(targets.select("company", "_b").distinct(), ["company", "_b"])
    wb = Window.partitionBy("company", "_b").orderBy("spend").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("_cum", F.sum("_c").over(wb))
    picked = ranked.join(targets, ["company", "_b"]).where(
        (F.col("_cum") >= F.col("_rank_in")) & (F.col("_cum") - F.col("_c") < F.col("_rank_in"))).select(
        "company", "_p", "spend")
    values = picked.groupBy("company").pivot("_p", list(percents)).agg(F.first("spend"))
    out = cuts.join(values, "company", "left")
    return out.select(
        "company", F.col("_n").alias("filings"),
        *[_dbl(F.col(str(p))).alias(f"p{p}") for p in percents],
        _dbl("_max").alias("max_spend"),
        (_dbl("_sum") / F.col("_n")).alias("mean_spend"),
    )


def spend_outliers(filings: DataFrame, min_filings: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Filings whose spend exceeds their company's mean by more than ``sigmas`` population deviations.

    Per-company statistics are one aggregate; joining them back is a join
    against one row per company, which AQE turns into a broadcast.
    """
    f = filings.where(F.col("company").isNotNull()).select(
        "filing_uuid", "company", "year", _dbl("spend").alias("spend"), F.col("spend").alias("_dec"))
    stats = f.groupBy("company").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_dec").alias("_sum"),
        F.stddev_pop("spend").alias("_sd"),
    ).where((F.col("_n") >= min_filings) & (F.col("_sd") > 0)).select(
        F.col("company").alias("_company"), (_dbl("_sum") / F.col("_n")).alias("_mean"), "_sd")
    j = f.join(stats, f["company"] == stats["_company"])
    out = j.where(F.col("spend") > F.col("_mean") + F.lit(sigmas) * F.col("_sd"))
    return out.select("filing_uuid", "company", "year", "spend",
                      ((F.col("spend") - F.col("_mean")) / F.col("_sd")).alias("z"))


def spend_trend_slope(annual: DataFrame) -> DataFrame:
    """Least-squares slope of annual spend on year, dollars per year, for companies with two or more years."""
    a = annual.groupBy("company", "year").agg(F.sum("usd").alias("usd"))
    g = a.groupBy("company").agg(
        F.count(F.lit(1)).alias("years"),
        F.regr_slope(_dbl("usd"), F.col("year").cast("double")).alias("slope_usd"),
    )
    return g.where(F.col("years") >= 2)
