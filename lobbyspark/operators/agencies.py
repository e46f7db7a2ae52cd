"""Agency targeting: which government bodies each company lobbies, credited with spend.

Each agency named on a filing is credited the filing's whole spend, so
agency totals can exceed company totals.  Agency lists are exploded where
the rows are (a generator, no shuffle); everything after is an aggregate on
(company, agency) or (agency, ...), whose partial aggregation keeps the
shuffle to one row per key per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbyspark import params
from lobbyspark.functions import agency_list, code_list
from lobbyspark.session import checkpoint_dir, stage


def _dbl(c):
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def explode_agencies(filings: DataFrame) -> DataFrame:
    """One row per kept agency entry of a filing with a company; repeated entries stay repeated."""
    f = filings.where(F.col("company").isNotNull())
    return f.select("filing_uuid", "company", "sector",
                    F.explode(agency_list("agencies")).alias("agency"),
                    _dbl("spend").alias("spend"))


def agency_credit(filings: DataFrame) -> DataFrame:
    """Exact credited spend per (company, agency), each entry counted once per mention."""
    f = filings.where(F.col("company").isNotNull()).select(
        "company", "spend", F.explode(agency_list("agencies")).alias("agency"))
    return f.groupBy("company", "agency").agg(F.sum("spend").alias("usd"))


def agency_spend(filings: DataFrame) -> DataFrame:
    """Credited spend per company and agency."""
    return agency_credit(filings).select("company", "agency", _dbl("usd").alias("spend"))


def top_agencies(filings: DataFrame, k: int = params.TOP_AGENCIES) -> DataFrame:
    """Per company: up to ``k`` agencies with most credited spend, ties by name, joined by ', '.

    The rank window runs over (company, agency) aggregates and Spark limits
    each group before sorting it (WindowGroupLimit).
    """
    credit = agency_credit(filings)
    w = Window.partitionBy("company").orderBy(F.col("usd").desc(), F.col("agency").asc())
    top = credit.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    g = top.groupBy("company").agg(F.sort_array(F.collect_list(F.struct("_r", "agency"))).alias("_l"))
    return g.select("company", F.array_join(F.transform("_l", lambda x: x["agency"]), ", ").alias(
        "top_agencies"))


def agency_reach(filings: DataFrame) -> DataFrame:
    """Per agency: distinct companies and filings naming it, and their spend counted once per filing."""
    f = filings.select("company", "spend",
                       F.explode(F.array_distinct(agency_list("agencies"))).alias("agency"))
    a = f.groupBy("agency").agg(
        F.countDistinct("company").alias("companies"),
        F.count(F.lit(1)).alias("filings"),
        F.sum("spend").alias("_usd"),
    )
    return a.select("agency", "companies", "filings", _dbl("_usd").alias("spend"))


def agency_year_trend(filings: DataFrame) -> DataFrame:
    """Per agency and year: filings naming it and their spend, each filing once."""
    f = filings.select("year", "spend",
                       F.explode(F.array_distinct(agency_list("agencies"))).alias("agency"))
    a = f.groupBy("agency", "year").agg(F.count(F.lit(1)).alias("filings"), F.sum("spend").alias("_usd"))
    return a.select("agency", "year", "filings", _dbl("_usd").alias("spend"))


def issue_agency_spend(filings: DataFrame) -> DataFrame:
    """Per (issue code, agency): filings naming both, their spend once per filing, and companies.

    Each filing pairs its own distinct codes with its own distinct agencies (a
    handful of each), so the exploded rows grow with the filings and never
    pair rows of different filings.  The aggregate then shuffles one partial
    row per key per task; the key space is codes x agencies, a bounded
    vocabulary, so even a company holding a third of all filings adds no
    hot task.
    """
    agencies = F.array_distinct(agency_list("agencies"))
    pairs = F.flatten(F.transform(code_list("issue_codes"), lambda c: F.transform(
        agencies, lambda a: F.struct(c.alias("code"), a.alias("agency")))))
    e = filings.select("company", "spend", F.explode(pairs).alias("p"))
    a = e.groupBy(F.col("p.code").alias("code"), F.col("p.agency").alias("agency")).agg(
        F.count(F.lit(1)).alias("filings"),
        F.sum("spend").alias("_usd"),
        F.countDistinct("company").alias("companies"),
    )
    return a.select("code", "agency", "filings", _dbl("_usd").alias("spend"), "companies")


def company_agency_similarity(filings: DataFrame, k: int = 3) -> DataFrame:
    """For each company, the ``k`` other companies whose agency spend vectors are most alike (cosine).

    Dot products come from joining the (company, agency) credit table with
    itself on agency: a sparse matrix product over aggregates, whose size is
    companies x agencies, not filings.  Companies that share no agency have
    similarity 0; those are filled from the first few companies by name
    (k + 1 of them, plus one per negative neighbour), so no
    company-by-company cross product is formed.  The self-join on agency
    pairs the companies naming one agency; its size is bounded by the
    company dimension, not by the number of filings.
    """
    # One pass over the filings: credited spend per (company, agency), plus a
    # row with a null agency for every company, so companies without agencies
    # are still candidates.  The result is small (companies x agencies) and is
    # checkpointed, because every later step reads it.
    checkpoint_dir(filings.sparkSession)
    named = filings.where(F.col("company").isNotNull()).select(
        "company", "spend", F.explode(F.concat(
            F.coalesce(agency_list("agencies"), F.array().cast("array<string>")),
            F.array(F.lit(None).cast("string")))).alias("agency"))
    table = stage(named.groupBy("company", "agency").agg(F.sum("spend").alias("usd")))
    credit = table.where(F.col("agency").isNotNull()).select("company", "agency", _dbl("usd").alias("v"))
    companies = table.select("company").distinct()
    norms = credit.groupBy("company").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm"))

    left = credit.select(F.col("company").alias("a"), "agency", F.col("v").alias("va"))
    right = credit.select(F.col("company").alias("b"), "agency", F.col("v").alias("vb"))
    dots = left.join(right, "agency").where(F.col("a") != F.col("b")).groupBy("a", "b").agg(
        F.sum(F.col("va") * F.col("vb")).alias("dot"))
    na = norms.select(F.col("company").alias("a"), F.col("norm").alias("na"))
    nb = norms.select(F.col("company").alias("b"), F.col("norm").alias("nb"))
    sims = dots.join(na, "a").join(nb, "b").select(
        "a", "b",
        F.when((F.col("na") == 0) | (F.col("nb") == 0), F.lit(0.0))
        .otherwise(F.col("dot") / (F.col("na") * F.col("nb"))).alias("similarity"))

    # Zero-similarity fillers.  A company's best zero-similarity others are
    # the first names outside itself and its neighbours; they lie among the
    # first k + 1 + (most negative neighbours of any company) names overall.
    most_negative = sims.where(F.col("similarity") < 0).groupBy("a").count().agg(
        F.max("count")).first()[0] or 0
    # That short list (bounded by k and the neighbour count, not by the data)
    # is exploded on every company row, so no join is needed.
    first_names = [r.company for r in companies.orderBy("company").limit(k + 1 + int(most_negative)).collect()]
    names = F.array(*[F.lit(n) for n in first_names]) if first_names else F.array().cast("array<string>")
    fillers = companies.select(F.col("company").alias("a"), F.explode(names).alias("b")).where(
        F.col("a") != F.col("b")).select("a", "b", F.lit(0.0).alias("similarity"))
    cand = sims.unionByName(fillers.join(sims, ["a", "b"], "left_anti"))

    w = Window.partitionBy("a").orderBy(F.col("similarity").desc(), F.col("b").asc())
    ranked = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("a").alias("company"), F.col("b").alias("other"), "similarity",
                         F.col("rank").cast("int").alias("rank"))
