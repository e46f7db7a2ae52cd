"""Rank of lobbying firms by their place in the network of companies and firms.

The score of a node is what reaches it when each node passes on 85% of its score to
its neighbours, in proportion to spend, and all nodes share the rest equally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbyspark.operators.statements import dollars, standing_reports
from lobbyspark.session import stage

PASSED_ON = 0.85
#: Each step goes further than the plain one, by the factor that suits a network of two kinds of nodes best.
STRIDE = 2 / (1 + (1 - PASSED_ON ** 2) ** 0.5)
#: Steps between two checkpoints, and the relative change of any score at which they end.
STEPS, TOLERANCE = 4, 1e-7


def firm_influence(reports: DataFrame) -> DataFrame:
    """Per outside firm: score, clients and their spend through it.

    Only standing reports with a positive total link a company and a firm; a company
    that files for itself, in any case of letters, does not.
    """
    outside = standing_reports(reports).where("lower(company) != lower(registrant_name)")
    company, firm = Window.partitionBy("company"), Window.partitionBy("firm")
    spend = F.col("spend").cast("double")
    links = stage(outside.groupBy("company", F.col("registrant_name").alias("firm")).agg(dollars(F.col("spend")).alias("spend")).where("spend > 0"))
    nodes = sum(links.select(c).distinct().count() for c in ("company", "firm"))
    share = (1 - PASSED_ON) / max(nodes, 1)
    # Each link carries the scores of both its ends.
    scored = links.select("*", (spend / F.sum(spend).over(company)).alias("to_firm"), (spend / F.sum(spend).over(firm)).alias("to_company"),
                          F.lit(1 / max(nodes, 1)).alias("company_score"), F.lit(1 / max(nodes, 1)).alias("firm_score"))

    def moved(score: str, received, ends):
        return (1 - STRIDE) * F.col(score) + STRIDE * (share + PASSED_ON * F.sum(received).over(ends))

    change = 1.0
    while change > TOLERANCE:
        for _ in range(STEPS):
            scored = scored.withColumn("before", F.col("firm_score")).withColumn(
                "company_score", moved("company_score", F.col("to_company") * F.col("firm_score"), company)).withColumn(
                "firm_score", moved("firm_score", F.col("to_firm") * F.col("company_score"), firm))
        scored = stage(scored)
        change = scored.agg(F.max(F.abs(F.col("firm_score") / F.col("before") - 1))).first()[0] or 0.0
    return scored.groupBy("firm").agg(F.max("firm_score").alias("score"), F.count("*").alias("clients"), dollars(F.col("spend")).alias("spend"))
