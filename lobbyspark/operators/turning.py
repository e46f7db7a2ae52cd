"""The quarter in which a company's spending level changed most."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Quarters that each reporting period covers; the spend of longer ones is divided equally.
PERIOD_QUARTERS = {
    "first_quarter": (1,), "second_quarter": (2,), "third_quarter": (3,), "fourth_quarter": (4,),
    "mid_year": (1, 2), "year_end": (3, 4),
}
TURN = "company string, turn_year int, turn_quarter int, before_avg double, after_avg double, quarters bigint"


def quarterly_series(filings: DataFrame) -> DataFrame:
    """Spend per company and quarter that has filings, in halves of a millionth of a dollar."""
    cases = [F.when(F.col("filing_period") == period, F.array(*map(F.lit, quarters))) for period, quarters in PERIOD_QUARTERS.items()]
    halves = F.col("spend") * 2_000_000 / F.size("covered")
    return (filings.where("company IS NOT NULL").withColumn("covered", F.coalesce(*cases)).where("covered IS NOT NULL")
            .select("company", "year", F.explode("covered").alias("quarter"), halves.cast("decimal(38,0)").alias("part"))
            .groupBy("company", "year", "quarter").agg(F.sum("part").alias("spend")))


def best_split(spends: list[int]) -> int:
    """How many leading values to part from the rest, so that all lie closest to their side's mean; ties to the fewest.

    The squared distances add up to the sum of all squares less, for each side, the
    square of its sum over its length.  So the largest sum of the latter wins.
    """
    total, before, best, at = sum(spends), 0, None, 0
    for n, value in enumerate(spends[:-1], 1):
        before += value
        gain = Fraction(before * before, n) + Fraction((total - before) ** 2, len(spends) - n)
        if best is None or gain > best:
            best, at = gain, n
    return at


def turning_quarters(filings: DataFrame) -> DataFrame:
    """Per company with at least two quarters, the first quarter of its new spending level.

    A company has at most four rows a year here, so its series fits a task however
    many filings lie behind it.
    """
    def turn(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(["year", "quarter"])
        spends = [int(x) for x in series["spend"]]
        if len(spends) < 2:
            return pd.DataFrame(columns=["company", "turn_year", "turn_quarter", "before_avg", "after_avg", "quarters"])
        n = best_split(spends)
        means = [float(Fraction(sum(side), 2_000_000 * len(side))) for side in (spends[:n], spends[n:])]
        first = series.iloc[n]
        return pd.DataFrame([(first["company"], first["year"], first["quarter"], *means, len(spends))],
                            columns=["company", "turn_year", "turn_quarter", "before_avg", "after_avg", "quarters"])

    return quarterly_series(filings).groupBy("company").applyInPandas(turn, TURN)
