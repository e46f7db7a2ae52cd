"""Joins on keys that may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key counts as heavy above this share of all rows, so there are at most 10,000 heavy keys.
HEAVY_PARTS = 10_000


def attach(rows: DataFrame, facts: DataFrame, key: str, copies: str, id_column: str) -> DataFrame:
    """``rows`` with a struct ``found`` of what ``facts`` knows about each row's key, or null.

    ``key`` is a string column in both and is unique in ``facts``, whose column
    ``copies`` says how many rows have it.  The facts of heavy keys go to every
    task, so their rows stay where they are; all other keys are small and meet by
    a shuffle.  ``facts`` is read twice and should be staged.
    """
    total = facts.agg(F.sum(copies)).first()[0] or 0
    named = facts.select(key, F.struct(*(c for c in facts.columns if c != key)).alias("light"))
    heavy = F.col(f"light.{copies}") * HEAVY_PARTS > total
    served = rows.join(F.broadcast(named.where(heavy).withColumnRenamed("light", "heavy")), key, "left")
    # Rows already served meet nothing, and spread over the tasks by their ids.
    apart = F.when(F.col("heavy").isNull(), F.col(key)).otherwise(F.concat_ws(" ", F.lit("served"), F.col(id_column)))
    return served.withColumn(key, apart).join(named.where(~heavy), key, "left").select(
        *(c for c in rows.columns if c != key), F.coalesce("heavy", "light").alias("found"))
