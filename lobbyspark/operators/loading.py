"""Loading the flat filing export as every report reads it.

The export repeats some filing ids (exact copies, and the same filing under a
second company).  Loading keeps, per ``filing_uuid``, the row with the
smallest ``line_no`` (the earliest in the file), reads spend and year
leniently, drops rows whose year cannot be read, and attaches the sector.

The one shuffle is the hash exchange on ``filing_uuid`` for the first-row
pick; Catalyst prunes the export down to the columns a report uses before
that exchange.  The sector dimension is joined by company; the planner
broadcasts it when its size statistics are under the broadcast threshold and
falls back to a shuffled join otherwise, with AQE splitting a hot company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbyspark.functions import parse_decimal, parse_year

# Columns of a loaded filing.
LOADED_COLUMNS = (
    "filing_uuid", "year", "filing_period", "company", "sector", "spend",
    "client_name_raw", "registrant_name", "issue_codes", "specific_issues",
    "agencies", "line_no",
)


def first_row_per_filing(exports: DataFrame) -> DataFrame:
    """Per ``filing_uuid``, the row with the smallest ``line_no``.

    Rows that share a ``line_no`` are identical copies, so any of them will do.
    """
    w = Window.partitionBy("filing_uuid").orderBy(F.col("line_no").asc())
    return exports.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def typed_filings(exports: DataFrame) -> DataFrame:
    """First row per filing with ``spend`` (exact decimal, junk or missing as 0) and ``year`` (null if unreadable)."""
    first = first_row_per_filing(exports)
    return first.withColumn(
        "spend", F.coalesce(parse_decimal("lobbying_spend"), F.lit(0).cast("decimal(38,6)"))
    ).withColumn("year", parse_year("filing_year"))


def attach_sector(filings: DataFrame, sectors: DataFrame) -> DataFrame:
    """Left join the sector by exact company; unknown companies get a null sector."""
    dim = sectors.select(F.col("company").alias("_sector_company"), "sector")
    joined = filings.join(dim, filings["company"] == dim["_sector_company"], "left")
    return joined.drop("_sector_company")


def load_filings(exports: DataFrame, sectors: DataFrame) -> DataFrame:
    """The loaded filings: one row per filing id with a readable year, typed and labelled by sector."""
    typed = typed_filings(exports).where(F.col("year").isNotNull())
    return attach_sector(typed, sectors).select(*LOADED_COLUMNS)


def year_rejects(exports: DataFrame) -> DataFrame:
    """First rows per filing id whose year cannot be read; they never reach the reports."""
    typed = typed_filings(exports)
    return typed.where(F.col("year").isNull()).select(
        "filing_uuid", "filing_year", "company", "line_no",
        F.lit("bad_year").alias("reason"),
    )


def spend_double(c: str = "spend"):
    """Exact decimal money as the double the reports return."""
    return F.col(c).cast("double")
