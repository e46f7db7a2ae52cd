"""Data-quality audits over the raw export, before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyspark.functions import NUMBER_PATTERN, is_missing_text, parse_decimal, trim_ws

EXPORT_VALUE_COLUMNS = (
    "filing_uuid", "filing_year", "filing_period", "company", "client_name_raw",
    "registrant_name", "lobbying_spend", "issue_codes", "specific_issues", "agencies",
)


def uniqueness_audit(exports: DataFrame) -> DataFrame:
    """One row: rows, distinct ids, repeated rows, exact copies, and ids whose copies disagree.

    Rows equal in ``line_no`` are identical, so each distinct version of a
    filing owns its own line numbers and the counts add up level by level:
    versions, then ids, then one global row.
    """
    versions = exports.groupBy(*EXPORT_VALUE_COLUMNS).agg(
        F.count(F.lit(1)).alias("_rows"), F.countDistinct("line_no").alias("_lines"))
    ids = versions.groupBy("filing_uuid").agg(
        F.sum("_rows").alias("_rows"), F.sum("_lines").alias("_lines"),
        F.count(F.lit(1)).alias("_versions"))
    j = ids.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("_lines"),
        F.count(F.when(F.col("_versions") > 1, F.lit(1))).alias("conflicting_ids"),
    )
    return j.select(
        "rows", "distinct_ids", (F.col("rows") - F.col("distinct_ids")).alias("duplicate_rows"),
        (F.col("rows") - F.col("_lines")).alias("exact_copies"), "conflicting_ids",
    )


def cross_company_duplicates(exports: DataFrame) -> DataFrame:
    """Filing ids the export labels with two or more companies, with the company of the first row."""
    a = exports.groupBy("filing_uuid").agg(
        F.countDistinct("company").alias("companies"),
        F.count(F.lit(1)).alias("rows"),
        F.min(F.struct("line_no", "company")).alias("_first"),
    )
    return a.where(F.col("companies") >= 2).select(
        "filing_uuid", "companies", "rows", F.col("_first.company").alias("first_company"))


def spend_class(c) -> F.Column:
    """'missing', 'negative', 'number' or 'junk' for raw spend text."""
    t = trim_ws(c)
    value = parse_decimal(c)
    return (
        F.when(is_missing_text(t), F.lit("missing"))
        .when(t.rlike(NUMBER_PATTERN) & value.isNotNull() & (value < 0), F.lit("negative"))
        .when(t.rlike(NUMBER_PATTERN) & value.isNotNull(), F.lit("number"))
        .otherwise(F.lit("junk"))
    )


def spend_parse_audit(exports: DataFrame) -> DataFrame:
    """Rows and distinct filing ids per class of raw spend text."""
    c = exports.select("filing_uuid", spend_class(F.col("lobbying_spend")).alias("class"))
    return c.groupBy("class").agg(F.count(F.lit(1)).alias("rows"),
                                  F.countDistinct("filing_uuid").alias("filings"))
