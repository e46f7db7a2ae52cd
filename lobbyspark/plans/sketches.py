"""Approximate-aggregate and sampling jobs over loaded filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lobbyspark.operators import sketches as sk
from lobbyspark.plans.reports import loaded_filings


def approx_distinct_registrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct registrants per company."""
    return sk.approx_distinct_registrants(loaded_filings(spark, data_dir))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of spend per company."""
    return sk.approx_spend_quantiles(loaded_filings(spark, data_dir))


def approx_top_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agencies named on at least 2% of filings."""
    return sk.approx_top_agencies(loaded_filings(spark, data_dir))


def sample_filings_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20 randomly chosen filings per company for manual review."""
    return sk.sample_per_company(loaded_filings(spark, data_dir), k=20)
