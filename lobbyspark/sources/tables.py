"""Parquet tables of a data folder.

A data folder holds one Parquet dataset per table: ``company_aliases``,
``company_sectors``, ``filing_pages`` and ``filing_exports``.  The readers
only name the table; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    base = data_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base or os.path.exists(candidate):
        return candidate
    return f"{base}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat filing export: text columns as exported, plus ``line_no``."""
    return read_table(spark, data_dir, "filing_exports")


def read_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company to sector dimension."""
    return read_table(spark, data_dir, "company_sectors")


def read_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searched client names, each mapped to a canonical company, in request order."""
    return read_table(spark, data_dir, "company_aliases")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed HTTP responses of the paged filings search, raw JSON bodies."""
    return read_table(spark, data_dir, "filing_pages")


def read_page_batches(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Several landed batches of pages as one table; repeated pages stay repeated.

    One multi-path scan: Spark lists every batch and splits the files
    across tasks, instead of a union of per-batch reads.
    """
    return spark.read.parquet(*paths)
