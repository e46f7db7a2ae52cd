"""Reports from landed filing pages, through a flat file or without one.

The pages are ingested, and the filings take the shape of the flat export, so
every report operator reads them as it reads an export.  ``batches`` names the
tables of several landings, which count as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lobbyspark.operators import profiles as pr
from lobbyspark.operators import spend as sp
from lobbyspark.operators.ingest import (
    export_rows, first_in_ingest_order, flatten_pages, flatten_results, rejects_of, triage,
)
from lobbyspark.operators.loading import load_filings
from lobbyspark.plans.upkeep import write_reports
from lobbyspark.session import output_dir, scratch_dir, stage
from lobbyspark.sources.files import read_export_csv, write_export_csv
from lobbyspark.sources.tables import read_aliases, read_page_batches, read_pages, read_sectors


def landed_filings(spark: SparkSession, data_dir: str, batches: list[str] | None = None) -> DataFrame:
    """Loaded filings of all landed pages; of a filing that came twice, the first in ingest order."""
    pages = read_page_batches(spark, batches) if batches else read_pages(spark, data_dir)
    rows = export_rows(flatten_pages(pages, read_aliases(spark, data_dir)))
    return load_filings(rows, read_sectors(spark, data_dir))


def landed_annual_spend(spark: SparkSession, data_dir: str, batches: list[str] | None = None) -> DataFrame:
    """Annual spend per company, year and sector, from landed pages."""
    return sp.annual_spend(landed_filings(spark, data_dir, batches))


def landed_growth_rates(spark: SparkSession, data_dir: str, batches: list[str] | None = None) -> DataFrame:
    """Mean annual spend before and from the split year, growth percent and signal, from landed pages."""
    return sp.growth_rates(sp.annual_totals(landed_filings(spark, data_dir, batches)))


def landed_company_profiles(spark: SparkSession, data_dir: str, batches: list[str] | None = None) -> DataFrame:
    """One profile per company, from landed pages.  The pages are parsed once and staged."""
    return pr.company_profiles(stage(landed_filings(spark, data_dir, batches).select(*pr.PROFILE_COLUMNS)))


def refresh_reports_from_pages(spark: SparkSession, data_dir: str, batches: list[str] | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """The whole run: landed pages to rejects, one flat file of filings, and every report built on that file.

    Each output replaces that of the previous run.  Returns the company profiles,
    read back from theirs.
    """
    out = out_dir or output_dir(spark, "refresh")
    pages = read_page_batches(spark, batches) if batches else read_pages(spark, data_dir)
    # Parse every body once: rejects and filings both read the staged rows.
    parsed, loaded = scratch_dir(spark, "page-triage"), scratch_dir(spark, "loaded-filings")
    triage(pages, read_aliases(spark, data_dir)).write.parquet(parsed)
    triaged = spark.read.parquet(parsed)
    rejects_of(triaged).write.mode("overwrite").parquet(f"{out}/rejects")
    write_export_csv(export_rows(first_in_ingest_order(flatten_results(triaged))), f"{out}/filings_csv")

    load_filings(read_export_csv(spark, f"{out}/filings_csv"), read_sectors(spark, data_dir)).write.parquet(loaded)
    profiles = write_reports(spark.read.parquet(loaded), out)["profiles"]
    return spark.read.schema(profiles.schema).json(f"{out}/profiles")
