"""Table upkeep: the dashboard export job and merging new pages into the filings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbyspark import params
from lobbyspark.operators import agencies as ag
from lobbyspark.operators import profiles as pr
from lobbyspark.operators import spend as sp
from lobbyspark.operators import topics as tp
from lobbyspark.operators.ingest import FILING_COLUMNS, INGEST_ORDER, first_in_ingest_order, flatten_pages
from lobbyspark.plans.ingest import INGEST_FILING_PAGES_SQL
from lobbyspark.plans.reports import loaded_filings
from lobbyspark.session import output_dir, scratch_dir
from lobbyspark.sources.files import write_json_lines, write_report_csv
from lobbyspark.sources.tables import read_aliases, read_pages

# Buckets of the filings table by filing id; a merge rewrites only the buckets it touches.
# Raise it with the table size so a bucket stays a few hundred megabytes.
BUCKETS = 64


def write_reports(f: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write the annual, growth, keyword exposure and agency spend reports (CSV) and the profiles (JSON lines).

    ``f`` is read once per report and should be a written table.  Every output
    replaces the previous run.  Returns the reports by the name of their folder.
    """
    y = params.SPLIT_YEAR
    reports = {
        "annual": sp.annual_spend(f),
        "growth": sp.growth_rates(sp.annual_totals(f)).select(
            "company", F.col("pre_avg").alias(f"pre_{y}_avg"), F.col("post_avg").alias(f"post_{y}_avg"),
            "growth_pct", "signal"),
        "keyword_exposure": tp.keyword_exposure(f),
        "agency_spend": ag.agency_spend(f),
    }
    for name, df in reports.items():
        write_report_csv(df, f"{out}/{name}")
    reports["profiles"] = pr.company_profiles(f)
    write_json_lines(reports["profiles"], f"{out}/profiles")
    return reports


def dashboard_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the reporting job: annual, growth, keyword exposure, agency spend (CSV) and profiles (JSON lines).

    The loaded filings are written once to a scratch table under the
    checkpoint folder, so all five reports read one materialised input
    instead of each re-reading and re-deduplicating the export.  Returns one
    row per output with the number of rows it holds, counted from the written files.
    """
    out = out_dir or output_dir(spark, "dashboard")
    staged = scratch_dir(spark, "loaded-filings")
    loaded_filings(spark, data_dir).write.parquet(staged)
    reports = write_reports(spark.read.parquet(staged), out)

    profiles = reports.pop("profiles")
    counts = None
    for name, df in reports.items():
        back = spark.read.schema(df.schema).option("header", "true").option("multiLine", "true").option(
            "escape", '"').csv(f"{out}/{name}")
        c = back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    pj = spark.read.schema(profiles.schema).json(f"{out}/profiles")
    return counts.unionByName(pj.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("profiles").alias("output"), "rows"))


# ---------------------------------------------------------------- filings table merge

def _bucket(col: str = "filing_uuid"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def create_filings_table(pages: DataFrame, aliases: DataFrame, table_dir: str) -> None:
    """Write the ingest of ``pages`` as a filings table, bucketed by filing id, with ingest-order keys."""
    winners = first_in_ingest_order(flatten_pages(pages, aliases)).select(*INGEST_ORDER, *FILING_COLUMNS)
    bucketed = winners.withColumn("bucket", _bucket()).hint("rebalance", "bucket")
    bucketed.write.mode("overwrite").partitionBy("bucket").parquet(table_dir)


def merge_pages(spark: SparkSession, pages: DataFrame, aliases: DataFrame, table_dir: str) -> None:
    """Merge newly landed pages into the filings table by filing id; the earliest ingest order wins.

    New ids are inserted; an existing row is replaced only by a copy that
    comes earlier in ingest order.  Only the buckets that the batch touches
    are rewritten (dynamic partition overwrite), via a staged copy so the
    table is never read and overwritten in one step.  The result depends
    only on the rows involved, so merging the same batch again changes
    nothing.
    """
    new = first_in_ingest_order(flatten_pages(pages, aliases)).select(*INGEST_ORDER, *FILING_COLUMNS)
    new = new.withColumn("bucket", _bucket())
    current = spark.read.schema(new.schema).parquet(table_dir)
    touched = new.select("bucket").distinct()
    affected = current.join(touched, "bucket", "left_semi")
    merged = first_in_ingest_order(affected.unionByName(new))
    staged = scratch_dir(spark, "filings-merge")
    merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(staged)
    spark.read.schema(merged.schema).parquet(staged).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table_dir)


def read_filings_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*FILING_COLUMNS)


def filings_upsert(spark: SparkSession, data_dir: str, cutoff: str = "2025-08-10 00:00:00") -> DataFrame:
    """Build the table from pages landed before ``cutoff``, merge the rest in, and return the table."""
    pages, aliases = read_pages(spark, data_dir), read_aliases(spark, data_dir)
    cut = F.lit(cutoff).cast(pages.schema["landed_at"].dataType)
    table = scratch_dir(spark, "filings-table")
    create_filings_table(pages.where(F.col("landed_at") < cut), aliases, table)
    merge_pages(spark, pages.where(F.col("landed_at") >= cut), aliases, table)
    return read_filings_table(spark, table)


# The merged table equals one ingest of all pages.
FILINGS_UPSERT_SQL = INGEST_FILING_PAGES_SQL
