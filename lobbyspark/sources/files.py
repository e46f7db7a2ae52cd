"""CSV and JSON sinks and the CSV source of flat filings.

Spark's CSV writer trims values by default, which would break text that ends
in a space (the keyword "hal " is one); the options below keep values as
they are and quote embedded quotes, commas and line breaks so a written
table reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

# The flat filings table as stored in CSV: lists are pipe-joined text.
FILINGS_CSV_SCHEMA = T.StructType([
    T.StructField("filing_uuid", T.StringType()),
    T.StructField("filing_year", T.IntegerType()),
    T.StructField("filing_period", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("client_name_raw", T.StringType()),
    T.StructField("registrant_name", T.StringType()),
    T.StructField("lobbying_spend", T.DecimalType(18, 2)),
    T.StructField("issue_codes", T.StringType()),
    T.StructField("specific_issues", T.StringType()),
    T.StructField("agencies", T.StringType()),
])


def filings_to_csv_frame(filings: DataFrame) -> DataFrame:
    """Pipe-join the list columns so the table fits a CSV file."""
    return filings.select(
        "filing_uuid", "filing_year", "filing_period", "company", "client_name_raw",
        "registrant_name", "lobbying_spend",
        F.array_join("issue_codes", "|").alias("issue_codes"),
        "specific_issues",
        F.array_join("agencies", "|").alias("agencies"),
    )


def write_filings_csv(filings: DataFrame, path: str) -> None:
    """Write deduplicated filings as CSV with a header, replacing the previous run."""
    filings_to_csv_frame(filings).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def _list(c: str):
    """Pipe-joined text back to a list; an empty list was written as ''."""
    return F.when(F.col(c).isNull() | (F.col(c) == ""), F.array().cast("array<string>")).otherwise(
        F.split(c, r"\|")).alias(c)


def read_filings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read filings written by ``write_filings_csv`` back into the typed table."""
    raw = spark.read.schema(FILINGS_CSV_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)
    # Ingest writes '' for absent names and text; CSV cannot tell a quoted '' from null.
    return raw.select(
        "filing_uuid", "filing_year", "filing_period", "company",
        F.coalesce("client_name_raw", F.lit("")).alias("client_name_raw"),
        F.coalesce("registrant_name", F.lit("")).alias("registrant_name"), "lobbying_spend",
        _list("issue_codes"),
        F.coalesce("specific_issues", F.lit("")).alias("specific_issues"),
        _list("agencies"),
    )


def write_export_csv(rows: DataFrame, path: str) -> None:
    """Write flat filings in order of their ``line_no`` as CSV with a header, replacing the previous run."""
    columns = FILINGS_CSV_SCHEMA.fieldNames()
    rows.orderBy("line_no").select(columns).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """A flat CSV of filings as a filing export: all text, and the place in the file as ``line_no``.

    The file may have many parts.  Each is read whole by one task, as text may hold
    line breaks, so the rows of a part keep their order.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in FILINGS_CSV_SCHEMA.fieldNames()])
    part = F.regexp_extract(F.col("_metadata.file_name"), r"^part-([0-9]+)", 1).try_cast("int")
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path).select(
        "*", F.struct(part.alias("part"), F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("row")).alias("line_no"))


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write one report table as CSV with a header, replacing the previous run."""
    report.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_json_lines(report: DataFrame, path: str) -> None:
    """Write one JSON object per row, keeping null fields, replacing the previous run."""
    report.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
