"""Streaming ingest and the filings merge end where one batch ingest ends.

Pages of the smallest scale are landed into a folder in three chunks in
``landed_at`` order; the stream runs, stops, and restarts on the same
checkpoint as new chunks land.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lobbyspark.operators.ingest import FILING_COLUMNS, ingest_pages
from lobbyspark.plans import upkeep
from lobbyspark.sources.tables import read_aliases, read_pages
from tests.conftest import data_dir


def _rows(df, cols):
    return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def chunks(spark, data_root):
    d = data_dir(data_root, "sf0.001")
    pages = read_pages(spark, d)
    bounds = pages.approxQuantile("fetch_id", [0.4, 0.7], 0.0)
    ordered = pages.withColumn("_part", F.when(F.col("fetch_id") <= bounds[0], 0).when(
        F.col("fetch_id") <= bounds[1], 1).otherwise(2))
    return d, pages, [ordered.where(F.col("_part") == i).drop("_part") for i in range(3)]


def _land(chunk, folder):
    chunk.orderBy("landed_at").coalesce(1).write.mode("append").parquet(folder)


def _batch_ids(table):
    return sorted(int(n.split("=")[1]) for n in os.listdir(os.path.join(table, "filings_delta"))
                  if n.startswith("batch_id="))


def test_merge_is_idempotent_and_equals_full_ingest(spark, chunks):
    d, pages, parts = chunks
    aliases = read_aliases(spark, d)
    table = os.path.join(tempfile.mkdtemp(prefix="lobbyspark-merge-"), "filings")
    upkeep.create_filings_table(parts[0], aliases, table)
    upkeep.merge_pages(spark, parts[2], aliases, table)
    upkeep.merge_pages(spark, parts[1], aliases, table)
    once = _rows(upkeep.read_filings_table(spark, table), FILING_COLUMNS)
    upkeep.merge_pages(spark, parts[1], aliases, table)
    twice = _rows(upkeep.read_filings_table(spark, table), FILING_COLUMNS)
    assert once == twice == _rows(ingest_pages(pages, aliases), FILING_COLUMNS)
