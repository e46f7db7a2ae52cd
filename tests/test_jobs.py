"""Jobs that write outputs: what they write reads back as what they computed."""

from __future__ import annotations

import json
import os
import tempfile

from lobbyspark.plans import ingest, reports, upkeep
from lobbyspark.session import OUTPUT_DIR_CONF
from lobbyspark.sources.files import read_filings_csv
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_ingest_writes_filings_csv_that_reads_back_unchanged(spark, data_root):
    out = tempfile.mkdtemp(prefix="lobbyspark-out-")
    spark.conf.set(OUTPUT_DIR_CONF, out)
    try:
        filings = ingest.ingest_filing_pages(spark, data_dir(data_root, "sf0.01"))
        back = read_filings_csv(spark, os.path.join(out, "page_ingest", "filings_csv"))
        assert _rows(back) == _rows(filings)
        rejects = spark.read.parquet(os.path.join(out, "page_ingest", "rejects"))
        assert _rows(rejects) == _rows(ingest.quarantine_rejects(spark, data_dir(data_root, "sf0.01")))
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)


def test_dashboard_outputs_match_their_reports(spark, data_root):
    d = data_dir(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="lobbyspark-dash-")
    counts = {r.output: r.rows for r in upkeep.dashboard_exports(spark, d, out_dir=out).collect()}
    assert counts == {
        "annual": reports.annual_spend(spark, d).count(),
        "growth": reports.growth_rates(spark, d).count(),
        "keyword_exposure": reports.keyword_exposure(spark, d).count(),
        "agency_spend": reports.agency_spend(spark, d).count(),
        "profiles": reports.company_profiles(spark, d).count(),
    }
    lines = []
    for name in sorted(os.listdir(os.path.join(out, "profiles"))):
        if name.endswith(".json"):
            with open(os.path.join(out, "profiles", name)) as fh:
                lines += [json.loads(x) for x in fh if x.strip()]
    assert len(lines) == counts["profiles"]
    assert all(set(x) == {"company", "sector", "total_spend_m", "growth_pct", "signal", "top_agencies",
                          "topic_filings", "topic_spend_m", "sample_issue"} for x in lines)


def test_profiles_json_keeps_null_fields(spark):
    from lobbyspark.operators.loading import load_filings
    from lobbyspark.operators.profiles import company_profiles
    from lobbyspark.sources.files import write_json_lines
    from tests import builders as b
    rows = [b.export_row("n1", 2024, "Newco", 700, 0)]
    profiles = company_profiles(load_filings(b.exports(spark, rows), b.sectors(spark, [("Newco", "Tech")])))
    path = os.path.join(tempfile.mkdtemp(prefix="lobbyspark-json-"), "profiles")
    write_json_lines(profiles, path)
    lines = [json.loads(x) for name in os.listdir(path) if name.endswith(".json")
             for x in open(os.path.join(path, name)) if x.strip()]
    assert len(lines) == 1 and "growth_pct" in lines[0] and lines[0]["growth_pct"] is None


def test_load_writes_year_rejects(spark, data_root):
    out = tempfile.mkdtemp(prefix="lobbyspark-out-")
    spark.conf.set(OUTPUT_DIR_CONF, out)
    try:
        d = data_dir(data_root, "odd")
        loaded = reports.load_filing_exports(spark, d)
        rejects = spark.read.parquet(os.path.join(out, "export_year_rejects"))
        raw = spark.read.parquet(os.path.join(d, "filing_exports.parquet"))
        assert rejects.count() > 0
        assert loaded.count() + rejects.count() == raw.select("filing_uuid").distinct().count()
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)
