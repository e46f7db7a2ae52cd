"""Physical-plan checks: no Python UDFs, pruned scans, no cartesian products, bounded exchanges."""

from __future__ import annotations

import pytest

from lobbyspark.plans import ingest, reports, sketches
from tests.conftest import data_dir

EXPORT_JOBS = [
    reports.annual_spend, reports.growth_rates, reports.yoy_growth, reports.spend_pivot,
    reports.lobbying_intensity, reports.company_totals, reports.keyword_exposure, reports.topic_share,
    reports.keyword_hits_by_term, reports.issue_code_pairs, reports.issue_agency_spend, reports.agency_spend,
    reports.top_agencies, reports.agency_reach, reports.company_agency_similarity, reports.registrant_concentration, reports.registrant_market_share,
    reports.spend_percentiles, reports.spend_outliers, reports.brief_header, reports.ranked_reports,
    reports.uniqueness_audit, reports.cross_company_duplicates, sketches.approx_top_agencies,
    sketches.sample_filings_per_company,
]
PAGE_JOBS = [ingest.resolve_spend, ingest.flatten_filings_all, ingest.quarantine_rejects,
             ingest.ingest_tally, ingest.fetch_status_summary, ingest.restart_fetch_plan]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", EXPORT_JOBS + PAGE_JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_and_no_cartesian_product(spark, data_root, job):
    plan = _plan(job(spark, data_dir(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_report_scan_reads_only_needed_columns(spark, data_root):
    df = reports.annual_spend(spark, data_dir(data_root, "sf0.001"))
    scans = [line for line in _plan(df).splitlines() if "FileScan parquet" in line and "filing_exports" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        for unused in ("specific_issues", "agencies", "issue_codes", "client_name_raw", "registrant_name"):
            assert unused not in schema


def test_filters_reach_the_page_scan(spark, data_root):
    df = ingest.late_page_audit(spark, data_dir(data_root, "sf0.001"))
    scans = [line for line in _plan(df).splitlines() if "FileScan parquet" in line]
    assert scans and "body" not in scans[0].split("ReadSchema: ")[1]


def test_load_shuffles_once_on_filing_id(spark, data_root):
    df = reports.loaded_filings(spark, data_dir(data_root, "sf0.001"))
    df.explain()
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning(filing_uuid") == 1
