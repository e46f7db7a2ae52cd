"""Landed pages to filings: spend resolution, entity flattening, dedup order and quarantine.

Every page, name and amount here is made up for the tests, including the
deliberately broken bodies.
"""

from __future__ import annotations

import pytest

from lobbyspark.operators import ingest as ig
from lobbyspark.sources.files import read_filings_csv, write_filings_csv
from tests import builders as b

LONG = "x" * 598 + " india beyond the cap"
ENTITIES = [" Zeta ", {"id": 1, "name": "Alpha"}, "Beta", {"id": 2}, {"id": 3, "name": ""}, "Alpha",
            "Gamma", {"id": 4, "name": "Delta"}, "Eta\t", "Theta"]


@pytest.fixture(scope="module")
def landed(spark):
    acts = [
        {"general_issue_code": "TAX", "specific_issues": "Tax credit", "government_entities": ENTITIES[:5]},
        {"general_issue_code": "", "specific_issues": "", "government_entities": None},
        {"general_issue_code": "DEF", "specific_issues": LONG, "government_entities": ENTITIES[5:]},
        {"general_issue_code": "TAX", "specific_issues": None, "government_entities": []},
    ]
    first = [
        b.filing("f1", income=10, expenses=99),
        b.filing("f2", income=0, expenses=7),
        b.filing("f3", income="-5", expenses="7.00"),
        b.filing("f4", income=None, expenses=-3),
        b.filing("f5", income=None, expenses=None),
        b.filing("f6", income="abc", expenses=5),
        b.filing("f7", income=5, client=None),
        b.filing("f8", income=5, year="x"),
        b.filing("f9", income=" 42 ", year="2023", activities=acts),
    ]
    rows = [
        b.page(0, "ACME", 2023, 1, b.body(first)),
        b.page(1, "ACME INC", 2023, 1, b.body([b.filing("f1", income=11), b.filing("f10", income=3)])),
        b.page(2, "BOLT", 2023, 1, b.body([b.filing("f1", income=12, client="BOLT")])),
        b.page(3, "ACME", 2024, 1, '{"detail": "Request was throttled."}', status=429),
        b.page(4, "ACME", 2024, 1, b.body([b.filing("f11", income=1)])[:40]),
        b.page(5, "ACME", 2024, 1, '{"count": 0, "next": null}'),
        b.page(6, "UNLISTED CO", 2023, 1, b.body([b.filing("f12", income=1)])),
        b.page(7, "ACME", 2023, 1, b.body([b.filing("f2", income=70)]), crawl=1),
    ]
    pages = b.pages(spark, rows)
    aliases = b.aliases(spark, [("ACME", "Acme", 1), ("ACME INC", "Acme", 2), ("BOLT", "Bolt", 3)])
    return pages, aliases


def test_spend_resolution(landed):
    pages, _ = landed
    got = {(r.fetch_id, r.filing_uuid): r.spend for r in ig.resolve_spend(pages).collect()}
    assert [float(got[(0, f"f{i}")]) for i in range(1, 6)] == [10.0, 7.0, 7.0, -3.0, 0.0]
    assert got[(0, "f6")] is None


def test_ingest_keeps_first_copy_in_ingest_order(landed):
    pages, aliases = landed
    rows = {r.filing_uuid: r for r in ig.ingest_pages(pages, aliases).collect()}
    assert set(rows) == {"f1", "f2", "f3", "f4", "f9", "f10"}
    assert rows["f1"].company == "Acme" and float(rows["f1"].lobbying_spend) == 10.0
    assert float(rows["f2"].lobbying_spend) == 7.0
    assert rows["f10"].company == "Acme"


def test_flattened_fields(landed):
    pages, aliases = landed
    f9 = [r for r in ig.flatten_pages(pages, aliases).collect() if r.filing_uuid == "f9"][0]
    assert f9.filing_year == 2023 and float(f9.lobbying_spend) == 42.0
    assert f9.issue_codes == ["DEF", "TAX"]
    assert f9.agencies == ["Alpha", "Beta", "Delta", "Eta", "Gamma", "Theta"]
    assert len(f9.specific_issues) == 600 and f9.specific_issues.startswith("Tax credit | xxx")
    assert "india" not in f9.specific_issues


def test_quarantine_reasons(landed):
    pages, aliases = landed
    got = sorted((r.fetch_id, r.filing_uuid or "", r.reason) for r in ig.quarantine(pages, aliases).collect())
    assert got == [
        (0, "f6", "bad_amount"), (0, "f7", "null_client"), (0, "f8", "bad_year"),
        (3, "", "http_status"), (4, "", "bad_json"), (5, "", "no_results"), (6, "", "unlisted_alias"),
    ]


def test_status_summary_and_unmatched_names(landed):
    pages, _ = landed
    s = {(r.crawl_id, r.http_status): (r.pages, r.bad_json, r.no_results, r.results)
         for r in ig.fetch_status_summary(pages).collect()}
    assert s[(0, 200)] == (6, 1, 1, 13) and s[(0, 429)] == (1, 0, 1, 0)
    u = {(r.request_alias, r.client_name): (r.results, r.case_only)
         for r in ig.unmatched_client_names(pages).collect()}
    assert u[("ACME INC", "ACME")] == (2, False)
    assert u[("UNLISTED CO", "ACME")] == (1, False)


def test_filings_csv_round_trip(spark, tmp_path):
    # Text with a comma, a quote, a line break and a trailing space, made up for the test.
    text = 'Tariffs, "quotas"\nand hal '
    df = spark.createDataFrame(
        [("r1", 2023, "first_quarter", "Acme", "ACME", "", "12.50", ["DEF", "TAX"], text, ["A", "B"]),
         ("r2", 2024, None, "Acme", "ACME", "Firm", "-3.00", [], "", [])],
        "filing_uuid string, filing_year int, filing_period string, company string, client_name_raw string, "
        "registrant_name string, lobbying_spend string, issue_codes array<string>, specific_issues string, "
        "agencies array<string>").withColumn("lobbying_spend", b_cast())
    path = str(tmp_path / "csv")
    write_filings_csv(df, path)
    back = {r.filing_uuid: r for r in read_filings_csv(spark, path).collect()}
    orig = {r.filing_uuid: r for r in df.collect()}
    for k in orig:
        assert back[k] == orig[k]


def b_cast():
    from pyspark.sql import functions as F
    return F.col("lobbying_spend").cast("decimal(18,2)")


def test_restart_plan_and_late_pages(spark):
    rows = [
        b.page(0, "ACME", 2023, 1, b.body([b.filing("a", income=1)], next_url="p2")),
        b.page(1, "ACME", 2023, 2, b.body([b.filing("b", income=1)])),
        b.page(2, "BOLT", 2023, 1, b.body([b.filing("c", income=1)], next_url="p2")),
        b.page(3, "BOLT", 2023, 1, b.body([b.filing("c", income=1)], next_url="p2"), crawl=1, lag_minutes=300),
        b.page(4, "BOLT", 2023, 2, "<html>bad gateway</html>", crawl=1, status=502),
    ]
    p = b.pages(spark, rows)
    plan = [(r.request_alias, r.request_year, r.last_page, r.crawls) for r in ig.restart_fetch_plan(p).collect()]
    assert plan == [("BOLT", 2023, 1, 2)]
    late = [(r.fetch_id, r.lag_seconds) for r in ig.late_page_audit(p).collect()]
    assert late == [(3, 18000)]


def test_batches_read_together_keep_repeats(spark, tmp_path, landed):
    from lobbyspark.sources.tables import read_page_batches
    pages, _ = landed
    first, second = str(tmp_path / "b1"), str(tmp_path / "b2")
    pages.write.parquet(first)
    pages.where("fetch_id < 3").write.parquet(second)
    both = read_page_batches(spark, [first, second])
    assert both.count() == pages.count() + 3
