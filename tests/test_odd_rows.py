"""Odd rows that must neither stop a job nor spoil their neighbours.  All pages and filings are made up."""

from __future__ import annotations

from lobbyspark.operators import ingest, learning, profiles, spend, topics
from lobbyspark.operators.loading import load_filings
from lobbyspark.sources.pages import with_parsed_body
from tests import builders as b

GOOD = '{"filing_uuid": "good", "filing_year": 2023, "income": 10, "client": {"name": "ACME"}}'
BODIES = {
    "": "bad_json", "  ": "bad_json", "[]": "no_results", '"text"': "no_results", '{"results": {}}': "no_results",
    '{"results": "x"}': "no_results", '{"results": [' + GOOD: "bad_json", '{"results": [' + GOOD + "]} tail": "bad_json",
    '{"count": "2", "results": [' + GOOD + "]}": None,
    '{"results": [{"filing_uuid": "odd", "client": "ACME"}, ' + GOOD + "]}": None,
    '{"results": [{"filing_uuid": "odd", "client": {"name": "A"}, "lobbying_activities": {}}, ' + GOOD + "]}": None,
}


def test_each_body_gets_its_own_reason_and_good_filings_survive(spark):
    rows = b.pages(spark, [b.page(i, "ACME", 2023, 1, body) for i, body in enumerate(BODIES)])
    labelled = ingest.labelled_pages(rows, b.aliases(spark, [("ACME", "Acme", 1)]))
    reasons = {r.fetch_id: r.page_reason for r in labelled.select("fetch_id", "page_reason").collect()}
    assert [reasons[i] for i in range(len(BODIES))] == list(BODIES.values())
    kept = labelled.where("page_reason is null").selectExpr("*", "posexplode(page.results) as (position, f)")
    flat = ingest.flatten_results(ingest.resolve_results(kept))
    good = [r.fetch_id for r in flat.where("filing_uuid = 'good'").select("fetch_id").collect()]
    assert sorted(good) == [i for i, reason in enumerate(BODIES.values()) if reason is None]


def test_an_oversized_amount_rejects_only_its_filing(spark):
    body = b.body([b.filing("huge", income="99999999999999999"), b.filing("fine", income=5)])
    results = ingest.readable_results(with_parsed_body(b.pages(spark, [b.page(0, "ACME", 2023, 1, body)])))
    reasons = {r.u: r.reason for r in ingest.resolve_results(results).selectExpr("f.filing_uuid as u", "reason").collect()}
    assert reasons == {"huge": "bad_amount", "fine": None}


def test_equal_spends_have_no_outlier(spark):
    rows = b.exports(spark, [b.export_row(f"u{i}", 2023, "Acme", "1000.07", i) for i in range(13)])
    assert spend.spend_outliers(load_filings(rows, b.sectors(spark, [("Acme", "Tech")]))).count() == 0


def test_no_filings_give_a_total_and_no_predictions(spark):
    none = load_filings(b.exports(spark, []), b.sectors(spark, []))
    assert [(r.sector, r.is_total, r.spend_m) for r in topics.sector_topic_rollup(none).collect()] == [(None, True, 0.0)]
    assert learning.topic_text_classifier(none).count() == 0
    assert learning.issue_code_classifier(none).count() == 0


def test_a_prompt_shows_missing_fields_and_keeps_braces(spark):
    row = spark.createDataFrame(
        [("Acme", None, 1.25, None, None, "Senate", 2, None, "a {sector} text")],
        "company string, sector string, total_spend_m double, growth_pct double, signal string, top_agencies string, "
        "topic_filings long, topic_spend_m double, sample_issue string")
    prompt = profiles.brief_prompts(row, 2023, "{company}|{sector}|{total_spend_m}|{growth_pct}|{topic_filings}|{sample_issue}|{split_year}")
    assert prompt.first().prompt == "Acme|n/a|1.3|n/a|2|a {sector} text|2023"
