"""Report versions, bills, phrases, turning quarters and alias suggestions against values worked out by hand or by brute force.

All companies, reports and texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from lobbyspark.operators.ingest import alias_suggestions
from lobbyspark.operators.turning import best_split, turning_quarters
from lobbyspark.plans import landed
from tests import builders as b

REPORTS = ("report_id long, statement_id long, filing_type string, filing_year int, posted_at timestamp_ntz, company string, "
           "registrant_name string, spend long, activities array<struct<issue_code:string,issue_text:string>>")


def version(report, statement, day, company, spend, *texts, year=2021):
    return report, statement, "Q1", year, datetime(2021, 1, 1) + timedelta(days=day), company, "Firm", spend, [("TAX", t) for t in texts]


def test_best_split_equals_trying_all():
    rng = random.Random(1)
    for _ in range(200):
        spends = [rng.randrange(4) for _ in range(rng.randrange(2, 9))]
        apart = lambda side: sum((x - Fraction(sum(side), len(side))) ** 2 for x in side)
        assert best_split(spends) == min(range(1, len(spends)), key=lambda n: apart(spends[:n]) + apart(spends[n:]))


def test_turning_quarters(spark):
    rows = [("Acme", 2020, "first_quarter", "10"), ("Acme", 2020, "mid_year", "5.01"), ("Acme", 2022, "year_end", "80"), ("Acme", 2021, None, "900"),
            ("Bolt", 2020, "first_quarter", "1"), (None, 2020, "year_end", "1"), ("Even", 2020, "year_end", "4"), ("Even", 2021, "first_quarter", "2")]
    filings = spark.createDataFrame(rows, "company string, year int, filing_period string, spend string").selectExpr(
        "company", "year", "filing_period", "cast(spend as decimal(38,6)) as spend")
    assert sorted(map(tuple, turning_quarters(filings).collect())) == [
        ("Acme", 2022, 3, 7.505, 40.0, 4), ("Even", 2020, 4, 2.0, 2.0, 3)]
    assert turning_quarters(filings.limit(0)).count() == 0


def test_each_unlisted_name_gets_the_nearest_alias(spark):
    aliases = b.aliases(spark, [("ACME, INC", "Acme", 1), ("ACME INK", "Ink", 2), ("BOLT", "Bolt", 3)])
    found = [b.filing("a", client="Acme  Inc."), b.filing("b", client="ACME INX"), b.filing("b", client="acme-inx"), b.filing(None, client="ACME INX"),
             b.filing("c", client="colt"), b.filing("d", client=None), b.filing("e", client=" ?! ")]
    pages = b.pages(spark, [b.page(i, "ACME", 2020, 1, b.body(found)) for i in range(2)] + [b.page(3, "ACME", 2020, 1, "{")])
    assert sorted(map(tuple, alias_suggestions(pages, aliases).collect())) == [
        ("ACME INX", 1, 1, "ACME, INC", "Acme"), ("COLT", 1, 1, "BOLT", "Bolt")]


def test_reports_through_a_flat_file(spark, tmp_path):
    odd = ' said "yes", then\r\nleft,\nnot a \\" quote '
    act = lambda text: [{"general_issue_code": "TAX", "specific_issues": text, "government_entities": ["Senate", "House, of"]}]
    folder = str(tmp_path)
    b.aliases(spark, [("ACME", "Acme", 1), ("BOLT", "Bolt", 2)]).write.parquet(f"{folder}/company_aliases.parquet")
    b.sectors(spark, [("Acme", "Energy")]).write.parquet(f"{folder}/company_sectors.parquet")
    batches = [
        [b.page(0, "ACME", 2020, 1, b.body([b.filing("z", year=2020, income=2_000_000, activities=act(odd)), b.filing("y", year="soon", income=1)]))],
        [b.page(1, "ACME", 2022, 1, b.body([b.filing("a", year=2022, income=4_000_000, activities=act("later"))]), crawl=1),
         b.page(2, "BOLT", 2022, 1, b.body([b.filing(None, income=5, client="BOLT"), b.filing(None, income=7, client="BOLT")]), crawl=1),
         b.page(3, "ACME", 2020, 1, b.body([b.filing("z", year=2020, income=9, activities=act("again"))]), crawl=1)],
    ]
    for i, rows in enumerate(batches):
        b.pages(spark, rows).write.parquet(f"{folder}/batch{i}")
    for order in ([0, 1], [1, 0], [0, 1, 1]):
        got = landed.refresh_reports_from_pages(spark, folder, [f"{folder}/batch{i}" for i in order], f"{folder}/out").collect()
        profiles = {r.company: r for r in got}
        assert set(profiles) == {"Acme", "Bolt"}
        assert profiles["Acme"].sample_issue == odd and profiles["Acme"].total_spend_m == 6.0 and profiles["Acme"].growth_pct == 100.0
        assert profiles["Bolt"].sector == "UNKNOWN" and profiles["Bolt"].total_spend_m == 0.0
    text = spark.read.text(f"{folder}/out/filings_csv").where("value like 'filing_uuid,%'").first()[0]
    assert text == ("filing_uuid,filing_year,filing_period,company,client_name_raw,registrant_name,lobbying_spend,issue_codes,specific_issues,agencies")
    assert {r.reason for r in spark.read.parquet(f"{folder}/out/rejects").collect()} == {"bad_year"}
