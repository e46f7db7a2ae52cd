"""Reports from landed pages, against values worked out by hand.  All rows are made up for the tests."""

from __future__ import annotations

from lobbyspark.plans import landed
from tests import builders as b


def _folder(spark, path):
    b.aliases(spark, [("ACME", "Acme", 1), ("ACME INC", "Acme", 2), ("BOLT", "Bolt", 3)]).write.parquet(f"{path}/company_aliases.parquet")
    b.sectors(spark, [("Acme", "Energy")]).write.parquet(f"{path}/company_sectors.parquet")
    acts = [{"general_issue_code": "TAX", "specific_issues": "Credits", "government_entities": ["Senate", "Treasury"]}]
    early = [
        b.page(0, "ACME", 2020, 1, b.body([b.filing("a", year=2020, income=1000, activities=acts), b.filing("b", year=2020, income=0, expenses=500)])),
        b.page(1, "ACME INC", 2020, 1, b.body([b.filing("a", year=2020, income=9999)])),  # comes again, later in ingest order
    ]
    late = [
        b.page(2, "ACME", 2023, 1, b.body([b.filing("c", year=2023, income="3000.00"), b.filing("d", year="soon", income=1)])),
        b.page(3, "BOLT", 2023, 1, b.body([b.filing("e", year=2023, income=20, client="BOLT")])),
        b.page(4, "BOLT", 2023, 2, ""),
    ]
    b.pages(spark, early + late).write.parquet(f"{path}/filing_pages.parquet")
    b.pages(spark, early).write.parquet(f"{path}/early")
    b.pages(spark, late).write.parquet(f"{path}/late")
    return str(path)


def test_reports_from_landed_pages(spark, tmp_path):
    folder = _folder(spark, tmp_path)
    expected = {("Acme", 2020, "Energy", 1500.0), ("Acme", 2023, "Energy", 3000.0)}  # Bolt has no sector
    for batches in (None, [f"{folder}/early", f"{folder}/late"], [f"{folder}/late", f"{folder}/early"]):
        rows = landed.landed_annual_spend(spark, folder, batches).collect()
        assert {(r.company, r.year, r.sector, r.annual_spend_usd) for r in rows} == expected
    growth = {r.company: r.growth_pct for r in landed.landed_growth_rates(spark, folder).collect()}
    assert growth["Acme"] == 100.0
    assert {r.company for r in landed.landed_company_profiles(spark, folder).collect()} == {"Acme", "Bolt"}
