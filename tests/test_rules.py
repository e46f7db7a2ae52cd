"""Golden values and edge cases of the report rules, on small hand-made inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from lobbyspark.functions import round_half_even
from lobbyspark.operators import agencies as ag
from lobbyspark.operators import profiles as pr
from lobbyspark.operators import spend as sp
from lobbyspark.operators import topics as tp
from lobbyspark.operators.loading import load_filings, year_rejects
from lobbyspark.operators.spend import growth_signal
from tests import builders as b


def _load(spark, rows, sector_pairs):
    return load_filings(b.exports(spark, rows), b.sectors(spark, sector_pairs))


def _series(prefix, company, amounts):
    return [b.export_row(f"{prefix}-{y}", y, company, amt, i)
            for i, (y, amt) in enumerate(amounts.items())]


def test_rounding_ties_to_even(spark):
    df = spark.createDataFrame([(14085000.0,), (7565000.0,), (13035000.0,), (16195000.0,), (-400.0,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x") / 1e6, 2)).collect()]
    assert got == [14.08, 7.56, 13.04, 16.2, 0.0]
    assert str(got[-1]) == "0.0"


def test_growth_signal_and_emerging_goldens(spark):
    rows = (
        _series("a", "Alpha", {2020: 9910000, 2021: 8370000, 2022: 14160000, 2023: 13420000,
                               2024: 10670000, 2025: 21280000})
        + _series("b", "Beta", {2020: 13554000, 2021: 14620000, 2022: 23270000, 2023: 12762000,
                                2024: 13439000, 2025: 12942500})
        + _series("c", "Gamma", {2022: 90000, 2023: 510000, 2024: 640000, 2025: 9340000})
    )
    rows = [r[:-1] + (i,) for i, r in enumerate(rows)]
    f = _load(spark, rows, [("Alpha", "Tech"), ("Beta", "Finance"), ("Gamma", "Tech")])
    annual = sp.annual_totals(f)
    g = {r.company: r for r in sp.growth_rates(annual).collect()}
    assert g["Alpha"].pre_avg == 9140000.0 and g["Alpha"].post_avg == 14882500.0
    assert g["Alpha"].growth_pct == 62.8 and g["Alpha"].signal == "HIGH URGENCY"
    assert g["Beta"].growth_pct == 10.8 and g["Beta"].signal == "ELEVATED"
    assert g["Gamma"].pre_avg is None and g["Gamma"].post_avg == 2645000.0
    assert g["Gamma"].growth_pct is None and g["Gamma"].signal == "STABLE/DECLINING"
    e = {r.company: r.signal for r in sp.emerging_signal(annual).collect()}
    assert e == {"Alpha": "HIGH URGENCY", "Beta": "ELEVATED", "Gamma": "EMERGING PRESENCE"}
    yoy = {(r.company, r.year): r.yoy_pct for r in sp.yoy_growth(annual).collect()}
    assert yoy[("Gamma", 2025)] == 1359.4 and yoy[("Gamma", 2022)] is None
    run = {r.company: (r.spend_m, r.run_rate_m) for r in sp.annualize_partial_year(annual).collect()}
    assert run["Gamma"] == (9.3, 18.6)


def test_year_on_year_needs_the_year_before(spark):
    rows = [b.export_row("x1", 2020, "Delta", 100, 0), b.export_row("x2", 2022, "Delta", 300, 1)]
    f = _load(spark, rows, [("Delta", "Tech")])
    assert [r.yoy_pct for r in sp.yoy_growth(sp.annual_totals(f)).collect()] == [None, None]


def test_signal_thresholds(spark):
    df = spark.createDataFrame([(30.04,), (30.1,), (10.0,), (None,)], "g double")
    got = [r[0] for r in df.select(growth_signal(F.round("g", 1))).collect()]
    assert got == ["ELEVATED", "HIGH URGENCY", "STABLE/DECLINING", "STABLE/DECLINING"]


def test_zero_baseline_with_later_spend_is_high_urgency(spark):
    rows = [b.export_row("z1", 2021, "Zed", 0, 0), b.export_row("z2", 2023, "Zed", 500, 1)]
    f = _load(spark, rows, [("Zed", "Energy")])
    r = sp.growth_rates(sp.annual_totals(f)).first()
    assert r.growth_pct is None and r.signal == "HIGH URGENCY"


def test_topic_share_uses_rounded_millions(spark):
    rows = [b.export_row("s1", 2023, "Boreal", 91742500, 0, codes="DEF|TAX"),
            b.export_row("s2", 2023, "Boreal", 4440000, 1, codes="TAX")]
    f = _load(spark, rows, [("Boreal", "Defense")])
    r = tp.topic_share(f).first()
    assert (r.total_spend_m, r.topic_spend_m, r.share_pct, r.non_topic_m) == (96.2, 91.7, 95.3, 4.5)


def test_keyword_flag_is_plain_substring_and_skips_missing(spark):
    texts = ["Plants in Indiana", "A squad car", "lethal aid package", None, "N/A", "u.s.-india ties",
             "US India trade"]
    rows = [b.export_row(f"k{i}", 2023, "Kappa", 1, i, text=t) for i, t in enumerate(texts)]
    f = _load(spark, rows, [("Kappa", "Tech")])
    flags = {r.filing_uuid: r.topic_flag for r in tp.keyword_flags(f).collect()}
    assert [flags[f"k{i}"] for i in range(len(texts))] == [True, True, True, False, False, True, True]
    hits = {r.keyword: r.filings for r in tp.keyword_hits_by_term(f).collect()}
    assert hits["u.s.-india"] == 1 and hits["us-india"] == 0 and hits["hal "] == 1 and hits["india"] == 3


def test_agencies_trimmed_and_credited_whole_spend(spark):
    rows = [b.export_row("g1", 2023, "Omega", 100, 0, agencies="A| B ||nan|\tB")]
    f = _load(spark, rows, [("Omega", "Tech")])
    got = sorted((r.agency, r.spend) for r in ag.explode_agencies(f).collect())
    assert got == [("A", 100.0), ("B", 100.0), ("B", 100.0)]
    reach = {r.agency: (r.filings, r.spend) for r in ag.agency_reach(f).collect()}
    assert reach == {"A": (1, 100.0), "B": (1, 100.0)}


def test_issue_agency_pairs_count_each_filing_once(spark):
    rows = [
        # Repeated agency and padded codes: each (code, agency) pair still counts once.
        b.export_row("p1", 2023, "Omega", 100, 0, codes="TAX| DEF |TAX", agencies="A|A| B"),
        b.export_row("p2", 2024, "Sigma", 40, 1, codes="TAX", agencies="A|nan"),
        # No agencies and no codes: no pairs.
        b.export_row("p3", 2023, "Omega", 7, 2, codes="TAX", agencies=None),
        b.export_row("p4", 2023, "Omega", 9, 3, codes=None, agencies="A"),
        # A later copy of p1 under another company is not loaded.
        b.export_row("p1", 2023, "Sigma", 500, 4, codes="TAX", agencies="A"),
    ]
    f = _load(spark, rows, [("Omega", "Tech"), ("Sigma", "Tech")])
    got = {(r.code, r.agency): (r.filings, r.spend, r.companies) for r in ag.issue_agency_spend(f).collect()}
    assert got == {
        ("TAX", "A"): (2, 140.0, 2),
        ("TAX", "B"): (1, 100.0, 1),
        ("DEF", "A"): (1, 100.0, 1),
        ("DEF", "B"): (1, 100.0, 1),
    }


def test_top_agencies_ties_go_alphabetically(spark):
    rows = [b.export_row("t1", 2023, "Tau", 50, 0, agencies="Dd|Cc|Bb|Aa")]
    f = _load(spark, rows, [("Tau", "Tech")])
    assert ag.top_agencies(f).first().top_agencies == "Aa, Bb, Cc"


def test_load_keeps_earliest_line_and_drops_unreadable_years(spark):
    rows = [
        b.export_row("u1", 2023, "Iota", "500", 5),
        b.export_row("u1", 2023, "Other", "900", 2),
        b.export_row("u2", "x", "Iota", "100", 1),
        b.export_row("u2", 2022, "Iota", "100", 9),
        b.export_row("u3", " 2021.0 ", "Iota", "4.7e+04", 3),
        b.export_row("u4", 2024, "Iota", "$12,000", 4),
        b.export_row("u5", 2024, None, "N/A", 6),
    ]
    ex = b.exports(spark, rows)
    f = load_filings(ex, b.sectors(spark, [("Iota", "Tech")]))
    got = {r.filing_uuid: (r.company, r.year, float(r.spend)) for r in f.collect()}
    assert got == {"u1": ("Other", 2023, 900.0), "u3": ("Iota", 2021, 47000.0),
                   "u4": ("Iota", 2024, 0.0), "u5": (None, 2024, 0.0)}
    assert [r.filing_uuid for r in year_rejects(ex).collect()] == ["u2"]


def test_company_without_sector_gets_profile_defaults(spark):
    rows = [b.export_row("p1", 2023, "Nosector", 700, 0, text="nan"),
            b.export_row("p2", 2023, "Nosector", 300, 1, text="First real text")]
    f = _load(spark, rows, [("Someone", "Tech")])
    assert sp.annual_totals(f).count() == 0
    p = pr.company_profiles(f).first()
    assert (p.sector, p.total_spend_m, p.growth_pct, p.signal, p.top_agencies, p.topic_filings,
            p.topic_spend_m, p.sample_issue) == ("UNKNOWN", 0.0, 0.0, "UNKNOWN", "N/A", 0, 0.0,
                                                 "First real text")


def test_profile_keeps_a_present_null_growth(spark):
    rows = [b.export_row("q1", 2023, "Late", 700, 0)]
    f = _load(spark, rows, [("Late", "Tech")])
    p = pr.company_profiles(f).first()
    assert p.growth_pct is None and p.signal == "STABLE/DECLINING" and p.total_spend_m == 0.0


def test_percentiles_use_ceiling_rank(spark):
    amounts = [5, 1, 4, 2, 3, 10, 9, 8, 7, 6]
    rows = [b.export_row(f"r{i}", 2023, "Rho", a, i) for i, a in enumerate(amounts)]
    f = _load(spark, rows, [("Rho", "Tech")])
    r = sp.spend_percentiles(f).first()
    assert (r.filings, r.p50, r.p90, r.max_spend, r.mean_spend) == (10, 5.0, 9.0, 10.0, 5.5)
