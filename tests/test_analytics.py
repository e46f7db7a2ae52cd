"""Components, sketches, samples, near-duplicates and models against brute-force or held-out checks."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lobbyspark.functions import agency_list
from lobbyspark.operators import learning as ml
from lobbyspark.operators import sketches as sk
from lobbyspark.operators.graphs import connected_components
from lobbyspark.operators.spend import annual_totals
from lobbyspark.plans.reports import loaded_filings
from tests import builders as b
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def filings(spark, data_root):
    return loaded_filings(spark, data_dir(data_root, "sf0.01")).cache()


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, c in edges:
        parent.setdefault(a, a)
        parent.setdefault(c, c)
        ra, rc = find(a), find(c)
        if ra != rc:
            parent[max(ra, rc)] = min(ra, rc)
    groups = defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_on_a_long_chain_and_isolated_nodes(spark):
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)] + [("b", "a"), ("c", "b"), ("x", "y")]
    e = spark.createDataFrame(edges, "src string, dst string")
    nodes = spark.createDataFrame([("lonely",)], "node string")
    got = {r.node: r.component for r in connected_components(e, nodes).collect()}
    expected = _union_find(edges, [n for pair in edges for n in pair] + ["lonely"])
    assert got == expected


def test_approx_distinct_within_five_percent(filings):
    est = {r.company: r.registrants_est for r in sk.approx_distinct_registrants(filings).collect()}
    exact = {r.company: r.n for r in filings.where("company is not null").groupBy("company").agg(
        F.countDistinct("registrant_name").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for c in exact:
        assert abs(est[c] - exact[c]) <= 0.05 * exact[c]


def test_approx_quantiles_rank_error(filings):
    got = {r.company: r for r in sk.approx_spend_quantiles(filings).collect()}
    values = defaultdict(list)
    for r in filings.where("company is not null").select("company", F.col("spend").cast("double")).collect():
        values[r.company].append(r.spend)
    for c, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[c].filings == n
        for p, est in ((0.5, got[c].p50_est), (0.9, got[c].p90_est)):
            target = math.ceil(p * n)
            lo = sum(v < est for v in vals) + 1
            hi = sum(v <= est for v in vals)
            tol = max(1, 0.01 * n)
            assert lo - tol <= target <= hi + tol


def test_top_agencies_threshold(filings):
    got = {r.agency: r.filings_est for r in sk.approx_top_agencies(filings).collect()}
    n = filings.count()
    exact = {r.agency: r.n for r in filings.select(F.explode(F.array_distinct(agency_list("agencies"))).alias(
        "agency")).groupBy("agency").agg(F.count(F.lit(1)).alias("n")).collect()}
    for a, c in exact.items():
        if c >= 0.02 * n:
            assert a in got and abs(got[a] - c) <= 0.005 * n
        if c < 0.015 * n:
            assert a not in got


def test_sample_sizes_and_uniformity(spark, filings):
    s = sk.sample_per_company(filings, k=20)
    per = {r.company: r.n for r in s.groupBy("company").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = {r.company: r.n for r in filings.where("company is not null").groupBy("company").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert per == {c: min(20, n) for c, n in sizes.items()}
    assert s.select("filing_uuid").distinct().count() == s.count()
    joined = s.join(filings.select("filing_uuid", F.col("company").alias("c2"), F.col("year").alias("y2")),
                    "filing_uuid")
    assert joined.where("company <> c2 or year <> y2").count() == 0
    # Uniformity on a made-up company of 100 filings: every filing drawn about as often over many seeds.
    rows = [b.export_row(f"u{i:03d}", 2023, "Uni", 1, i) for i in range(100)]
    small = loaded = b.exports(spark, rows)
    from lobbyspark.operators.loading import load_filings
    loaded = load_filings(small, b.sectors(spark, [("Uni", "Tech")])).cache()
    counts = defaultdict(int)
    for seed in range(60):
        for r in sk.sample_per_company(loaded, k=10, seed=seed).select("filing_uuid").collect():
            counts[r.filing_uuid] += 1
    freq = np.array([counts[f"u{i:03d}"] for i in range(100)])
    assert freq.sum() == 600 and freq.max() <= 20 and (freq > 0).sum() >= 90


def _shingles(text, n=5):
    words = text.lower().split()
    return {" ".join(words[i:i + n]) for i in range(len(words) - n + 1)}


def test_forecast_matches_least_squares(filings):
    annual = annual_totals(filings)
    got = {r.company: r for r in ml.spend_forecast(annual).collect()}
    series = defaultdict(dict)
    for r in annual.collect():
        series[r.company][r.year] = series[r.company].get(r.year, 0.0) + float(r.usd)
    for c, ys in series.items():
        years = sorted(ys)
        y = [ys[t] * (2.0 if t == 2025 else 1.0) for t in years]
        if len(years) >= 2:
            slope, icept = np.polyfit(years, y, 1)
            assert got[c].forecast_usd == pytest.approx(icept + slope * (years[-1] + 1), rel=1e-6, abs=1e-3)
        else:
            assert got[c].forecast_usd == pytest.approx(y[-1])


def _planted(spark, n=600):
    """Made-up filings whose issue text reveals their codes, so a model has something to learn."""
    import random
    rng = random.Random(3)
    topics = [("DEF", "missile procurement readiness"), ("TRD", "tariff quota import"),
              ("HCR", "hospital drug pricing"), ("AGR", "farm crop subsidy")]
    filler = "general advocacy on matters involving partners including draft legislation".split()
    rows = []
    for i in range(n):
        code, words = topics[rng.randrange(len(topics))]
        text = " ".join(rng.sample(filler, 5) + words.split() + rng.sample(filler, 4))
        rows.append(b.export_row(f"m{i:04d}", 2023, "Model", 1000, i, codes=code, text=text))
    for i in range(n, n + 40):
        rows.append(b.export_row(f"m{i:04d}", 2023, "Model", 1000, i, codes=None,
                                 text="missile procurement readiness " + " ".join(rng.sample(filler, 5))))
    from lobbyspark.operators.loading import load_filings
    return load_filings(b.exports(spark, rows), b.sectors(spark, [("Model", "Tech")]))


def test_topic_classifier_learns_a_planted_relation(spark):
    f = _planted(spark)
    m = ml.evaluate_topic_model(f).first()
    assert m.test_rows > 60 and m.auc > 0.95 and m.accuracy > m.baseline_accuracy
    pred = ml.topic_text_classifier(f).collect()
    assert len(pred) == 40 and all(r.predicted_flag for r in pred)


def test_code_classifier_learns_a_planted_relation(spark):
    f = _planted(spark)
    m = ml.evaluate_code_model(f).first()
    assert m.test_rows > 60 and m.precision_at_1 > 0.95 > m.baseline_precision_at_1
    pred = ml.issue_code_classifier(f).collect()
    assert len(pred) == 40 and all(r.predicted_codes[0] == "DEF" for r in pred)


def test_classifiers_on_the_tables_flag_every_uncoded_filing(filings):
    uncoded = filings.where(~ml.has_codes() & ~F.col("specific_issues").isin("", "nan", "N/A", "NA", "None",
                                                                               "null")
                            & F.col("specific_issues").isNotNull()).count()
    t = ml.topic_text_classifier(filings)
    assert t.count() == uncoded
    assert t.where("topic_probability < 0 or topic_probability > 1").count() == 0
    c = ml.issue_code_classifier(filings)
    assert c.count() == uncoded and c.where("size(predicted_codes) <> 3").count() == 0
