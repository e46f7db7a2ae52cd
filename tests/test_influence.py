"""Influence of firms against a direct solution of the same equations.  All companies and firms are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from lobbyspark.operators.influence import firm_influence

REPORTS = "report_id long, statement_id long, posted_at timestamp_ntz, company string, registrant_name string, spend long"


def test_scores_solve_the_equations(spark):
    rng = random.Random(4)
    weights = Counter({(f"c{rng.randrange(12)}", f"f{int(rng.random() ** 2 * 9)}"): rng.randrange(1, 10 ** rng.randrange(1, 7)) for _ in range(40)})
    weights["same", "f1"], weights["c1", "same"], weights["alone", "only"] = 50, 70, 1  # one name for a company and a firm; a pair apart
    rows = [(i, i, None, c, f, w) for i, ((c, f), w) in enumerate(weights.items())]
    ignored = [(900, 900, None, "Acme", "ACME", 10), (901, 901, None, "c1", "free", 0), (902, 902, None, "c2", "free", None),
               (903, 903, None, None, "f1", 10), (904, 904, None, "c1", None, 10)]
    nodes = sorted({("company", c) for c, _ in weights} | {("firm", f) for _, f in weights})
    at = {node: i for i, node in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (c, f), x in weights.items():
        w[at["company", c], at["firm", f]] = w[at["firm", f], at["company", c]] = x
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * (w / w.sum(1, keepdims=True)).T, np.full(len(nodes), 0.15 / len(nodes)))
    got = {r.firm: r for r in firm_influence(spark.createDataFrame(rows + ignored, REPORTS)).collect()}
    assert got.keys() == {f for _, f in weights}
    for firm, r in got.items():
        assert abs(r.score / exact[at["firm", firm]] - 1) < 1e-5
        assert (r.clients, r.spend) == (sum(f == firm for _, f in weights), sum(x for (_, f), x in weights.items() if f == firm))


def test_no_links(spark):
    assert firm_influence(spark.createDataFrame([(1, 1, None, "Acme", "Acme", 5)], REPORTS)).count() == 0
