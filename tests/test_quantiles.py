"""Approximate quantiles against exact ranks: each value must sit within the allowed rank distance."""

import math
from collections import defaultdict

from churnscope.operators import scores
from churnscope.plans import valuation
from churnscope.plans.inputs import load_value_rows
from churnscope.sources.tables import read_scores


def _check(groups, result, slack_share):
    by = defaultdict(list)
    for r in result:
        by[r[0]].append((r["q"], r["value"], r["n_values"]))
    assert set(by) == set(groups)
    for g, rows in by.items():
        values = sorted(groups[g])
        n = len(values)
        last = -math.inf
        for q, v, n_values in sorted(rows):
            assert n_values == n
            want = math.ceil(q * n)
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)  # ranks holding v
            assert min(abs(r - want) for r in (lo, hi, min(max(want, lo), hi))) <= slack_share * n + 1e-9
            assert v >= last
            last = v


def test_cltv_deciles(spark, small_dir):
    values = load_value_rows(spark, small_dir).collect()
    groups = defaultdict(list)
    for r in values:
        if r["predicted_cltv"] is not None:
            groups["All"].append(r["predicted_cltv"])
            if r["risk_tier"] is not None:
                groups[r["risk_tier"]].append(r["predicted_cltv"])
    result = valuation.cltv_quantiles_job(spark, small_dir).collect()
    assert len(result) == 9 * len(groups)
    _check(groups, result, 0.01)


def test_score_percentiles(spark, small_dir):
    latest = scores.latest_scores(read_scores(spark, small_dir)).collect()
    groups = defaultdict(list)
    for r in latest:
        p = r["churn_probability"]
        if p is not None and not math.isnan(p):
            groups[r["model_version"]].append(p)
    result = valuation.score_quantiles_job(spark, small_dir).collect()
    assert len(result) == 99 * len(groups)
    _check(groups, result, 0.005)
