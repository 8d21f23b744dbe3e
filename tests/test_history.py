"""Reports over time, on a few made-up customers and changes."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from churnscope.functions.columns import EXPORT_COLUMNS
from churnscope.operators import history
from churnscope.plans import valuation

EXPORT = "customerID string, gender string, SeniorCitizen int, Partner string, Dependents string, tenure int, " + ", ".join(
    f"{c} string" for c in EXPORT_COLUMNS[6:18]) + ", MonthlyCharges double, TotalCharges string, Churn string"


def at(month, day, hour=0, second=0):
    return datetime(2026, month, day, hour, 0, second, tzinfo=timezone.utc)


def image(charge=None, churn=None):
    return (None,) * 17 + (charge, None, churn)


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame([("a", *image(10.0, "No")), ("b", *image(20.0, "No")), ("c", *image(5.0, "Yes")), ("d", *image(None, None))], EXPORT)


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        (1, "a", "update", at(1, 5), *image(15.0, "No")),
        (2, "a", "update", at(1, 5), *image(12.0, "No")),  # the same moment: the larger id counts
        (3, "a", "update", at(1, 5, 0, 9), *image(13.0, "No")),
        (4, "b", "delete", at(1, 31, 23), *image()),
        (5, "n", "insert", at(1, 10), *image(7.0, "No")),
        (6, "n", "update", at(2, 1), *image(7.0, "Yes")),  # the first moment of February is not in January
        (7, "n", "update", at(4, 2), *image(9.0, "yes")),  # returns
        (8, "m", "insert", at(1, 20), *image(float("nan"), None)),
    ]
    schema = "update_id long, customerID string, op string, changed_at timestamp, " + EXPORT.split(", ", 1)[1]
    once = spark.createDataFrame(rows, schema)
    return once.union(once.where("update_id in (2, 6)")).repartition(3)


def test_history_dates_every_record(customers, feed):
    got = {(r.customerID, r.update_id): (r.valid_from, r.valid_to, r.MonthlyCharges) for r in history.subscriber_history(customers, feed).collect()}
    local = lambda t: t.astimezone().replace(tzinfo=None)
    assert got.keys() == {("a", None), ("a", 2), ("a", 3), ("b", None), ("c", None), ("d", None), ("n", 5), ("n", 6), ("n", 7), ("m", 8)}
    assert got["a", None] == (None, local(at(1, 5)), 10.0)
    assert got["a", 2] == (local(at(1, 5)), local(at(1, 5, 0, 9)), 12.0)
    assert got["a", 3] == (local(at(1, 5, 0, 9)), None, 13.0)
    assert got["b", None][1] == local(at(1, 31, 23)) and got["c", None][1] is None
    assert got["n", 5][1] == local(at(2, 1)) and got["n", 7][1] is None


def test_signups_are_followed_by_month(feed):
    got = sorted(tuple(r) for r in history.signup_retention(feed).collect())
    assert got == [(date(2026, 1, 1), 0, 2, 2, 100.0), (date(2026, 1, 1), 1, 2, 1, 50.0), (date(2026, 1, 1), 2, 2, 1, 50.0), (date(2026, 1, 1), 3, 2, 2, 100.0)]


def test_revenue_moves_from_opening_to_closing(customers, feed):
    got = sorted(tuple(r) for r in history.revenue_movement(customers, feed).collect())
    assert got == [
        (date(2026, 1, 1), 30.0, 7.0, 3.0, 0.0, 20.0, 20.0, 1), (date(2026, 2, 1), 20.0, 0.0, 0.0, 0.0, 7.0, 13.0, 1),
        (date(2026, 3, 1), 13.0, 0.0, 0.0, 0.0, 0.0, 13.0, 0), (date(2026, 4, 1), 13.0, 9.0, 0.0, 0.0, 0.0, 22.0, 0)]


def test_attrition_looks_thirty_days_ahead(spark, customers, feed):
    rows = [("a", "v1", 0.2, at(1, 1)), ("b", "v1", 0.9, at(1, 1, 22)), ("b", "v2", 0.9, at(1, 1, 23)), ("c", "v1", 0.9, at(1, 1)),
            ("d", "v1", 0.0, at(1, 1)), ("n", "v1", 0.7, at(1, 9)), ("n", "v2", 0.7, at(1, 10)), ("m", "v1", float("nan"), at(2, 1)), ("x", "v1", 0.5, at(1, 1))]
    scores = spark.createDataFrame(rows, "customerID string, model_version string, churn_probability double, scored_at timestamp")
    got = {(r.model_version, r.risk_tier): tuple(r)[2:] for r in history.attrition_after_scores(customers, feed, scores).collect()}
    # b left 30 days and an hour after its first score, which is too late, and exactly 30 days after its second.
    assert got == {("v1", "Low Risk"): (1, 0, 0.0, 0.2), ("v1", "High Risk"): (1, 0, 0.0, 0.9), ("v1", None): (1, 0, 0.0, 0.0), ("v2", "High Risk"): (2, 2, 1.0, 0.8)}


def test_value_at_risk_adds_up_to_the_cohorts(spark, small_dir):
    crossed = valuation.value_at_risk_by_cohort_and_tier_job(spark, small_dir).groupBy("tenure_cohort").sum("customer_count", "monthly_revenue")
    got = {r[0]: (r[1], round(r[2], 2)) for r in crossed.collect()}
    cohorts = valuation.cohort_value_summary_job(spark, small_dir).collect()
    assert got == {r.tenure_cohort: (r.customer_count, round(r.monthly_revenue, 2)) for r in cohorts}
    high = valuation.value_at_risk_by_cohort_and_tier_job(spark, small_dir).where("risk_tier = 'High Risk'").groupBy().sum("monthly_revenue").first()[0]
    assert high == pytest.approx(valuation.dashboard_kpis_job(spark, small_dir).first().revenue_at_risk)


def test_only_busy_customers_are_spread_over_join_keys(spark, customers, feed, monkeypatch):
    scores = spark.createDataFrame([(k, "m", 0.5, at(6, 1)) for k in "abcd"], "customerID string, model_version string, churn_probability double, scored_at timestamp")
    busy = spark.createDataFrame([("a", True)], "customerID string, _busy boolean")
    parts = history._parts(scores, busy, F.lit(7)).collect()
    assert {r.customerID: r.part for r in parts} == {"a": 7, "b": 0, "c": 0, "d": 0}
    quiet = sorted(history.outcomes_after_scores(customers, feed, scores).collect())
    monkeypatch.setattr(history, "BUSY", 1)
    assert quiet and sorted(history.outcomes_after_scores(customers, feed, scores).collect()) == quiet
