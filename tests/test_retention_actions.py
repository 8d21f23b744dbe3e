"""Campaigns, offers and monthly attrition, on a few made-up customers."""

from datetime import datetime, timezone
from math import sqrt

import pytest

from churnscope.functions.columns import EXPORT_COLUMNS
from churnscope.operators import attrition

IMAGE = "gender string, SeniorCitizen int, Partner string, Dependents string, tenure int, " + ", ".join(
    f"{c} string" for c in EXPORT_COLUMNS[6:18]) + ", MonthlyCharges double, TotalCharges string, Churn string"


def image(charge=None, churn=None):
    return (None,) * 17 + (charge, None, churn)


def at(month, day):
    return datetime(2026, month, day, tzinfo=timezone.utc)


def test_customer_months_know_only_the_past(spark):
    customers = spark.createDataFrame([("a", *image(10.0, "No")), ("b", *image(20.0, "Yes")), ("c", *image(float("nan"), None))], f"customerID string, {IMAGE}")
    rows = [
        (1, "a", "update", at(1, 5), *image(11.0, "Yes")),
        (2, "a", "update", at(1, 6), *image(12.0, "No")),  # left in January, though reverted
        (3, "b", "update", at(2, 3), *image(21.0, "No")),  # back, so at risk from March on
        (4, "a", "delete", at(3, 1), *image()),
        (5, "n", "insert", at(2, 1), *image(None, "No")),
        (6, "c", "update", at(4, 30), *image(1.0, "no")),
    ]
    feed = spark.createDataFrame(rows, f"update_id long, customerID string, op string, changed_at timestamp, {IMAGE}")
    months = attrition.customer_months(customers, feed.union(feed)).collect()
    first = 2026 * 12
    got = {(r.customerID, r.month - first + 1): (r.left, round(r.changes_a_month, 3), r.months_since_change, r.times_left) for r in months}
    assert len(months) == len(got)
    assert got == {
        ("a", 1): (1, 0.0, 1.0, 0.0), ("a", 2): (0, 2.0, 1.0, 1.0), ("a", 3): (1, 1.0, 2.0, 1.0),
        ("b", 3): (0, 0.5, 1.0, 0.0), ("b", 4): (0, 0.333, 2.0, 0.0),
        ("n", 3): (0, 0.5, 1.0, 0.0), ("n", 4): (0, 0.333, 2.0, 0.0),
        ("c", 1): (0, 0.0, 1.0, 0.0), ("c", 2): (0, 0.0, 2.0, 0.0), ("c", 3): (0, 0.0, 3.0, 0.0), ("c", 4): (0, 0.0, 4.0, 0.0),
    }
    assert {r.MonthlyCharges for r in months if r.customerID == "a"} == {10.0, 12.0}
    assert attrition.customer_months(customers, feed.limit(0)).count() == 0
