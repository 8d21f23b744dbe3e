"""Survival, discounted value, segment search and export comparison on a few made-up customers."""

import pytest

from churnscope.functions.columns import EXPORT_COLUMNS
from churnscope.operators import survival
from churnscope.operators.segment_search import churn_segments

TYPES = {"SeniorCitizen": "int", "tenure": "int", "MonthlyCharges": "double"}
EXPORT = ", ".join(f"{c} {TYPES.get(c, 'string')}" for c in EXPORT_COLUMNS)


def customer(key, **values):
    return tuple({"customerID": key, **values}.get(c) for c in EXPORT_COLUMNS)


def export(spark, *rows):
    return spark.createDataFrame(list(rows), EXPORT)


def test_customers_who_stay_count_until_their_tenure(spark):
    rows = [("a", 0, "Yes", " Two year"), ("b", 1, "No", "two year"), ("c", 3, "Yes", "Two year"), ("d", 3, "yes", "TWO YEAR "), ("e", None, "Yes", "Two year"),
            ("f", -1, "Yes", "Two year"), ("g", 0, None, None)]
    customers = export(spark, *[customer(k, tenure=t, Churn=c, Contract=v, MonthlyCharges=10.0) for k, t, c, v in rows])
    curve = {(r["contract"], r["tenure"]): tuple(r)[2:] for r in survival.survival_curve(customers).collect()}
    assert curve == {("two year", 0): (4, 1, 0.25, 0.75), ("two year", 1): (3, 0, 0.0, 0.75), ("two year", 2): (2, 0, 0.0, 0.75),
                     ("two year", 3): (2, 1, 0.5, 0.375), (None, 0): (1, 0, 0.0, 1.0)}

    values = {r["customerID"]: r for r in survival.discounted_value(customers, horizon=3, discount=0.0).collect()}
    assert set(values) == {"b", "d", "g"}
    beyond = 1 - 2 / (1 + 2 + 4 + 4)  # two of these customers left in eleven months served
    assert values["b"]["expected_months"] == pytest.approx(1 + 0.5 + 0.5 * beyond)
    assert values["d"]["expected_months"] == pytest.approx(beyond + beyond ** 2 + beyond ** 3)
    assert values["g"]["discounted_value"] == pytest.approx(18.0)
    assert survival.survival_curve(customers.limit(0)).count() == survival.discounted_value(customers.limit(0)).count() == 0


def test_segments_have_more_churn_than_all_wider_ones(spark):
    rows = [customer(f"{i}", gender="Male" if i % 2 else "Female", Partner="Yes" if i % 4 < 2 else "No",
                     Churn="Yes" if i % 4 == 1 or i == 0 else "No") for i in range(100)]
    found = {r["segment"]: (r["conditions"], r["customer_count"], r["churned_count"]) for r in churn_segments(export(spark, *rows)).collect()}
    assert found == {"gender=Male": (1, 50, 25), "Partner=Yes": (1, 50, 26), "gender=Male & Partner=Yes": (2, 25, 25)}
    assert churn_segments(export(spark, *rows).limit(0)).count() == 0
    assert churn_segments(export(spark, customer("a"), customer("b", Churn="No"))).count() == 0
