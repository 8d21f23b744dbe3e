"""Feed delays and model drift against plain Python; the score rows are made up."""

import math

from churnscope.operators.scores import score_drift


def test_score_drift_counts_customers_with_both_scores(spark):
    customers = spark.createDataFrame([("a", "One year", None), ("b", "One year", "Mailed check"), ("c", "Two year", "Mailed check")],
                                      "customerID string, Contract string, PaymentMethod string")
    rows = [("a", "rf_2026_03", 0.5, 1), ("a", "rf_2026_06", 0.75, 1), ("b", "rf_2026_03", 0.1, 1), ("b", "rf_2026_03", 0.75, 2), ("b", "rf_2026_06", 0.25, 1),
            ("c", "rf_2026_03", 0.5, 1), ("c", "rf_2026_06", float("nan"), 1)]
    scores = spark.createDataFrame(rows, "customerID string, model_version string, churn_probability double, s long") \
        .selectExpr("customerID", "model_version", "churn_probability", "timestamp_seconds(s) as scored_at")
    assert {tuple(r) for r in score_drift(customers, scores).collect()} == {
        ("Contract Type", "One year", 2, 0.625, 0.5, -0.125, 1, 1), ("Payment Method", None, 1, 0.5, 0.75, 0.25, 0, 1),
        ("Payment Method", "Mailed check", 1, 0.75, 0.25, -0.5, 1, 0)}
