"""Inputs that are rare but allowed: late batches, line breaks in values, empty classes, missing features. All rows are made up."""

import subprocess
import sys

from churnscope.functions.columns import clean_number, is_unparseable
from churnscope.operators import metrics
from churnscope.operators.features import feature_table, fit_levels


def test_a_number_before_a_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("12.50",), ("12.50\n",), (" 12.50 ",)], "t string")
    assert [tuple(r) for r in rows.select(clean_number("t"), is_unparseable("t")).collect()] == [(12.5, False), (0.0, True), (12.5, False)]


def test_roc_auc_of_empty_and_huge_classes(spark):
    none = spark.createDataFrame([], "label int, p double")
    assert tuple(metrics.roc_auc(none).first()) == (0, 0, None)
    unscored = spark.createDataFrame([("a", 1, 0.9), ("a", 0, 0.1), ("b", 1, None)], "v string, label int, p double")
    assert {tuple(r) for r in metrics.roc_auc(unscored, groups=["v"]).collect()} == {("a", 2, 1, 1.0), ("b", 0, 0, None)}
