"""The long jobs, with small forests over the smallest tables."""

import pytest

from churnscope.plans import reporting, training

SMALL = {"num_trees": 5, "max_depth": 4}


def test_models_are_compared_on_the_stored_features(spark, small_dir):
    reporting.build_feature_table_job(spark, small_dir)
    got = training.compare_churn_models(spark, reporting.feature_table_path(spark, small_dir), num_trees=5, boosting_rounds=3).collect()
    assert [r["rank"] for r in got] == [1, 2, 3] and {r.candidate for r in got} == {"forest", "forest_shallow", "boosted_trees"}
    assert all(len(r.fold_scores) == 5 and 0.5 < r.mean_roc_auc <= 1 for r in got)
