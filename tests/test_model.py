"""The forest on the smallest tables, with a small forest to keep the test quick."""

from pyspark.sql import functions as F

from churnscope.operators import model as M
from churnscope.operators.metrics import roc_auc
from churnscope.plans import training
from churnscope.plans.inputs import load_customers

SMALL = dict(num_trees=20, max_depth=5, min_rows_per_leaf=5, seed=42, k_neighbours=5)


def test_holdout_round_trip_and_no_synthetic_leak(spark, small_dir, tmp_path):
    _, levels, rows, names = training._rows(spark, small_dir)
    model, split, test_scored = M.holdout(rows, names, 0.2, **SMALL)
    n_test = split.where("is_test").count()
    assert test_scored.count() == n_test
    assert test_scored.where(F.col("customerID").startswith("~")).count() == 0
    auc = roc_auc(test_scored.select("label", F.col("churn_probability").alias("p"))).first()["roc_auc"]
    assert 0.55 <= auc <= 1.0
    imp = M.importances(model, names)
    assert abs(sum(v for _, v in imp) - 1.0) < 1e-9 and all(v >= 0 for _, v in imp)
    pipeline = M.scoring_pipeline(levels, names, model)
    path = str(tmp_path / "model")
    training.save_model(spark, pipeline, path)
    training.save_model(spark, pipeline, path)
    reloaded = training.load_model(path)
    raw = load_customers(spark, small_dir).where("tenure IS NOT NULL AND MonthlyCharges IS NOT NULL")
    a = {r["customerID"]: r["churn_probability"] for r in M.score_raw(pipeline, raw).collect()}
    b = {r["customerID"]: r["churn_probability"] for r in M.score_raw(reloaded, raw).collect()}
    assert a == b
    unseen = raw.limit(3).withColumn("Contract", F.lit("Ten year"))
    assert M.score_raw(reloaded, unseen).count() == 3


def test_cross_validation_shape(spark, small_dir):
    rows, names = training._rows(spark, small_dir)[2:]
    cv = M.cross_validate(rows, names, 5, **SMALL).first()
    assert cv["n_folds"] == 5 and len(cv["fold_scores"]) == 5
    assert all(0.0 <= s <= 1.0 for s in cv["fold_scores"])


def test_estimator_oversamples_only_in_fit(spark):
    from pyspark.ml.feature import VectorAssembler

    rows = [(f"k{i:03d}", 1 if i % 4 == 0 else 0, float(i % 7), float((i * 13) % 11)) for i in range(200)]
    df = spark.createDataFrame(rows, "customerID string, label int, a double, b double")
    data = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    est = M.SmoteForestClassifier(numTrees=5, maxDepth=3)
    model = est.fit(data)
    scored = model.transform(data)
    assert scored.count() == 200
    assert model.numFeatures == 2


def test_large_tables_get_larger_partitions_not_more():
    assert [M.training_partitions(n) for n in (0, 3_999, 4_000, 1_000_000, 10_000_000)] == [1, 1, 2, 24, 101]
